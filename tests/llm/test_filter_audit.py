import random
from itertools import permutations

from transitlab.llm import queries

COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
           "toxic_lost", "shapley"]


def plain_report(docs, labels):
    """Every order applied to every document, one filter after the other."""
    failed = []
    for doc_id, text, lang in docs:
        text = text or ""
        words = text.split()
        f = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
             "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
             "D": any(c in "#$%&*|" for c in text),
             "E": any((t or "") == text and i is not None and (doc_id is None or i < doc_id) for i, t, _ in docs)}
        failed.append((lang or "", {k for k, v in f.items() if v}, *labels.get(doc_id, (None, None))))
    rows, removed_by = {}, {}
    for order in map("".join, permutations("ABCDE")):
        for part, fails, good, toxic in failed:
            first = next((x for x in order if x in fails), None)
            for step, f in enumerate(order, 1):
                r = rows.setdefault((part, order, step), [0] * 6)
                gone = first is not None and order.index(first) < step - 1
                r[0] += first is None or order.index(first) >= step
                r[1] += first == f
                r[2] += f in fails and gone
                r[3] += fails == {f}
                r[4] += first == f and good == 1
                r[5] += first == f and toxic == 1
            if first:
                removed_by[part, first] = removed_by.get((part, first), 0) + 1
    return sorted((*key, *r, removed_by.get((key[0], key[1][key[2] - 1]), 0)) for key, r in rows.items())


def made_up_documents(rng):
    """Texts that fail any mix of the filters; copies lie in several languages."""
    texts = [None, "", "short", "short"]
    for _ in range(25):
        n = rng.choice([20, 100, 140])
        text = [f"w{rng.randrange(n * rng.choice([1, 30]))}" for _ in range(n)]
        texts.append(" ".join(text + rng.choice([[], ["#"], ["LOUD" * 30]])))
    ids = rng.sample(range(1000), 90)
    return [(i, rng.choice(texts), rng.choice(["en", "de", "", None])) for i in ids]


def write(table, folder, docs, labels, files):
    for k in range(files):
        table("doc_id long, text string, lang string, mask string", [(*d, "x") for d in docs[k::files]]).coalesce(
            1).write.mode("append").parquet(f"{folder}/documents.parquet")
    table("doc_id long, quality int, toxic int", [(i, *q) for i, q in labels.items()]).write.parquet(
        f"{folder}/labels.parquet")


def test_report_equals_applying_every_order(spark, table, tmp_path):
    rng = random.Random(8)
    docs = made_up_documents(rng)
    docs += [(None, docs[3][1], "en"), (None, docs[3][1], "de"), docs[5], (2000, "only here", "fr")]
    labels = {d[0]: (rng.choice([0, 1, None]), rng.choice([0, 1])) for d in docs[::2] if d[0] is not None}
    write(table, str(tmp_path), docs, labels, 4)
    want = plain_report(docs, labels)
    # one file at a time, so that smaller ids arrive after larger ones
    for files in (1, 100):
        got = queries.filter_interactions(spark, str(tmp_path), files_per_batch=files).select(*COLUMNS).collect()
        assert sorted(map(tuple, got)) == want


def test_no_documents(spark, table, tmp_path):
    write(table, str(tmp_path), [], {}, 1)
    assert queries.filter_interactions(spark, str(tmp_path)).count() == 0
