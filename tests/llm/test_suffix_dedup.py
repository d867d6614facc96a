import random

from transitlab.llm import suffix_dedup


def plain_removal(rows, length):
    seen, out = set(), []
    for _, text in rows:
        data = (text or "").encode()
        own = [data[i:i + length] for i in range(len(data) - length + 1)]
        hit = {i + k for i, s in enumerate(own) if s in seen for k in range(length)}
        seen.update(own)
        spans = sum(1 for i in hit if i - 1 not in hit)
        out.append((len(data), len(hit), spans, bytes(b for i, b in enumerate(data) if i not in hit)))
    return out


def test_equals_plain_removal(table):
    rng = random.Random(9)
    texts = ["", None, "abcdefgh", "xxabcdefghyy", "a" * 60, "a" * 9 + "\0\0\0", "漢字漢字漢字", "z漢字漢字漢"]
    texts += ["".join(rng.choices("ab\0é", k=rng.randrange(50))) for _ in range(150)]
    rows = [(i - 20, t) for i, t in enumerate(texts)]
    docs = table("doc_id long, text string, bucket int", [(*r, 0) for r in rows]).repartition(5)
    got = suffix_dedup.remove_repeated_strings(docs, length=8).collect()
    assert sorted((r["_id"], r["n_bytes"], r["n_removed"], len(r["starts"] or ()), bytes(r["kept"]))
                  for r in got) == [(r[0], *x) for r, x in zip(rows, plain_removal(rows, 8))]
    assert suffix_dedup.remove_repeated_strings(docs.limit(0)).count() == 0


def test_long_repetitive_texts_equal_plain_removal(table):
    rng = random.Random(3)  # made-up texts
    line = lambda n: "".join(rng.choices("aeinrst ", k=n))
    shared = line(3000)
    texts = ["a" * 20_000, "b" + "a" * 9_000 + "b", "abcab" * 3_000, "x" + "abcab" * 2_000, shared,
             line(700) + shared[5:60] + line(90) + shared[100:149] + line(10), line(40) + shared[1000:] + shared,
             shared[:50], shared[:49], "漢字" * 30, "字漢" * 30]
    rows = list(enumerate(texts))
    got = suffix_dedup.remove_repeated_strings(table("doc_id long, text string", rows)).collect()
    assert sorted((r["n_bytes"], r["n_removed"], len(r["starts"] or ()), bytes(r["kept"]))
                  for r in got) == sorted(plain_removal(rows, 50))


def test_texts_are_exchanged_once_and_their_groups_take_a_fraction(spark, table, tmp_path):
    rng = random.Random(5)  # made-up texts
    rows = [(i, "".join(rng.choices("aeinrstlo ", k=5000))) for i in range(40)]
    docs = table("doc_id long, text string", rows)
    names = docs.mapInArrow(suffix_dedup._group_names(50, 8), suffix_dedup.NAMES).collect()
    assert 0 < sum(len(r[c]) for r in names for c in ("names", "ids", "starts")) < 200_000
    docs.union(table("doc_id long, text string", [(90, rows[0][1])])).write.parquet(str(tmp_path / "docs"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of any size
    try:
        cut = suffix_dedup.remove_repeated_strings(spark.read.parquet(str(tmp_path / "docs")))
        cut.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "ReusedExchange" in cut._jdf.queryExecution().executedPlan().toString()
