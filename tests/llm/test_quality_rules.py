import random
import re

from pyspark.sql import functions as F

from transitlab.llm import quality_rules, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    places = {}
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i:i + 3]), []).append(i)
    covered = {i + k for p in places.values() if len(p) > 1 for i in p for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_measures_equal_a_plain_count(table):
    rng = random.Random(2)
    texts = ["", " \n\t ", "a", "a b", "a b c", "a a a a", "é x #\n\né x #\n \n", "x y z\rx y z",
             "1 2 3 " * 4000]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "dd\t", "🙂| ", " ", "<e>"])
                      for _ in range(rng.randrange(60))) for _ in range(400)]
    docs = table("i int, text string, n_other int", [*((i, t, 0) for i, t in enumerate(texts)), (-1, None, 0)])
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    got = {r["i"]: tuple(r[n] for n in names) for r in quality_rules.measures(docs).collect()}
    assert got.pop(-1) == (0, 0, 0, 0, 0)
    wrong = [(texts[i], g, plain_measures(texts[i])) for i, g in got.items() if g != plain_measures(texts[i])]
    assert not wrong, wrong[:3]


def test_unlike_text_is_dropped_and_columns_may_clash(table):
    rng = random.Random(4)  # made-up words
    known = ["".join(rng.choices("aeilnrst", k=6)) for _ in range(30)]
    prose = lambda: " ".join(rng.choices(known, k=80))
    junk = lambda: " ".join("".join(rng.choices("QXZ#", k=4)) for _ in range(80))
    rows = [(i, prose() if i < 80 else junk(), 1, 2) for i in range(100)] + [(None, None, 1, 2), (3, prose(), 1, 2)]
    docs = table("doc_id long, text string, kept int, _words int", rows)
    weights = quality_rules.cell_weights(docs, table("_id long", [(i,) for i in range(40)]))
    out = quality_rules.judge(docs, weights, least_score=-0.2).select("_row.*", F.col("kept").alias("verdict"))
    kept = {r["doc_id"]: r["verdict"] for r in out.collect()}
    assert out.count() == len(rows)
    assert not kept.pop(None)
    wrong = {i for i, k in kept.items() if k != (i < 80)}
    assert not wrong


def test_no_documents_and_no_trusted_text(table):
    none = table("doc_id long, text string", [])
    weights = quality_rules.cell_weights(none, table("_id long", []), cells=8)
    assert weights == [0.0] * 8
    assert quality_rules.judge(none, weights).count() == 0


def test_labelled_documents(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rows = queries.quality_verdicts(spark, sf01).join(labels, "doc_id").where("NOT base_failed").collect()
    assert sum(r["kept"] == bool(r["quality"]) for r in rows) >= 0.98 * len(rows)
