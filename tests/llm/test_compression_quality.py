import random

from pyspark.sql import functions as F

from transitlab.llm import compression_quality, queries


def test_held_out_documents_are_told_apart(spark, sf01):
    scored = queries.document_quality(spark, sf01).where("held_out")
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rows = scored.join(labels, "doc_id").select("score", "predicted", "quality").collect()
    assert len(rows) > 30
    right = sum(r["predicted"] == r["quality"] for r in rows) / len(rows)
    assert right >= 0.95
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_rows_get_a_defined_score(table):
    rng = random.Random(3)  # made-up words
    word = lambda letters: "".join(rng.choices(letters, k=5))
    good = [(i, " ".join(word("aeiost") for _ in range(60))) for i in range(60)]
    bad = [(100 + i, " ".join(word("#$%&XZ") for _ in range(60))) for i in range(60)]
    docs = table("doc_id long, text string, score int, _text int", [
        (*r, 1, 1) for r in [*good, *bad, (None, None), (900, ""), (901, "aeiost " * 50000),
                             (901, "aeiost " * 50000)]])
    labels = table("doc_id long, quality int", [
        *[(i, 1) for i, _ in good], *[(i, 0) for i, _ in bad], (None, 1), (5, None), (77777, 0)])
    model = compression_quality.fit(docs, labels, rows_per_class=50)
    out = docs.select("doc_id", compression_quality.score(model, F.col("text")).alias("p")).collect()
    assert len(out) == len(docs.collect())
    by_id = {r["doc_id"]: r["p"] for r in out}
    assert by_id[None] == by_id[900] == 0
    assert all(by_id[i] > 0.5 for i, _ in good) and all(by_id[i] < 0.5 for i, _ in bad)


def test_one_class_or_no_rows_gives_one_score(table):
    docs = table("doc_id long, text string", [(1, "one text"), (2, "another")])
    for labels in ([(1, 1)], []):
        model = compression_quality.fit(docs, table("doc_id long, quality int", labels))
        got = {r[0] for r in docs.select(compression_quality.score(model, F.col("text"))).collect()}
        assert len(got) == 1 and 0 < got.pop() < 1
