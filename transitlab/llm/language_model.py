"""A Katz backoff language model over word pairs, and scores of whole texts.

Counts of words and of pairs of neighbours are discounted as Good and Turing
propose. What the discounts free goes to words not seen after a context, in
proportion to their share among all words; one weight per context makes the
probabilities after it add up to one exactly. Where no count is discounted, half
an occurrence more is assumed, so that unseen words always get a chance. A word never seen in training gets
the mass that the single words' discounts free. The model is three tables in the
shared folder, partitioned by a hash of their keys; scoring joins every token
with its pair and, where there is none, backs off to the word.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlab.llm.texts import join_keys, words
from transitlab.session import new_work_path

DISCOUNTED = 5
PARTITIONS = 16


@dataclass(frozen=True)
class BackoffModel:
    """Folders of the tables, and the totals of the training tokens."""

    path: str
    tokens: int
    distinct: int
    unknown: float


def _tokens(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Every token ``w`` with its context ``v`` as 64-bit hashes. Each text ends
    with a token of its own, the empty word, which is also the first context."""
    plain = F.translate(F.col(text), ascii_uppercase, ascii_lowercase)
    # every text has a token; the inner form would split each twice to look for one
    return (docs.select(F.col(doc_id).alias("_id"), F.xxhash64(text).alias("_text_hash"),
                        F.transform(F.concat(words(plain), F.array(F.lit(""))),
                                    lambda x: F.xxhash64(x)).alias("hashes"))
            .select("_id", "_text_hash", "hashes", F.posexplode_outer("hashes").alias("at", "w"))
            .select("_id", "_text_hash", "w", F.coalesce(
                F.get("hashes", F.col("at") - 1), F.xxhash64(F.lit(""))).alias("v")))


def _discounts(counts: DataFrame) -> Column:
    """Discount ratio of a count ``n`` as an expression: Good-Turing up to
    ``DISCOUNTED``, none above. Where the counts of counts are too few to give a
    ratio between 0 and 1, half an occurrence is taken off instead."""
    of = {r["n"]: r["k"] for r in counts.where(F.col("n") <= DISCOUNTED + 1)
          .groupBy("n").agg(F.count("*").alias("k")).collect()}
    ratio = F.lit(1.0)
    rest = (DISCOUNTED + 1) * of.get(DISCOUNTED + 1, 0) / of[1] if of.get(1) else 1.0
    for r in range(1, DISCOUNTED + 1):
        turing = (r + 1) * of.get(r + 1, 0) / (r * of[r]) if of.get(r) else 0.0
        d = (turing - rest) / (1 - rest) if rest < 1 else 0.0
        ratio = F.when(F.col("n") == r, F.lit(d if 0 < d < 1 else (r - 0.5) / r)).otherwise(ratio)
    return ratio


def fit(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> BackoffModel:
    """Count all words and pairs of ``docs`` and write the model's tables."""
    path = new_work_path(docs.sparkSession, "language-model")
    read = docs.sparkSession.read.parquet

    def store(table: DataFrame, name: str, *keys: str) -> DataFrame:
        part = F.pmod(F.xxhash64(*keys), F.lit(PARTITIONS)).alias("part")
        table.select("*", part).write.partitionBy("part").parquet(f"{path}/{name}")
        return read(f"{path}/{name}").drop("part")

    pairs = store(_tokens(docs, doc_id, text).groupBy("v", "w").agg(F.count("*").alias("n")),
                  "pair-counts", "v", "w")
    single = store(pairs.groupBy("w").agg(F.sum("n").alias("n")), "word-counts", "w")
    left = _discounts(single) * F.col("n")
    total = single.agg(F.sum("n").alias("n"), F.count("*").alias("k"), F.sum(left).alias("kept")).first()
    tokens, kept = total["n"] or 0, total["kept"] or 0.0
    size = tokens + 0.5 if 0 < tokens <= kept else max(tokens, 1)
    single = store(single.withColumn("p", left / F.lit(float(size))), "words", "w")

    # repeated contexts, such as the commonest words, are summed before they meet
    sizes = pairs.groupBy("v").agg(F.sum("n").alias("size"))
    found = (pairs.withColumn("kept", _discounts(pairs) * F.col("n"))
             .join(single.select("w", "p"), "w"))
    contexts = (found.groupBy("v").agg(F.sum("kept").alias("kept"), F.sum("p").alias("p"))
                .join(sizes, "v")
                .withColumn("size", F.col("size") + F.when(F.col("kept") >= F.col("size"), 0.5).otherwise(0.0))
                .select("v", "size", ((1 - F.col("kept") / F.col("size")) / (1 - F.col("p")))
                        .alias("backoff")))
    store(contexts, "contexts", "v")
    store(pairs.select("v", "w", (_discounts(pairs) * F.col("n")).alias("kept")), "pairs", "v", "w")
    return BackoffModel(path, tokens, total["k"], 1.0 - kept / size)


def score(model: BackoffModel, docs: DataFrame, *, doc_id: str = "doc_id",
          text: str = "text") -> DataFrame:
    """Log10 probability of every text: (_id, _text_hash, n_tokens, n_known,
    base_score, score).

    ``base_score`` uses single words only, each count raised by one half. An empty
    or NULL text is its end token alone. Rows that repeat id and text each get
    their result.
    """
    table = lambda name: docs.sparkSession.read.parquet(f"{model.path}/{name}").drop("part")
    rows = docs.select(F.col(doc_id).alias("_id"), F.xxhash64(text).alias("_text_hash"))
    once = docs.dropDuplicates([doc_id, text]) if rows.groupBy("_id", "_text_hash").count().where(
        "count > 1").limit(1).count() else docs
    tokens = _tokens(once, doc_id, text).groupBy("_id", "_text_hash", "v", "w").agg(
        F.count("*").alias("times"))
    found = (tokens.join(table("words"), "w", "left").join(table("pairs"), ["v", "w"], "left")
             .join(table("contexts"), "v", "left"))
    single = F.coalesce("p", F.lit(model.unknown))
    chance = F.when(F.col("kept").isNotNull(), F.col("kept") / F.col("size")).otherwise(
        F.coalesce("backoff", F.lit(1.0)) * single)
    base = (F.coalesce("n", F.lit(0)) + 0.5) / F.lit(model.tokens + 0.5 * (model.distinct + 1))
    sums = found.groupBy("_id", "_text_hash").agg(
        F.sum("times").alias("n_tokens"),
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("times") * F.log10(base)).alias("base_score"),
        F.sum(F.col("times") * F.log10(chance)).alias("score"))
    return join_keys(rows, sums, "_id", "_text_hash")
