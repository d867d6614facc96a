"""Removal of lines that repeat, exactly or nearly, anywhere in the corpus.

Equal lines are one class, found by grouping. Each distinct line gets a MinHash
signature of its runs of five characters. Every three hashes of a signature name a
bucket, and nearly all similar lines share one. Lines that share a bucket are compared,
by the exact Jaccard similarity of all their character shingles, until each two are
done or in one component. Of each component only the first occurrence stays.

Everything is column expressions, joins and aggregations.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlab.llm import windows as w
from transitlab.llm.buckets import bucket_components
from transitlab.llm.texts import join_keys
from transitlab.session import checkpoint_root

SHINGLE_CHARS = 5
BANDS, BAND = 12, 3
MASKS = w.mixed(np.arange(1, BANDS * BAND + 1, dtype=np.uint64)).view(np.int64).tolist()


def _keys(lines: DataFrame) -> DataFrame:
    """(node, bucket): a bucket for every band of the line's signature. Every mask
    puts the hashes in an order of its own, and the least one signs."""
    at = F.col("at")
    run = F.xxhash64("char", *(F.get("chars", at + k) for k in range(1, SHINGLE_CHARS)))
    hashes = (lines.select("node", F.split("line", "").alias("chars"))
              .select("node", "chars", F.posexplode("chars").alias("at", "char"))
              .where(at <= F.greatest(F.size("chars") - SHINGLE_CHARS, F.lit(0)))
              .select("node", run.alias("hash")))
    signed = hashes.groupBy("node").agg(*(
        F.min(F.col("hash").bitwiseXOR(F.lit(mask))).alias(f"least{i}") for i, mask in enumerate(MASKS)))
    bands = [F.xxhash64(F.lit(i), *(f"least{k}" for k in range(i, i + BAND))) for i in range(0, len(MASKS), BAND)]
    return signed.select("node", F.explode(F.array(*bands)).alias("bucket"))


def _shingles(chars: Column) -> Column:
    """All distinct runs of five characters, hashed. ``chars`` is a column of
    single characters, so that the work grows with the line's length only."""
    starts = F.slice(chars, 1, F.greatest(F.size(chars) - (SHINGLE_CHARS - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda x, i: F.xxhash64(
        x, *(F.get(chars, i + k) for k in range(1, SHINGLE_CHARS)))))


def line_components(lines: DataFrame, share: float = 0.8) -> DataFrame:
    """(node, component) of the distinct lines (node, line) that are linked by a
    similarity of ``share`` or more."""
    # lines are split after the joins; as arrays of characters they take several times the space
    side = lambda n: lines.select(F.col("node").alias(n), F.col("line").alias(f"{n}_line"))

    def similar(pairs: DataFrame) -> DataFrame:
        compared = (pairs.join(side("a"), "a").join(side("b"), "b")
                    .select("a", "b", F.split("a_line", "").alias("a_chars"), F.split("b_line", "").alias("b_chars"))
                    .select("a", "b", _shingles(F.col("a_chars")).alias("x"), _shingles(F.col("b_chars")).alias("y"))
                    .select("a", "b", F.size("x").alias("n"), F.size("y").alias("m"),
                            F.explode(F.array(F.size(F.array_intersect("x", "y")))).alias("both")))
        return compared.where(F.col("both") >= share * (F.col("n") + F.col("m") - F.col("both"))).select("a", "b")

    return bucket_components(_keys(lines), similar)


def remove_repeated_lines(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                          share: float = 0.8, least_chars: int = 20) -> DataFrame:
    """Every document without lines that occurred before: (_id, _text_hash,
    n_lines, n_removed, kept).

    First is the smallest id, then the line further up; NULL ids come last. Lines
    without a letter or digit are structure and stay. Those of fewer than
    ``least_chars`` characters go only if an equal line came before. A NULL text
    has no lines and stays NULL. Rows that repeat both id and text count as one
    document, and each gets its result. Lines are known by 64-bit hashes.
    """
    checkpoint_root(docs.sparkSession)
    split = docs.select(F.col(doc_id).alias("_id"), F.xxhash64(text).alias("_text_hash"),
                        F.split(F.col(text), "\n").alias("lines"))
    placed = split.select("_id", "_text_hash", F.posexplode("lines").alias("at", "line")).where(
        F.col("line").rlike(r"[\p{L}\p{N}]")).withColumn("node", F.xxhash64("line"))
    place = F.struct(F.col("_id").isNull().alias("last"), "_id", "_text_hash", "at")
    firsts = placed.groupBy("node").agg(F.min(place).alias("first")).checkpoint()
    distinct = placed.groupBy("node").agg(F.first("line").alias("line")).checkpoint()
    labels = line_components(distinct.where(F.char_length("line") >= least_chars), share)
    # components of one line need no entry: their class is the line itself
    named = firsts.join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    kept = named.groupBy("component").agg(F.min("first").alias("first"))
    repeats = (placed.join(named.select("node", "component"), "node").join(kept, "component")
               .where(~place.eqNullSafe(F.col("first")))
               .groupBy("_id", "_text_hash").agg(F.collect_set("at").alias("removed")))
    every = F.when(F.size("lines") > 0, F.sequence(F.lit(0), F.size("lines") - 1))
    left = F.transform(F.array_except(every, F.coalesce("removed", F.array().cast("array<int>"))),
                       lambda i: F.get("lines", i))
    return join_keys(split, repeats, "_id", "_text_hash", how="left").select(
        "_id", "_text_hash", F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
        F.array_join(left, "\n").alias("kept"))
