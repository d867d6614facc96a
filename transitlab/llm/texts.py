"""Words, ids and rows shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """The runs without white space as an array; NULL has none. Splitting takes
    time in proportion to the text; collecting matches copies it for each one."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def id_remainder(doc_id: Column) -> Column:
    """crc32 of the id written as text, modulo 5: a fixed split into fifths."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5))


def keep_rows(docs: DataFrame, keep: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id and text are in ``keep``'s columns ``_id`` and
    ``_text_hash``; columns stay as they are, whatever their names. NULL ids match
    NULL."""
    packed = docs.select(F.struct("*").alias("_row"), F.col(doc_id).alias("_key"),
                         F.xxhash64(text).alias("_hash"))
    return (packed.join(keep, packed["_key"].eqNullSafe(keep["_id"])
                        & (packed["_hash"] == keep["_text_hash"]), "left_semi")
            .select("_row.*"))


def join_keys(left: DataFrame, right: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
    """Join on columns of the same name, NULL matching NULL; ``left``'s stay."""
    other = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    on = F.lit(True)
    for k in keys:
        on = on & F.col(k).eqNullSafe(F.col(f"_right_{k}"))
    return left.join(other, on, how).drop(*(f"_right_{k}" for k in keys))
