"""What each of five text filters removes, for every order of applying them.

Four filters judge a text by itself, the fifth rejects copies: texts that a smaller
id also has. Documents are read as a stream of files, in micro-batches that take all
that is there. The state holds, for every text, the smallest id so far and what its
documents failed. A smaller id that arrives later makes the earlier ones copies, so
their old mask is taken back from the counters and the new one put in. The counters
have a row for every part and mask of failed filters, whatever the number of
documents, and any order's results follow from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from transitlab.llm.texts import words
from transitlab.session import new_work_path, state_on_disk

FILTERS = "ABCDE"
BIT = {name: 1 << i for i, name in enumerate(FILTERS)}
ORDERS = ["".join(p) for p in permutations(FILTERS)]
MASK = ["part", "mask", "good", "toxic"]
COUNTERS = "part string, mask int, good boolean, toxic boolean, n long"
KEYED = f"bucket int, text_hash string, id long, {COUNTERS}"
LAST_ID = (1 << 63) - 1


def own_failures(text: Column) -> Column:
    """Bits of the filters that a text fails by itself. A: under 100 words. B: under
    80 in 100 words are distinct. C: over 10 in 100 characters are capitals A-Z.
    D: one of ``#$%&*|`` occurs."""
    content, split = F.coalesce(text, F.lit("")), F.col("_split")
    capitals = F.char_length(content) - F.char_length(F.regexp_replace(content, "[A-Z]", ""))
    failed = {"A": F.size(split) < 100,
              "B": 100 * F.size(F.array_distinct(split)) < 80 * F.size(split),
              "C": 100 * capitals > 10 * F.char_length(content),
              "D": content.rlike(r"[#$%&*|]")}
    return sum((F.when(bad, BIT[name]).otherwise(0) for name, bad in failed.items()), F.lit(0)).cast("int")


def _combined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of equal texts counted together before they are exchanged. Those above
    the smallest id are copies, whichever id they have."""
    for rows in batches:
        least = rows.groupby("text_hash")["id"].transform("min")
        rows["id"] = least + (rows["id"] > least)
        yield rows.groupby(["bucket", "text_hash", "id", *MASK], as_index=False)["n"].sum()


def _changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counters by new rows of a bucket of texts. The state has the
    rows with each text's smallest id."""
    new = pd.concat(list(batches)).drop(columns="bucket")
    old = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else new[:0]
    rows = pd.concat([old, new], ignore_index=True)
    known = pd.Series(range(len(rows))) < len(old)
    first = rows["id"] == rows.groupby("text_hash")["id"].transform("min")
    kept = rows[first].groupby(["text_hash", "id", *MASK], as_index=False)["n"].sum()
    table = pa.Table.from_pandas(kept, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))
    back = rows[known & ~first]
    copies = rows[~first].assign(mask=lambda x: x["mask"] | BIT["E"])
    change = pd.concat([rows[first & ~known], copies, back.assign(n=-back["n"])])
    yield change.groupby(MASK, as_index=False)["n"].sum()


def failure_counts(docs: DataFrame, labels: DataFrame, *, buckets: int = 1024) -> DataFrame:
    """Documents by part and failed filters: (part, mask, good, toxic, n).

    ``docs`` is a stream with doc_id, text and lang; every file there is processed.
    ``labels`` has doc_id, quality and toxic. ``buckets`` shares out the texts in the
    state; a bucket is read and written as a whole, so a thousand texts in each are
    plenty. NULL texts are empty, a NULL lang is the part without a name, a NULL id
    comes after all others, and rows that repeat an id aren't each other's copies.
    Neither the order of the files nor a repeated micro-batch changes the result.
    """
    spark = docs.sparkSession
    label = labels.groupBy(F.col("doc_id").alias("_label_id")).agg(
        F.max(F.col("quality") == 1).alias("_good"), F.max(F.col("toxic") == 1).alias("_toxic"))
    text_hash = F.sha2(F.coalesce("text", F.lit("")), 256)
    no = F.lit(False)
    judged = (docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text", words(F.col("text")).alias("_split"))
              .select("doc_id", "part", text_hash.alias("text_hash"), own_failures(F.col("text")).alias("mask"))
              .join(label, F.col("doc_id") == F.col("_label_id"), "left")
              .select(F.pmod(F.xxhash64("text_hash"), F.lit(buckets)).cast("int").alias("bucket"), "text_hash",
                      F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"), "part", "mask",
                      F.coalesce("_good", no).alias("good"), F.coalesce("_toxic", no).alias("toxic"),
                      F.lit(1).cast("long").alias("n")))
    changes = judged.mapInPandas(_combined, KEYED).groupBy("bucket").applyInPandasWithState(
        _changes, COUNTERS, "firsts binary", "append", GroupStateTimeout.NoTimeout)

    path = new_work_path(spark, "filter-audit")
    spark.createDataFrame([], COUNTERS).write.parquet(f"{path}/changes/batch=-1")

    def store(batch: DataFrame, number: int) -> None:
        (batch.groupBy(*MASK).agg(F.sum("n").alias("n")).where("n <> 0")
         .write.mode("overwrite").parquet(f"{path}/changes/batch={number}"))

    with state_on_disk(spark):  # more texts than fit in memory
        query = (changes.writeStream.foreachBatch(store).trigger(availableNow=True)
                 .option("checkpointLocation", f"{path}/progress").start())
    query.awaitTermination()
    return (spark.read.schema(f"{COUNTERS}, batch long").parquet(f"{path}/changes")
            .groupBy(*MASK).agg(F.sum("n").alias("n")).where("n > 0"))


def _bits(names: Column) -> Column:
    return sum((F.when(F.contains(names, F.lit(f)), bit).otherwise(0) for f, bit in BIT.items()), F.lit(0))


def order_report(counts: DataFrame) -> DataFrame:
    """For every part, order and step, what the step's filter does there: documents
    kept after it, removed by it, redundant (failing it, but removed earlier),
    failing it only, good and toxic ones removed, and removed over all orders."""
    mask, n = F.col("mask"), F.col("n")
    steps = (counts.withColumn("filter_order", F.explode(F.lit(ORDERS)))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("own", _bits(F.substring("filter_order", F.col("step"), F.lit(1))))
             .withColumn("earlier", _bits(F.substring("filter_order", F.lit(1), F.col("step") - 1))))
    fails, gone = mask.bitwiseAND(F.col("own")) > 0, mask.bitwiseAND(F.col("earlier")) > 0
    total = lambda of, value=n: F.sum(F.when(of, value).otherwise(0)).cast("long")
    # of all orders, each failed filter comes first in the same share
    share = (n * len(ORDERS) / F.bit_count(mask)).cast("long")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"), total(mask == F.col("own")).alias("unique_fails"),
        total(fails & ~gone & F.col("good")).alias("good_lost"),
        total(fails & ~gone & F.col("toxic")).alias("toxic_lost"), total(fails, share).alias("shapley"))
