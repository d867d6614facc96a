"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the copies of it that the mix holds on average. The
rates stay as close as they can, in relative entropy, to one copy each, while
each source's words add up to its target and no rate exceeds a limit. The
solution is an exponential tilt: a document of ``x`` words in source ``s`` has
the rate ``min(limit, exp(tilt_s * x))``. Newton steps on the convex dual find the
tilts, all sources at once, each step one aggregation over word counts. Rates
become whole copies so that each source's words stay at its target.

A source may hold any share of the documents: work on it is done per distinct
word count, and documents of one count are dealt with in hashed parts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlab.llm.texts import join_keys
from transitlab.session import checkpoint_root

STEPS = 60
PART_ROWS = 4096


def source_targets(sized: DataFrame, *, weights: tuple[int, ...] = (5, 2, 1),
                   share: float = 1.5, limit: float = 2.0) -> DataFrame:
    """Words wanted from each source: (source, source_size, target).

    The sources in code point order, NULL last, weigh ``weights`` in turn and
    share ``share`` times all words. No target exceeds ``limit`` times its
    source's words; what a source can't take goes to the others by weight.
    Sources fill up in the order of words per weight, so running totals in that
    order say which are full. ``sized`` has ``source`` and ``size``.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*map(F.lit, weights))
    everything = Window.partitionBy()
    fill = Window.orderBy("fills_at", F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    return (
        totals.withColumn("weight", F.get(turn, (place % len(weights)).cast("int")))
        .withColumn("full", limit * F.col("source_size"))
        .withColumn("fills_at", F.col("full") / F.col("weight"))
        .withColumn("left", share * F.sum("source_size").over(everything)
                    - F.coalesce(F.sum("full").over(fill), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(everything)
                    - F.coalesce(F.sum("weight").over(fill), F.lit(0)))
        .withColumn("level", F.col("left") / F.col("open"))
        # the first source that is not filled sets the level for all later ones
        .withColumn("level", F.min(F.when(F.col("level") < F.col("fills_at"), F.struct(
            "fills_at", "level"))).over(everything)["level"])
        .select("source", "source_size", F.least(
            "full", F.coalesce(F.col("level") * F.col("weight"), F.col("full"))).alias("target")))


def _tilts(cells: DataFrame, targets: DataFrame, limit: float) -> DataFrame:
    """Newton's method for every source's tilt: (source, tilt, scale).

    ``cells`` counts the documents ``n`` of each (source, size). A step outside
    the bracket known to hold the solution is replaced by the bracket's middle.
    Sizes are divided by ``scale``, the source's largest.
    """
    span = cells.where("size > 0").groupBy("source").agg(
        F.max("size").alias("scale"), F.min("size").alias("least"))
    state = (
        join_keys(targets.where("source_size > 0"), span, "source")
        .select("source", "target", "scale",
                (F.col("target") / F.col("source_size")).alias("ratio"),
                (F.col("scale") / F.col("least")).alias("span"))
        .withColumn("low", F.least(F.lit(0.0), F.log("ratio") * F.col("span")))
        .withColumn("high", np.log(limit) * F.col("span"))
        .withColumn("tilt", F.when(F.col("ratio") >= limit * (1 - 1e-12), F.col("high"))
                    .otherwise(F.lit(0.0)))
        .withColumn("off", F.lit(1.0)).checkpoint())
    for _ in range(STEPS):
        x = F.col("size") / F.col("scale")
        raw = F.exp(F.least(F.col("tilt") * x, F.lit(np.log(limit))))
        free = F.col("tilt") * x < np.log(limit)
        words = F.col("n") * F.col("size") * raw
        sums = (join_keys(cells, state, "source").groupBy("source").agg(
            F.sum(words).alias("got"),
            F.sum(F.when(free, words * x).otherwise(0.0)).alias("slope")))
        gap = F.col("got") - F.col("target")
        step = F.col("tilt") - F.try_divide(gap, F.col("slope"))
        low = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
        state = (
            join_keys(state, sums, "source")
            .withColumns({"low": low, "high": high, "step": step,
                          "off": F.abs(gap / F.col("target"))})
            .withColumn("tilt", F.when(F.col("off") < 1e-10, F.col("tilt"))
                        .when((F.col("step") > F.col("low")) & (F.col("step") < F.col("high")),
                              F.col("step"))
                        .otherwise((F.col("low") + F.col("high")) / 2))
            .drop("got", "slope", "step").checkpoint())
        if not state.where("off >= 1e-10").limit(1).count():
            break
    return state.select("source", "tilt", "scale")


def _whole_copies(cells: pd.DataFrame) -> pd.DataFrame:
    """Copies that all documents of one size get together, largest size first:
    each size makes up for what the larger ones took too much or too little."""
    cells = cells.sort_values("size", ascending=False, ignore_index=True)
    copies, owed = np.zeros(len(cells), dtype="int64"), 0.0
    for i, (size, n, rate, limit) in enumerate(
            zip(cells["size"], cells["n"], cells["rate"], cells["most"])):
        owed += n * rate * size
        if size:
            copies[i] = min(int(n * limit), max(0, int(np.floor(owed / size + 0.5))))
            owed -= copies[i] * size
    return cells.assign(copies=copies)[["source", "size", "n", "rate", "copies"]]


def mix(docs: DataFrame, size: str, *, doc_id: str = "doc_id", source: str = "source",
        weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
        limit: int = 2) -> DataFrame:
    """Rate and whole copies of every document: (_id, source, size,
    source_size, target, rate, copies).

    ``size`` names the column of word counts. Documents without words have no
    copies. NULL is a source of its own. Rows that repeat an id are documents of
    their own. The result depends only on ids, sources and sizes, so reruns agree.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select(F.col(doc_id).alias("_id"), F.col(source).alias("source"),
                        F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size")).checkpoint()
    cells = sized.groupBy("source", "size").agg(F.count("*").alias("n")).checkpoint()
    targets = source_targets(
        cells.select("source", (F.col("size") * F.col("n")).alias("size")),
        weights=weights, share=share, limit=float(limit)).checkpoint()
    tilts = _tilts(cells, targets, float(limit))
    rate = F.when(F.col("size") > 0, F.exp(F.least(
        F.col("tilt") * F.col("size") / F.col("scale"), F.lit(float(np.log(limit)))))).otherwise(0.0)
    rated = (join_keys(cells, tilts, "source", how="left")
             .select("source", "size", "n",
                     F.round(F.coalesce(rate, F.lit(0.0)), 9).alias("rate"),
                     F.lit(limit).alias("most")))
    kind = cells.schema["source"].dataType.simpleString()
    whole = rated.groupBy("source").applyInPandas(
        _whole_copies, f"source {kind}, size long, n long, rate double, copies long")

    # Copies of a size are dealt evenly over its documents, in the order of
    # hashed ids; parts of the order are numbered apart and then offset.
    whole = whole.checkpoint()
    parts = (F.col("n") / PART_ROWS).cast("long") + 1
    dealt = (join_keys(sized, whole, "source", "size")
             .withColumn("_hash", F.xxhash64("_id"))
             .withColumn("_part", F.pmod(F.col("_hash"), parts)))
    part = Window.partitionBy("source", "size").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("source", "size", "_part").agg(F.count("*").alias("_rows"))
               .withColumn("_before", F.coalesce(F.sum("_rows").over(part), F.lit(0))))
    ranked = dealt.withColumn("_rank", F.row_number().over(
        Window.partitionBy("source", "size", "_part").orderBy("_hash", "_id")))
    upto = lambda k: F.floor(k * F.col("copies") / F.col("n"))
    place = F.col("_before") + F.col("_rank")
    out = join_keys(ranked, offsets, "source", "size", "_part").withColumn(
        "copies", (upto(place) - upto(place - 1)).cast("int"))
    return join_keys(out, targets, "source").select(
        "_id", "source", "size", "source_size", "target", "rate", "copies")
