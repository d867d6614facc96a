"""Components of similar items, from buckets that similar items tend to share.

Comparing all members of a bucket takes the square of its size, and most of that
is wasted once a few links have joined them. So a few members of every bucket are
compared with all its others first. Those are then done there, and the bucket goes
on, with four times as many each round, only while its rest holds several
components. In the end every two members of a bucket have been compared or are in
one component.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlab.llm.components import components
from transitlab.session import stored

FIRST, GROWTH = 4, 4


def bucket_components(keys: DataFrame, similar: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(node, component) for every node that has a link. ``keys`` has longs
    ``node`` and ``bucket``; ``similar`` returns those of the distinct pairs
    (a, b), a < b, that are links."""
    shared = keys.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    # a node's place is alike in all its buckets, so that these ask for the same pairs
    place = F.pmod(F.xxhash64("node", F.lit(1)), F.lit(1 << 32)) / F.lit(float(1 << 32)) * F.col("n")
    keys = stored(keys.join(shared, "bucket").select("bucket", "node", place.alias("place")))
    links = keys.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    labels = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    upto = FIRST
    while True:
        named = keys.join(labels, "node", "left").select(
            "bucket", "node", "place", F.coalesce("component", "node").alias("component"))
        several = named.groupBy("bucket").agg(
            F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        keys = stored(named.join(several.select("bucket"), "bucket"))
        if not keys.limit(1).count():
            return labels
        first = keys.where(F.col("place") < upto).select(
            "bucket", F.col("node").alias("other"), F.col("component").alias("other_component"))
        pairs = (keys.join(first, "bucket").where("component <> other_component")
                 .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
                 .distinct())
        found = stored(similar(pairs))
        if found.limit(1).count():
            links = links.union(found)
            labels = components(links)
        keys = keys.where(F.col("place") >= upto).select("bucket", "node", "place")
        upto *= GROWTH
