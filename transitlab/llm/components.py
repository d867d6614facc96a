"""Connected components of a graph given as links, as joins and aggregations.

Every round hangs each node below the smallest node it is linked to, then
replaces the links by links between those parents. Only changed links take part
in the next round, which has a fraction of the nodes. No node's links and no
component are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlab.session import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node; ``links`` has longs ``a`` and
    ``b``. A component is named for its smallest node. Links may repeat, run
    either way or join a node to itself."""
    both = lambda x: x.select("a", "b").union(x.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = stored(both(links).where("a <> b").distinct())
    labels = stored(links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
    while links.limit(1).count():
        above = stored(links.groupBy("a").agg(F.min("b").alias("low")).select(
            F.col("a").alias("node"), F.least("a", "low").alias("top")))
        while True:  # parents of parents, until every node hangs on a root
            upper = above.select(F.col("node").alias("top"), F.col("top").alias("next"))
            jumped = stored(above.join(upper, "top").select(
                "node", "next", (F.col("top") != F.col("next")).alias("moved")))
            above = jumped.select("node", F.col("next").alias("top"))
            if not jumped.where("moved").limit(1).count():
                break
        name = lambda column: above.select(F.col("node").alias(column), F.col("top").alias(f"{column}_top"))
        links = stored(links.join(name("a"), "a").join(name("b"), "b").where("a_top <> b_top")
                       .select(F.col("a_top").alias("a"), F.col("b_top").alias("b")).distinct())
        labels = stored(labels.join(name("component"), "component", "left")
                        .select("node", F.coalesce("component_top", "component").alias("component")))
    return labels
