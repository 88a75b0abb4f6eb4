"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.joins import join_spread
from rivulet.session import ensure_checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its component's smallest node, for the nodes of edges (a, b).

    Alternates large-star and small-star steps (Kiveris et al., Connected Components in MapReduce
    and Beyond, 2014): every node points its neighbours to the smallest one, until each component
    is a star. A step is a grouped minimum and a join that spreads the neighbours of large nodes
    over tasks, so they are never held in one place. Edges of a node to itself keep the node; no edges give no rows.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    alone = edges.where("a = b").select("a", "b")
    current = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"), F.count("*").alias("n"))
        large = (join_spread(both, smallest, "a", "n", 2 * now[0]).where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        smallest = large.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n"))
        pointed = join_spread(large, smallest, "a", "n", 2 * now[0])
        current = (pointed.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                   .union(smallest.select("a", F.col("least").alias("b"))).distinct().checkpoint())
    stars = current.union(current.select("b", "b")).union(alone)
    return stars.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
