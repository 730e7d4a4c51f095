"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.staging import files_for, staged


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select("dst", "src"))


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node next to it."""
    near = _both_ways(links)
    lowest = near.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
    return near.where("dst > src").join(lowest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them. `links` point downwards."""
    lowest = links.groupBy("src").agg(F.min("dst").alias("low"))
    moved = links.join(lowest, "src").where("dst > low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.union(lowest).distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, component_id) for every node of `links`, whose two columns are the linked nodes.

    component_id is the smallest node that can be reached. Nodes without a
    link to another node are absent. Every round is a minimum per node and a
    join, so a hub with very many neighbours is reduced before the shuffle and
    its join can be split. The rounds grow with the logarithm of the longest
    chain; each is written to the shared folder. No round has more links than
    the one before, so their number says how many files the next one needs.
    """
    a, b = links.columns
    now = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst")).distinct()
    now, before = staged(now, "components"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("src").alias("node"), F.col("dst").alias("component_id")).union(
                now.select("dst", "dst").distinct()
            )
        before = state
        now = staged(_small_star(_large_star(now)), "components", files_for(state[0]))
