"""Arrival order across feeds, and contiguous numbering in that order.

Every landed row carries `arrival`, a struct (seq, p1, p2, p3): the envelope's
seq, shared by all feeds, then positions inside the body. Comparing these
structs orders rows as they arrived, independent of partitioning, so
first-wins and last-wins merges are plain min/max aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adtrail.session import checkpoint_root


def arrival(seq: str = "seq", *positions: str | int) -> Column:
    parts = [F.col(seq).cast("bigint").alias("seq")]
    for i in range(3):
        p = positions[i] if i < len(positions) else 0
        parts.append((F.lit(p) if isinstance(p, int) else F.col(p)).cast("int").alias(f"p{i + 1}"))
    return F.struct(*parts)


def number_in_order(spark: SparkSession, df: DataFrame, order_col: str, start_after: int = 0,
                    out: str = "rank") -> DataFrame:
    """Add `out` = start_after + 1, 2, ... following `order_col`, without a single-task window.

    Rows are range-partitioned and sorted on the order column and written to the
    checkpoint folder, so partition ids and positions are fixed; each row's
    number is its partition's offset (from per-partition counts, one row per
    partition) plus its position inside the partition.
    """
    checkpoint_root(spark)
    sorted_rows = df.repartitionByRange(order_col).sortWithinPartitions(order_col)
    tagged = sorted_rows.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        out,
        F.lit(start_after).cast("bigint") + F.coalesce(F.col("_before"), F.lit(0)).cast("bigint")
        + (F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)) + 1,
    )
    return numbered.drop("_part", "_mono", "_before")
