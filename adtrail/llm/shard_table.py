"""Place rows on shards through a lookup table that changes little when shards come or go.

The table has a prime number of slots. Every shard prefers the slots in an
order of its own, a permutation made from its name. The shards take turns, and
each turn claims the first slot on the shard's list that is still free, so all
shards end with equally many slots, give or take one. A row's key is hashed to
a slot; the slot names the shard. The table's size is a constant, so it is
broadcast whatever the size of the data, and placing a row is one lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.columns import col, others, unused

SLOTS = 65_537


def _preference(spark: SparkSession, shards: Sequence[str], slots: int) -> list[tuple[int, int]]:
    """First slot and stride of each shard's permutation, from two hashes of its name."""
    names = spark.range(len(shards)).select(
        "id", F.element_at(F.array(*map(F.lit, shards)), (F.col("id") + 1).cast("int")).alias("shard")
    )
    hashed = names.select(
        "id",
        F.pmod(F.xxhash64("shard", F.lit("first")), F.lit(slots)).alias("first"),
        (F.pmod(F.xxhash64("shard", F.lit("stride")), F.lit(slots - 1)) + 1).alias("stride"),
    )
    return [(row["first"], row["stride"]) for row in hashed.orderBy("id").collect()]


def filled_slots(preferences: Sequence[tuple[int, int]], slots: int = SLOTS) -> list[int]:
    """The shard number in every slot after all turns. `slots` must be prime, so that a stride meets every slot."""
    if not 0 < len(preferences) <= slots:
        raise ValueError(f"between 1 and {slots} shards are needed")
    if any(slots % n == 0 for n in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"the number of slots must be prime, not {slots}")
    table, at, free = [-1] * slots, [first for first, _ in preferences], slots
    while free:
        for shard, (_, stride) in enumerate(preferences):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + stride) % slots
            table[at[shard]] = shard
            free -= 1
            if not free:
                break
    return table


def slot_table(spark: SparkSession, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """(slot, shard) for every slot."""
    if len(set(shards)) != len(shards):
        raise ValueError("shard names must differ")
    numbers = ",".join(map(str, filled_slots(_preference(spark, shards, slots), slots)))
    placed = spark.range(1).select(F.posexplode(F.split(F.lit(numbers), ",")).alias("slot", "number"))
    names = F.array(*map(F.lit, shards))
    return placed.select(F.col("slot").cast("long").alias("slot"), F.element_at(names, F.col("number").cast("int") + 1).alias("shard"))


def assign_shards(rows: DataFrame, shards: Sequence[str], key_column: str, slots: int = SLOTS) -> DataFrame:
    """`rows` with slot and shard (columns of these names are replaced).

    Rows with equal keys share a shard; a null key has a fixed slot like any
    other value. No row moves: the result keeps the partitions of `rows`.
    """
    place, keep = unused(rows, "place"), others(rows, "slot", "shard")
    slot = F.pmod(F.xxhash64(col(key_column)), F.lit(slots))
    table = slot_table(rows.sparkSession, shards, slots).select(F.struct("slot", "shard").alias(place))
    return rows.join(F.broadcast(table), slot == F.col(f"{place}.slot")).select(*keep, f"{place}.slot", f"{place}.shard")


def write_shards(rows: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Write assigned rows as one folder per shard, each in `files_per_shard` files, to a new folder."""
    part = F.pmod(F.xxhash64(*others(rows)), F.lit(files_per_shard))
    rows.repartition("shard", part).write.partitionBy("shard").parquet(path)
