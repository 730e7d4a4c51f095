"""The six stored tables: declared schemas on read, creation when absent.

A table root is a folder holding `<name>.parquet` for each stored table and
landed feed. Tables are always read with their declared schema; ad spend is
brought to its current column set on every read (see evolve_ad_spend).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table or feed with its declared schema."""
    if name == "ad_spend":
        return read_ad_spend(spark, root)
    schema = schemas.STORED_TABLES.get(name) or schemas.FEEDS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_ad_spend(spark: SparkSession, root: str, migrated_at: dt.datetime | Column | None = None) -> DataFrame:
    """Read ad spend with whatever columns it has, then evolve it to the current schema."""
    raw = spark.read.parquet(table_path(root, "ad_spend"))
    return evolve_ad_spend(raw, migrated_at)


def evolve_ad_spend(spend: DataFrame, migrated_at: dt.datetime | Column | None = None) -> DataFrame:
    """Add the later ad spend columns when missing; idempotent.

    Missing columns are NULL on existing rows, except synced_at, which takes
    the migration time (default: now). Present columns keep their values.
    """
    when = migrated_at if isinstance(migrated_at, Column) else (
        F.lit(migrated_at) if migrated_at is not None else F.current_timestamp()
    )
    have = set(spend.columns)
    cols = []
    for field in schemas.AD_SPEND.fields:
        if field.name in have:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name == "synced_at":
            cols.append(when.cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return spend.select(*cols)


@dataclass(frozen=True)
class Tables:
    """The stored tables of one root, read lazily with declared schemas."""

    contacts: DataFrame
    chat_messages: DataFrame
    ad_referrals: DataFrame
    shop_orders: DataFrame
    ad_spend: DataFrame
    threads: DataFrame


def load_tables(spark: SparkSession, root: str) -> Tables:
    return Tables(**{name: read_table(spark, root, name) for name in schemas.STORED_TABLES})


def write_table(df: DataFrame, root: str, name: str) -> None:
    """Write a whole stored table to `root`, which must not hold it yet (nothing is overwritten)."""
    df.write.parquet(table_path(root, name))


def init_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create absent stored tables empty with their declared schema, then load all six.

    Returns one row per table: table_name, created, rows. Present tables are
    left untouched; a second call reports created = false everywhere. The
    views last_touch, daily_coverage and lifetime_attribution are registered
    for SQL over the loaded tables.
    """
    from adtrail.plans import views

    created = {}
    for name, schema in schemas.STORED_TABLES.items():
        path = table_path(root, name)
        created[name] = not path_exists(spark, path)
        if created[name]:
            spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    tables = load_tables(spark, root)
    views.register_views(spark, tables)
    counts = None
    for name in schemas.STORED_TABLES:
        part = getattr(tables, name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(created[name]).alias("created"), "rows"
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts
