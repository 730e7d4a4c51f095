"""Landed feeds: raw JSON bodies in envelopes (seq, received_at, body, ...).

`seq` is one arrival order shared by all feeds. A retried landing can store
the same envelope twice under one seq, so every reader keeps one row per seq.
Readers return (rows, rejects); rejects carry the feed, the envelope's seq,
a position inside the body and a reason, and never stop the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT = "_corrupt_record"
REJECT_COLUMNS = ["feed", "seq", "pos", "reason", "detail"]


def unique_envelopes(feed: DataFrame) -> DataFrame:
    """One row per seq (rows equal in seq are copies)."""
    return feed.dropDuplicates(["seq"])


def parse_object(body: str | Column, schema: StructType) -> Column:
    """Parse a JSON object with a declared schema; non-objects and invalid JSON set the corrupt field."""
    with_corrupt = StructType([*schema.fields, StructField(CORRUPT, StringType())])
    col = F.col(body) if isinstance(body, str) else body
    return F.from_json(col, with_corrupt, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})


def loose_values(feed: DataFrame, unique: bool = True) -> DataFrame:
    """seq, received_at and the body as a VARIANT `v`, one row per envelope if `unique`; NULL for invalid JSON.

    Of a key that is repeated in an object the last value counts. Spark takes
    that rule from a session setting, which is switched on here.
    """
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return (unique_envelopes(feed) if unique else feed).select("seq", "received_at", F.try_parse_json("body").alias("v"))


def is_parsed(parsed: str) -> Column:
    """True for a JSON object, also when some of its fields are of unexpected types.

    Such a field is NULL in the parsed value while its siblings are kept.
    """
    odd = F.col(f"{parsed}.{CORRUPT}")
    return F.col(parsed).isNotNull() & (odd.isNull() | F.json_object_keys(odd).isNotNull())


def rejects(df: DataFrame, feed: str, reason: str, pos: Column | None = None,
            detail: Column | None = None) -> DataFrame:
    return df.select(
        F.lit(feed).alias("feed"),
        F.col("seq"),
        (pos if pos is not None else F.lit(None)).cast("string").alias("pos"),
        F.lit(reason).alias("reason"),
        (detail if detail is not None else F.lit(None)).cast("string").alias("detail"),
    )


def non_empty_map(m: Column) -> Column:
    """True for an object with at least one key; False when absent, null or {}."""
    return F.coalesce(F.size(m) > 0, F.lit(False))


def non_blank(s: Column) -> Column:
    return s.isNotNull() & (s != "")
