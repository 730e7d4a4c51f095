"""Bound what Python steps hold, and stage their results."""

from __future__ import annotations

from pyspark.sql import SparkSession

from adtrail.staging import files_for, staged

__all__ = ["bound_batches", "files_for", "staged"]

BATCH_BYTES = "4m"


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of BATCH_BYTES, for this session from now on.

    A Python step holds its batch several times over, as Arrow data, as strings
    and as its result, so Spark's default of 64 MB costs hundreds of MB a core.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
