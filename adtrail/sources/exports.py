"""Report documents: one JSON object per report, built with to_json and written as a file.

Per-ad arrays are gathered with collect_list and sorted in the same
aggregate, so the document is assembled on the executors; only its one row
reaches the writer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def iso_time(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, ISO_INSTANT)


def write_document(doc: DataFrame, folder: str, name: str) -> str:
    """Write the `document` of a one-row frame as a new JSON file in `folder`; returns its path.

    The file is called after `name` and the time, so that a folder can take
    any number of exports.
    """
    spark = doc.sparkSession
    at = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    path = f"{folder.rstrip('/')}/{name}-{at}.json"
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, False)
    try:
        out.write(bytearray(doc.first()["document"], "utf-8"))
    finally:
        out.close()
    return path


def _desc(field: str, tie: str | None = None):
    def cmp(a: Column, b: Column) -> Column:
        out = F.when(a[field] > b[field], F.lit(-1)).when(a[field] < b[field], F.lit(1))
        if tie:
            out = out.when(a[tie] < b[tie], F.lit(-1)).when(a[tie] > b[tie], F.lit(1))
        return out.otherwise(F.lit(0))
    return cmp


def attribution_document(report: DataFrame, since, until, tz: str) -> DataFrame:
    """One row: since, until, tz and the JSON document with summary totals and per-ad rows.

    Totals and the per-ad array come from one aggregate over the report rows.
    """
    from adtrail.functions.numbers import exact_ratio

    gathered = report.agg(
        F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(38,0)").alias("spend"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,0)").alias("revenue"),
        F.count(F.lit(1)).alias("ads_count"),
        F.array_sort(F.collect_list(F.struct(*report.columns)), _desc("revenue")).alias("by_ad"),
    )
    summary = F.struct(
        "spend", "revenue", exact_ratio("revenue", "spend", 2, "half_even").alias("roas"), "ads_count"
    )
    return gathered.select(
        F.lit(since).cast("date").alias("since"),
        F.lit(until).cast("date").alias("until"),
        F.lit(tz).alias("tz"),
        F.to_json(F.struct(
            F.lit(str(since)).alias("since"), F.lit(str(until)).alias("until"), F.lit(tz).alias("tz"),
            summary.alias("summary"), "by_ad",
        ), {"ignoreNullFields": "false"}).alias("document"),
    )


def metrics_document(metrics: DataFrame, by_ad: DataFrame, since, until, tz: str) -> DataFrame:
    """One row: since, until, tz and the JSON document of the inbox metrics with the per-ad split.

    The one metrics row and the per-ad rows are unioned and folded by one
    aggregate, so no join is needed to put them side by side.
    """
    head = metrics.select(F.struct(*metrics.columns).alias("m"), F.lit(None).cast("struct<ad_id:string,conversations:bigint>").alias("a"))
    rows = by_ad.select(F.lit(None).cast(head.schema["m"].dataType).alias("m"), F.struct("ad_id", "conversations").alias("a"))
    folded = head.unionByName(rows).agg(
        F.first("m", ignorenulls=True).alias("m"),
        F.array_sort(F.collect_list("a"), _desc("conversations")).alias("by_ad"),
    )
    return folded.select(
        F.lit(since).cast("date").alias("since"),
        F.lit(until).cast("date").alias("until"),
        F.lit(tz).alias("tz"),
        F.to_json(F.struct(
            F.lit(str(since)).alias("since"), F.lit(str(until)).alias("until"), F.lit(tz).alias("tz"),
            *[F.col(f"m.{c}").alias(c) for c in metrics.columns], "by_ad",
        ), {"ignoreNullFields": "false"}).alias("document"),
    )


def clv_document(top: DataFrame) -> DataFrame:
    """One row: count and the JSON document {customers: [...], count} with ISO times."""
    rows = top.select(
        "phone", "first_ad", "orders", "clv",
        iso_time("first_order").alias("first_order"), iso_time("last_order").alias("last_order"),
    )
    listed = rows.agg(
        F.array_sort(F.collect_list(F.struct(*rows.columns)), _desc("clv", tie="phone")).alias("customers"),
        F.count(F.lit(1)).alias("count"),
    )
    return listed.select(
        "count",
        F.to_json(F.struct("customers", "count"), {"ignoreNullFields": "false"}).alias("document"),
    )
