"""Times without any webhook delivery, and what came back or was lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.staging import staged

# Events are matched with outages hour by hour, so that the match is a join on equal keys.
SLOT_SECONDS = 3600


def _slot(time: str) -> Column:
    return F.floor(F.unix_seconds(time) / SLOT_SECONDS)


def delivery_gaps(received: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """(outage_start, outage_end) for neighbouring receipt times of `received` (received_at) more than the gap apart.

    Neighbours are found within each hour, and between the last time of an hour
    and the first of the next hour that has any. Only these, one row per hour,
    are ever sorted together.
    """
    times = received.select("received_at", _slot("received_at").alias("slot")).where("received_at is not null").distinct()
    within = times.withColumn("next", F.lead("received_at").over(Window.partitionBy("slot").orderBy("received_at")))
    hours = times.groupBy("slot").agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    between = hours.select(F.col("last").alias("received_at"), F.lead("first").over(Window.orderBy("slot")).alias("next"))
    pairs = within.select("received_at", "next").union(between).where("next is not null")
    apart = F.unix_micros("next") - F.unix_micros("received_at")
    return pairs.where(apart > gap_minutes * 60_000_000).select(F.col("received_at").alias("outage_start"), F.col("next").alias("outage_end"))


def _inside(gaps: DataFrame, events: DataFrame) -> DataFrame:
    """The `events` (at, ...) strictly inside a gap, with its outage_start. Gaps never overlap."""
    slots = gaps.select("outage_start", "outage_end", F.explode(F.sequence(_slot("outage_start"), _slot("outage_end"))).alias("slot"))
    return events.withColumn("slot", _slot("at")).join(slots, "slot").where("at > outage_start and at < outage_end")


def webhook_outages(
    webhook_log: DataFrame, events: DataFrame, live_messages: DataFrame, thread_messages: DataFrame, gap_minutes: int = 60
) -> DataFrame:
    """One row per outage: outage_start, outage_end, minutes, recovered_events, lost_messages.

    recovered_events counts webhook events of that time which were delivered
    later. lost_messages counts message ids that only the history has.
    """
    gaps = staged(delivery_gaps(webhook_log, gap_minutes), "webhook-outages")
    late = _inside(gaps, events.select(F.col("event_at").alias("at"))).groupBy("outage_start").agg(F.count("*").alias("recovered"))
    sent = _inside(gaps, thread_messages.where("message_id is not null").select(F.col("sent_at").alias("at"), "message_id"))
    lost = sent.select("outage_start", "message_id").distinct().join(live_messages.select("message_id"), "message_id", "left_anti")
    lost = lost.groupBy("outage_start").agg(F.count("*").alias("lost"))
    return gaps.join(late, "outage_start", "left").join(lost, "outage_start", "left").select(
        "outage_start",
        "outage_end",
        F.floor((F.unix_micros("outage_end") - F.unix_micros("outage_start")) / 60_000_000).alias("minutes"),
        F.coalesce("recovered", F.lit(0)).alias("recovered_events"),
        F.coalesce("lost", F.lit(0)).alias("lost_messages"),
    )
