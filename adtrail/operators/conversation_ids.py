"""Repairing messages stored without a conversation id.

The work list is the contacts who wrote recently with unfilled messages; the
platform's conversation lookup (page_rank, psid, pos, conversation_id) gives
each of them one hit (lowest page rank, then position), which then fills all
of that contact's unfilled messages, however old.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail import schemas


def _as_of(as_of: dt.datetime | Column | None) -> Column:
    if as_of is None:
        return F.current_timestamp()
    return as_of if isinstance(as_of, Column) else F.lit(as_of)


def pending_contacts(messages: DataFrame, as_of: dt.datetime | Column | None = None, days: int = 7) -> DataFrame:
    """Distinct psids (NULL is one row) with an unfilled message sent at or after as_of - days."""
    since = _as_of(as_of) - F.make_dt_interval(F.lit(days))
    return messages.filter(F.col("conversation_id").isNull() & (F.col("sent_at") >= since)).select("psid").distinct()


def conversation_hits(lookup: DataFrame) -> DataFrame:
    """Per psid, the conversation id of its lowest (page_rank, pos) lookup row."""
    best = lookup.groupBy("psid").agg(F.min(F.struct("page_rank", "pos", "conversation_id")).alias("_h"))
    return best.select("psid", F.col("_h.conversation_id").alias("hit"))


def repair_conversation_ids(messages: DataFrame, lookup: DataFrame, as_of: dt.datetime | Column | None = None,
                            days: int = 7) -> DataFrame:
    """Messages after the repair: every unfilled message of a pending psid with a hit gets the hit."""
    return fill_from_hits(messages, pending_contacts(messages, as_of, days).join(conversation_hits(lookup), "psid"))


def fill_from_hits(messages: DataFrame, hits: DataFrame) -> DataFrame:
    """Messages whose missing conversation id is that of their psid in `hits` (psid, hit), if any."""
    joined = messages.join(hits, "psid", "left")
    cols = [
        F.coalesce(F.col("conversation_id"), F.col("hit")).alias("conversation_id") if c == "conversation_id"
        else F.col(c)
        for c in schemas.CHAT_MESSAGES.fieldNames()
    ]
    return joined.select(*cols)


def conversation_id_audit(messages: DataFrame, lookup: DataFrame, as_of: dt.datetime | Column | None = None,
                          days: int = 7) -> DataFrame:
    """One row: pending contacts, those resolved by the lookup, and messages still unfilled after repair."""
    pending = pending_contacts(messages, as_of, days)
    looked = lookup.select("psid").distinct().withColumn("_found", F.lit(True))
    counts = pending.join(looked, "psid", "left").select(
        F.lit(1).alias("pending"), F.col("_found").cast("int").alias("resolved"), F.lit(0).alias("still_missing")
    )
    missing = repair_conversation_ids(messages, lookup, as_of, days).filter(F.col("conversation_id").isNull()) \
        .select(F.lit(0).alias("pending"), F.lit(0).alias("resolved"), F.lit(1).alias("still_missing"))
    totals = counts.unionByName(missing).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("pending", "resolved", "still_missing")]
    )
    return totals
