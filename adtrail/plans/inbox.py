"""Who wrote, who is new, and which ad brought them.

All inbox measures come from one grouped pass over inbound messages that
reduces them to one row per contact (first inbound time ever, and whether the
contact wrote in the period) before any join, so the joins with touches see
contacts, not messages, and a busy sender never skews a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.functions.periods import Period
from adtrail.operators.touches import ad_clicks, last_touch


def inbound(messages: DataFrame) -> DataFrame:
    return messages.filter(F.col("direction") == F.lit("in"))


def first_inbound(messages: DataFrame) -> DataFrame:
    """Per psid (NULL psid is one group): earliest inbound sent_at over all history."""
    return inbound(messages).groupBy("psid").agg(F.min("sent_at").alias("first_in"))


def contact_activity(messages: DataFrame, period: Period) -> DataFrame:
    """Per psid with inbound messages: first_in (all history), wrote (in period), is_new."""
    act = inbound(messages).groupBy("psid").agg(
        F.min("sent_at").alias("first_in"),
        F.coalesce(F.max(period.contains("sent_at")), F.lit(False)).alias("wrote"),
    )
    return act.withColumn("is_new", F.coalesce(period.contains("first_in"), F.lit(False)))


def conversations_by_ad(messages: DataFrame, referrals: DataFrame, period: Period) -> DataFrame:
    """Distinct contacts who wrote in the period, per last-touch ad (NULL ad kept)."""
    wrote = contact_activity(messages, period).filter("wrote AND psid IS NOT NULL").select("psid")
    touches = last_touch(referrals).select("psid", "ad_id")
    return (
        wrote.join(touches, "psid")
        .groupBy("ad_id").agg(F.count(F.lit(1)).alias("conversations"))
        .orderBy(F.desc("conversations"))
    )


def new_contacts_by_ad(messages: DataFrame, referrals: DataFrame, period: Period) -> DataFrame:
    """Distinct contacts whose first inbound message falls in the period, per last-touch ad."""
    new = contact_activity(messages, period).filter("is_new AND psid IS NOT NULL").select("psid")
    touches = last_touch(referrals).select("psid", "ad_id")
    return new.join(touches, "psid").groupBy("ad_id").agg(F.count(F.lit(1)).alias("new_contacts"))


def inbox_metrics(messages: DataFrame, referrals: DataFrame, period: Period) -> DataFrame:
    """One row: total_conversations, new_contacts, returning_contacts, new_contacts_from_ads."""
    act = contact_activity(messages, period).filter("wrote OR is_new")
    clicked = ad_clicks(referrals).select("psid").distinct().withColumn("clicked", F.lit(True))
    joined = act.join(clicked, "psid", "left")
    out = joined.agg(
        F.count_if(F.col("wrote") & F.col("psid").isNotNull()).alias("total_conversations"),
        F.count_if("is_new").alias("new_contacts"),
        F.count_if(F.col("is_new") & F.col("clicked").isNotNull() & F.col("psid").isNotNull())
        .alias("new_contacts_from_ads"),
    )
    return out.select(
        "total_conversations",
        "new_contacts",
        F.greatest(F.col("total_conversations") - F.col("new_contacts"), F.lit(0)).alias("returning_contacts"),
        "new_contacts_from_ads",
    )
