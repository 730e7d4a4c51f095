"""How fast things happen: answers to waiting contacts, and first orders after an ad's click."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions.periods import REPORT_TZ, local_day
from adtrail.operators.arrival import arrival
from adtrail.operators.touches import first_touch
from adtrail.plans.journeys import first_orders

MINUTE, DAY = 60_000_000, 86_400_000_000


def sent_messages(live: DataFrame, history: DataFrame) -> DataFrame:
    """(page_id, contact, direction, sent_at) of every message id, as it first arrived.

    `live` are messages of webhook deliveries, where an answer of the page is
    filed under the page and names the contact as its recipient; `history` are
    messages of landed threads.
    """
    fields = ["page_id", "contact", "direction", "sent_at"]
    contact = F.when(F.col("direction") == "out", F.col("recipient_id")).otherwise(F.col("psid")).alias("contact")
    rows = live.select("message_id", arrival("seq", "entry_pos", "event_pos").alias("arrival"), "page_id", contact, "direction", "sent_at").unionByName(
        history.select(
            "message_id", arrival("seq", "thread_pos", "message_pos").alias("arrival"), "page_id", F.col("psid").alias("contact"), "direction", "sent_at"
        )
    )
    first = rows.where("message_id is not null and sent_at is not null").groupBy("message_id").agg(F.min(F.struct("arrival", *fields)).alias("m"))
    return first.select(*(f"m.{name}" for name in fields)).where("page_id is not null and contact is not null")


def reply_times(live: DataFrame, history: DataFrame, tz: str = REPORT_TZ) -> DataFrame:
    """Per page and local day: waits that started, how many were answered, and their median length in minutes.

    A contact waits from its first message after an answer, or the first of
    all, to the next answer of the page.
    """
    talk = Window.partitionBy("page_id", "contact").orderBy("sent_at", "direction")  # 'in' before 'out'
    turns = sent_messages(live, history).withColumn("before", F.lag("direction").over(talk)).where("before is null or before != direction")
    waits = turns.withColumn("answered_at", F.lead("sent_at").over(talk)).where("direction = 'in'")
    length = F.unix_micros("answered_at") - F.unix_micros("sent_at")
    return waits.groupBy("page_id", local_day("sent_at", tz).alias("day")).agg(
        F.count("*").alias("waits"), F.count("answered_at").alias("answered"), (F.median(length) / MINUTE).alias("median_minutes")
    )


def time_to_order(referrals: DataFrame, contacts: DataFrame, orders: DataFrame) -> DataFrame:
    """Per ad and number of days from first click to first order: at_risk, buyers and ordered_share.

    Contacts that have not ordered yet count only for the days they have been
    watched (the Kaplan-Meier estimate), so a young ad is not judged by
    contacts who still may buy. Days on which nobody ordered have no row.
    """
    starts = first_touch(referrals).where("psid is not null and ad_id is not null and referred_at is not null").select("psid", "ad_id", F.col("referred_at").alias("at"))
    watched = starts.withColumn("end", orders.agg(F.max("ordered_at")).scalar()).where("at <= end")
    spans = watched.join(first_orders(starts.select("psid", "at"), contacts, orders), "psid", "left")
    days = F.floor((F.unix_micros(F.coalesce("converted_at", "end")) - F.unix_micros("at")) / DAY).cast("int")
    daily = spans.groupBy("ad_id", days.alias("day_no")).agg(F.count("*").alias("left"), F.count("converted_at").alias("buyers"))
    later = Window.partitionBy("ad_id").orderBy(F.desc("day_no"))
    at_risk = daily.withColumn("at_risk", F.sum("left").over(later)).where("buyers > 0")
    # Logarithms turn the product over earlier days into a sum; where all at risk bought, nobody is left.
    stayed = F.when(F.col("buyers") < F.col("at_risk"), F.log1p(-F.col("buyers") / F.col("at_risk"))).otherwise(F.lit(float("-inf")))
    so_far = F.sum(stayed).over(Window.partitionBy("ad_id").orderBy("day_no"))
    return at_risk.select("ad_id", "day_no", "at_risk", "buyers", (-F.expm1(so_far)).alias("ordered_share"))
