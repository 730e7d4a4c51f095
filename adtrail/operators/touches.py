"""Ad touches: which ad click gets credit for a contact.

Only referral rows whose source is exactly 'ADS' are touches. The last touch
(latest click ever, NULL times last, ties to the larger referral id) credits
ROAS and coverage; the first touch (earliest click, NULL times last, ties to
the smaller id) credits lifetime value.

Both are computed as a grouped max/min over an ordering struct rather than a
window: the aggregate combines map-side, so a contact with millions of clicks
(a page id, a bot) is reduced in every task before the shuffle instead of
landing whole in one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOUCH_COLUMNS = ["psid", "ad_id", "ref", "source", "referred_at"]


def ad_clicks(referrals: DataFrame) -> DataFrame:
    return referrals.filter(F.col("source") == F.lit("ADS"))


def last_touch(referrals: DataFrame) -> DataFrame:
    """One row per psid (NULL psid is one group): its latest ADS click."""
    best = ad_clicks(referrals).groupBy("psid").agg(
        F.max(F.struct(
            F.col("referred_at").isNotNull().alias("timed"),
            F.col("referred_at").alias("t"),
            F.col("id").alias("rid"),
            "ad_id", "ref", "source",
        )).alias("touch")
    )
    return best.select(
        "psid", "touch.ad_id", "touch.ref", "touch.source", F.col("touch.t").alias("referred_at")
    )


def _first_click_key():
    # min over (untimed, time, id): timed rows first, earliest time, smallest id.
    return F.struct(
        F.col("referred_at").isNull().alias("untimed"),
        F.col("referred_at").alias("t"),
        F.col("id").alias("rid"),
        "ad_id", "ref", "source",
    )


def first_touch(referrals: DataFrame) -> DataFrame:
    """One row per psid (NULL psid is one group): its earliest ADS click."""
    best = ad_clicks(referrals).groupBy("psid").agg(F.min(_first_click_key()).alias("touch"))
    return best.select(
        "psid", "touch.ad_id", "touch.ref", "touch.source", F.col("touch.t").alias("referred_at")
    )


def first_touch_by_phone(contacts: DataFrame, referrals: DataFrame) -> DataFrame:
    """Per non-empty phone, the earliest first touch among the contacts sharing it.

    Output: phone, first_ad, referred_at. Phones whose contacts never clicked an
    ad are absent. Each contact's first touch is reduced before the phone join,
    so the join sees one row per contact.
    """
    firsts = ad_clicks(referrals).groupBy("psid").agg(F.min(_first_click_key()).alias("touch"))
    phones = contacts.filter(F.col("phone").isNotNull() & (F.col("phone") != "")).select("psid", "phone")
    best = phones.join(firsts, "psid").groupBy("phone").agg(F.min("touch").alias("touch"))
    return best.select(
        "phone", F.col("touch.ad_id").alias("first_ad"), F.col("touch.t").alias("referred_at")
    )
