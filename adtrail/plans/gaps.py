"""Where the chain from ad to order breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.functions.periods import REPORT_TZ, local_day
from adtrail.operators.touches import last_touch

# How far an order's contacts get towards an ad with spend; each step needs the one before.
NO_CLICK, NO_AD_ID, NO_SPEND, TRACED = range(4)


def attribution_gaps(orders: DataFrame, contacts: DataFrame, referrals: DataFrame, spend: DataFrame, tz: str = REPORT_TZ) -> DataFrame:
    """Per month and reason: orders and revenue, each order counted once, whether it is traced to an ad or not.

    An order belongs to its psid or, without one, to all contacts with its
    phone; the one that gets furthest decides. The reasons are no_key,
    unknown_contact, no_click, no_ad_id, no_spend and traced. Orders are summed
    per month and key before they meet any contact, so a key with a large share
    of all orders is a few rows.
    """
    month = F.trunc(local_day("ordered_at", tz), "month").alias("month")
    phone = F.when(F.col("psid").isNull(), F.col("phone")).alias("phone")
    sums = orders.select(month, "psid", phone, "revenue").groupBy("month", "psid", "phone").agg(
        F.count("*").alias("orders"), F.sum("revenue").alias("revenue")
    )
    paid = spend.select("ad_id").distinct().withColumn("paid", F.lit(True))
    reach = last_touch(referrals).where("psid is not null").select("psid", "ad_id").join(paid, "ad_id", "left").select(
        "psid", F.when(F.col("paid"), TRACED).when(F.col("ad_id").isNotNull(), NO_SPEND).otherwise(NO_AD_ID).alias("reach")
    )
    by_phone = contacts.where("phone is not null").select("psid", "phone").join(reach, "psid", "left").groupBy("phone").agg(
        F.max(F.coalesce("reach", F.lit(NO_CLICK))).alias("phone_reach")
    )
    joined = sums.join(reach, "psid", "left").join(by_phone, "phone", "left")
    got = F.when(F.col("psid").isNotNull(), F.coalesce("reach", F.lit(NO_CLICK))).otherwise(F.col("phone_reach"))
    reason = (
        F.when(F.col("psid").isNull() & F.col("phone").isNull(), "no_key")
        .when(got.isNull(), "unknown_contact").when(got == NO_CLICK, "no_click").when(got == NO_AD_ID, "no_ad_id")
        .when(got == NO_SPEND, "no_spend").otherwise("traced")
    )
    return joined.groupBy("month", reason.alias("reason")).agg(
        F.sum("orders").alias("orders"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(schemas.MONEY_SUM).alias("revenue")
    )
