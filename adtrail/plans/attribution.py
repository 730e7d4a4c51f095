"""Return on ad spend per ad for a local-date period, crediting the last touch.

The report is one lazy plan: per-contact activity and per-ad order sums are
reduced before they meet the touches, each measure becomes a small per-ad
partial, and one union and group-by on ad_id assembles the report. Nothing is
collected to the driver.

Order credit follows these rules: each order in the period pairs with every
contact of equal phone (or stands alone); the credited psid is the order's
psid when set, else the contact's; the pair counts for the credited psid's
last-touch ad. Orders are counted distinct per ad while revenue is summed per
pair, so an order on a phone shared by n contacts repeats its revenue n times.
`count_once=True` keeps only one pair per order: the one whose touch is
latest (NULL last), then the smallest credited psid, then the smallest
contact psid.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.functions.numbers import exact_ratio
from adtrail.functions.periods import Period
from adtrail.operators.touches import last_touch
from adtrail.plans.inbox import contact_activity
from adtrail.sources.tables import Tables

MEASURES = ["spend", "results_msg", "conversations", "new_contacts", "orders", "revenue"]
REPORT_COLUMNS = ["ad_id", *MEASURES, "roas"]


def spend_by_ad(spend: DataFrame, period: Period | None = None) -> DataFrame:
    """Per ad with spend rows (in the date range, as stored): spend, impressions, results_msg."""
    rows = spend if period is None else spend.filter(period.contains_date("date"))
    return rows.groupBy("ad_id").agg(
        F.coalesce(F.sum("spend"), F.lit(0)).cast(schemas.MONEY_SUM).alias("spend"),
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        F.sum(F.coalesce(F.col("results_msg"), F.lit(0))).cast("bigint").alias("results_msg"),
    )


def _phone_contacts(contacts: DataFrame) -> DataFrame:
    return contacts.filter(F.col("phone").isNotNull()).select("psid", "phone")


def order_credit_by_ad(
    orders: DataFrame, contacts: DataFrame, touches: DataFrame, count_once: bool = False
) -> DataFrame:
    """Per touch ad (NULL kept): orders (distinct order ids) and revenue (summed per pair).

    `orders` must already be restricted to the period. Orders carrying a psid
    credit that psid, repeated once per contact sharing the order's phone;
    orders without one credit every touched contact of their phone.
    """
    touch = touches.select("psid", "ad_id", "referred_at")
    phone_contacts = _phone_contacts(contacts)

    # Orders with their own psid: one credited psid each.
    own = orders.filter(F.col("psid").isNotNull()).groupBy("psid", "phone").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("revenue").alias("rev")
    )
    if count_once:
        own_weighted = own.select("psid", "n_orders", F.col("rev").alias("revenue"))
    else:
        per_phone = phone_contacts.groupBy("phone").agg(F.count(F.lit(1)).alias("n_contacts"))
        own_weighted = own.join(per_phone, "phone", "left").select(
            "psid", "n_orders", (F.col("rev") * F.coalesce(F.col("n_contacts"), F.lit(1))).alias("revenue")
        )
    own_by_ad = own_weighted.join(touch, "psid").select("ad_id", "n_orders", "revenue")

    # Orders without a psid: credited through the touched contacts of their phone.
    by_phone = orders.filter(F.col("psid").isNull() & F.col("phone").isNotNull()).groupBy("phone").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("revenue").alias("rev")
    )
    touched = phone_contacts.join(touch, "psid")
    if count_once:
        best = touched.groupBy("phone").agg(
            F.min(F.struct(
                F.col("referred_at").isNull().alias("untimed"),
                (-F.unix_micros("referred_at")).alias("newest"),
                F.col("psid"),
                F.col("ad_id"),
            )).alias("pick")
        )
        phone_ads = best.select("phone", F.col("pick.ad_id").alias("ad_id"), F.lit(1).alias("n"))
    else:
        phone_ads = touched.groupBy("phone", "ad_id").agg(F.count(F.lit(1)).alias("n"))
    shared_by_ad = by_phone.join(phone_ads, "phone").select(
        "ad_id", "n_orders", (F.col("rev") * F.col("n")).alias("revenue")
    )

    return own_by_ad.unionByName(shared_by_ad).groupBy("ad_id").agg(
        F.sum("n_orders").cast("bigint").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(schemas.MONEY_SUM).alias("revenue"),
    )


def revenue_by_ad(tables: Tables, period: Period, count_once: bool = False) -> DataFrame:
    """Per last-touch ad (NULL kept): distinct orders placed in the period and their credited revenue."""
    touches = last_touch(tables.ad_referrals).select("psid", "ad_id", "referred_at")
    period_orders = tables.shop_orders.filter(period.contains("ordered_at")).select(
        "order_id", "phone", "psid", "revenue"
    )
    return order_credit_by_ad(period_orders, tables.contacts, touches, count_once)


def active_ads(tables: Tables, period: Period) -> DataFrame:
    """Ad ids the period report covers: any with spend, conversations, new contacts or credited orders.

    NULL stands for touches without an ad id; the report itself drops it.
    """
    report = _measures_by_ad(tables, period)
    return report.select("ad_id").distinct()


def _partial(df: DataFrame, **measures: Column) -> DataFrame:
    cols = [F.col("ad_id")]
    for name in MEASURES:
        cols.append((measures[name] if name in measures else F.lit(None)).alias(name))
    return df.select(*cols)


def attribution_report(tables: Tables, period: Period, count_once: bool = False) -> DataFrame:
    """Per non-NULL ad: spend, results_msg, conversations, new_contacts, orders, revenue, roas.

    Spend and results come from ad spend dates in the period (no zone shift);
    conversations and new contacts from inbound messages in the period by the
    contact's last touch; orders and revenue from orders placed in the period.
    Missing measures are 0; roas is revenue / spend half-up to 2 places, NULL
    unless spend > 0. Sorted by revenue, highest first.
    """
    merged = _measures_by_ad(tables, period, count_once).filter(F.col("ad_id").isNotNull())
    report = merged.groupBy("ad_id").agg(
        F.coalesce(F.sum("spend"), F.lit(0)).cast(schemas.MONEY_SUM).alias("spend"),
        F.coalesce(F.sum("results_msg"), F.lit(0)).cast("bigint").alias("results_msg"),
        F.coalesce(F.sum("conversations"), F.lit(0)).cast("bigint").alias("conversations"),
        F.coalesce(F.sum("new_contacts"), F.lit(0)).cast("bigint").alias("new_contacts"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(schemas.MONEY_SUM).alias("revenue"),
    )
    return report.withColumn("roas", exact_ratio("revenue", "spend", 2)).orderBy(
        F.desc("revenue")
    )


def _measures_by_ad(tables: Tables, period: Period, count_once: bool = False) -> DataFrame:
    """The per-ad partial measures of the report (spend, inbox, order credit), unioned, NULL ad kept."""
    touches = last_touch(tables.ad_referrals).select("psid", "ad_id", "referred_at")

    spend = spend_by_ad(tables.ad_spend, period)

    activity = contact_activity(tables.chat_messages, period).filter(
        F.col("psid").isNotNull() & (F.col("wrote") | F.col("is_new"))
    )
    inbox = activity.join(touches, "psid").groupBy("ad_id").agg(
        F.count_if("wrote").alias("conversations"), F.count_if("is_new").alias("new_contacts")
    )

    period_orders = tables.shop_orders.filter(period.contains("ordered_at")).select(
        "order_id", "phone", "psid", "revenue"
    )
    credit = order_credit_by_ad(period_orders, tables.contacts, touches, count_once)

    parts = [
        _partial(spend, spend=F.col("spend"), results_msg=F.col("results_msg")),
        _partial(inbox, conversations=F.col("conversations"), new_contacts=F.col("new_contacts")),
        _partial(credit, orders=F.col("orders"), revenue=F.col("revenue")),
    ]
    return reduce(DataFrame.unionByName, parts)


def attribution_summary(report: DataFrame) -> DataFrame:
    """One row of totals: spend, revenue, roas (half-to-even, 2 places), ads_count.

    An empty report gives zeros and a NULL roas.
    """
    totals = report.agg(
        F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(38,0)").alias("spend"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,0)").alias("revenue"),
        F.count(F.lit(1)).alias("ads_count"),
    )
    return totals.select(
        "spend",
        "revenue",
        exact_ratio("revenue", "spend", 2, "half_even").alias("roas"),
        "ads_count",
    )


def cost_per_acquisition(report: DataFrame) -> DataFrame:
    """Per report row: ad_id, spend, conversations, cpa = spend / conversations half-up to a unit."""
    return report.select(
        "ad_id",
        "spend",
        "conversations",
        exact_ratio("spend", "conversations", 0, precision=24).alias("cpa"),
    )
