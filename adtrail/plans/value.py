"""Customer lifetime value: historical revenue per buyer phone, credited to the first ad.

Value is history only (no prediction). Buyers are keyed by the order's phone
exactly as stored; orders known only by psid are left out. The first ad of a
phone is the earliest first touch among the contacts sharing that phone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.functions.numbers import exact_ratio
from adtrail.operators.touches import first_touch_by_phone

ORGANIC = "(organic/unknown)"


def customer_value(orders: DataFrame) -> DataFrame:
    """Per non-empty phone: orders, clv (revenue sum, refunds included), first_order, last_order."""
    buyers = orders.filter(F.col("phone").isNotNull() & (F.col("phone") != ""))
    return buyers.groupBy("phone").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(schemas.MONEY_SUM).alias("clv"),
        F.min("ordered_at").alias("first_order"),
        F.max("ordered_at").alias("last_order"),
    )


def _with_first_ad(orders: DataFrame, contacts: DataFrame, referrals: DataFrame) -> DataFrame:
    firsts = first_touch_by_phone(contacts, referrals).select("phone", "first_ad")
    return customer_value(orders).join(firsts, "phone", "left")


def top_customers(orders: DataFrame, contacts: DataFrame, referrals: DataFrame, limit: int = 500) -> DataFrame:
    """The `limit` buyer phones with the highest clv (ties by phone), with their first ad."""
    return (
        _with_first_ad(orders, contacts, referrals)
        .select("phone", "first_ad", "orders", "clv", "first_order", "last_order")
        .orderBy(F.desc("clv"), F.asc("phone"))
        .limit(limit)
    )


def clv_by_first_ad(orders: DataFrame, contacts: DataFrame, referrals: DataFrame) -> DataFrame:
    """Per first ad (organic and unknown together): customers, clv, avg_clv, orders; highest clv first."""
    buyers = _with_first_ad(orders, contacts, referrals)
    grouped = buyers.groupBy(F.coalesce(F.col("first_ad"), F.lit(ORGANIC)).alias("first_ad")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("clv").cast(schemas.MONEY_SUM).alias("clv"),
        F.sum("orders").cast("bigint").alias("orders"),
    )
    return grouped.select(
        "first_ad", "customers", "clv", exact_ratio("clv", "customers", 0, precision=24).alias("avg_clv"), "orders"
    ).orderBy(F.desc("clv"))
