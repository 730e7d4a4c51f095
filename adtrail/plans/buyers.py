"""What buyers go on to do: cohorts by first month, products bought together, and products per ad."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.functions.periods import REPORT_TZ, Period, local_day
from adtrail.functions.text import folded
from adtrail.operators.orders import attribute_orders
from adtrail.staging import staged


def buyer_cohorts(orders: DataFrame, tz: str = REPORT_TZ) -> DataFrame:
    """Per month of first order and later month: buyers, active, orders, revenue and revenue_to_date.

    A buyer is a phone. Every cohort has a row for each month up to that of
    the latest order of all, also for months without orders.
    """
    counted = orders.where("ordered_at is not null and phone != ''")
    month = F.trunc(local_day("ordered_at", tz), "month")
    monthly = counted.groupBy("phone", month.alias("month")).agg(
        F.count("*").alias("orders"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(schemas.MONEY_SUM).alias("revenue")
    )
    firsts = monthly.groupBy("phone").agg(F.min("month").alias("cohort"))
    seen = monthly.join(firsts, "phone").groupBy("cohort", "month").agg(
        F.count("*").alias("active"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )
    sizes = firsts.groupBy("cohort").agg(F.count("*").alias("buyers"))
    # One row per cohort: the latest month of all is a window over these few.
    latest = seen.groupBy("cohort").agg(F.max("month").alias("own_last")).withColumn(
        "last", F.max("own_last").over(Window.partitionBy(F.lit(0)))
    )
    months = F.explode(F.sequence("cohort", "last", F.expr("interval 1 month"))).alias("month")
    grid = sizes.join(latest, "cohort").select("cohort", "buyers", months)
    full = grid.join(seen, ["cohort", "month"], "left").na.fill(0, ["active", "orders"])
    revenue = F.coalesce("revenue", F.lit(0)).cast(schemas.MONEY_SUM)
    return full.select(
        "cohort",
        F.round(F.months_between("month", "cohort")).cast("int").alias("month_no"),
        "buyers",
        "active",
        "orders",
        revenue.alias("revenue"),
        F.sum(revenue).over(Window.partitionBy("cohort").orderBy("month")).cast(schemas.MONEY_SUM).alias("revenue_to_date"),
    )


def product_names(listed: str) -> Column:
    """The different products of a comma list, folded and trimmed; blank ones don't count."""
    names = F.transform(F.split(folded(listed), ","), lambda part: F.regexp_replace(part, r"(?U)^\s+|\s+$", ""))
    return F.array_distinct(F.filter(names, lambda name: name != ""))


def frequent_combos(orders: DataFrame, one_in: int = 100) -> DataFrame:
    """Every set of two or more products that at least one in `one_in` baskets holds: combo, orders, share, lift.

    A basket is an order with a product. lift compares the set's share of the
    baskets with what it would be if its products were bought independently.
    """
    baskets = staged(orders.select(product_names("products").alias("items")).where("size(items) > 0"), "baskets")
    total = baskets.count()
    if not total:
        return baskets.sparkSession.createDataFrame([], "combo string, orders bigint, share double, lift double")
    # The support is a fraction, so it is set a little low and the exact rule applied to the counts.
    found = FPGrowth(minSupport=(1 - 1e-9) / one_in, numPartitions=baskets.sparkSession.sparkContext.defaultParallelism).fit(baskets)
    sets = staged(found.freqItemsets.where(F.col("freq") * one_in >= total), "product-sets")
    single = sets.where("size(items) = 1").select(F.col("items")[0].alias("item"), (F.col("freq") / total).alias("alone"))
    combo = F.array_join(F.array_sort("items"), ", ").alias("combo")
    parts = sets.where("size(items) > 1").select(combo, F.col("freq").alias("orders"), F.explode("items").alias("item"))
    share = F.col("orders") / total
    return parts.join(single, "item").groupBy("combo", "orders").agg(F.product("alone").alias("by_chance")).select(
        "combo", "orders", share.alias("share"), (share / F.col("by_chance")).alias("lift")
    )


def products_by_ad(orders: DataFrame, contacts: DataFrame, referrals: DataFrame, period: Period | None = None) -> DataFrame:
    """Per ad (or NULL) and product: orders, buyers and order_revenue of the orders that last touch credits to the ad.

    An order counts fully for each product it lists, once however often it
    lists it and however many contacts share its phone.
    """
    if period is not None:
        orders = orders.where(period.contains("ordered_at"))
    listed = orders.select("order_id", F.explode(product_names("products")).alias("product")).distinct()
    credited = attribute_orders(orders, contacts, referrals).select("ad_id", "order_id", "credited_psid", "revenue")
    sold = credited.join(listed, "order_id")
    per_order = sold.groupBy("ad_id", "product", "order_id").agg(F.max("revenue").alias("revenue"))
    totals = per_order.groupBy("ad_id", "product").agg(
        F.count("*").alias("orders"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(schemas.MONEY_SUM).alias("order_revenue")
    )
    buyers = sold.select("ad_id", "product", "credited_psid").distinct().groupBy("ad_id", "product").agg(F.count("*").alias("buyers"))
    same = totals["ad_id"].eqNullSafe(buyers["ad_id"]) & (totals["product"] == buyers["product"])
    return totals.join(buyers, same).select(totals["ad_id"], totals["product"], "orders", "buyers", "order_revenue")
