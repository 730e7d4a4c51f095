"""Advice on ad budgets that allows for chance: how far would the return move with other customers?

The return of an ad often rests on a few buyers. Each contact's revenue is
therefore counted a random number of times (Poisson with mean 1), many times
over, and the spread of the totals shows what chance could have made of it.
Contacts of equal revenue are drawn together, since the sum of n such counts is
Poisson with mean n; the work follows the different amounts, not the contacts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.functions.periods import Period
from adtrail.operators.touches import last_touch
from adtrail.plans.attribution import attribution_report
from adtrail.sources.tables import Tables
from adtrail.staging import staged

DRAWS = 4000
# Places of the 5th and 95th percentile among the sorted draws.
LOW, HIGH = DRAWS * 5 // 100 - 1, DRAWS * 95 // 100 - 1


def revenue_by_contact(orders: DataFrame, contacts: DataFrame) -> DataFrame:
    """(psid, revenue) as the attribution report credits it.

    An order with a psid counts for it once per contact that shares the
    order's phone, one without counts for every contact of its phone.
    """
    phones = contacts.where("phone is not null").select("psid", "phone")
    sharing = phones.groupBy("phone").agg(F.count("*").alias("n"))
    own = orders.where("psid is not null").groupBy("psid", "phone").agg(F.sum("revenue").alias("revenue")).join(sharing, "phone", "left")
    shared = orders.where("psid is null and phone is not null").groupBy("phone").agg(F.sum("revenue").alias("revenue"))
    credited = own.select("psid", (F.col("revenue") * F.coalesce("n", F.lit(1))).alias("revenue")).union(
        shared.join(phones, "phone").select("psid", "revenue")
    )
    return credited.groupBy("psid").agg(F.sum("revenue").cast("double").alias("revenue"))


def _drawn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Totals of DRAWS draws per ad from (ad_id, revenue, n) rows sorted by ad; the same rows always draw the same.

    Only the first and last ad may have rows in other tasks, so only theirs
    leave as totals. For the others the range is final, as [low, high].
    """
    ad, total, edge = None, np.zeros(DRAWS), True
    for batch in batches:
        whole, edges = [], []
        for following, rows in batch.groupby("ad_id", sort=False):
            if following != ad:
                if ad is not None and edge:
                    edges.append((ad, None, total))
                elif ad is not None:
                    whole.append((ad, np.partition(total, (LOW, HIGH))[[LOW, HIGH]], None))
                edge = ad is None
                ad, total = following, np.zeros(DRAWS)
            for revenue, n in zip(rows["revenue"], rows["n"]):
                total += revenue * np.random.default_rng(zlib.crc32(f"{ad} {revenue}".encode())).poisson(n, DRAWS)
        yield pd.DataFrame(edges + whole, columns=["ad_id", "range", "totals"])
    if ad is not None:
        yield pd.DataFrame([(ad, None, total)], columns=["ad_id", "range", "totals"])


def revenue_ranges(credited: DataFrame) -> DataFrame:
    """(ad_id, low, high): 5th and 95th percentile of the revenue that chance could have made of (ad_id, revenue) rows."""
    amounts = credited.where("revenue != 0").groupBy("ad_id", "revenue").agg(F.count("*").alias("n"))
    # Ranges keep the rows of a small ad in one task and spread those of a large one. Their number is
    # given, since the rows are few bytes but much work and would otherwise be put together in one task.
    tasks = int(credited.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = amounts.repartitionByRange(tasks, "ad_id", "revenue").sortWithinPartitions("ad_id", "revenue")
    drawn = spread.mapInPandas(_drawn, "ad_id string, range array<double>, totals array<double>")
    by_ad = drawn.groupBy("ad_id").agg(F.max("range").alias("range"), F.collect_list("totals").alias("parts"))
    added = F.reduce("parts", F.array_repeat(F.lit(0.0), DRAWS), lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
    ranges = by_ad.select("ad_id", "range", F.when(F.col("range").isNull(), F.sort_array(added)).alias("sums"))
    return ranges.select(
        "ad_id",
        F.coalesce(F.col("range")[0], F.col("sums")[LOW]).alias("low"),
        F.coalesce(F.col("range")[1], F.col("sums")[HIGH]).alias("high"),
    )


def budget_advice(tables: Tables, period: Period, target: float = 1.0) -> DataFrame:
    """Per ad with spend in the period: its figures, the range low to high of its return, and advice.

    The advice is to scale an ad whose return is above `target` even at the low
    end, to cut one below it even at the high end, and to keep the rest. For an
    ad without orders, low is 0 and high what three average orders would bring.
    """
    report = staged(attribution_report(tables, period).select("ad_id", "spend", "orders", "revenue"), "budget-report")
    touches = last_touch(tables.ad_referrals).where("psid is not null and ad_id is not null").select("psid", "ad_id")
    orders = tables.shop_orders.where(period.contains("ordered_at")).select("psid", "phone", "revenue")
    ranges = revenue_ranges(revenue_by_contact(orders, tables.contacts).join(touches, "psid").select("ad_id", "revenue"))
    reached = touches.groupBy("ad_id").agg(F.count("*").alias("contacts"))
    three_orders = report.agg(3 * F.sum("revenue").cast("double") / F.nullif(F.sum("orders"), F.lit(0))).scalar()
    none = F.col("orders") == 0
    spend = F.col("spend").cast("double")
    judged = report.where("spend > 0").join(reached, "ad_id", "left").join(ranges, "ad_id", "left").select(
        "ad_id",
        "spend",
        F.coalesce("contacts", F.lit(0)).alias("contacts"),
        "orders",
        "revenue",
        (F.when(none, 0.0).otherwise(F.coalesce("low", F.lit(0.0))) / spend).alias("low"),
        (F.when(none, three_orders).otherwise(F.coalesce("high", F.lit(0.0))) / spend).alias("high"),
    )
    advice = F.when(F.col("low") > target, "scale").when(F.col("high") < target, "cut").otherwise("keep")
    return judged.withColumn("advice", advice)
