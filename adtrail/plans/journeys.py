"""Credit per ad from whole click journeys: how many buyers would be lost without it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.staging import staged

RESULT = "ad_id string, removal_effect double"


def _next_orders(people: DataFrame, orders: DataFrame) -> DataFrame:
    """(psid, converted_at): the first of `orders` (key, at) from the time `at` of each of `people` (key, psid, at) on.

    Both are lined up by time under their key, so that a phone with very many
    contacts and orders costs their sum, not their product.
    """
    line = people.withColumn("ordered_at", F.lit(None).cast("timestamp")).unionByName(
        orders.select("key", "at", F.col("at").alias("ordered_at")), allowMissingColumns=True
    )
    # Read backwards, the smallest order time so far; rows of equal time count as one step.
    upcoming = F.min("ordered_at").over(Window.partitionBy("key").orderBy(F.desc("at")))
    return line.withColumn("converted_at", upcoming).where("psid is not null and converted_at is not null").select("psid", "converted_at")


def first_orders(starts: DataFrame, contacts: DataFrame, orders: DataFrame) -> DataFrame:
    """(psid, converted_at): the first order of each of `starts` (psid, at) from that time on, if any.

    Orders are a contact's by psid, those without a psid by phone.
    """
    timed = orders.where("ordered_at is not null").withColumnRenamed("ordered_at", "at")
    phones = contacts.where("phone != '' and psid is not null").select("psid", F.col("phone").alias("key"))
    found = _next_orders(starts.withColumn("key", F.col("psid")), timed.where("psid is not null").select(F.col("psid").alias("key"), "at"))
    by_phone = _next_orders(starts.join(phones, "psid"), timed.where("psid is null and phone != ''").select(F.col("phone").alias("key"), "at"))
    return found.unionByName(by_phone).groupBy("psid").agg(F.min("converted_at").alias("converted_at"))


def journey_steps(referrals: DataFrame, contacts: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per click of a journey: psid, ad_id, is_first, next_ad (NULL after the last), converted.

    A journey is a contact's timed ad clicks up to its first order from the
    first click on.
    """
    clicks = referrals.where("source = 'ADS' and psid is not null and ad_id is not null and referred_at is not null")
    starts = clicks.groupBy("psid").agg(F.min("referred_at").alias("at"))
    bought = first_orders(starts, contacts, orders)
    kept = clicks.join(bought, "psid", "left").where("converted_at is null or referred_at <= converted_at")
    in_order = Window.partitionBy("psid").orderBy("referred_at", "id")
    return kept.select(
        "psid",
        "ad_id",
        F.lag("ad_id").over(in_order).isNull().alias("is_first"),
        F.lead("ad_id").over(in_order).alias("next_ad"),
        F.col("converted_at").isNotNull().alias("converted"),
    )


def removal_effects(ads: list[str], starts: np.ndarray, moves: np.ndarray, conversions: np.ndarray) -> np.ndarray:
    """By how much the chance of conversion falls if reaching an ad means loss, for every ad.

    starts, moves and conversions are the shares of steps from the start to an
    ad, between ads, and from an ad to conversion. Without an ad, those
    journeys are lost which reach it and would then have converted, so one
    inverse of the chain serves all ads.
    """
    visits = np.linalg.inv(np.eye(len(ads)) - moves)
    converting = visits @ conversions
    total = starts @ converting
    reached = starts @ visits / np.diag(visits)
    return reached * converting / total if total > 0 else np.zeros(len(ads))


def ad_removal_effect(referrals: DataFrame, contacts: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per ad in any journey: ad_id, journeys, removal_effect, conversions.

    The journeys form a chain of ads in which the next step depends on the
    present ad only. conversions shares out the converted journeys by removal
    effect. The driver gets the chain, one row per pair of ads that follow each
    other, and needs 8 bytes per square of the number of ads.
    """
    steps = staged(journey_steps(referrals, contacts, orders), "ad-journeys")
    spark = steps.sparkSession
    ends = F.when(F.col("next_ad").isNull() & F.col("converted"), 1).otherwise(0)
    chain = steps.groupBy("ad_id", "next_ad").agg(F.count("*").alias("n"), F.count_if("is_first").alias("first"), F.sum(ends).alias("won")).collect()
    ads = sorted({row["ad_id"] for row in chain})
    place = {ad: i for i, ad in enumerate(ads)}
    moves, starts, won = np.zeros((len(ads), len(ads))), np.zeros(len(ads)), np.zeros(len(ads))
    left = np.zeros(len(ads))
    for row in chain:
        i = place[row["ad_id"]]
        left[i] += row["n"]
        starts[i] += row["first"]
        won[i] += row["won"]
        if row["next_ad"] is not None:
            moves[i, place[row["next_ad"]]] += row["n"]
    effects = removal_effects(ads, starts / max(starts.sum(), 1), moves / left[:, None], won / left) if ads else []
    shared = sum(effects)
    rows = [(ad, float(e), float(won.sum() * e / shared) if shared else 0.0) for ad, e in zip(ads, effects)]
    journeys = steps.select("psid", "ad_id").distinct().groupBy("ad_id").agg(F.count("*").alias("journeys"))
    return journeys.join(spark.createDataFrame(rows, RESULT + ", conversions double"), "ad_id").select(
        "ad_id", "journeys", "removal_effect", "conversions"
    )
