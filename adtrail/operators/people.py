"""Which contact ids and phones belong to one person."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.operators.components import smallest_reachable
from adtrail.staging import staged


def _node(kind: str, column: str):
    # Psids sort before phones, so that a group's smallest node is a psid where it has one.
    return F.when(F.col(column) != "", F.concat(F.lit({"psid": "0", "phone": "1"}[kind]), F.col(column)))


def unify_people(contacts: DataFrame, orders: DataFrame, links: DataFrame) -> DataFrame:
    """One row per psid and phone with its person: kind, identity, person_id, psids, phones.

    Identities that stand in one contact, order or staff link belong together,
    and so do all that such rows connect. person_id is the group's smallest
    psid, or its smallest phone without any; psids and phones count its
    identities. NULL and '' are no identity.
    """
    rows = reduce(DataFrame.union, [t.select(_node("psid", "psid").alias("a"), _node("phone", "phone").alias("b")) for t in (contacts, orders, links)])
    rows = staged(rows.where("a is not null or b is not null").distinct(), "people-links")
    groups = smallest_reachable(rows.where("a is not null and b is not null"))
    nodes = rows.select(F.explode(F.array("a", "b")).alias("node")).where("node is not null").distinct()
    grouped = nodes.join(groups, "node", "left").withColumn("component_id", F.coalesce("component_id", "node"))
    grouped = staged(grouped, "people-groups")
    is_psid = F.col("node").startswith("0")
    sizes = grouped.groupBy("component_id").agg(F.count_if(is_psid).alias("psids"), F.count_if(~is_psid).alias("phones"))
    return grouped.join(sizes, "component_id").select(
        F.when(is_psid, "psid").otherwise("phone").alias("kind"),
        F.substr("node", F.lit(2)).alias("identity"),
        F.substr("component_id", F.lit(2)).alias("person_id"),
        "psids",
        "phones",
    )
