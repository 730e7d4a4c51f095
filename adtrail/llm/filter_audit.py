"""What filters do to each other: who removes what, in every order, told from the ids that fail each.

Each filter leaves one table of the rows that fail it. What an order of filters
has left after some steps depends only on which filters those were, so every
set of filters is judged once: a left-anti join with the failing tables leaves
its survivors, and a left-semi join of the survivors with one more table gives
what that filter would remove next. All orders are then read off these counts.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.llm.columns import GAP, col
from adtrail.llm.staging import staged

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTS = ("documents", "good", "toxic")


def text_rules(text: Column) -> dict[str, Column]:
    """Failure conditions by letter: A few words, B few different words, C many capitals, D symbols."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, GAP), lambda w: w != "")
    # The words are split once for both counts.
    counts = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    short = F.transform(
        F.array(counts), lambda n: F.struct((n["all"] < 200).alias("A"), (100 * n["distinct"] < 50 * n["all"]).alias("B"))
    )[0]
    capitals = F.octet_length(text) - F.octet_length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": short["A"],
        "B": short["B"],
        "C": 100 * capitals > 3 * F.char_length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def _copies(rows: DataFrame) -> DataFrame:
    """The `row` of every text that a smaller id has too. Rows without an id neither are nor have copies."""
    named = rows.where("id is not null")
    firsts = named.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    return named.join(firsts.select("digest", "first"), "digest").where("id > first").select("row")


def failing_tables(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "lang", labels: DataFrame | None = None
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The rows to audit (row, part, good, toxic) and, per filter A to E, the table of the `row`s that fail it.

    E fails texts that a smaller id has too. `labels` (id, quality, toxic) marks
    good and toxic documents; the marks of a repeated id are joined, and rows
    without an id have none. A null text counts as empty, a null part as ''.
    """
    rules = text_rules(col(text_column))
    measured = staged(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            col(id_column).alias("id"),
            F.coalesce(col(part_column).cast("string"), F.lit("")).alias("part"),
            F.unhex(F.sha2(F.coalesce(col(text_column), F.lit("")), 256)).alias("digest"),
            *[rule.alias(name) for name, rule in rules.items()],
        ),
        "audit-rows",
    )
    failing = {name: staged(measured.where(name).select("row"), f"failing-{name}") for name in rules}
    failing["E"] = staged(_copies(measured), "failing-E")
    rows = measured.select("row", "part", F.lit(False).alias("good"), F.lit(False).alias("toxic"))
    if labels is not None:
        key = col(labels.columns[0])
        marks = labels.groupBy(key.alias("id")).agg(
            F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
            F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
        )
        rows = measured.select("row", "id", "part").join(marks, "id", "left").select(
            "row", "part", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
        )
    return rows, failing


def _tally(rows: DataFrame, *keys: str) -> DataFrame:
    marks = [F.count("*").alias("documents"), *[F.sum(F.col(c).cast("long")).alias(c) for c in ("good", "toxic")]]
    return rows.groupBy("part", *keys).agg(*marks)


def removals(rows: DataFrame, failing: Mapping[str, DataFrame]) -> DataFrame:
    """Per part, set of earlier filters and next filter: documents, good and toxic ones that it removes.

    A set is a bitmap in the order of `failing`; `next` is a filter's name. Only
    rows that fail some filter enter, since no set removes the others. All joins
    are on the unique `row`, so none is skewed.
    """
    bits = {name: 1 << i for i, name in enumerate(failing)}
    failed = reduce(DataFrame.union, failing.values()).distinct()
    sets = F.sequence(F.lit(0), F.lit(2 ** len(bits) - 1))
    left = rows.join(failed, "row", "left_semi").withColumn("before", F.explode(sets))
    for name, table in failing.items():
        hit = (left["row"] == table["row"]) & left["before"].bitwiseAND(bits[name]).cast("boolean")
        left = left.join(table, hit, "left_anti")
    left = staged(left, "audit-survivors")
    taken = [
        _tally(left.where(F.col("before").bitwiseAND(bit) == 0).join(failing[name], "row", "left_semi"), "before")
        .withColumn("next", F.lit(name))
        for name, bit in bits.items()
    ]
    return reduce(DataFrame.union, taken)


def audit_filters(rows: DataFrame, failing: Mapping[str, DataFrame]) -> DataFrame:
    """One row per part, order of all filters and step, counting the part's documents.

    kept are left after the step and removed go in it; redundant fail its filter
    but went before; unique_fails fail no other filter; good_lost and toxic_lost
    are the marked ones among the removed. shapley sums the filter's removals
    over all orders. An empty table has no parts and gives no rows.
    """
    names = list(failing)
    bits = {name: 1 << i for i, name in enumerate(names)}
    every = sum(bits.values())
    taken = staged(removals(rows, failing), "audit-removals")
    orders = [
        ("".join(order), step + 1, sum(bits[n] for n in order[:step]), name)
        for order in permutations(names)
        for step, name in enumerate(order)
    ]
    spark = rows.sparkSession
    steps = spark.createDataFrame([(i, *o) for i, o in enumerate(orders)], "slot int, filter_order string, step int, before int, next string")
    parts = _tally(rows).select("part", F.col("documents").alias("total"))

    # In how many orders exactly the filters of a set come before a given one.
    n = len(names)
    ways = [(s, factorial(s.bit_count()) * factorial(n - 1 - s.bit_count())) for s in range(every)]
    weights = spark.createDataFrame(ways, "before int, ways long")
    alone = F.col("before") == every - F.element_at(F.create_map(*[F.lit(x) for item in bits.items() for x in item]), F.col("next"))
    per_filter = (
        taken.join(weights, "before")
        .groupBy("part", "next")
        .agg(
            F.sum(F.when(F.col("before") == 0, F.col("documents"))).alias("fails"),
            F.sum(F.when(alone, F.col("documents"))).alias("unique_fails"),
            F.sum(F.col("documents") * F.col("ways")).alias("shapley"),
        )
    )
    slots = F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1))).alias("slot")
    grid = parts.select("part", "total", slots).join(steps, "slot")
    full = grid.join(taken, ["part", "before", "next"], "left").join(per_filter, ["part", "next"], "left")
    zero = {c: F.coalesce(c, F.lit(0)).cast("long") for c in (*COUNTS, "fails", "unique_fails", "shapley")}
    so_far = F.sum(zero["documents"]).over(Window.partitionBy("part", "filter_order").orderBy("step"))
    return full.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - so_far).alias("kept"),
        zero["documents"].alias("removed"),
        (zero["fails"] - zero["documents"]).alias("redundant"),
        zero["unique_fails"].alias("unique_fails"),
        zero["good"].alias("good_lost"),
        zero["toxic"].alias("toxic_lost"),
        zero["shapley"].alias("shapley"),
    )
