"""Mix document sources to target weights, by words.

Every source gets a target number of words. Where a target is larger than its
source, the source is first taken whole, once per complete epoch. The rest is
drawn without replacement by exponential keys (Efraimidis and Spirakis): a
document of quality weight w gets the key u ** (1 / w) for a uniform u made
from its id, and documents are taken from the highest key down until the
running sum of their words meets the rest of the target. Better documents thus
come earlier, and a rerun draws the same.

No source is sorted as a whole. Word counts are summed per slice of the key
range; only the slice in which a source's sum crosses its target is sorted, to
find the exact place to stop. The mix is then a comparison with one row per
source, and texts are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.llm.columns import SYMBOL, WORD, col, others, unused
from adtrail.llm.staging import staged

SLICES = 1000


@dataclass(frozen=True)
class MixPlan:
    """Weights go to the sources in code point order, a null source last, and repeat."""

    weights: tuple[float, ...] = (5.0, 2.0, 1.0)
    share_of_all: float = 1.5
    most_epochs: float = 2.0


def words_in(text: Column) -> Column:
    """The number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """Between 0.05 and 1: the share of characters that are no markup or table symbols, squared."""
    length = F.char_length(text)
    plain = F.char_length(F.regexp_replace(text, SYMBOL, ""))
    return F.coalesce(F.greatest(F.lit(0.05), F.pow(plain / F.when(length > 0, length), 2)), F.lit(0.05))


def draw_key(name: Column, text: Column, weight: Column) -> Column:
    """u ** (1 / weight), u uniform in (0, 1) by the document's id and text."""
    uniform = (F.shiftrightunsigned(F.xxhash64(name, text), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.pow(uniform, 1 / weight)


def source_targets(sizes: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """source, source_size and target from one (source, source_size) row per source.

    Targets share `share_of_all` of all words by weight. None exceeds
    `most_epochs` times its source; what that frees is shared out again by
    weight. Sources reach their limit in the order of limit / weight, so the
    level at which the rest settle follows from two running sums.
    """
    weights = F.array(*[F.lit(float(w)) for w in plan.weights])
    ranked = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    ranked = ranked.withColumn("weight", F.element_at(weights, (F.col("place") % len(plan.weights) + 1).cast("int")))
    ranked = ranked.withColumn("most", F.col("source_size") * F.lit(float(plan.most_epochs)))
    up_to = Window.orderBy(F.col("most") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy(F.col("most") / F.col("weight"), "place").rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * F.lit(float(plan.share_of_all))
    level = (budget - F.coalesce(F.sum("most").over(up_to), F.lit(0.0))) / F.sum("weight").over(onward)
    # The first source that stays below its limit sets the level for all after it.
    ranked = ranked.withColumn("level", level)
    ranked = ranked.withColumn("settled", F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "place", "level"))).over(everything))
    target = F.least("most", F.coalesce(F.col("settled.level") * F.col("weight"), F.col("most")))
    return ranked.select("source", "source_size", target.alias("target"))


def stopping_points(measured: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole epochs, and the key and id down to which one more copy is taken.

    `measured` has id, source, size and key. The document at which the running
    sum meets the target is taken if that brings the sum nearer.
    """
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    wanted = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    sliced = measured.withColumn("slice", F.floor(F.col("key") * SLICES))
    above = Window.partitionBy("source").orderBy(F.col("slice").desc()).rowsBetween(Window.unboundedPreceding, -1)
    sums = sliced.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    sums = sums.withColumn("before", F.coalesce(F.sum("words").over(above), F.lit(0)))
    crossed = (
        sums.join(wanted.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
        .select("of", F.col("slice").alias("at"), "before", "rest")
    )
    within = Window.partitionBy("source", "slice").orderBy(F.col("key").desc(), F.col("id").desc(), F.col("size").desc())
    last = (
        sliced.join(crossed, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
        .withColumn("sum", F.col("before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("sum") - F.col("size") / 2 <= F.col("rest"))
        .groupBy("source")
        .agg(F.min(F.struct("key", "id")).alias("last"))
        .select(F.col("source").alias("of"), "last.key", "last.id")
    )
    # A crossing slice whose first document is already too large: everything above the slice.
    edge = crossed.select(F.col("of").alias("edge_of"), ((F.col("at") + 1) / F.lit(float(SLICES))).alias("edge"))
    return (
        wanted.join(last, F.col("source").eqNullSafe(F.col("of")), "left")
        .join(edge, F.col("source").eqNullSafe(F.col("edge_of")), "left")
        .select(
            "source", "source_size", "target", "epochs",
            F.coalesce("key", "edge").alias("last_key"), F.col("id").alias("last_id"),
        )
    )


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """id, source, size in words and drawing key of every document; written once, without the texts."""
    text, own_id = col(text_column), col(id_column)
    key = draw_key(own_id, text, quality_weight(text))
    return staged(
        docs.select(own_id.alias("id"), col(source_column).alias("source"), words_in(text).alias("size"), key.alias("key")),
        "source-mix",
    )


def plan_stops(measured: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """The stopping points of a mix of `measured` documents, one row per source."""
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    return staged(stopping_points(measured, source_targets(sizes, plan)), "source-mix-stops")


def with_copies(docs: DataFrame, stops: DataFrame, own_id: Column, source: Column, key: Column) -> DataFrame:
    """`docs` with source_size, target and copies, how often the mix takes the document."""
    stop = unused(docs, "stop")
    keep = others(docs, "source_size", "target", "copies")
    joined = docs.join(stops.select(F.struct("*").alias(stop)), source.eqNullSafe(F.col(f"{stop}.source")))
    last_key, last_id = F.col(f"{stop}.last_key"), F.col(f"{stop}.last_id")
    drawn = (key > last_key) | ((key == last_key) & (last_id.isNull() | (own_id >= last_id)))
    return joined.select(
        *keep,
        F.col(f"{stop}.source_size").alias("source_size"),
        F.col(f"{stop}.target").alias("target"),
        (F.col(f"{stop}.epochs") + F.coalesce(drawn, F.lit(False)).cast("long")).alias("copies"),
    )


def mix_sources(
    docs: DataFrame,
    plan: MixPlan = MixPlan(),
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """The mix: every row of `docs` as many times as it is taken, with the same columns.

    Sizes count words; a null or blank text has none. A null source is a
    source of its own. Rows that repeat an id are drawn each by its own text,
    and equal rows are drawn together.
    """
    stops = plan_stops(measure(docs, id_column, text_column, source_column), plan)
    text, own_id = col(text_column), col(id_column)
    row = docs.select(F.struct(*others(docs)).alias("row"), own_id.alias("id"), text.alias("text"), col(source_column).alias("source"))
    key = draw_key(F.col("id"), F.col("text"), quality_weight(F.col("text")))
    taken = with_copies(row, stops, F.col("id"), F.col("source"), key)
    return taken.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
