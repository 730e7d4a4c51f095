"""Rebuild conversations from messages that quote what they answer.

Mail and forum exports often lack reply links, but replies carry the text they
answer behind '>' marks, nested once per generation. A message is split into
levels: its own lines, the lines it quotes, the lines quoted in those, and so
on. The quoted levels, normalised and hashed, are what the answered message's
own levels look like if it is quoted whole. Deeper levels tell short, common
messages ("Thanks!") apart by what they answered in turn. For trimmed quotes,
and for several messages quoted side by side, each quoted passage and each
quoted line is looked up among those of earlier messages as well.

Everything is column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.llm.columns import col, unused
from adtrail.llm.staging import staged

# A plain character class, which takes lines of any length; a repeated group overflows the stack.
QUOTE_MARKS = r"^[ \t>]*>"
SPACE = " \t\n\r\f\x0b"


def quote_levels(text: Column) -> Column:
    """The message's passages by quote depth: element 0 has its own, the others those of each quoted depth in turn.

    A passage is a run of lines of one depth without a blank line, its lines
    parted by line feeds. White space and case are normalised.
    """
    lines = F.transform(
        F.split(F.coalesce(text, F.lit("")), r"\r?\n"),
        lambda line: F.struct(
            F.char_length(F.regexp_replace(F.regexp_extract(line, QUOTE_MARKS, 0), "[^>]", "")).alias("depth"),
            F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, QUOTE_MARKS, ""), r"\s+", " "))).alias("text"),
        ),
    )

    def by_depth(rows: Column) -> Column:
        def level(depth: Column) -> Column:
            own = F.array_join(F.transform(rows, lambda r: F.when(r["depth"] == depth, r["text"]).otherwise("")), "\n")
            return F.filter(F.split(F.btrim(own, F.lit("\n")), r"\n{2,}"), lambda passage: passage != "")

        depths = F.array_union(F.array(F.lit(0)), F.transform(rows, lambda r: r["depth"]))
        return F.transform(F.array_sort(depths), level)

    return F.transform(F.array(lines), by_depth)[0]


def without_quotes(text: Column) -> Column:
    """The message's own lines as written, trimmed at both ends; null for null."""
    own = F.filter(F.split(text, r"\r?\n"), lambda line: ~line.rlike(QUOTE_MARKS))
    return F.btrim(F.array_join(own, "\n"), F.lit(SPACE))


def latest_earlier(entries: DataFrame) -> DataFrame:
    """`entries` with parent_id: of the ids that offer the same key, the largest below the row's own.

    Takes key, id and offered, one row per key and id. Rows are dealt by ranges
    of key and id, each range keeps a running maximum, and a key that goes on
    in later ranges takes its maximum along. A key that very many messages
    share is thus spread over many tasks.
    """
    ranged = staged(entries.repartitionByRange("key", "id").withColumn("range", F.spark_partition_id()), "quote-ranges")
    offer = F.when(F.col("offered"), F.col("id"))

    def largest_before(value: Column, order: str, *keys: str) -> Column:
        return F.max(value).over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))

    carried = (
        ranged.groupBy("key", "range")
        .agg(F.max(offer).alias("last"))
        .select("key", "range", largest_before(F.col("last"), "range", "key").alias("carried"))
        .where("carried is not null")
    )
    return (
        ranged.withColumn("within", largest_before(offer, "id", "key", "range"))
        .join(F.broadcast(carried), ["key", "range"], "left")
        .withColumn("parent_id", F.coalesce("within", "carried"))
        .drop("range", "within", "carried")
    )


def _entries(levels: Column) -> Column:
    """The keys under which a message can be quoted, and those it looks for with the characters each stands for.

    Line breaks do not count in whole messages and passages, so that rewrapped quotes still match.
    """

    def entry(kind: str, value: Column, size: Column | None = None) -> Column:
        sizes = [(F.lit(0) if size is None or k != kind else size).alias(k) for k in ("whole", "passages", "lines")]
        part = F.lit("whole" if kind == "whole" else "part")
        return F.struct(F.xxhash64(part, value).alias("key"), F.lit(size is None).alias("offered"), *sizes)

    def whole(some: Column) -> Column:
        return F.transform(some, lambda level: F.translate(F.array_join(level, " "), "\n", " "))

    def parts(level: Column, sought: bool) -> list[Column]:
        def of(kind: str, values: Column) -> Column:
            size = lambda v: F.char_length(F.translate(v, "\n", "")) if sought else None
            return F.transform(values, lambda v: entry(kind, F.translate(v, "\n", " "), size(v)))

        return [of("passages", level), of("lines", F.filter(F.split(F.array_join(level, "\n"), "\n"), lambda v: v != ""))]

    quoted = F.slice(levels, 2, F.size(levels))
    length = F.char_length(F.array_join(F.flatten(quoted), ""))
    return F.concat(
        # A reply may quote all levels of this message or only the first few.
        F.transform(F.sequence(F.lit(1), F.size(levels)), lambda n: entry("whole", whole(F.slice(levels, 1, n)))),
        *parts(levels[0], sought=False),
        F.filter(F.array(entry("whole", whole(quoted), length)), lambda e: e["whole"] > 0),
        *parts(F.coalesce(F.get(levels, F.lit(1)), F.array().cast("array<string>")), sought=True),
    )


def answered_messages(messages: DataFrame) -> DataFrame:
    """(id, parent_id) for each id whose quote is found. Takes id and text.

    A message quoted whole is the parent. Otherwise it is the one that most of
    the quoted text comes from, if at least half of that text is found at all:
    a greeting or signature alone links nothing. Of several messages with the
    same text, the latest one before the reply is meant, so ids must follow the
    order of sending. A part of a line, or of a passage that was also
    rewrapped, is not found.
    """
    levels = messages.where("id is not null").select("id", quote_levels(F.col("text")).alias("levels"))
    sizes = ("whole", "passages", "lines")
    entries = (
        levels.select("id", F.explode(_entries(F.col("levels"))).alias("e"))
        .select("id", "e.*")
        .groupBy("key", "id")
        .agg(F.max("offered").alias("offered"), *[F.sum(s).alias(s) for s in sizes])
    )
    sources = latest_earlier(entries).where("whole + lines + passages > 0").groupBy("id", "parent_id").agg(*[F.sum(s).alias(s) for s in sizes])
    known = F.col("parent_id").isNotNull()
    found = sources.groupBy("id").agg(
        F.sum("lines").alias("quoted"),
        *[F.sum(F.when(known, F.col(s))).alias(s) for s in sizes],
        *[F.max(F.when(known & (F.col(s) > 0), F.struct(s, "parent_id")))["parent_id"].alias(f"by_{s}") for s in sizes],
    )
    enough = 2 * F.greatest("passages", "lines") >= F.col("quoted")
    parent = F.coalesce("by_whole", F.when(enough, F.when(F.col("passages") >= F.col("lines"), F.col("by_passages")).otherwise(F.col("by_lines"))))
    return found.select("id", parent.alias("parent_id")).where("parent_id is not null")


def reply_roots(parents: DataFrame) -> DataFrame:
    """(id, root, depth) for the replies in `parents`; every round doubles the distance looked back."""
    now = staged(parents.select("id", F.col("parent_id").alias("root"), F.lit(1).alias("depth")), "reply-roots")
    while True:
        further = now.select(F.col("id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        if now.join(further, "root", "left_semi").isEmpty():
            return now
        now = staged(
            now.join(further, "root", "left").select(
                "id", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
            ),
            "reply-roots",
        )


def link_conversations(messages: DataFrame, id_column: str = "message_id", text_column: str = "text") -> DataFrame:
    """`messages` without quotes, with conversation_id, depth and parent_id (columns of these names are replaced).

    conversation_id is the id of the message that began it and depth the number
    of replies down to this one, so ordering by conversation_id, depth and id
    gives each conversation in reply order. A message that quotes nothing, or
    nothing that is found, begins a conversation. Rows that repeat an id are
    placed alike. Rows without an id have no conversation and depth 0; a null
    text stays null.
    """
    plain = messages.select(col(id_column).alias("id"), col(text_column).alias("text"))
    parents = staged(answered_messages(plain), "reply-parents")
    placed = reply_roots(parents).join(parents, "id")
    place = unused(messages, "place")
    joined = messages.join(
        placed.select(F.struct("id", "root", "depth", "parent_id").alias(place)), col(id_column) == F.col(f"{place}.id"), "left"
    )
    kept = [
        without_quotes(col(c)).alias(c) if c == text_column else col(c)
        for c in messages.columns
        if c not in ("conversation_id", "depth", "parent_id")
    ]
    return joined.select(
        F.coalesce(F.col(f"{place}.root"), col(id_column)).alias("conversation_id"),
        F.coalesce(F.col(f"{place}.depth"), F.lit(0)).alias("depth"),
        F.col(f"{place}.parent_id").alias("parent_id"),
        *kept,
    )
