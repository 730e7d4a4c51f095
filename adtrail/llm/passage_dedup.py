"""Removal of repeated passages: every run of 50 words that an earlier document also has.

Each document is hashed by Rabin-Karp over its words. A window is a run of 50
consecutive words, and it repeats when the same run starts in a document with
a smaller id. Every word under a repeating window goes, so overlapping windows
merge into maximal removed stretches.

Counting every window of a corpus would shuffle several times its size. So
each window first names its anchor, the smallest hash among its 25-word runs.
Equal windows have equal anchors, and neighbouring windows mostly share one.
Spark counts the anchors, a fourteenth as many rows. A window whose anchor is
in one document only cannot repeat; all others are counted in Spark by their
own 50-word hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from adtrail.llm.columns import col
from adtrail.llm.staging import bound_batches, staged
from adtrail.llm.wordhash import window_hashes, word_hashes

WINDOW_WORDS = 50
ANCHOR_WORDS = 25

_KEPT = StructType([
    StructField("kept_text", StringType()),
    StructField("n_words", LongType()),
    StructField("n_removed", LongType()),
])


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every `size` consecutive values."""
    span = 1
    while span * 2 <= size:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    rest = size - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def window_anchors(words: np.ndarray) -> np.ndarray:
    """The anchor of every window of a text, by the window's first word; none for under 50 words."""
    if len(words) < WINDOW_WORDS:
        return np.zeros(0, np.int64)
    return _sliding_min(window_hashes(words, ANCHOR_WORDS), WINDOW_WORDS - ANCHOR_WORDS + 1).view(np.int64)


def _rows(parts: list[tuple], names: tuple[str, ...]) -> pd.DataFrame:
    """One frame from (values..., scalars...) parts; scalars repeat beside the part's first array."""
    columns = []
    for i in range(len(names)):
        columns.append(np.concatenate([np.broadcast_to(p[i], len(p[0])) for p in parts]))
    return pd.DataFrame(dict(zip(names, columns)))


def _emit(rows: Iterator[tuple], names: tuple[str, ...], most: int = 200_000) -> Iterator[pd.DataFrame]:
    parts, held = [], 0
    for row in rows:
        parts.append(row)
        held += len(row[0])
        if held >= most:
            yield _rows(parts, names)
            parts, held = [], 0
    if held:
        yield _rows(parts, names)


def _anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = (
            (np.unique(window_anchors(word_hashes(text))), doc, key)
            for doc, key, text in zip(batch["id"], batch["row_key"], batch["text"])
        )
        yield from _emit(rows, ("anchor", "id", "row_key"))


def _window_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def found(batch: pd.DataFrame) -> Iterator[tuple]:
        for doc, key, text, anchors in zip(batch["id"], batch["row_key"], batch["text"], batch["anchors"]):
            if anchors is None:
                continue
            words = word_hashes(text)
            at = np.flatnonzero(np.isin(window_anchors(words), np.asarray(anchors)))
            yield window_hashes(words, WINDOW_WORDS).view(np.int64)[at], doc, key, at.astype(np.int32)

    for batch in batches:
        yield from _emit(found(batch), ("run", "id", "row_key", "at"))


@F.pandas_udf(_KEPT)
def _without(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
    """Drop the words under the windows that start at the given places; join the rest by one space."""
    out = []
    for text, at in zip(texts, repeats):
        words = (text or "").encode("utf-8", "surrogatepass").split()
        n = len(words)
        if at is not None and len(at):
            edges = np.zeros(n + 1, np.int64)
            np.add.at(edges, np.asarray(at), 1)
            np.add.at(edges, np.asarray(at) + WINDOW_WORDS, -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:n]) == 0)]
        out.append((b" ".join(words).decode("utf-8", "surrogatepass"), n, n - len(words)))
    return pd.DataFrame(out, columns=_KEPT.names)


def repeated_windows(texts: DataFrame) -> DataFrame:
    """(id, row_key, starts): where the windows begin that a smaller id also has.

    Takes id, row_key and text, and any other columns. The documents are joined
    with their anchors exactly as they are with the result later, all columns
    and a left join, so that Spark shuffles the texts once for both.
    """
    kind = texts.schema["id"].dataType.simpleString()
    named = texts.where("id is not null").select("id", "row_key", "text")
    anchors = staged(named.mapInPandas(_anchor_rows, f"anchor long, id {kind}, row_key long"), "passage-anchors")
    shared = anchors.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    hints = anchors.join(shared.select("anchor"), "anchor").groupBy("id", "row_key").agg(F.collect_set("anchor").alias("anchors"))
    windows = texts.join(hints, ["id", "row_key"], "left").mapInPandas(
        _window_rows, f"run long, id {kind}, row_key long, at int"
    )
    first = windows.groupBy("run").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    return (
        windows.join(first.select("run", "low"), "run")
        .where("id > low")
        .groupBy("id", "row_key")
        .agg(F.collect_set("at").alias("starts"))
    )


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`docs` with kept_text, n_words and n_removed (columns of these names are replaced).

    kept_text holds the words that stay, joined by one space; n_words counts
    all words. Words are runs of characters other than 0x20 and 0x09-0x0D. A
    null text has no words and an empty kept_text. Rows that repeat an id never
    count as earlier than one another. Rows without an id keep all their words
    and are not compared.
    """
    bound_batches(docs.sparkSession)
    keep = [c for c in docs.columns if c not in _KEPT.names]
    # Working names of their own, so that no column of the input can clash with them.
    names = {id_column: "id", text_column: "text"}
    source = {c: names.get(c, f"column_{i}") for i, c in enumerate(keep)}
    texts = docs.select(*[col(c).alias(name) for c, name in source.items()]).withColumn("row_key", F.xxhash64("text"))
    return (
        texts.join(repeated_windows(texts), ["id", "row_key"], "left")
        .withColumn("kept", _without("text", "starts"))
        .select(*[F.col(name).alias(c) for c, name in source.items()], "kept.*")
    )
