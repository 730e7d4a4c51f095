"""Near-duplicate documents: MinHash bands propose pairs, odd sketches sift them, full shingle sets decide.

A document's set holds its distinct runs of five words (with fewer words, the
whole sequence). Two documents are linked when their sets' Jaccard similarity
reaches the threshold, and documents that links connect form one group.

Each set gets 384 MinHash samples. 32 bands of 4 samples propose pairs: at a
similarity of 0.75 all bands miss a pair 5 times in a million. All samples are
folded into a parity bitmap, the odd sketch. The number of bits in which
two sketches differ estimates the similarity, most precisely where it is high,
so hopeless pairs go before any text is fetched.

Large groups of copies never meet pair by pair. Equal sets are one class. Each
class is first checked against one class of its buckets, the best estimate
among their smallest members. Only classes that are still in different groups
are then compared within a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from adtrail.llm.columns import col
from adtrail.llm.staging import bound_batches, files_for, staged
from adtrail.llm.wordhash import mixed, window_hashes, word_hashes
from adtrail.operators.components import smallest_reachable

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
BANDS, BAND_ROWS = 32, 4
SAMPLES = 384
SKETCH_BITS = 1024
# Sketches of classes that are still apart have so many times the samples and bits, which halves their error.
SHARPER = 4


def most_apart(samples: int, bits: int, similarity: float) -> int:
    """The number of differing bits that estimates a similarity."""
    return int(bits / 2 * (1 - np.exp(-2 * 2 * samples * (1 - similarity) / bits)))


# Pairs whose sketches estimate less than 0.6, or 0.67 with the sharper ones, are dropped. For a pair at
# the threshold that is five standard errors off, counting both the sampling and bits hit twice.
SKETCH_MOST_APART = most_apart(SAMPLES, SKETCH_BITS, 0.6)
SHARP_MOST_APART = most_apart(SHARPER * SAMPLES, SHARPER * SKETCH_BITS, 0.67)

_SALTS = mixed(np.arange(1, SHARPER * SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct `size`-word runs, A-Z in lower case; empty without a word."""
    words = word_hashes(text, lower_ascii=True)
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def minhashes(shingles: np.ndarray, samples: int = SAMPLES) -> np.ndarray:
    """The smallest value of every sampling function over a set that is not empty."""
    low = np.full(samples, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 2048):
        np.minimum(low, (shingles[at : at + 2048, None] * _SALTS[:samples]).min(0), out=low)
    return low


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One bucket key per document and band from (documents, SAMPLES) MinHash values."""
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None, :], len(samples), 0)
    for row in range(BAND_ROWS):
        keys = mixed(keys * np.uint64(31) + samples[:, row : BANDS * BAND_ROWS : BAND_ROWS])
    return keys


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps: every sample flips one bit. SKETCH_BITS bits for SAMPLES samples, more in proportion."""
    size = SKETCH_BITS * samples.shape[1] // SAMPLES
    bits = mixed(samples + np.arange(samples.shape[1], dtype=np.uint64)) % np.uint64(size)
    cells = bits.astype(np.int64) + np.arange(len(samples))[:, None] * size
    parity = np.bincount(cells.ravel(), minlength=len(samples) * size) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.uint64).reshape(len(samples), -1)


def _described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.iloc[at : at + 1000]
            sets = [shingle_set(text) for text in part["text"]]
            sizes = np.array([len(s) for s in sets], np.int64)
            samples = np.array([minhashes(s) if len(s) else np.zeros(SAMPLES, np.uint64) for s in sets])
            yield pd.DataFrame({
                "id": part["id"].to_numpy(),
                "n_shingles": sizes,
                "sum_a": np.array([s.sum(dtype=np.uint64) for s in sets]).view(np.int64),
                "sum_b": np.array([mixed(s).sum(dtype=np.uint64) for s in sets]).view(np.int64),
                "bands": list(band_keys(samples).view(np.int64)),
                "sketch": list(odd_sketches(samples).view(np.int64)),
            })


def describe_sets(texts: DataFrame) -> DataFrame:
    """Per (id, text) row: set size, two order-free sums that name the set, band keys, odd sketch."""
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(
        _described,
        f"id {kind}, n_shingles long, sum_a long, sum_b long, bands array<long>, sketch array<long>",
    )


def _sharper(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 200):
            part = batch.iloc[at : at + 200]
            samples = np.array([minhashes(shingle_set(text), SHARPER * SAMPLES) for text in part["text"]])
            yield pd.DataFrame({"node": part["id"].to_numpy(), "sketch": list(odd_sketches(samples).view(np.int64))})


def bits_apart(a: str, b: str, bits: int = SKETCH_BITS) -> Column:
    """The number of bits in which two sketch columns differ."""
    words = [F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(bits // 64)]
    return sum(words[1:], words[0])


@F.pandas_udf(BooleanType())
def _similar(a: pd.Series, b: pd.Series) -> pd.Series:
    out, last, left = [], None, None
    for x, y in zip(a, b):
        if left is None or x != last:
            last, left = x, shingle_set(x)
        right = shingle_set(y)
        both = len(np.intersect1d(left, right, assume_unique=True))
        out.append(100 * both >= THRESHOLD_PERCENT * (len(left) + len(right) - both) and both > 0)
    return pd.Series(out, dtype=bool)


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those (node, other) pairs whose full sets are similar enough."""
    own = texts.select(F.col("id").alias("node"), F.col("text").alias("own_text"))
    others = texts.select(F.col("id").alias("other"), F.col("text").alias("other_text"))
    return pairs.join(own, "node").join(others, "other").where(_similar("other_text", "own_text")).select("node", "other")


def _split_buckets(members: DataFrame, groups: DataFrame, texts: DataFrame, files: int) -> DataFrame:
    """Pairs that share a bucket, are in different groups and have close sketches: (node, other).

    In each bucket, the classes outside its smallest group meet all others; a
    bucket of one group, however large, makes no pair. A pair comes only out of
    the first bucket that both are in, and only if the smaller set is large
    enough for the threshold. The classes that meet get sharper sketches, so
    that those which are merely alike do not pair up in numbers. `files` bounds
    those of the table of classes that meet.
    """
    members = members.join(groups.withColumnRenamed("component_id", "grp"), "node", "left")
    members = members.withColumn("grp", F.coalesce("grp", "node"))
    spans = members.groupBy("key").agg(F.min("grp").alias("main"), F.max("grp").alias("most")).where("main < most")
    met = staged(members.join(spans.select("key", "main"), "key"), "near-dedup-apart", files)
    own = texts.join(met.select(F.col("node").alias("id")).distinct(), "id", "left_semi").where(F.col("text").isNotNull())
    kind = texts.schema["id"].dataType.simpleString()
    sharp = staged(own.mapInPandas(_sharper, f"node {kind}, sketch array<long>"), "near-dedup-sharper")
    met = met.join(sharp, "node")
    strays = met.where("grp > main").select("key", "node", "grp", "sketch", "bands", "n_shingles")
    rest = met.select("key", *[F.col(c).alias(f"other_{c}") for c in ("node", "grp", "sketch", "bands", "n_shingles")])
    first_shared = F.array_min(F.array_intersect("bands", "other_bands"))
    small, large = F.least("n_shingles", "other_n_shingles"), F.greatest("n_shingles", "other_n_shingles")
    return (
        strays.join(rest, "key")
        .where(
            (F.col("grp") > F.col("other_grp"))
            & (100 * small >= THRESHOLD_PERCENT * large)
            & (bits_apart("sketch", "other_sketch", SHARPER * SKETCH_BITS) <= SHARP_MOST_APART)
            & (F.col("key") == first_shared)
        )
        .select("node", F.col("other_node").alias("other"))
    )


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of `docs`: the id, n_shingles, component_id and kept.

    component_id is the smallest id of the group and kept marks that document.
    Null texts and texts without a word have an empty set, link with nothing
    and are kept. Rows that repeat an id count as one document, linked where
    any of its texts is, and are kept or dropped together. Rows without an id
    link with nothing, have a null component_id and are kept.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    sets = staged(describe_sets(texts), "near-dedup-sets")
    files = files_for(BANDS * sets.count())
    classes = (
        sets.where("n_shingles > 0 and id is not null")
        .groupBy("n_shingles", "sum_a", "sum_b")
        .agg(F.min("id").alias("node"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    )
    entries = classes.select("node", F.explode("bands").alias("key"))
    shared = entries.groupBy("key").agg(F.min("node").alias("lead"), F.max("node").alias("most")).where("lead < most")
    buckets = staged(entries.join(shared.select("key", "lead"), "key"), "near-dedup-buckets", files)
    sketches = staged(
        classes.select("node", "sketch", "bands", "n_shingles").join(buckets.select("node").distinct(), "node", "left_semi"),
        "near-dedup-sketches",
        files,
    )
    near_texts = staged(
        texts.join(sketches.select(F.col("node").alias("id")), "id", "left_semi"), "near-dedup-texts"
    )

    # Each class against the closest of the smallest classes in its buckets.
    led = buckets.where("node > lead").select("node", "lead").distinct().join(sketches.select("node", "sketch"), "node").join(
        sketches.select(F.col("node").alias("lead"), F.col("sketch").alias("lead_sketch")), "lead"
    )
    first = (
        led.select("node", "lead", bits_apart("sketch", "lead_sketch").alias("apart"))
        .where(F.col("apart") <= SKETCH_MOST_APART)
        .groupBy("node")
        .agg(F.min(F.struct("apart", F.col("lead").alias("other"))).alias("best"))
        .select("node", "best.other")
    )
    groups = smallest_reachable(_verified(first, near_texts))

    # Then every pair of a bucket that is still apart.
    members = buckets.select("key", "node").join(sketches.drop("sketch"), "node")
    apart = staged(_split_buckets(members, groups, near_texts, files).repartition(files), "near-dedup-pairs")
    groups = smallest_reachable(groups.union(_verified(apart, near_texts)))

    named = classes.select("n_shingles", "sum_a", "sum_b", "node").join(groups, "node", "left").select(
        "n_shingles", "sum_a", "sum_b", F.coalesce("component_id", "node").alias("component_id")
    )
    return (
        sets.select("id", "n_shingles", "sum_a", "sum_b")
        .join(named, ["n_shingles", "sum_a", "sum_b"], "left")
        .select(
            F.col("id").alias(id_column),
            "n_shingles",
            F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
        )
        .withColumn("kept", F.col("component_id").eqNullSafe(col(id_column)))
    )
