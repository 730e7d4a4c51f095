"""Near-duplicate vectors by spherical-cap filters.

Directions are spread over the sphere, and a vector falls into the filters of
all directions it is close to. Two vectors of high cosine share such a filter
almost surely, two unrelated ones almost never, so joining on filters leaves
few pairs to verify. Each vector also carries 128 signs of random projections,
which tell most of the other pairs apart before any vector is fetched.

The directions form a random product code: the space is rotated at random and
split in two halves, each half has its own list of random unit vectors, and
every pair of one from each list is a direction. A million directions thus
take two short lists, and the filters of a vector are found by list decoding:
the halves' inner products are sorted, and for each entry of one list all
entries of the other that lift the sum above the limit are read off.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from adtrail.llm.columns import col
from adtrail.llm.staging import staged
from adtrail.operators.components import smallest_reachable

THRESHOLD = 0.9
SIGNS = 128


@dataclass(frozen=True)
class CapCode:
    """Independent codes, directions per half, and the share of pairs exactly at the threshold that meet in a filter.

    How close to its direction a filter reaches follows from these and the size
    of the vectors. More directions keep the filters short for larger tables.
    """

    codes: int = 4
    directions: int = 1024
    recall: float = 0.995
    seed: int = 7

    @functools.lru_cache(16)
    def halves(self, size: int, code: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One code's rotation and two lists of directions for vectors of a size."""
        rng = np.random.default_rng([self.seed, size, code])
        rotation = np.linalg.qr(rng.standard_normal((size, size)))[0]
        lists = []
        for part in (size - size // 2, size // 2):
            rows = rng.standard_normal((self.directions, part))
            lists.append(rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12))
        return rotation, *lists


@functools.lru_cache
def cap_cosine(code: CapCode, size: int, threshold: float) -> float:
    """The cosine from which on a direction's filter holds a vector, for vectors of a size.

    Random pairs at the threshold show up to which cosine both are in one filter
    of a code. A pair is missed only if every code misses it.
    """
    rng = np.random.default_rng([code.seed, size, code.codes])  # no code has this number, so the pairs are new to all
    a, b = rng.standard_normal((2, 2000, size))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b *= np.sqrt(max(0.0, 1 - threshold**2)) / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-12)
    _, first, second = code.halves(size, 0)
    cut, reached = first.shape[1], []
    for x, y in zip(a, threshold * a + b):
        # The best direction for both is made of halves that are good for both.
        (x1, y1), (x2, y2) = (
            both[:, np.argsort(-both.sum(0))[:64]]
            for both in (np.array([x[:cut], y[:cut]]) @ first.T, np.array([x[cut:], y[cut:]]) @ second.T)
        )
        reached.append(np.minimum(x1[:, None] + x2, y1[:, None] + y2).max())
    return float(np.quantile(reached, (1 - code.recall) ** (1 / code.codes)) / np.sqrt(2))


def _decoded(vectors: np.ndarray, code: CapCode, number: int, cosine: float) -> list[np.ndarray]:
    """One code's filters of each unit vector; that of the nearest direction is always among them."""
    rotation, first, second = code.halves(vectors.shape[1], number)
    turned = vectors @ rotation
    left = turned[:, : first.shape[1]] @ first.T
    right = turned[:, first.shape[1] :] @ second.T
    found = []
    for a, b in zip(left, right):
        order = np.argsort(-b)
        limit = min(cosine * np.sqrt(2), a.max() + b[order[0]])
        rows = np.flatnonzero(a + b[order[0]] >= limit)
        reach = np.searchsorted(-b[order], a[rows] - limit, side="right")
        found.append(np.concatenate([(number * code.directions + i) * code.directions + order[:n] for i, n in zip(rows, reach)]))
    return found


def filters_of(vectors: np.ndarray, code: CapCode, threshold: float = THRESHOLD) -> list[np.ndarray]:
    """The filters that hold each unit vector, over all codes."""
    cosine = cap_cosine(code, vectors.shape[1], threshold)
    return [np.concatenate(parts) for parts in zip(*(_decoded(vectors, code, n, cosine) for n in range(code.codes)))]


def signs_of(vectors: np.ndarray, code: CapCode) -> np.ndarray:
    """Two 64-bit numbers per vector: on which side of SIGNS random planes it lies."""
    planes = np.random.default_rng([code.seed, vectors.shape[1], SIGNS]).standard_normal((vectors.shape[1], SIGNS))
    return np.packbits(vectors @ planes > 0, axis=1).view(np.int64)


def most_signs_apart(threshold: float) -> int:
    """How many signs vectors at the threshold differ in, plus five standard errors."""
    share = np.arccos(np.clip(threshold, -1, 1)) / np.pi
    return int(np.ceil(SIGNS * share + 5 * np.sqrt(SIGNS * share * (1 - share))))


def _unpacked(values: pd.Series) -> np.ndarray:
    return np.array([np.frombuffer(v, np.float64) for v in values])


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Usable vectors as double-precision unit vectors; None for the rest."""

    def unit(vector) -> bytes | None:
        if vector is None:
            return None
        values = np.array([np.nan if x is None else x for x in vector], np.float64)
        if not len(values) or not np.isfinite(values).all() or not values.any():
            return None
        values = values / np.abs(values).max()
        return (values / np.linalg.norm(values)).tobytes()

    for batch in batches:
        yield pd.DataFrame({"id": batch["id"], "unit": [unit(v) for v in batch["vector"]]})


@F.pandas_udf(DoubleType())
def _cosine(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(np.einsum("ij,ij->i", _unpacked(a), _unpacked(b)) if len(a) else [], dtype=float)


def close_pairs(classes: DataFrame, code: CapCode = CapCode(), threshold: float = THRESHOLD) -> DataFrame:
    """(a, b) with a < b for the (node, unit) rows whose cosine reaches the threshold."""

    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["unit"].map(len)
            for size, part in batch.groupby(sizes):
                for at in range(0, len(part), 500):
                    rows = part.iloc[at : at + 500]
                    units = _unpacked(rows["unit"])
                    found, signs = filters_of(units, code, threshold), signs_of(units, code)
                    times = [len(f) for f in found]
                    yield pd.DataFrame({
                        "size": size,
                        "cap": np.concatenate(found),
                        "node": np.repeat(rows["node"].to_numpy(), times),
                        "signs": np.repeat(signs[:, 0], times),
                        "more_signs": np.repeat(signs[:, 1], times),
                    })

    kind = classes.schema["node"].dataType.simpleString()
    caps = staged(classes.mapInPandas(decoded, f"size int, cap long, node {kind}, signs long, more_signs long"), "vector-caps")
    a, b = caps.alias("a"), caps.alias("b")
    apart = F.expr("bit_count(a.signs ^ b.signs) + bit_count(a.more_signs ^ b.more_signs)")
    pairs = (
        a.join(b, F.expr("a.size = b.size and a.cap = b.cap and a.node < b.node") & (apart <= most_signs_apart(threshold)))
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
        .distinct()
    )
    left = classes.select(F.col("node").alias("a"), F.col("unit").alias("unit_a"))
    right = classes.select(F.col("node").alias("b"), F.col("unit").alias("unit_b"))
    return pairs.join(left, "a").join(right, "b").where(_cosine("unit_a", "unit_b") >= threshold).select("a", "b")


def near_vector_groups(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    code: CapCode = CapCode(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """One row per vector: its id, n_links, component_id and kept.

    n_links counts the other vectors linked with this one, component_id is the
    smallest id that links reach, and kept marks the vector of that id. Vectors
    of one direction are one class and never meet pair by pair. Null, empty and
    zero vectors and those with a null or non-finite component link with
    nothing, nor do vectors of different sizes or rows without an id. Rows that
    repeat an id each count as a vector.
    """
    kind = vectors.schema[id_column].dataType.simpleString()
    units = staged(
        vectors.select(col(id_column).alias("id"), col(vector_column).alias("vector")).mapInPandas(_packed, f"id {kind}, unit binary"),
        "vector-units",
    )
    classes = units.where("unit is not null and id is not null").groupBy("unit").agg(F.min("id").alias("node"), F.count("*").alias("members"))
    links = staged(close_pairs(classes.select("node", "unit"), code, threshold), "vector-links")
    both = links.union(links.select("b", "a"))
    sizes = classes.groupBy("node").agg(F.sum("members").alias("members"))
    near = both.join(sizes.select(F.col("node").alias("b"), "members"), "b").groupBy(F.col("a").alias("node")).agg(F.sum("members").alias("linked"))
    named = (
        classes.join(near, "node", "left")
        .join(smallest_reachable(links), "node", "left")
        .select(
            "unit",
            (F.col("members") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "node").alias("component_id"),
        )
    )
    linked = F.col("id").isNotNull()
    return (
        units.join(named, "unit", "left")
        .select(
            F.col("id").alias(id_column),
            F.when(linked, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
            F.when(linked, F.coalesce("component_id", "id")).alias("component_id"),
        )
        .withColumn("kept", F.col("component_id").eqNullSafe(col(id_column)))
    )
