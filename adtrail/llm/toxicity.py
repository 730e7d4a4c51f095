"""Toxicity by compression distance: which of two zstandard dictionaries shortens a text's windows more.

A window is the seven characters from a word's leading space on. One dictionary
is trained on windows typical of toxic texts, the other on ordinary windows.
Toxic language shows in windows that the toxic dictionary compresses shorter by
some bytes. Texts that had no part in the dictionaries tell how many bytes to
ask for and how a text's number of such windows becomes a probability.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm.columns import col, others
from adtrail.llm.staging import bound_batches, staged

WINDOW = re.compile(r"(?=( [^ ].{0,5}))", re.DOTALL)
CUTS = (2, 3, 4, 5, 6)
REMEMBERED_WINDOWS = 400_000


@dataclass(frozen=True)
class ToxicitySettings:
    """Sizes of the dictionaries and bounds of what the driver gets to fit them.

    At most `most_texts` labelled texts of each kind are learned from, and at most
    `most_windows` windows of each kind become training samples. A window is
    typical of toxic texts if at least three and a `toxic_share` of them have it
    and that share is `contrast` times the one among ordinary texts.
    """

    toxic_bytes: int = 2048
    ordinary_bytes: int = 16384
    most_windows: int = 50_000
    most_texts: int = 20_000
    toxic_share: float = 0.01
    contrast: float = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries (empty if nothing could be learned), the bytes to gain, and the score's weights."""

    toxic: bytes = b""
    ordinary: bytes = b""
    cut: int = CUTS[0]
    weights: tuple[float, float, float] = (-30.0, 0.0, 0.0)


def windows(text: str | None) -> list[str]:
    """The window of every word, in lower case with white space as one space."""
    return WINDOW.findall(" " + " ".join((text or "").lower().split()) + " ")


def _sample(window: str) -> bytes:
    # Twice, as zstandard stores inputs of under eight bytes as they are.
    return window.encode("utf-8", "surrogatepass") * 2


def train_dictionary(counts: list[tuple[str, int]], size: int) -> bytes:
    """A dictionary of at most `size` bytes for windows with their weights; empty without windows."""
    samples = [_sample(w) for w, n in counts for _ in range(min(20, n))]
    if not samples:
        return b""
    # The trainer asks for several times as many bytes of samples as of dictionary.
    samples *= 1 + 10 * size // sum(map(len, samples))
    return zstandard.train_dictionary(size, samples, k=14, d=6, f=20, steps=1).as_bytes()


def _compressed_size(dictionary: bytes) -> Callable[[str], int]:
    settings = zstandard.ZstdCompressionParameters.from_level(
        19, source_size=64, dict_size=len(dictionary), format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=0, write_dict_id=0, write_checksum=0,
    )
    loaded = zstandard.ZstdCompressionDict(dictionary)
    loaded.precompute_compress(compression_params=settings)
    compress = zstandard.ZstdCompressor(compression_params=settings, dict_data=loaded).compress
    return lambda window: len(compress(_sample(window)))


@functools.lru_cache(2)
def _gain(toxic: bytes, ordinary: bytes) -> Callable[[str], int]:
    """How many bytes shorter the toxic dictionary makes a window; made once per Python process."""
    if not toxic or not ordinary:
        return lambda window: 0
    a, b = _compressed_size(toxic), _compressed_size(ordinary)
    return functools.lru_cache(REMEMBERED_WINDOWS)(lambda window: b(window) - a(window))


def gains(text: str | None, model: ToxicityModel) -> list[int]:
    """The number of windows, and of those that gain at least 2, 3, 4, 5 and 6 bytes."""
    gain, reached = _gain(model.toxic, model.ordinary), Counter()
    found = Counter(windows(text))
    for window, n in found.items():
        reached[min(gain(window), CUTS[-1])] += n
    return [found.total(), *(sum(n for g, n in reached.items() if g >= cut) for cut in CUTS)]


def _features(counts: np.ndarray, cut: int) -> np.ndarray:
    marked, total = counts[:, 1 + CUTS.index(cut)], counts[:, 0]
    return np.column_stack([np.ones(len(counts)), np.log1p(marked), marked / np.sqrt(total + 10)])


def _probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))


def _fitted(features: np.ndarray, toxic: np.ndarray) -> tuple[float, np.ndarray]:
    """Log-likelihood and weights of a logistic regression with a slight ridge, by Newton steps."""
    weights, ridge = np.zeros(features.shape[1]), np.diag([1e-6, 0.1, 0.1])
    for _ in range(30):
        p = _probability(features, weights)
        slope = features.T @ (toxic - p) - ridge @ weights
        weights += np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + ridge, slope)
    p = np.clip(_probability(features, weights), 1e-9, 1 - 1e-9)
    return float(np.log(np.where(toxic, p, 1 - p)).sum()), weights


def _told_apart(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text's distinct windows under a key that copies share, near copies mostly too."""
    for batch in batches:
        found = [sorted(set(windows(text))) for text in batch["text"]]
        keys = [hash(tuple(np.sort(pd.util.hash_array(np.array(w, object)))[:4])) if w else 0 for w in found]
        yield pd.DataFrame({"key": np.array(keys, np.int64), "toxic": batch["toxic"], "windows": found})


def _drawn(labels: DataFrame, most: int) -> DataFrame:
    """(id, toxic) of at most `most` ids of each label, by a hash of the id. An id with both labels counts as toxic."""
    marks = labels.toDF("id", "toxic").where("id is not null and toxic in (0, 1)").groupBy("id").agg(F.max("toxic").cast("int").alias("toxic"))
    order = F.xxhash64(F.col("id").cast("string"))
    parts = [marks.where(F.col("toxic") == label).orderBy(order, "id").limit(most) for label in (0, 1)]
    return staged(parts[0].union(parts[1]), "toxicity-labels")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Learn from the `docs` whose id has a label in `labels` (id, label): 1 is toxic, 0 is not, others are ignored.

    The windows of the drawn texts are counted in Spark, copies once. Three
    quarters of the texts make the dictionaries, the others calibrate the score.
    Without examples of both kinds every score is 0.
    """
    bound_batches(docs.sparkSession)
    # The settings bound the drawn ids, so they can go to every executor and the texts stay where they are.
    drawn = F.broadcast(_drawn(labels, settings.most_texts))
    texts = docs.select(col(id_column).alias("id"), F.coalesce(col(text_column), F.lit("")).alias("text")).join(drawn, "id").drop("id")
    apart = texts.mapInPandas(_told_apart, "key long, toxic int, windows array<string>")
    kept = apart.groupBy("key").agg(F.max(F.struct("toxic", "windows")).alias("one")).select("key", "one.*")
    kept = staged(kept.where(F.pmod("key", F.lit(4)) != 0), "toxicity-windows")
    sizes = {row["toxic"]: row["n"] for row in kept.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicityModel()
    counts = (
        kept.select("toxic", F.explode("windows").alias("window"))
        .groupBy("window")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
        .withColumn("ratio", F.col("bad") / sizes[1] / ((F.col("good") + 1) / sizes[0]))
    )
    counts = staged(counts, "toxicity-counts")
    fewest = max(3.0, settings.toxic_share * sizes[1])
    typical = counts.where((F.col("bad") >= fewest) & (F.col("ratio") > settings.contrast))

    def commonest(rows: DataFrame, count: str) -> list[tuple[str, int]]:
        top = rows.orderBy(F.desc(count), "window").limit(settings.most_windows).select("window", count)
        return [(w, int(n)) for w, n in top.collect()]

    toxic = train_dictionary(commonest(typical, "bad"), settings.toxic_bytes)
    ordinary = train_dictionary(commonest(counts.where("good > 0 and ratio <= 2"), "good"), settings.ordinary_bytes)
    model = ToxicityModel(toxic, ordinary)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            told = next(_told_apart(iter([batch])))
            new = (told["key"] % 4 == 0).to_numpy()
            yield pd.DataFrame({
                "key": told["key"][new], "toxic": told["toxic"][new], "counts": [gains(t, model) for t in batch["text"][new]],
            })

    rest = texts.mapInPandas(counted, "key long, toxic int, counts array<long>").groupBy("key").agg(
        F.max(F.struct("toxic", "counts")).alias("one")
    )
    rows = rest.select("one.*").collect()
    truth = np.array([row["toxic"] for row in rows], bool)
    if truth.all() or not truth.any():
        return ToxicityModel()
    seen = np.array([row["counts"] for row in rows], float)
    fits = {cut: _fitted(_features(seen, cut), truth) for cut in CUTS}
    best = max(CUTS, key=lambda cut: fits[cut][0])
    return ToxicityModel(toxic, ordinary, best, tuple(map(float, fits[best][1])))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """`docs` with score, the probability of being toxic, and predicted, 1 from a score of 0.5 on.

    A null text counts as empty and gets the score of a text without toxic
    windows. Existing columns of these names are replaced; the text is dropped.
    """
    bound_batches(docs.sparkSession)

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype=float)
        counts = np.array([gains(text, model) for text in texts], float)
        return pd.Series(_probability(_features(counts, model.cut), np.array(model.weights)))

    scored = docs.select(*others(docs, "score", "predicted", text_column), probability(col(text_column)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
