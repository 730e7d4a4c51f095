"""Language identification: sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors over hashed runs of one to three letters. The
weights are learned by follow-the-regularised-leader with an elastic-net
penalty, which keeps most of them at zero, and the scores are then calibrated
by one temperature, so that a score of 0.9 is right about nine times in ten.

The classifier is fitted on at most `most_examples` labelled texts, drawn
evenly over the languages by a hash; the document frequencies behind the IDF
are counted over all labelled texts in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from adtrail.llm.columns import col, others, unused

UNDETERMINED = "und"
BUCKETS = 1 << 15
MOST_EXAMPLES = 4000

_PREDICTION = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])
_LETTER = np.array([chr(c).isalpha() for c in range(0x110000)])
_BLOCK = 1 << 20


def _letters(text: str | None) -> np.ndarray:
    """Code points of the lower-cased text; every run of other characters is one 0."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_LETTER[codes], codes, 0)
    return codes[(codes != 0) | (np.diff(codes, prepend=1) != 0)].astype(np.uint64)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """How often each hashed run of one to three letters occurs; None if the text has no letter."""
    codes = _letters(text)
    if not codes.any():
        return None
    counts = np.zeros(BUCKETS)
    for at in range(0, len(codes), _BLOCK):
        block = codes[at : at + _BLOCK + 2]
        key = np.zeros(len(block), np.uint64)
        for size in range(1, 4):
            key = (key[: len(block) - size + 1] * np.uint64(0x100000001B3) + block[size - 1 :] + np.uint64(size)) * np.uint64(
                0x9E3779B97F4A7C15
            )
            new = key[: min(len(key), _BLOCK)]
            counts += np.bincount((new >> np.uint64(49)).astype(np.int64), minlength=BUCKETS)
    return counts


def _vector(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = np.log1p(counts) * idf
    return weights / max(np.linalg.norm(weights), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def follow_the_leader(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_labels: int,
    passes: int = 4,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.1,
) -> np.ndarray:
    """Weights (BUCKETS, n_labels) by FTRL with per-coordinate rates; l1 holds small ones at exactly zero."""
    z, n = np.zeros((BUCKETS, n_labels)), np.zeros((BUCKETS, n_labels))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)

    for seed in range(passes):
        for i in np.random.default_rng(seed).permutation(len(vectors)):
            at, values = vectors[i]
            w = weights(z[at], n[at])
            error = _softmax(values @ w)
            error[labels[i]] -= 1
            step = values[:, None] * error
            more = n[at] + step * step
            z[at] += step - (np.sqrt(more) - np.sqrt(n[at])) / alpha * w
            n[at] = more
    return weights(z, n)


def best_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which held-back labels are most likely."""
    if not len(labels):
        return 1.0
    choices = np.geomspace(0.02, 20, 121)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


@dataclass(frozen=True)
class LanguageModel:
    """Learned labels, IDF, weights and temperature. Without a label every text is undetermined."""

    labels: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        counts = ngram_counts(text)
        if counts is None or not self.labels:
            return UNDETERMINED, 0.0
        odds = _softmax(_vector(counts, self.idf) @ self.weights / self.temperature)
        return self.labels[int(odds.argmax())], float(odds.max())


def _frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many of a task's texts hold each n-gram; bucket -1 counts the texts."""
    seen, texts = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        for text in batch["text"]:
            counts = ngram_counts(text)
            if counts is not None:
                seen += counts > 0
                texts += 1
    yield pd.DataFrame({"bucket": np.arange(-1, BUCKETS), "n": np.concatenate([[texts], seen])})


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, lang, order in zip(batch["text"], batch["lang"], batch["order"]):
            counts = ngram_counts(text)
            if counts is not None:
                at = np.flatnonzero(counts)
                rows.append((order, lang, at.astype(np.int32).tobytes(), counts[at].astype(np.float32).tobytes()))
        yield pd.DataFrame(rows, columns=["order", "lang", "at", "counts"])


def fit_language_model(labelled: DataFrame, most_examples: int = MOST_EXAMPLES) -> LanguageModel:
    """Learn from the text and lang columns. Rows with a null lang, or without a letter, teach nothing."""
    labelled = labelled.select("text", "lang").where("lang is not null")
    frequency = labelled.select("text").mapInPandas(_frequencies, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    seen = frequency.toPandas().set_index("bucket")["n"].reindex(range(-1, BUCKETS), fill_value=0).to_numpy()
    idf = np.log((1 + seen[0]) / (1 + seen[1:])) + 1

    # Copies count and are drawn once, so that a language of few texts in many copies is learned too.
    distinct = labelled.select("lang", F.xxhash64("text")).distinct()
    sizes = {row["lang"]: row["count"] for row in distinct.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], idf, np.zeros((BUCKETS, 0)), 1.0)
    share = most_examples / len(sizes)
    part = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(min(1.0, share / n))) for lang, n in sizes.items()])
    order = F.xxhash64("text")
    drawn = labelled.withColumn("order", order).where(F.pmod(order, F.lit(1_000_003)) < part * 1_000_003).dropDuplicates(["order"])
    sample = drawn.mapInPandas(_examples, "order long, lang string, at binary, counts binary").toPandas()
    sample = sample.drop_duplicates("order").sort_values("order")

    labels = sorted(sample["lang"].unique())
    if not labels:
        return LanguageModel([], idf, np.zeros((BUCKETS, 0)), 1.0)
    answers = np.array([labels.index(lang) for lang in sample["lang"]], np.int64)
    vectors = []
    for at, counts in zip(sample["at"], sample["counts"]):
        at = np.frombuffer(at, np.int32)
        values = np.log1p(np.frombuffer(counts, np.float32).astype(float)) * idf[at]
        vectors.append((at, values / np.linalg.norm(values)))
    held = np.arange(len(vectors)) % 5 == 4
    weights = follow_the_leader([v for v, h in zip(vectors, held) if not h], answers[~held], len(labels))
    scores = np.array([v @ weights[at] for (at, v), h in zip(vectors, held) if h]).reshape(-1, len(labels))
    return LanguageModel(labels, idf, weights, best_temperature(scores, answers[held]))


def predict_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """`docs` with lang_pred and score, the calibrated probability of that language.

    A null text and one without a letter get 'und' and score 0. Existing
    columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=_PREDICTION.names)

    keep, guess = others(docs, *_PREDICTION.names), unused(docs, "guess")
    made = F.pandas_udf(predict, _PREDICTION)(col(text_column))
    return docs.select(*keep, made.alias(guess)).select(*keep, f"{guess}.*")
