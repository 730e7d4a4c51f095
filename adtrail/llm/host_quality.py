"""Quality rules for documents and, through them, for the hosts they come from.

Each document is judged by its own text first: it fails with too few words or
with too many words inside repeated eight-word runs. The failures are then
summed per host. A host's failure rate is shrunk towards the rate of all hosts
by a beta prior fitted to the hosts themselves (method of moments), so a host
with few documents is not condemned by one of them. Documents of a host whose
shrunk rate is above the limit are dropped even if their own text passes.

Everything is column expressions: texts never leave the JVM and are never
shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.llm.columns import GAP, SYMBOL, WORD, col, others, unused
from adtrail.llm.staging import staged

RUN_WORDS = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityLimits:
    """Fewest words, most percent of words in repeated runs, most shrunk failure rate of a host."""

    fewest_words: int = 20
    most_repeat_percent: int = 30
    most_host_failures: float = 0.5


def _let(value: Column, body) -> Column:
    """body(value) with `value` computed once."""
    return F.transform(F.array(value), body)[0]


def _beside(values: Column, distance: int) -> Column:
    """Each value hashed with the one `distance` places on, where there is one."""
    on = F.slice(values, distance + 1, F.greatest(F.size(values) - distance, F.lit(0)))
    here = F.slice(values, 1, F.size(on))
    return F.zip_with(here, on, lambda a, b: F.xxhash64(a, b))


def _covered(runs: Column) -> Column:
    """Words under the runs whose hash occurs again in the text."""
    placed = F.array_sort(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))

    def repeated(rows: Column) -> Column:
        last = F.size(rows) - 1
        again = F.filter(
            rows,
            lambda r, i: ((i > 0) & (r["run"] == F.get(rows, i - 1)["run"])) | ((i < last) & (r["run"] == F.get(rows, i + 1)["run"])),
        )
        return F.array_sort(F.transform(again, lambda r: r["at"]))

    def union(starts: Column) -> Column:
        # A run adds the words that the next run does not cover anyway.
        return F.aggregate(
            F.zip_with(starts, F.slice(starts, 2, F.size(starts)), lambda a, b: F.coalesce(F.least(b - a, F.lit(RUN_WORDS)), F.lit(RUN_WORDS))),
            F.lit(0),
            lambda total, n: total + n,
        )

    return _let(_let(placed, repeated), union)


def repeat_words(words: Column) -> Column:
    """Words inside eight-word runs that occur twice or more in the text."""
    hashed = F.transform(words, lambda word: F.xxhash64(word))
    runs = _let(hashed, lambda h: _let(_beside(h, 1), lambda two: _let(_beside(two, 2), lambda four: _beside(four, 4))))
    return _let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0)).otherwise(_covered(r)))


def measure(docs: DataFrame, text_column: str = "text", limits: QualityLimits = QualityLimits()) -> DataFrame:
    """`docs` with the measures of each text and base_failed. A null text counts as empty."""
    words, text = unused(docs, "words"), F.coalesce(col(text_column), F.lit(""))
    split = docs.withColumn(words, F.filter(F.split(text, GAP), lambda w: w != ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    made = {
        "n_words": F.size(words),
        "word_chars": F.char_length(F.array_join(words, "")),
        "n_symbols": F.char_length(text) - F.char_length(F.regexp_replace(text, SYMBOL, "")),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": repeat_words(F.col(words)),
    }
    keep = others(docs, *MEASURES, "base_failed")
    counted = split.select(*keep, *[made[m].cast("long").alias(m) for m in MEASURES])
    failed = (F.col("n_words") < limits.fewest_words) | (
        100 * F.col("n_repeat_words") > limits.most_repeat_percent * F.col("n_words")
    )
    return counted.withColumn("base_failed", failed)


def failing_hosts(measured: DataFrame, host_column: str = "source", limits: QualityLimits = QualityLimits()) -> DataFrame:
    """host, documents, failures and shrunk rate of the hosts above the limit.

    The prior's mean is the hosts' mean rate and its strength follows from how
    far the rates spread; hosts that do not differ get the strongest prior.
    Documents without a host belong to none.
    """
    hosts = (
        measured.where(col(host_column).isNotNull())
        .groupBy(col(host_column).alias("host"))
        .agg(F.count("*").alias("documents"), F.sum(F.col("base_failed").cast("long")).alias("failures"))
    )
    rate = F.col("failures") / F.col("documents")
    spread = hosts.agg(
        F.avg(rate).alias("mean"), F.var_pop(rate).alias("variance"), F.avg(1 / F.col("documents")).alias("noise")
    )
    # A host's rate varies by its own binomial noise besides the true spread between hosts.
    own = F.col("mean") * (1 - F.col("mean"))
    between = F.greatest(F.col("variance") - own * F.col("noise"), own * 1e-3, F.lit(1e-12))
    prior = spread.select("mean", F.greatest(own / between - 1, F.lit(0.01)).alias("strength"))
    shrunk = (F.col("failures") + F.col("mean") * F.col("strength")) / (F.col("documents") + F.col("strength"))
    return (
        hosts.join(F.broadcast(prior))
        .select("host", "documents", "failures", shrunk.alias("rate"))
        .where(F.col("rate") > limits.most_host_failures)
    )


def with_verdicts(measured: DataFrame, bad_hosts: DataFrame, host_column: str = "source") -> DataFrame:
    """`measured` with kept: the document passes itself and its host is not among the failing ones."""
    bad = unused(measured, "bad_host")
    joined = measured.join(bad_hosts.select(F.col("host").alias(bad)), col(host_column) == F.col(bad), "left")
    return joined.select(*others(measured, "kept"), (~F.col("base_failed") & F.col(bad).isNull()).alias("kept"))


def good_documents(
    docs: DataFrame, text_column: str = "text", host_column: str = "source", limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """The rows of `docs` that are kept, with the same columns.

    The host table is built from a narrow pass and written once; its known
    size lets the planner send it to the texts where it is small.
    """
    narrow = docs.select(col(host_column).alias("host"), col(text_column).alias("text"))
    failed = measure(narrow, limits=limits).select("host", "base_failed")
    bad_hosts = staged(failing_hosts(failed, "host", limits), "failing-hosts")
    row = docs.select(F.struct(*others(docs)).alias("row"), col(host_column).alias("host"), col(text_column).alias("text"))
    judged = with_verdicts(measure(row, limits=limits), bad_hosts, "host")
    return judged.where("kept").select("row.*")
