"""Document operators against plain readings of their rules. All texts are made up for the tests."""

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtrail.llm import host_quality, language_id, near_dedup, passage_dedup, shard_table, source_mix
from adtrail.llm.wordhash import window_hashes, word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, grp string, `row.key` int"


def invented(n=90, seed=1):
    """Texts with exact and near copies, shared passages, repeats, blanks, nulls and one very long text."""
    rnd = random.Random(seed)
    new = lambda k: [f"w{rnd.randrange(5000)}" for _ in range(k)]
    base, shared = new(120), new(70)
    texts = [None, "", " \n\t ", "one", "One", "a b c d e", "a b c d e f", "x " * 400, " ".join(new(60_000))]
    for i in range(n):
        words = new(rnd.randrange(5, 150))
        if i % 5 == 0:
            words = list(base)
            for _ in range(i % 7):
                words[rnd.randrange(len(words))] = "changed"
        elif i % 5 == 1:
            words[3:3] = shared[: 50 + i % 20]
        elif i % 5 == 2:
            words = words[:30] * 2
        texts.append(rnd.choice([" ", "\n", " \x0b"]).join(words) + rnd.choice(["", "\nline\nline", " #$ é ß"]))
    texts += texts[10:16]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 11 == 0 else f"s{i % 4}", "g", i) for i, t in enumerate(invented())]
    rows += [(None, "no id " * 30, None, None, None, None), rows[12], rows[12]]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_word_hashes_do_not_depend_on_place():
    a, b = word_hashes("x yy  zz yy"), word_hashes("yy\nx")
    assert a[1] == a[3] == b[0] and a[0] == b[1] and len(set(a.tolist())) == 3
    long = "ab " * 900_000
    assert len(np.unique(window_hashes(word_hashes(long + "c"), 3))) == 2


def test_near_duplicates_match_all_pairs(docs, empty):
    got = near_dedup.near_duplicate_groups(docs)
    texts = {r["doc_id"]: r["text"] for r in docs.collect() if r["doc_id"] is not None}
    sets = {}
    for i, text in texts.items():
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        size = min(5, len(words))
        sets[i] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set()
    group = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(group)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    rows = by_id(got)
    assert got.count() == docs.count()
    assert {i: (r["component_id"], r["n_shingles"]) for i, r in rows.items() if i is not None} == {i: (group[i], len(sets[i])) for i in sets}
    assert all(r["kept"] == (r["component_id"] == i) for i, r in rows.items())
    assert near_dedup.near_duplicate_groups(empty).count() == 0


def test_odd_sketches_estimate_similarity():
    rng = np.random.default_rng(0)
    for wanted in (0.6, 0.75, 0.9):
        apart = []
        for _ in range(20):
            x = np.unique(rng.integers(0, 1 << 63, 1000).astype(np.uint64))
            cut = int(len(x) * (1 - wanted) / 2)
            pair = np.array([near_dedup.minhashes(x[cut:]), near_dedup.minhashes(x[: len(x) - cut])])
            a, b = near_dedup.odd_sketches(pair)
            bits = np.bitwise_count(a ^ b).sum()
            n, k = near_dedup.SKETCH_BITS, near_dedup.SAMPLES
            apart.append(1 + n / (4 * k) * np.log(1 - 2 * bits / n))
        assert abs(np.mean(apart) - wanted) < 0.03


def test_sketches_keep_pairs_at_the_threshold():
    rng, lost = np.random.default_rng(1), 0
    for _ in range(20):
        a, other = rng.integers(0, 1 << 63, (2, 2000, near_dedup.SAMPLES)).astype(np.uint64)
        b = np.where(rng.random(a.shape) < near_dedup.THRESHOLD_PERCENT / 100, a, other)
        apart = np.bitwise_count(near_dedup.odd_sketches(a) ^ near_dedup.odd_sketches(b)).sum(1)
        lost += (apart > near_dedup.SKETCH_MOST_APART).sum()
    assert lost == 0


def test_repeated_passages_match_a_plain_replay(docs, empty):
    got = passage_dedup.remove_repeated_passages(docs)
    assert got.columns == [*docs.columns, "kept_text", "n_words", "n_removed"] and got.count() == docs.count()
    rows, first = by_id(got), {}
    for row in sorted({(r["doc_id"], r["text"] or "") for r in docs.collect() if r["doc_id"] is not None}):
        words = WORD.findall(row[1])
        covered = [False] * len(words)
        runs = [tuple(words[k : k + 50]) for k in range(len(words) - 49)] if len(words) < 5000 else []
        for k, run in enumerate(runs):
            if first.setdefault(run, row[0]) < row[0]:
                covered[k : k + 50] = [True] * 50
        kept = " ".join(w for w, c in zip(words, covered) if not c)
        found = rows[row[0]]
        assert (found["n_words"], found["n_removed"], found["kept_text"]) == (len(words), sum(covered), kept)
    assert sum(r["n_removed"] for r in rows.values()) > 0 and rows[None]["n_removed"] == 0
    assert passage_dedup.remove_repeated_passages(empty).count() == 0


def test_quality_measures_match_a_plain_count(docs, empty):
    for r in host_quality.measure(docs).collect():
        text = r["text"] or ""
        words, covered = WORD.findall(text), set()
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen = collections.Counter(runs)
        for i, run in enumerate(runs):
            if seen[run] > 1:
                covered.update(range(i, i + 8))
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(r[m] for m in host_quality.MEASURES) == want
        assert r["base_failed"] == (want[0] < 20 or 100 * want[4] > 30 * want[0])
    good = host_quality.good_documents(docs)
    assert good.columns == docs.columns and 0 < good.count() < docs.count()
    assert host_quality.good_documents(empty).count() == 0


def test_one_bad_host_is_dropped_and_a_small_one_is_not(spark):
    rows = [(f"h{h}", h == 0 and i < 95 or i < 5) for h in range(10) for i in range(100)] + [("small", True)]
    measured = spark.createDataFrame(rows, "source string, base_failed boolean")
    bad = host_quality.failing_hosts(measured)
    assert {"h0"} <= {r["host"] for r in bad.collect()} <= {"h0", "small"}
    kept = host_quality.with_verdicts(measured, bad).groupBy("source").agg(F.sum(F.col("kept").cast("int")).alias("n")).collect()
    assert {r["source"]: r["n"] for r in kept if r["source"] != "small"} == {f"h{h}": 95 * (h > 0) for h in range(10)}


def test_targets_settle_and_the_mix_meets_them(spark, docs, empty):
    sizes = {"a": 100, "b": 1000, "c": 1000, "d": 40, None: 300}
    made = source_mix.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    got = {r["source"]: r["target"] for r in made.collect()}
    budget, weight, target = 1.5 * sum(sizes.values()), dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2])), {}
    while len(target) < len(sizes):  # share by weight, fix those above their limit, share again
        level = (budget - sum(target.values())) / sum(w for s, w in weight.items() if s not in target)
        above = {s: 2.0 * n for s, n in sizes.items() if s not in target and level * weight[s] > 2 * n}
        target |= above or {s: level * w for s, w in weight.items() if s not in target}
    assert got == pytest.approx(target)

    many = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.pmod("id", F.lit(3)).cast("string")).alias("source"),
        F.repeat(F.lit("word "), F.pmod("id", F.lit(17)).cast("int")).alias("text"),
    )
    taken = source_mix.mix_sources(many)
    words = {r["source"]: r["n"] for r in taken.groupBy("source").agg(F.sum(source_mix.words_in(F.col("text"))).alias("n")).collect()}
    own = many.groupBy("source").agg(F.sum(source_mix.words_in(F.col("text"))).alias("source_size"))
    for r in source_mix.source_targets(own).collect():
        assert abs(words[r["source"]] - r["target"]) <= 17
    assert taken.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2
    mixed = source_mix.mix_sources(docs)
    assert mixed.columns == docs.columns and sorted(mixed.collect(), key=str) == sorted(source_mix.mix_sources(docs.repartition(7)).collect(), key=str)
    assert source_mix.mix_sources(empty).count() == 0


def test_shards_are_even_and_stay(docs, empty, spark):
    shards = [f"s{i}" for i in range(12)]
    keys = spark.range(20_000).withColumnRenamed("id", "doc_id")
    before = {r["doc_id"]: r["shard"] for r in shard_table.assign_shards(keys, shards, "doc_id").collect()}
    after = {r["doc_id"]: r["shard"] for r in shard_table.assign_shards(keys, shards[:-1], "doc_id").collect()}
    counts = collections.Counter(before.values())
    assert len(counts) == 12 and max(counts.values()) < 1.2 * min(counts.values())
    assert sum(before[k] != after[k] for k in before if before[k] != "s11") < 0.1 * len(before)
    slots = collections.Counter(shard_table.filled_slots([(0, 1), (0, 2), (3, 5)], 11))
    assert sorted(slots.values()) == [3, 4, 4]
    assert shard_table.assign_shards(docs, shards, "doc_id").count() == docs.count()
    assert shard_table.assign_shards(empty, shards, "doc_id").count() == 0


def test_languages_of_held_out_texts(spark, docs, empty):
    rnd = random.Random(2)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["ße", "zu", "rk"], "cc": ["ñi", "os", "ez"]}
    say = lambda lang: " ".join("".join(rnd.choices(parts[lang], k=3)) for _ in range(rnd.randrange(5, 60)))
    rows = [(say(lang), lang) for lang in parts for _ in range(60)]
    model = language_id.fit_language_model(spark.createDataFrame([*rows, (None, "aa"), ("123", "bb"), ("x", None)], "text string, lang string"))
    tests = [(say(lang), lang) for lang in parts for _ in range(30)]
    found = language_id.predict_languages(spark.createDataFrame(tests, "text string, guess string"), model).collect()
    assert sum(r["lang_pred"] == r["guess"] for r in found) >= 0.95 * len(found) and all(0 <= r["score"] <= 1 for r in found)
    assert model.predict(None) == model.predict("12 !") == ("und", 0.0)
    assert (model.weights == 0).mean() > 0.5
    assert language_id.fit_language_model(empty).predict("abc") == ("und", 0.0)


def test_sketch_cuts_are_five_standard_errors_below_the_threshold():
    rng = np.random.default_rng(1)
    for scale, cut in ((1, near_dedup.SKETCH_MOST_APART), (near_dedup.SHARPER, near_dedup.SHARP_MOST_APART)):
        apart = []
        for _ in range(2000):
            pool = rng.integers(0, 2**63, 700, dtype=np.uint64)  # 525 of 700 shared: a similarity of 0.75
            samples = np.array([near_dedup.minhashes(part, scale * near_dedup.SAMPLES) for part in (pool[:612], pool[87:])])
            a, b = near_dedup.odd_sketches(samples)
            apart.append(int(np.bitwise_count(a ^ b).sum()))
        assert np.mean(apart) + 5 * np.std(apart) <= cut
