"""Toxicity scores: accuracy on texts never learned from, and odd tables. All texts are made up for the tests."""

import random

import pytest

from adtrail.llm.toxicity import ToxicityModel, fit_toxicity_model, gains, score_toxicity, windows

SCHEMA = "doc_id long, text string, Score string, other int"
RUDE = ["grumblewort", "Snarkfiend", "vexlout"]


@pytest.fixture(scope="module")
def labelled():
    """Texts of syllables; a third have rude words, and one ordinary text has 150 copies."""
    rnd = random.Random(2)
    syllables = ["ba", "ke", "lo", "mi", "ru", "ta", "ven", "sor"]
    rows, labels = [], []
    for i in range(900):
        words = ["".join(rnd.choices(syllables, k=rnd.randrange(1, 4))) for _ in range(rnd.randrange(10, 80))]
        toxic = i % 3 == 0
        for _ in range(3 * toxic):
            words.insert(rnd.randrange(len(words)), rnd.choice(RUDE))
        rows.append((i, " ".join(words), "x", i))
        labels.append((i, int(toxic)))
    rows += [(1000 + i, rows[1][1], "x", i) for i in range(150)]
    return rows, labels + [(1000 + i, 0) for i in range(150)] + [(5000, 1), (None, 1), (3, None), (4, 7)]


def test_held_out_texts_are_told_apart(spark, labelled):
    docs, labels = (spark.createDataFrame(r, s) for r, s in zip(labelled, (SCHEMA, "doc_id long, toxic int")))
    model = fit_toxicity_model(docs.where("doc_id % 5 != 0"), labels)
    assert len(model.toxic) and len(model.ordinary)
    found = {r["doc_id"]: r for r in score_toxicity(docs, model).collect()}
    unseen = [i for i in range(0, 900, 5)]
    right = sum(found[i]["predicted"] == (i % 3 == 0) for i in unseen)
    assert right >= 0.95 * len(unseen)
    assert len({found[1000 + i]["score"] for i in range(150)} | {found[1]["score"]}) == 1
    odd = spark.createDataFrame([(1, None, "a", 1), (1, "", "b", 2), (None, " \t\n", "c", 3), (2, "Vexlout! " * 50_000, None, None)], SCHEMA)
    rows = score_toxicity(odd, model).orderBy("other").collect()
    assert rows[0]["predicted"] == 1 and rows[0]["doc_id"] == 2
    assert len({r["score"] for r in rows[1:]}) == 1 and rows[1]["predicted"] == 0
    assert "Score" not in score_toxicity(odd, model).columns


def test_nothing_to_learn_from(spark, labelled):
    docs = spark.createDataFrame(labelled[0][:20], SCHEMA)
    labels = spark.createDataFrame([(i, 0) for i in range(20)], "doc_id long, toxic int")
    assert fit_toxicity_model(docs, labels) == ToxicityModel() == fit_toxicity_model(docs.limit(0), labels)
    assert {r["predicted"] for r in score_toxicity(docs, ToxicityModel()).collect()} == {0}
    assert score_toxicity(docs.limit(0), ToxicityModel()).collect() == []


def test_windows_start_at_words():
    assert windows("Ab  cdefghij\nk") == [" ab cde", " cdefgh", " k "]
    assert gains(None, ToxicityModel()) == [0] * 6
