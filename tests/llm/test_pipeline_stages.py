"""Every stage of the corpus pipeline by itself, on small tables with odd rows. All texts are made up."""

import random

import pytest

from corpus_pipeline import STAGES

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGE = dict(STAGES)


def say(n, seed):
    rnd = random.Random(seed)
    return " ".join(f"w{rnd.randrange(9000)}" for _ in range(n))


def docs(spark, texts):
    """Texts by id, in two sources; a text without id comes last."""
    rows = [(i, t, "en", "ab"[i % 2], None if t is None else len(t)) for i, t in texts.items()]
    return spark.createDataFrame([*rows, (None, say(80, 99), None, None, None)], SCHEMA)


def applied(spark, name, table):
    found = STAGE[name](spark, table, "")
    assert name == "tokens" or found.columns == table.columns
    return found.collect()


def test_quality_keeps_clean_documents(spark):
    texts = {i: say(60, i) for i in range(40)} | {50: None, 51: "", 52: "too short", 53: "again and again " * 40}
    found = {r["doc_id"]: r["text"] for r in applied(spark, "quality rules", docs(spark, texts))}
    assert found == {i: texts[i] for i in range(40)} | {None: say(80, 99)}


def test_one_document_of_each_group_stays(spark):
    words = say(200, 1).split()
    texts = {1: " ".join(words), 2: " ".join(words[:-3]), 3: " ".join(words).upper(), 4: say(200, 2), 5: None, 6: None, 7: "", 8: " ".join(words[:100])}
    assert {r["doc_id"] for r in applied(spark, "near-duplicates", docs(spark, texts))} == {1, 4, 5, 6, 7, 8, None}


def test_repeated_passages_go_and_other_texts_stay_as_they_are(spark):
    shared = say(60, 3)
    texts = {1: f"one\n{shared}", 2: f"two  {shared} end", 3: shared, 4: "two\n\nlines ", 5: None, 6: ""}
    found = {r["doc_id"]: (r["text"], r["n_chars"]) for r in applied(spark, "repeated passages", docs(spark, texts)) if r["doc_id"]}
    assert found == {1: (texts[1], len(texts[1])), 2: ("two end", 7), 4: (texts[4], len(texts[4])), 5: (None, None), 6: ("", 0)}


def test_mix_repeats_whole_documents(spark):
    texts = {i: say(20 + i, i) for i in range(60)} | {70: None, 71: ""}
    found = applied(spark, "source mix", docs(spark, texts))
    assert found and all(r["text"] == texts.get(r["doc_id"], say(80, 99)) for r in found)
    assert sorted(map(str, found)) == sorted(map(str, applied(spark, "source mix", docs(spark, texts))))


def test_tokens_decode_to_their_text(spark):
    found = {r["doc_id"]: r for r in applied(spark, "tokens", docs(spark, {1: "plain words here", 2: None, 3: ""}))}
    assert found[1]["decoded_text"].replace("</w>", " ").split() == ["plain", "words", "here"] and found[1]["n_tokens"] == 3
    assert found[2]["n_tokens"] == found[3]["n_tokens"] == 0


@pytest.mark.parametrize("name", list(STAGE))
def test_empty_table(spark, name):
    assert applied(spark, name, spark.createDataFrame([], SCHEMA)) == []
