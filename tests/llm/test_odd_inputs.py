"""Single odd inputs that must neither stop a job nor change what it finds elsewhere. All texts are made up."""

import os
import random
import time
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adtrail.llm import bpe, language_id, main_text, quote_threads, shard_table
from adtrail.llm.wordhash import word_hashes


def test_quotes_of_any_depth_and_long_gaps(spark):
    texts = [">" * 8000 + " deep", "a" + " " * 200_000 + "b", "\n" * 100_000, "> x\n>> y\nown"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    start = time.monotonic()
    found = rows.select("id", quote_threads.quote_levels(F.col("text")).alias("levels"), quote_threads.without_quotes(F.col("text")).alias("own")).orderBy("id").collect()
    assert time.monotonic() - start < 20
    assert [r["levels"] for r in found] == [[[], ["deep"]], [["a b"]], [[]], [["own"], ["x"], ["y"]]]
    assert [r["own"] for r in found] == ["", texts[1], "", "own"]


def test_a_language_of_copies_is_learned(spark):
    words = {"en": "the cat sat on a mat and looked", "de": "der hund schläft unter dem großen baum"}
    rows = [(f"{words['en']} {'xyz'[i % 3]}{i}", "en") for i in range(300)] + [(words["de"], "de")] * 3000
    model = language_id.fit_language_model(spark.createDataFrame(rows, "text string, lang string"), most_examples=400)
    found = language_id.predict_languages(spark.createDataFrame([(words["de"],), ("the cat looked",)], "text string"), model)
    assert [r["lang_pred"] for r in found.collect()] == ["de", "en"]


def test_labels_without_letters_teach_nothing(spark):
    model = language_id.fit_language_model(spark.createDataFrame([("123", "en"), ("", "de"), (None, "fr")], "text string, lang string"))
    assert model.labels == []


def test_slots_must_be_prime():
    with pytest.raises(ValueError):
        shard_table.filled_slots([(0, 2), (1, 2)], 4)


def test_page_memory_follows_its_size():
    model = main_text.BlockLabeller.untrained()
    pages = ["<p>x" * 12_000, "<div>x" * 6_000, "".join(f"<div class=a{'b' * (i % 300)}>x</i>" for i in range(3000)), *["<p>one<p>two"] * 60]
    main_text.main_texts(pages[-1:], model)
    tracemalloc.start()
    start = time.monotonic()
    assert len(list(main_text.main_texts(pages, model))) == len(pages)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6 and time.monotonic() - start < 60


def test_long_pages_are_judged_as_in_one_piece(monkeypatch):
    blocks = main_text.text_blocks("".join(f"<div class={'nav' if i % 3 else 'story'}><p>{'word ' * (i % 7 + 1)}</div>" for i in range(50)))
    model = main_text.BlockLabeller.untrained()
    whole = model.odds([main_text._features(blocks)])[0]
    monkeypatch.setattr(main_text, "PIECE", 7)
    assert np.allclose(model.odds_of_long(blocks), whole)


def test_pages_that_name_no_article(spark):
    rnd = random.Random(2)
    say = lambda n: " ".join(f"word{rnd.randrange(300)}" for _ in range(n))
    texts = [[say(rnd.randrange(5, 60)) for _ in range(rnd.randrange(2, 9))] for _ in range(80)]
    pages = [
        f"<body><div class=top><a href=x>{say(1)}</a><a href=y>{say(1)}</a></div><div class=story>{''.join(f'<p>{t}</p>' for t in text)}</div><div class=end>{say(3)}</div>"
        for text in texts
    ]
    model = main_text.fit_labeller(spark.createDataFrame([(p,) for p in pages[:60]] + [(pages[0],)] * 500, "html string"))
    found = list(main_text.main_texts(pages[60:], model))
    assert sum(a == "\n".join(b) for a, b in zip(found, texts[60:])) >= 18


def test_formulas_stay_in_their_line_and_no_text_teaches_nothing(spark):
    page = "<article><p>See <math><mi>x</mi><mo>=</mo><mn>1</mn></math> and <svg><path d=''/></svg>here.</p></article>"
    assert [b.text for b in main_text.text_blocks(page)] == ["See x=1 and here."]
    model = main_text.fit_labeller(spark.createDataFrame([("<br>",), (None,), ("",)], "html string"))
    assert list(main_text.main_texts([page, None, ""], model)) == ["See x=1 and here.", "", ""]


def test_long_words_differ():
    # Swapping the two letters of a Thue-Morse word keeps every polynomial hash modulo a power of two.
    word = "".join("ab"[bin(i).count("1") % 2] for i in range(2048))
    other = word.translate(str.maketrans("ab", "ba"))
    assert len(set(word_hashes(f"{word} {other} {word}").tolist())) == 2


def test_long_chunks_are_encoded_but_not_remembered():
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
    coder, whole = bpe.ForcedCutEncoder(path), Tokenizer.from_file(path)
    for text in ["ab1" * 3000, "short " + "x" * 5000 + ",y z", "é" * 700]:
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    assert coder._chunk.cache_info().currsize <= 3 and coder._known.cache_info().currsize <= 10


def test_a_large_set_of_words_is_encoded_once():
    coder = bpe.ForcedCutEncoder(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    text = " ".join("".join("aeioust"[i // 7**k % 7] for k in range(6)) for i in range(60_000))
    first = coder.encode(text)
    misses = coder._chunk.cache_info().misses
    assert coder.encode(text) == first and coder._chunk.cache_info().misses == misses


def test_latin_greek_and_cyrillic_are_lowered_as_the_library_does():
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
    coder, whole = bpe.ForcedCutEncoder(path), Tokenizer.from_file(path)
    signs = [chr(c) for c in range(0x21, 0x531)]
    texts = ["".join(signs[i : i + 3]) for i in range(len(signs))] + [f"{c}\u0301{c}x {c}" for c in signs] + ["ÀÉ\u00a0ÏÖ\x85Ж", "ΟΔΟΣ İI"]
    for text in texts:
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
