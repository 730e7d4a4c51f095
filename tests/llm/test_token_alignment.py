"""Token alignment against a plain reading of its rules, with both tokenizers called directly. Texts are made up."""

import collections
import hashlib
import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from adtrail.llm.token_alignment import TokenizerPair, align_tokens

TEXTS = [
    None, "", " ", "a", "The idiot's 12345 clowns don't.", "naïve café — “quotes” 🙂🙃", "<|endoftext|> and <s> </s>", "\n\n\t  x  \r\n y ",
    "a" * 700, "=" * 999 + " end", "ééé" * 200, "▁under", "nul \x00 byte", "中文字符 и кириллица", "x y z", "The idiot's 12345 clowns don't.",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plainly(texts, files):
    byte, piece = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    byte.encode_special_tokens = True
    names = TokenizerPair(*files)
    docs, counts = [], collections.Counter()
    for text in texts:
        groups, whole = [], (" " + (text or "")).encode()
        a = byte.encode(whole.decode(), add_special_tokens=False).ids if text else []
        b = piece.encode(text) if text else []
        if text and b"".join(names.bytes_a[i] for i in a) == b"".join(names.bytes_b[i] for i in b) == whole:
            at = [0, 0]
            left, right = [], []
            a, b = list(a), list(b)
            count = len(a), len(b)
            while a or b:
                if at[0] <= at[1]:
                    left.append(a.pop(0))
                    at[0] += len(names.bytes_a[left[-1]])
                else:
                    right.append(b.pop(0))
                    at[1] += len(names.bytes_b[right[-1]])
                if at[0] == at[1]:
                    groups.append((left, right))
                    left, right = [], []
        else:
            count = 0, 0
        docs.append((count, groups))
        counts.update({(x, y) for left, right in groups for x in left for y in right})
    best = collections.defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    out = []
    for count, groups in docs:
        links = [(x, y) for left, right in groups for x in left for y in right]
        text = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        out.append((*count, len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), digest))
    return out


def test_all_measures_equal_a_plain_reading(spark, files):
    rnd = random.Random(3)
    letters = "aaab eé1.,'\n 中🙂"
    texts = TEXTS + ["".join(rnd.choice(letters) for _ in range(rnd.randrange(1, 300))) for _ in range(60)]
    rows = [(i if i % 9 else None, t, i, "x") for i, t in enumerate(texts)]
    found = align_tokens(spark.createDataFrame(rows, "doc_id long, text string, `N_A.x` int, N_best string").repartition(3), *files)
    assert found.columns[:2] == ["doc_id", "N_A.x"]
    got = {r["N_A.x"]: tuple(r)[2:] for r in found.collect()}
    assert [got[i] for i in range(len(texts))] == plainly(texts, files)


def test_empty_table(spark, files):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []


def test_very_long_runs_of_one_character(files):
    pair = TokenizerPair(*files)
    for text in (" " * 1_500_000, "\n" * 300_000 + "x", "ab" * 200_000):
        assert pair.encode(text)[0]
