"""Byte-pair encoding and decoding of whole texts, cut where no merge can reach.

The vocabulary states which byte pairs ever stand side by side inside a token.
A pair that never does is a certain cut: no merge crosses it, so what lies on
its two sides can be encoded alone and the ids joined. White space is such a
cut everywhere in vocabularies that drop it. Within words the rest of the cuts
are read from a table of all byte pairs. Texts thus fall into short fragments
that repeat very often, and a short fragment's ids are remembered; a text of any
length costs memory only for its ids.

Fits tokenizer files of the BPE kind with an end-of-word mark, whose split
pattern drops white space.
"""

from __future__ import annotations

import codecs
import functools
import json
import os
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from tokenizers import Tokenizer, models

from adtrail.llm.columns import others
from adtrail.llm.staging import bound_batches

VOCABULARY_FILE = "word_bpe_49k.json"
# Entries of each memory, and bytes of one entry. Ordinary words take about 100 MB a Python process, the longest twice that.
REMEMBERED_FRAGMENTS = 160_000
LONGEST_REMEMBERED = 64
ROWS_AT_ONCE = 256


class ForcedCutEncoder:
    """One tokenizer file, with its table of certain cuts.

    `encode` returns the ids as little-endian unsigned 32-bit integers, as the
    tokenizer would without special tokens added; `decode` the text it makes
    of them, special tokens included.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        tokenizer = Tokenizer.from_file(path)
        self._normalize = tokenizer.normalizer.normalize_str
        self._last = tokenizer.model.tokenize
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self._inner = models.BPE(vocab=model["vocab"], merges=merges).tokenize
        # Latin and Cyrillic letters and signs that the normalizer only lower-cases, whatever stands beside them.
        self._simple = frozenset(c for c in map(chr, [*range(0x21, 0x300), *range(0x400, 0x483)]) if self._normalize(c) == c.lower() and not c.isspace())
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._words = regex.compile(split).findall
        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._specials = specials
        self._special_cut = regex.compile("(" + "|".join(map(regex.escape, specials)) + ")") if specials else None

        # The letter that stands for each byte: printable ones stand for themselves, the rest from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        other = [b for b in range(256) if b not in plain]
        letters = {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(other)}
        self._letters = "".join(letters[b] for b in range(256))
        self.joined = frozenset(
            token[i : i + 2]
            for token in (t.removesuffix(self.end) for t in model["vocab"])
            for i in range(len(token) - 1)
        )
        names = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in specials.items()}
        self._names = [names.get(i, "").encode() for i in range(max(names) + 1)]
        self._packed = [struct.pack("<I", i) for i in range(len(self._names))]
        self._known = functools.lru_cache(REMEMBERED_FRAGMENTS)(self._word_ids)
        self._chunk = functools.lru_cache(REMEMBERED_FRAGMENTS)(self._chunk_ids)

    def fragments(self, word: str) -> list[str]:
        """A word's byte-level letters, split at every pair that no token contains."""
        letters = word if word.isascii() and word.isprintable() else codecs.charmap_decode(word.encode(), "strict", self._letters)[0]
        if self.joined.issuperset(map(str.__add__, letters, letters[1:])):
            return [letters]
        cuts = [i for i in range(1, len(letters)) if letters[i - 1 : i + 1] not in self.joined]
        return [letters[a:b] for a, b in zip([0, *cuts], [*cuts, len(letters)])]

    def _word_ids(self, word: str) -> bytes:
        *inner, last = self.fragments(word)
        tokens = [token for part in inner for token in self._inner(part)] + self._last(last)
        return b"".join([self._packed[token.id] for token in tokens])

    def _unremembered_if_long(self, word: str) -> bytes:
        return (self._known if len(word) <= LONGEST_REMEMBERED else self._word_ids)(word)

    def _chunk_ids(self, chunk: bytes) -> bytes:
        """Ids of a run without ASCII white space."""
        text = chunk.decode("utf-8")
        word_ids = self._known if len(chunk) <= LONGEST_REMEMBERED else self._unremembered_if_long
        if "<" not in text or not self._special_cut:
            return b"".join(map(word_ids, self._plain_words(text)))
        out = []
        for part in self._special_cut.split(text):
            if part in self._specials:
                out.append(self._packed[self._specials[part]])
            elif part:
                out.extend(map(word_ids, self._plain_words(part)))
        return b"".join(out)

    def _plain_words(self, text: str) -> list[str]:
        return self._words(text.lower() if text.isascii() or self._simple.issuperset(text) else self._normalize(text))

    def encode(self, text: str | None) -> bytes:
        chunks = (text or "").encode("utf-8").split()
        if max(map(len, chunks), default=0) <= LONGEST_REMEMBERED:
            return b"".join(map(self._chunk, chunks))
        return b"".join((self._chunk if len(c) <= LONGEST_REMEMBERED else self._chunk_ids)(c) for c in chunks)

    def forget(self) -> None:
        """Free the remembered fragments; the next texts fill them anew."""
        self._known.cache_clear()
        self._chunk.cache_clear()

    def decode(self, ids: bytes | None) -> str:
        return b" ".join(map(self._names.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())).decode("utf-8")


@functools.lru_cache(2)
def encoder(path: str) -> ForcedCutEncoder:
    """The encoder of a file, made once per Python process."""
    return ForcedCutEncoder(path)


def _default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _with_columns(df: DataFrame, path: str, steps: list[tuple[str, StructField, Callable]], without: str | None = None) -> DataFrame:
    """`df` with one column per (source column, new field, function), made a few rows at a time.

    Column `without` may be a source but is not returned. A partition's last
    batch frees what the encoder of `path` remembers: Python processes outlive
    their tasks, and would hold it through later steps of the job.
    """
    bound_batches(df.sparkSession)
    names = [field.name for _, field, _ in steps]
    df = df.select(*others(df, *names))
    kept = [i for i, c in enumerate(df.columns) if c != without]
    places = {c: i for i, c in enumerate([*df.columns, *names])}
    kinds = {"binary": pa.binary(), "string": pa.string()}

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = None
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                columns = list(part.columns)
                for source, field, function in steps:
                    made = [function(x.as_py()) for x in columns[places[source]]]
                    columns.append(pa.array(made, kinds[field.dataType.simpleString()]))
                columns = [columns[i] for i in kept] + columns[len(part.columns) :]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)
        if batch is not None:
            encoder(path).forget()

    schema = StructType([df.schema.fields[i] for i in kept] + [field for _, field, _ in steps])
    return df.mapInArrow(mapped, schema)


def _ids_step(path: str, text_column: str) -> tuple[str, StructField, Callable]:
    return text_column, StructField("token_ids", BinaryType()), lambda text: encoder(path).encode(text)


def _text_step(path: str) -> tuple[str, StructField, Callable]:
    return "token_ids", StructField("decoded_text", StringType()), lambda ids: encoder(path).decode(ids)


def _counted(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def encode_texts(docs: DataFrame, vocabulary: str | None = None, text_column: str = "text") -> DataFrame:
    """`docs` with token_ids (little-endian unsigned 32-bit integers) and n_tokens.

    A null text is encoded like an empty one, to no tokens. Existing columns of
    these names are replaced. `vocabulary` is the tokenizer file's path, which
    every executor must have; it defaults to one in $TOKENIZER_DIR.
    """
    path = vocabulary or _default_vocabulary()
    return _counted(_with_columns(docs, path, [_ids_step(path, text_column)]))


def decode_tokens(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """`encoded` with decoded_text, the tokenizer's text of token_ids; empty for no tokens or null."""
    path = vocabulary or _default_vocabulary()
    return _with_columns(encoded, path, [_text_step(path)])


def encode_and_decode(docs: DataFrame, vocabulary: str | None = None, text_column: str = "text") -> DataFrame:
    """Both in one pass: `docs` with token_ids, decoded_text and n_tokens in place of the text."""
    path = vocabulary or _default_vocabulary()
    return _counted(_with_columns(docs, path, [_ids_step(path, text_column), _text_step(path)], without=text_column))
