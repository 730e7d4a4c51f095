"""Which tokens of two vocabularies stand for the same stretch of text, and how firmly over a whole corpus.

Both tokenizers cut the same bytes. Wherever tokens of both end at once, the
text falls into groups; the tokens of a group are linked. How many documents
link a pair of ids tells a regular counterpart from a chance one.

Tokens are handled as Arrow columns, many documents at a time: id lists are
flattened with the document of each token, running sums of token lengths give
the ends, a hash join on document and end finds the common ones, and a grouped
count sums up each batch. Spark merges these counts and joins them back.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

from adtrail.llm.columns import col, others
from adtrail.llm.staging import bound_batches, staged

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How byte-level vocabularies of this kind split a text before merging.
BYTE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_GAP = re.compile(r"\s{100000}")
CHARS_AT_ONCE = 1 << 19
RESULTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


class TokenizerPair:
    """A byte-level vocabulary (A) and a piece vocabulary with byte fallback (B), read from their files."""

    def __init__(self, byte_path: str, piece_path: str):
        with open(byte_path, encoding="utf-8") as file:
            spec = json.load(file)
        # The letter that stands for each byte: printable ones stand for themselves, the rest from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        letters = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self._fast_a = tiktoken.Encoding("byte-level", pat_str=BYTE_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._any_a = Tokenizer.from_file(byte_path)
        self._any_a.encode_special_tokens = True
        pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self._encode_b = pieces.encode
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [
            bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))
        ]
        self.lengths = [pa.array(map(len, names), pa.int64()) for names in (self.bytes_a, self.bytes_b)]
        # Every id as text before a further token of its group, then before what follows the last one.
        ids = [np.arange(len(names)).astype(str) for names in (self.bytes_a, self.bytes_b)]
        self.spelled = pa.array([i + mark for names, marks in zip(ids, (",|", ",;")) for mark in marks for i in names])

    def _encode_a(self, text: str) -> Sequence[int]:
        # The faster library fails on about a million white-space characters in a row.
        if LONG_GAP.search(text):
            return self._any_a.encode(text, add_special_tokens=False).ids
        return self._fast_a(text)

    def encode(self, text: str | None) -> tuple[Sequence[int], Sequence[int]]:
        """Both id lists; empty for no text and where B does not give back the text after a space, as A always does."""
        if not text:
            return (), ()
        b = self._encode_b(text)
        if b"".join(map(self.bytes_b.__getitem__, b)) != (" " + text).encode():
            return (), ()
        return self._encode_a(" " + text), b


@functools.lru_cache(2)
def tokenizer_pair(byte_path: str, piece_path: str) -> TokenizerPair:
    """The tokenizers of two files, loaded once per Python process."""
    return TokenizerPair(byte_path, piece_path)


def _flat(lists: Sequence[Sequence[int]], lengths: pa.Array) -> tuple[np.ndarray, pa.Table]:
    """Tokens per document, and a row per token: its id, document and end in the bytes of all documents in turn."""
    column = pa.array(lists, pa.list_(pa.int64()))
    ids = column.flatten()
    rows = {"id": ids, "doc": pc.list_parent_indices(column), "end": pc.cumulative_sum(lengths.take(ids))}
    return pc.list_value_length(column).to_numpy(), pa.table(rows)


def _pairs(a: pa.Table, b: pa.Table, width: int) -> pa.Table:
    """(doc, pair, links): how often a document links two ids, written as one number a * width + b.

    A group's equal ids are counted before they are joined, so that a long
    group without common ends costs its distinct ids, not all its tokens.
    """
    a, b = (t.group_by(["doc", "group", "id"]).aggregate([([], "count_all")]) for t in (a, b))
    met = a.join(b.rename_columns(["doc_b", "group", "id_b", "count_b"]), keys="group", join_type="inner")
    return pa.table({
        "doc": met["doc"],
        "pair": pc.add(pc.multiply(met["id"], width), met["id_b"]),
        "links": pc.multiply(met["count_all"], met["count_b"]),
    })


def align(texts: Sequence[str | None], tokenizers: TokenizerPair) -> tuple[dict[str, pa.Array], pa.Table]:
    """Per text, its counts, the digest of its groups and its linked pairs; and in how many of them each pair is linked."""
    coded = [tokenizers.encode(text) for text in texts]
    width, n = len(tokenizers.bytes_b), len(texts)
    (n_a, a), (n_b, b) = (_flat([c[side] for c in coded], tokenizers.lengths[side]) for side in (0, 1))
    # Both sides spell the same bytes, so an end in all documents' bytes names the document too.
    shared = a.select(["end", "doc"]).join(b.select(["end"]), keys="end", join_type="inner").sort_by("end")
    ends = shared["end"].to_numpy()
    groups = [np.searchsorted(ends, t["end"].to_numpy()) for t in (a, b)]
    sizes = [np.bincount(g, minlength=len(ends)) for g in groups]
    n_groups = np.bincount(shared["doc"].to_numpy(), minlength=n)
    n_links = np.bincount(shared["doc"].to_numpy(), sizes[0] * sizes[1], n).astype(np.int64)

    # Groups of one token on each side are pairs already; the others are joined.
    single = (sizes[0] == 1) & (sizes[1] == 1)
    a, b = (t.append_column("group", pa.array(g)) for t, g in zip((a, b), groups))
    ones = [t.filter(pa.array(single[g])) for t, g in zip((a, b), groups)]
    pairs = pa.table({"doc": ones[0]["doc"], "pair": pc.add(pc.multiply(ones[0]["id"], width), ones[1]["id"])})
    pairs = pairs.append_column("links", pa.array(np.ones(len(pairs), np.int64)))
    rest = _pairs(*(t.filter(pa.array(~single[g])) for t, g in zip((a, b), groups)), width)
    pairs = pa.concat_tables([pairs, rest.cast(pairs.schema)]).group_by(["doc", "pair"]).aggregate([("links", "sum")]).sort_by("doc")
    counts = pairs.group_by("pair").aggregate([([], "count_all")])

    # The groups as text: every token with the mark that follows it, A's part of a group before B's.
    last = [np.append(g[1:] != g[:-1], True) if len(g) else np.zeros(0, bool) for g in groups]
    sizes_a, places = len(tokenizers.bytes_a), []
    places.append(a["id"].to_numpy() + last[0] * sizes_a)
    places.append(b["id"].to_numpy() + last[1] * width + 2 * sizes_a)
    order = np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")
    spelled = tokenizers.spelled.take(pa.array(np.concatenate(places)[order]))
    stops = np.frombuffer(spelled.buffers()[1], np.int32)[np.concatenate([[0], np.cumsum(n_a + n_b)])] if n else []
    letters = memoryview(spelled.buffers()[2] or b"")
    digests = [hashlib.sha256(letters[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(stops, stops[1:])]

    offsets = pa.array(np.concatenate([[0], np.cumsum(np.bincount(pairs["doc"].to_numpy(), minlength=n))]), pa.int32())
    lists = {
        name: pa.ListArray.from_arrays(offsets, pairs[source].combine_chunks()) for name, source in (("pairs", "pair"), ("links", "links_sum"))
    }
    found = {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links}
    return {k: pa.array(v, pa.int64()) for k, v in found.items()} | {"groups_sha256": pa.array(digests, pa.string())} | lists, counts


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Runs of rows of about CHARS_AT_ONCE bytes of text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > CHARS_AT_ONCE:
            yield start, i
            start, held = i, 0
        held += size + 64
    if len(sizes):
        yield start, len(sizes)


def align_tokens(
    docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None, text_column: str = "text"
) -> DataFrame:
    """`docs` without the text, with the measures of its alignment.

    n_a, n_b and n_groups count tokens and groups. n_links counts links: pairs
    of an A and a B token in one group. A pair of ids counts as many documents
    as link it; count_sum adds this up over the links, and n_best counts those
    links whose pair has the highest count of its A id. groups_sha256 digests
    the groups, as `a1,a2|b1;a3|b2`. Null and empty texts, and texts that a
    tokenizer does not give back exactly, have zeros and an empty digest.
    Columns of these names are replaced. Every executor must have both files,
    which default to those in $TOKENIZER_DIR.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    files = byte_path or os.path.join(folder, BYTE_FILE), piece_path or os.path.join(folder, PIECE_FILE)
    spark = docs.sparkSession
    bound_batches(spark)
    kept = others(docs, *RESULTS, text_column)
    rows = docs.select(F.struct(F.lit(0).alias("row_"), *kept).alias("kept"), col(text_column).alias("text"))
    columns = ("n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "links")

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A row without `kept` holds the counts of its batch in place of a document's links.
        for batch in batches:
            for start, end in _slices(batch.column("text")):
                part = batch.slice(start, end - start)
                found, counts = align(part.column("text").to_pylist(), tokenizer_pair(*files))
                yield pa.RecordBatch.from_arrays([part.column("kept"), *(found[c] for c in columns)], names=["kept", *columns])
                total = [pa.array([counts[c].to_pylist()], pa.list_(pa.int64())) for c in ("pair", "count_all")]
                nothing = [pa.nulls(1, part.column("kept").type), *(pa.nulls(1, found[c].type) for c in columns[:5])]
                yield pa.RecordBatch.from_arrays([*nothing, *total], names=["kept", *columns])

    kinds = [*[LongType()] * 4, StringType(), *[ArrayType(LongType())] * 2]
    schema = StructType([StructField("kept", rows.schema["kept"].dataType), *map(StructField, columns, kinds)])
    coded = staged(rows.mapInArrow(aligned, schema), "token-links")

    width = len(tokenizer_pair(*files).bytes_b)
    linked = F.inline(F.arrays_zip("pairs", "links")).alias("pair", "links")
    counts = coded.where("kept is null").select(linked).groupBy("pair").agg(F.sum("links").alias("documents"))
    top = F.max("documents").over(Window.partitionBy(F.floor(F.col("pair") / width)))
    counts = staged(counts.select("pair", "documents", (F.col("documents") == top).cast("int").alias("best")), "token-pair-counts")

    numbered = coded.where("kept is not null").withColumn("row", F.monotonically_increasing_id())
    sums = (
        numbered.select("row", linked)
        .join(counts, "pair")
        .groupBy("row")
        .agg(F.sum(F.col("links") * F.col("best")).alias("n_best"), F.sum(F.col("links") * F.col("documents")).alias("count_sum"))
    )
    joined = numbered.drop("pairs", "links").join(sums, "row", "left")
    zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    own = [F.col("kept").getField(f.name).alias(f.name) for f in rows.schema["kept"].dataType.fields[1:]]
    return joined.select(*own, *RESULTS[:4], *zero, "groups_sha256")
