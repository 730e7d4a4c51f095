"""Main text of web pages, by a recurrent labeller of their text blocks.

A page is read as the sequence of its text blocks. Each block is described by
two vectors, one from the hashed names on its tag path (elements, classes and
ids) and one from its hashed words, and by its length and share of link text. A
bidirectional LSTM in numpy reads the whole sequence and labels every block as
main text or not, so a block is judged by what surrounds it.

The labeller is trained on a bounded sample of the pages themselves. Pages
whose markup names its parts (article, nav, footer and so on) supply the
labels; where few pages do, the part of a page that holds most of its text
outside links counts as main. In training some of those names are hidden and
made-up side blocks are put in, so that it also learns from words, position and
other common names.

A page's size is not limited: what is held besides its text is a few hundred
bytes a block, however deep its tags are nested.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from adtrail.llm.columns import col, others, unused
from adtrail.llm.wordhash import word_hashes

MOST_TRAINING_PAGES = 400
TRAINING_BLOCKS = 60
MARKED_SHARE = 0.1  # from which share of pages with named parts on the others are not learned from
VECTOR, HIDDEN = 32, 24
PIECE = 2048  # blocks of a long page judged at a time
PAGES_AT_ONCE, CHARACTERS_AT_ONCE = 256, 4_000_000

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()) | frozenset(
    # Formulas and drawings stand in a line of text.
    "math mi mn mo ms mtext mrow msub msup msubsup mfrac msqrt mroot semantics svg g path circle ellipse line polygon polyline rect use text tspan canvas object".split()
)
UNSEEN = frozenset("script style noscript template title textarea select option iframe".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN_NAMES = frozenset(["article", "main"])
SIDE_NAMES = frozenset(
    "ad ads advert advertisement aside banner breadcrumb button comment comments consent cookie cookies dialog footer form"
    " header label legal login menu nav navbar navigation newsletter notice pagination popup promo related search share"
    " sidebar social sponsored subscribe toolbar widget".split()
)

_NAME = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")
_TEXT = StructType([StructField("text", StringType()), StructField("n_chars", LongType())])


_DIRECTIONS = np.random.default_rng(11).standard_normal((4096, VECTOR)) / np.sqrt(VECTOR)


@functools.lru_cache(10_000)
def _names_vector(names: tuple[str, ...]) -> np.ndarray:
    return 3 * _DIRECTIONS[[zlib.crc32(name.encode()) % 4096 for name in names]].sum(0)


@dataclass(eq=False, slots=True)
class Place:
    """Where in the page a block stands: the innermost tag around it, which knows the next one.

    `vector` sums up the different names from here to the top, `main` and
    `side` tell whether a main or a side part is among them.
    """

    around: Place | None
    names: tuple[str, ...]
    vector: np.ndarray
    main: bool = False
    side: bool = False

    def inside(self, names: tuple[str, ...], new: tuple[str, ...]) -> Place:
        """The place of a tag with these names, of which `new` are not on the path yet."""
        vector = self.vector + _names_vector(new) if new else self.vector
        return Place(self, names, vector, self.main or not MAIN_NAMES.isdisjoint(new), self.side or not SIDE_NAMES.isdisjoint(new))

    def path(self) -> tuple[str, ...]:
        parts, place = [], self
        while place:
            parts.append(place.names)
            place = place.around
        return tuple(name for names in reversed(parts) for name in names)


TOP = Place(None, (), np.zeros(VECTOR))


def place_of(path: tuple[str, ...]) -> Place:
    return TOP.inside(path, tuple(sorted(set(path))))


@dataclass(slots=True)
class Block:
    """A run of text between block-level tags, its place and its number of characters inside links."""

    place: Place
    text: str
    linked: int = 0


@dataclass
class _Blocks(HTMLParser):
    """Collects blocks; tolerant of missing end tags."""

    found: list[Block] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._open: list[tuple[str, Place | None]] = []  # no place for tags within a line
        self._tags, self._names = Counter(), Counter()
        self._place = TOP
        self._parts: list[str] = []
        self._linked = self._hidden = 0

    def _end_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self._parts)).strip()
        if text:
            self.found.append(Block(self._place, text, min(self._linked, len(text))))
        self._parts, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_block()
        if tag in EMPTY:
            return
        if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and self._open and self._open[-1][0] == tag:
            self._close_last()
        place = None
        if tag not in INLINE:
            marks = " ".join(value or "" for key, value in attrs if key in ("class", "id", "role")).lower()
            names = (tag, *_NAME.findall(marks))
            new = tuple(sorted(name for name in set(names) if not self._names[name]))
            self._names.update(names)
            place = self._place = self._place.inside(names, new)
        self._open.append((tag, place))
        self._tags[tag] += 1
        self._hidden += tag in UNSEEN

    def _close_last(self) -> None:
        tag, place = self._open.pop()
        self._tags[tag] -= 1
        self._hidden -= tag in UNSEEN
        if place:
            self._names.subtract(place.names)
            self._place = place.around

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        if self._tags[tag]:
            while self._open[-1][0] != tag:
                self._close_last()
            self._close_last()

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._parts.append(data)
            self._linked += len(data) * (self._tags["a"] > 0)


def text_blocks(html: str | None) -> list[Block]:
    """The page's text blocks in order, references decoded and white space made single."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser._end_block()
    return parser.found


def _word_sums(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of the words' directions from each start to the next; a long text goes one dimension at a time."""
    if len(words) < 1 << 16:
        return np.add.reduceat(_DIRECTIONS[words], starts)
    return np.stack([np.add.reduceat(values[words], starts) for values in _DIRECTIONS.T], 1)


def _features(blocks: list[Block], first: bool = True, last: bool = True) -> np.ndarray:
    """(blocks, 2 * VECTOR + 4): path vector, mean word vector, length, share of links, first, last of the page."""
    out = np.zeros((len(blocks), 2 * VECTOR + 4))
    out[:, :VECTOR] = [b.place.vector for b in blocks]
    # Blocks hold single spaces only, so their spaces count their words.
    sizes = np.array([b.text.count(" ") + 1 for b in blocks])
    words = (word_hashes("\n".join(b.text for b in blocks)) >> np.uint64(52)).astype(np.int64)
    out[:, VECTOR : 2 * VECTOR] = _word_sums(words, np.cumsum(sizes) - sizes) / sizes[:, None]
    lengths = np.array([len(b.text) for b in blocks])
    out[:, -4], out[:, -3] = np.log1p(lengths) / 5, [b.linked for b in blocks] / lengths
    out[0, -2], out[-1, -1] = first, last
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _run(x: np.ndarray, w: np.ndarray, state: tuple | None = None, tape: list | None = None) -> tuple[np.ndarray, tuple]:
    """One LSTM direction over (time, pages, features): outputs and last state; `tape` collects what the gradient needs."""
    h, c = state or (np.zeros((x.shape[1], HIDDEN)),) * 2
    outputs = np.empty((*x.shape[:2], HIDDEN))
    for n, step in enumerate(x):
        seen = np.concatenate([step, h, np.ones((len(step), 1))], 1)
        gates = seen @ w
        i, f, o = np.split(_sigmoid(gates[:, : 3 * HIDDEN]), 3, 1)
        g = np.tanh(gates[:, 3 * HIDDEN :])
        before, c = c, f * c + i * g
        h = outputs[n] = o * np.tanh(c)
        if tape is not None:
            tape.append((seen, i, f, o, g, before, c))
    return outputs, (h, c)


def _scores(pieces: Iterable[np.ndarray], w: np.ndarray, out: np.ndarray) -> np.ndarray:
    """What one direction adds to the score of every step of a sequence that comes in pieces."""
    state, scores = None, []
    for x in pieces:
        outputs, state = _run(x, w, state)
        scores.append(outputs @ out)
    return np.concatenate(scores)


def _run_back(errors: np.ndarray, tape: list, w: np.ndarray) -> np.ndarray:
    """Gradient of the weights from the errors of the outputs, back through time."""
    grad, dh, dc = np.zeros_like(w), 0.0, 0.0
    for error, (seen, i, f, o, g, before, c) in zip(errors[::-1], tape[::-1]):
        dh = dh + error
        level = np.tanh(c)
        dc = dc + dh * o * (1 - level**2)
        gates = np.concatenate(
            [dc * g * i * (1 - i), dc * before * f * (1 - f), dh * level * o * (1 - o), dc * i * (1 - g**2)], 1
        )
        grad += seen.T @ gates
        dh, dc = (gates @ w.T)[:, -HIDDEN - 1 : -1], dc * f
    return grad


def _reversed(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each page's own steps in reverse; the padding stays behind them."""
    steps = np.arange(len(x))[:, None]
    order = np.where(steps < lengths, lengths - 1 - steps, steps)
    return x[order, np.arange(x.shape[1])]


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(p) for p in pages])
    x = np.zeros((lengths.max(), len(pages), *pages[0].shape[1:]))
    for n, page in enumerate(pages):
        x[: len(page), n] = page
    return x, lengths


@dataclass
class BlockLabeller:
    """Weights of the two directions and of the output."""

    ahead: np.ndarray
    back: np.ndarray
    out: np.ndarray

    @classmethod
    def untrained(cls, seed: int = 3) -> BlockLabeller:
        rng, width = np.random.default_rng(seed), 2 * VECTOR + 4 + HIDDEN + 1
        ahead, back = (rng.standard_normal((width, 4 * HIDDEN)) * 0.1 for _ in range(2))
        ahead[-1, HIDDEN : 2 * HIDDEN] = back[-1, HIDDEN : 2 * HIDDEN] = 1  # remember by default
        return cls(ahead, back, rng.standard_normal(2 * HIDDEN + 1) * 0.1)

    def _odds(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        return _sigmoid(ahead + back + self.out[-1])

    def odds(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """The probability of main text for every block of every page, given by their features."""
        x, lengths = _padded(pages)
        back = _scores([_reversed(x, lengths)], self.back, self.out[HIDDEN:-1])
        odds = self._odds(_scores([x], self.ahead, self.out[:HIDDEN]), _reversed(back, lengths))
        return [odds[:n, i] for i, n in enumerate(lengths)]

    def odds_of_long(self, blocks: list[Block]) -> np.ndarray:
        """The same for one page, PIECE blocks at a time."""
        starts = range(0, len(blocks), PIECE)

        def piece(at: int) -> np.ndarray:
            return _features(blocks[at : at + PIECE], at == 0, at + PIECE >= len(blocks))[:, None]

        ahead = _scores(map(piece, starts), self.ahead, self.out[:HIDDEN])
        back = _scores((piece(at)[::-1] for at in reversed(starts)), self.back, self.out[HIDDEN:-1])
        return self._odds(ahead, back[::-1])[:, 0]

    def gradients(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Gradients of the mean cross-entropy."""
        x, lengths = _padded(pages)
        y, _ = _padded(labels)
        tape_ahead, tape_back = [], []
        ahead, _ = _run(x, self.ahead, tape=tape_ahead)
        back, _ = _run(_reversed(x, lengths), self.back, tape=tape_back)
        both = np.concatenate([ahead, _reversed(back, lengths), np.ones((*y.shape, 1))], 2)
        error = (_sigmoid(both @ self.out) - y) * (np.arange(len(x))[:, None] < lengths) / lengths.sum()
        spread = error[..., None] * self.out[:-1]
        return (
            _run_back(spread[..., :HIDDEN], tape_ahead, self.ahead),
            _run_back(_reversed(spread[..., HIDDEN:], lengths), tape_back, self.back),
            np.einsum("tn,tnk->k", error, both),
        )


def markup_labels(blocks: list[Block]) -> np.ndarray | None:
    """1 for blocks inside an article and no side part, else 0; None if the page names no article."""
    if not any(b.place.main for b in blocks):
        return None
    return np.array([b.place.main and not b.place.side for b in blocks], float)


def density_labels(blocks: list[Block]) -> np.ndarray:
    """1 for blocks in the part of the page that holds most text outside links, side parts apart, else 0."""
    usable = [b for b in blocks if not b.place.side] or blocks
    held = Counter()
    for b in usable:
        held[b.place.around or TOP] += len(b.text) - b.linked
    best = max(held, key=held.__getitem__)
    taken = {id(b) for b in usable if best in (b.place, b.place.around, b.place.around and b.place.around.around)}
    return np.array([id(b) in taken for b in blocks], float)


def _varied(blocks: list[Block], labels: np.ndarray, rng: np.random.Generator) -> tuple[list[Block], np.ndarray]:
    """A training page with some telling names hidden and a few side blocks of other names put in."""
    pairs = list(zip(blocks, labels))
    side_names = sorted(SIDE_NAMES)
    words = " ".join(b.text for b in blocks[:8]).split()[:200] or ["-"]
    for _ in range(rng.integers(0, 4)):
        name = side_names[rng.integers(len(side_names))]
        at = rng.integers(0, len(pairs) + 1)
        near = pairs[min(at, len(pairs) - 1)][0].place.path()
        holder = ("div", name) if rng.random() < 0.6 else (name,)
        for k in range(rng.integers(1, 4)):
            text = " ".join(rng.choice(words, rng.integers(1, 25)))
            pairs.insert(at + k, (Block(place_of((*near, *holder, "p")), text, int(len(text) * (rng.random() < 0.3))), 0.0))
    if rng.random() < 0.2:
        pairs = [(Block(place_of(tuple("div" if n in MAIN_NAMES else n for n in b.place.path())), b.text, b.linked), y) for b, y in pairs]
    return [b for b, _ in pairs], np.array([y for _, y in pairs])


def _example(blocks: list[Block], labels: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of up to about TRAINING_BLOCKS neighbouring blocks of a page, varied."""
    at = int(rng.integers(0, max(1, len(blocks) - TRAINING_BLOCKS + 1)))
    end = at + TRAINING_BLOCKS
    varied, y = _varied(blocks[at:end], labels[at:end], rng)
    return _features(varied, at == 0, end >= len(blocks)), y


def train_labeller(pages: list[list[Block]], passes: int = 10, batch: int = 16, rate: float = 0.01) -> BlockLabeller:
    """Fit by Adam on pages whose markup labels them, and on the others if few pages have such markup.

    Without any text to learn from, the labeller takes every block for main text.
    """
    model, rng = BlockLabeller.untrained(), np.random.default_rng(5)
    pages = [blocks for blocks in pages if blocks]
    known = [(blocks, y) for blocks in pages if (y := markup_labels(blocks)) is not None]
    if len(known) < MARKED_SHARE * len(pages):
        known += [(blocks, density_labels(blocks)) for blocks in pages if markup_labels(blocks) is None]
    if not known:
        model.out[:] = 0
    parts = [model.ahead, model.back, model.out]
    mean, square, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
    for _ in range(passes):
        order = rng.permutation(len(known))
        for at in range(0, len(order), batch):
            x, y = zip(*(_example(*known[i], rng) for i in order[at : at + batch]))
            step += 1
            for k, grad in enumerate(model.gradients(x, y)):
                mean[k] += 0.1 * (grad - mean[k])
                square[k] += 0.01 * (grad**2 - square[k])
                parts[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return model


def fit_labeller(pages: DataFrame, html_column: str = "html", most_pages: int = MOST_TRAINING_PAGES) -> BlockLabeller:
    """Train on about `most_pages` different pages, drawn by a hash of their html; copies count once."""
    html = pages.select(col(html_column).alias("html")).where("html is not null").withColumn("key", F.xxhash64("html"))
    share = min(1.0, most_pages / max(1, html.select("key").distinct().count()))
    drawn = html.where(F.pmod("key", F.lit(1_000_003)) < share * 1_000_003).groupBy("key").agg(F.min("html").alias("html")).collect()
    return train_labeller([text_blocks(row["html"]) for row in sorted(drawn, key=lambda row: row["html"])])


def _texts_of_some(pages: list[str | None], model: BlockLabeller) -> list[str]:
    blocks = [text_blocks(html) for html in pages]
    kept = [""] * len(pages)

    def keep(page: int, odds: np.ndarray) -> None:
        kept[page] = "\n".join(b.text for b, p in zip(blocks[page], odds) if p >= 0.5)

    order = sorted((i for i, b in enumerate(blocks) if b), key=lambda i: len(blocks[i]))
    short = [i for i in order if len(blocks[i]) <= PIECE]
    while short:
        # Pages of like length go together, as many as keep the padded table small.
        size = max(1, min(64, 16 * PIECE // len(blocks[short[-1]])))
        some, short = short[-size:], short[:-size]
        for i, odds in zip(some, model.odds([_features(blocks[i]) for i in some])):
            keep(i, odds)
    for i in order:
        if len(blocks[i]) > PIECE:
            keep(i, model.odds_of_long(blocks[i]))
    return kept


def main_texts(pages: list[str | None], model: BlockLabeller) -> Iterator[str]:
    """The main text of each page: its main blocks in page order, one per line."""
    some, size = [], 0
    for html in pages:
        some.append(html)
        size += len(html or "")
        if len(some) == PAGES_AT_ONCE or size > CHARACTERS_AT_ONCE:
            yield from _texts_of_some(some, model)
            some, size = [], 0
    yield from _texts_of_some(some, model)


def extract_main_text(pages: DataFrame, model: BlockLabeller, html_column: str = "html") -> DataFrame:
    """`pages` with text and n_chars (columns of these names are replaced).

    A null or empty page, and one without main text, gives an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extract(html: pd.Series) -> pd.DataFrame:
        texts = list(main_texts(list(html), shared.value))
        return pd.DataFrame({"text": texts, "n_chars": [len(t) for t in texts]})

    made, keep = unused(pages, "made"), others(pages, *_TEXT.names)
    return pages.select(*keep, F.pandas_udf(extract, _TEXT)(col(html_column)).alias(made)).select(*keep, f"{made}.*")
