"""64-bit hashes of words and of runs of words, vectorised over a text's bytes.

Words are the runs of bytes outside 0x20 and 0x09-0x0D. Hashes are polynomial
(Rabin-Karp) modulo 2**64 over an odd base, read off prefix sums, so that any
run costs two lookups and one product. Modulo a power of two, such hashes tell
runs of up to a few hundred values apart; longer words get a digest instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BLOCK = 1 << 20
LONG_WORD = 256

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A") : ord("Z") + 1] += 32

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(way: str, n: int) -> np.ndarray:
    """The first n powers of the base or of its inverse; kept for the next call."""
    if len(_powers[way]) < n:
        steps = np.full(max(n, 4096), BASE if way == "up" else BASE_INVERSE, np.uint64)
        steps[0] = 1
        _powers[way] = np.multiply.accumulate(steps)
    return _powers[way][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values whose every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of values[start:end] for each pair, wherever in `values` the run lies."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("up", len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power("down", len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~IS_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def _blocks(data: np.ndarray) -> Iterator[np.ndarray]:
    """Cut at white space into pieces of about BLOCK bytes, so that memory follows the longest word, not the text."""
    at = 0
    while len(data) - at > BLOCK:
        gap = np.flatnonzero(IS_SPACE[data[at + BLOCK : at + 2 * BLOCK]])
        end = at + BLOCK
        while not len(gap) and end + BLOCK < len(data):
            end += BLOCK
            gap = np.flatnonzero(IS_SPACE[data[end : end + BLOCK]])
        if not len(gap):
            break
        yield data[at : end + gap[0]]
        at = end + gap[0]
    yield data[at:]


def _block_hashes(block: np.ndarray) -> np.ndarray:
    starts, ends = word_bounds(block)
    hashes = run_hashes(block.astype(np.uint64), starts, ends)
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        digest = hashlib.blake2b(block[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


def word_hashes(text: str | None, lower_ascii: bool = False) -> np.ndarray:
    """One hash per word of the text, in order; none for a null text."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if lower_ascii:
        data = LOWER_ASCII[data]
    return np.concatenate([_block_hashes(block) for block in _blocks(data)])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of `size` consecutive words, by its first word."""
    starts = np.arange(max(0, len(words) - size + 1))
    return run_hashes(words, starts, starts + size)
