"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than space and U+0009 to U+000D. Hashes come from one
polynomial over the UTF-8 bytes of a whole block of texts, so no Python object is made
for a word and the work is a few array passes per byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U = np.uint64
#: Base of the polynomial (odd, so it has an inverse modulo 2^64).
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes of text handled at once; bounds the working memory at about 60 times this.
BLOCK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_codes = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.int64).astype(U) | U(1)
CASED = _codes.copy()
FOLDED = _codes.copy()
FOLDED[65:91] = _codes[97:123]

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64, kept and grown as longer blocks come."""
    if base not in _powers or len(_powers[base]) < n:
        out = np.full(max(n, BLOCK_BYTES + 2), base, U)
        out[0] = 1
        _powers[base] = np.multiply.accumulate(out)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> U(30))
    x = x * U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U(27))
    x = x * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def blocks(texts: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows lo to hi with their bytes and offsets, about `size` bytes at a time.

    Null texts count as empty. A text longer than `size` is a block of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if len(texts) == 0:
        return
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    yield from pieces(np.frombuffer(texts.buffers()[2] or b"", np.uint8), offsets, size)


def pieces(data: np.ndarray, offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The same from the bytes of the texts and their offsets."""
    lo = 0
    while lo < len(offsets) - 1:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        yield lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


class Block:
    """Words of one block: their hashes, byte spans and the first word of each text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, codes: np.ndarray = FOLDED):
        n = len(data)
        inner = ~SPACE[data]
        cut = np.zeros(n + 1, bool)
        cut[offsets] = True
        before = np.zeros(n + 1, bool)
        before[1:] = inner
        after = np.zeros(n + 1, bool)
        after[:n] = inner
        self.starts = np.flatnonzero(after & (~before | cut))
        self.ends = np.flatnonzero(before & (~after | cut))
        self.sums = np.zeros(n + 1, U)
        np.cumsum(codes[data] * powers(BASE, n), out=self.sums[1:])
        self.hashes = self.spans(self.starts, self.ends)
        self.offsets = np.searchsorted(self.starts, offsets)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes from each start to its end, wherever they stand."""
        return mix((self.sums[ends] - self.sums[starts]) * powers(BASE_INVERSE, len(self.sums))[starts])


def shingles(words: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of `size` words within each text, and the text of each run.

    A text of fewer words, but at least one, gives its whole sequence as one run.
    """
    counts = np.diff(offsets)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    of = np.repeat(np.arange(len(counts)), runs)
    first = np.arange(len(of)) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(offsets[:-1], runs)
    last = offsets[1:][of]
    padded = np.concatenate([words, np.zeros(size, U)])
    out = np.zeros(len(of), U)
    for k in range(size):
        at = first + k
        out = out * U(BASE) + np.where(at < last, padded[at], U(k + 1))
    return mix(out), of


def spaced(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with a space before each and one at the end, so every word has a boundary byte on both sides."""
    return np.append(np.insert(data, offsets[:-1], 32), np.uint8(32)), offsets + np.arange(len(offsets))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted values without repeats. numpy's own function hashes them first, which takes many times as long as to sort them."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


class Lookup:
    """Find 64-bit hashes in a sorted array of distinct ones: one jump by the leading bits, then a step or two."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.shift = U(64 - max(1, len(keys).bit_length() + 1))
        edges = np.arange(1 << (64 - int(self.shift)), dtype=U) << self.shift
        self.first = np.append(np.searchsorted(keys, edges), len(keys)).astype(np.int32)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Place of each hash in the keys, -1 where it is absent."""
        out = np.full(len(wanted), -1, np.int32)
        if not len(self.keys):
            return out
        slot = (wanted >> self.shift).astype(np.int64)
        at, end = self.first[slot], self.first[slot + 1]
        left = np.flatnonzero(at < end)
        at, end, want = at[left], end[left], wanted[left]
        while len(left):
            found = self.keys[at] == want
            out[left[found]] = at[found]
            at = at + 1
            more = ~found & (at < end)
            left, at, end, want = left[more], at[more], end[more], want[more]
        return out


class Memo:
    """Values already worked out for words, kept between blocks of one task and started anew when `limit` is reached."""

    def __init__(self, width: int = 1, limit: int = 1_000_000):
        self.limit, self.keys, self.values = limit, np.zeros(0, U), np.zeros((0, width), np.float32)

    def get(self, hashes: np.ndarray, compute) -> np.ndarray:
        """Rows of values for distinct sorted `hashes`; compute(places) gives those of the hashes not seen before."""
        at = np.searchsorted(self.keys, hashes)
        known = np.zeros(len(hashes), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == hashes[inside]
        out = np.empty((len(hashes), self.values.shape[1]), np.float32)
        out[known] = self.values[at[known]]
        new = np.flatnonzero(~known)
        if len(new):
            out[new] = compute(new)
            if len(self.keys) + len(new) > self.limit:
                self.keys, self.values = hashes, out
            else:
                self.keys = np.insert(self.keys, at[new], hashes[new])
                self.values = np.insert(self.values, at[new], out[new], axis=0)
        return out
