"""Byte-pair encoding and decoding with the vocabulary of a tokenizer file.

The file's word splitting is kept: texts are normalised (NFC, one space for white space, lower
case), cut into words, and each word's UTF-8 bytes merge pair by pair until no pair of the
merge list is left. Which pair merges next is read off a segment tree over the ranks of the
adjacent pairs: its root holds the lowest rank and, among equals, the leftmost place. A merge
changes three leaves at most and the nodes above them.

Words recur, so a task keeps the ids of those it has met; new words of a batch are merged
together, one tree per row of an array. Very long words get a tree of their own.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from wikiframe.llm.frames import append_columns
from wikiframe.llm.words import CASED, Block, Lookup, U, mix, pieces

#: Stands for no rank; above every rank times WIDE.
NONE = np.int32((1 << 31) - 1)
#: Words of more symbols than this are merged one by one.
WIDE = 64
#: Runs of text remembered by a worker before it starts anew.
REMEMBERED = 1_000_000
#: Words merged together.
ROWS = 1 << 14
#: Characters of text handled at once.
BLOCK_CHARS = 1 << 23

#: Stands before the number of a special token found in a text (a code point that no text may use).
MARK = "\U0010fffe"
#: Contractions, runs of letters, single numbers, and runs of anything else but white space; and line ends.
PIECES = re.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
#: The same by Unicode properties, several times slower: for text with characters outside Latin and its neighbours
#: or with superscripts, fractions and control characters, which Python's classes place otherwise.
EXACT_PIECES = regex.compile(MARK + r"\d+|\n|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
UNUSUAL = re.compile("[\x1c-\x1f\xb2\xb3\xb9\xbc-\xbe\u0530-\U0010ffff]")
#: White space beyond ASCII.
WIDE_SPACES = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the letters from U+0100 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


class Vocabulary:
    """Ids, merges and special tokens of a tokenizer file of the word-end kind."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        ids = dict(model["vocab"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*ids.values(), *self.special.values()]) + 1
        self.tokens = [""] * self.size
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token
        letters, end = byte_letters(), model["end_of_word_suffix"]
        self.inner = np.array([ids[x] for x in letters], np.int32)
        self.final = np.array([ids[x + end] for x in letters], np.int32)
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        pairs = mix(np.array([ids[a] * self.size + ids[b] for a, b in merges], U))
        order = np.argsort(pairs)
        self.pairs, self.ranks = Lookup(pairs[order]), np.append(order, NONE).astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int32)
        self._merges = [(ids[a], ids[b]) for a, b in merges]
        self.marks = {token: f"{MARK}{i}" for token, i in sorted(self.special.items(), key=lambda x: -len(x[0]))}
        self.marked = {mark: self.special[token] for token, mark in self.marks.items()}

    @cache
    def by_pair(self) -> dict[tuple[int, int], int]:
        return {pair: i for i, pair in enumerate(self._merges)}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each adjacent pair; NONE where the pair never merges or the right side is missing (-1)."""
        return self.ranks[self.pairs.find(mix(left.astype(U) * U(self.size) + right.astype(U)))]


def _merge_rows(symbols: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Merge many words of one length in place; symbols merged away become -1.

    Node 1 of each row's tree is the root and a node holds the lesser of its two children,
    rank * width + place, so equal ranks give the leftmost place. Trees lie one after the
    other in one array, and a round merges one pair in every word that still has any.
    """
    words, length = symbols.shape
    if length < 2:
        return symbols
    width = 1 << max(0, length - 2).bit_length()
    tree = np.full((words, 2 * width), NONE, np.int32)
    leaves = vocabulary.rank(symbols[:, :-1].ravel(), symbols[:, 1:].ravel()).reshape(words, length - 1)
    tree[:, width:width + length - 1] = np.where(leaves < NONE, leaves * width + np.arange(length - 1), NONE)
    for node in range(width - 1, 0, -1):
        np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])
    tree, text = tree.ravel(), symbols.ravel()
    # One more place at the end of each row stands for "nothing follows".
    before = np.tile(np.arange(-1, length, dtype=np.int32), words)
    after = np.tile(np.arange(1, length + 2, dtype=np.int32), words)
    row = np.arange(words)

    def update(root: np.ndarray, place: np.ndarray, rank: np.ndarray | int) -> None:
        """Set leaves and the nodes above them; root is where the row's tree begins."""
        node = place + width
        tree[root + node] = rank if np.isscalar(rank) else np.where(rank < NONE, rank * width + place, NONE)
        for _ in range(width.bit_length() - 1):
            node = node >> 1
            child = root + 2 * node
            tree[root + node] = np.minimum(tree[child], tree[child + 1])

    while True:
        top = tree[row * (2 * width) + 1]
        going = top < NONE
        if not going.all():
            row, top = row[going], top[going]
            if not len(row):
                return symbols
        root, first, link = row * (2 * width), row * length, row * (length + 1)
        rank, left = top // width, top % width
        right = after[link + left]
        following = after[link + right]
        new = vocabulary.merged[rank]
        text[first + left] = new
        text[first + right] = -1
        after[link + left] = following
        before[link + following] = left
        inner = right < length - 1
        update(root[inner], right[inner], NONE)
        next_symbol = np.where(following < length, text[first + np.minimum(following, length - 1)], -1)
        update(root, left, vocabulary.rank(new, next_symbol))
        previous = before[link + left]
        inner = previous >= 0
        previous = previous[inner]
        update(root[inner], previous, vocabulary.rank(text[first[inner] + previous], new[inner]))


def _merge_long(symbols: list[int], vocabulary: Vocabulary) -> list[int]:
    """The same for one word of any length, on plain lists."""
    length, ranks, merged = len(symbols), vocabulary.by_pair(), vocabulary.merged
    none = 1 << 62
    width = 1 << (length - 2).bit_length()

    def leaf(i: int, j: int) -> int:
        rank = ranks.get((symbols[i], symbols[j]))
        return none if rank is None else rank * width + i

    tree = [none] * (2 * width)
    tree[width:width + length - 1] = [leaf(i, i + 1) for i in range(length - 1)]
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update(place: int, value: int) -> None:
        node = width + place
        tree[node] = value
        while node > 1:
            node >>= 1
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

    before, after = list(range(-1, length - 1)), list(range(1, length + 1))
    while tree[1] < none:
        rank, left = divmod(tree[1], width)
        right = after[left]
        symbols[left], symbols[right] = int(merged[rank]), -1
        after[left] = following = after[right]
        if right < length - 1:
            update(right, none)
        if following < length:
            before[following] = left
            update(left, leaf(left, following))
        else:
            update(left, none)
        if before[left] >= 0:
            update(before[left], leaf(before[left], left))
    return [x for x in symbols if x >= 0]


def gather(ids: np.ndarray, begin: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of each code in a row, and where each one's begin; ids[begin[c]:begin[c + 1]] belong to code c."""
    first = begin[codes]
    size = begin[codes + 1] - first
    ends = np.append(0, np.cumsum(size))
    return ids[np.repeat(first - ends[:-1], size) + np.arange(ends[-1])], ends


def merge(words: list[str], vocabulary: Vocabulary) -> tuple[dict[str, int], np.ndarray, np.ndarray]:
    """Merge the bytes of distinct words. Returns each word's code, all ids, and where each code's begin."""
    spelled = np.frombuffer("\n".join([*words, ""]).encode(), np.uint8)
    ends = np.flatnonzero(spelled == 10)
    starts = np.append(0, ends[:-1] + 1)
    lengths = ends - starts
    order = np.argsort(lengths, kind="stable")
    found, counts = [], [0]
    for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        length = lengths[rows[0]]
        for i in range(0, len(rows), ROWS):
            part = rows[i:i + ROWS]
            data = spelled[starts[part][:, None] + np.arange(length)]
            symbols = vocabulary.inner[data]
            symbols[:, -1] = vocabulary.final[data[:, -1]]
            if length > WIDE:
                merged = [_merge_long(row, vocabulary) for row in symbols.tolist()]
                found += merged
                counts += map(len, merged)
            else:
                kept = _merge_rows(symbols, vocabulary) >= 0
                found.append(symbols[kept])
                counts += kept.sum(1).tolist()
    return dict(zip(map(words.__getitem__, order.tolist()), range(len(words)))), np.concatenate(found), np.cumsum(counts)


class Encoder:
    """Encodes texts to ids and back; remembers the ids of what it has met between white space, by 64-bit hash."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.codes = np.zeros(0, U), np.zeros(0, np.int32)
        self.ids, self.begin = np.zeros(0, np.uint16), np.zeros(1, np.int64)

    def _learn(self, runs: list[str]) -> None:
        """Cut new runs of text into words, merge these and append the ids of each run."""
        joined = "\n".join([*runs, ""])
        exact = UNUSUAL.search(joined)
        words = (EXACT_PIECES if exact else PIECES).findall(joined)
        distinct = set(words)
        special = [w for w in distinct if w in self.vocabulary.marked]
        codes, ids, begin = merge(list(distinct.difference(special, "\n")), self.vocabulary)
        codes |= {w: len(codes) + i for i, w in enumerate(special)}
        ids = np.append(ids, [self.vocabulary.marked[w] for w in special]).astype(np.int64)
        begin = np.append(begin, begin[-1] + np.arange(1, len(special) + 2))
        begin[-1] = begin[-2]
        codes["\n"] = len(codes)
        found = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
        ids, ends = gather(ids, begin, found)
        self.ids = np.append(self.ids, ids.astype(np.uint16 if self.vocabulary.size <= 1 << 16 else np.uint32))
        self.begin = np.append(self.begin, self.begin[-1] + ends[np.flatnonzero(found == codes["\n"])])

    def _prepare(self, text: str | None) -> bytes:
        """UTF-8 of the normalised text, special tokens written in it replaced by marked runs of their own."""
        if not text:
            return b""
        if "<" in text:
            for token, mark in self.vocabulary.marks.items():
                text = text.replace(token, f" {mark} ")
        if text.isascii():
            return text.lower().encode()
        # Lower case goes letter by letter, so a capital sigma never becomes a final one.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return (WIDE_SPACES.sub(" ", text) if WIDE_SPACES.search(text) else text).encode()

    def encode(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's begin."""
        return self.runs_and_ids(texts)[3:]

    def runs(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each run between white space, and where each text's begin."""
        each = [self._prepare(t) for t in texts]
        hashes, counts = [np.zeros(0, U)], [0]
        for _, _, part, inner in pieces(np.frombuffer(b"".join(each), np.uint8), np.cumsum([0, *map(len, each)])):
            block = Block(part, inner, CASED)
            hashes.append(block.hashes)
            counts += np.diff(block.offsets).tolist()
        return np.concatenate(hashes), np.cumsum(counts)

    def runs_and_ids(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What runs() and encode() give, in one pass; the hashes as distinct ones, sorted, and the place of each run's among them."""
        each = [self._prepare(t) for t in texts]
        offsets = np.cumsum([0, *map(len, each)])
        data = b"".join(each)
        hashes, first, place, size, counts = [np.zeros(0, U)], [], [], [], [0]
        for lo, _, part, inner in pieces(np.frombuffer(data, np.uint8), offsets):
            block = Block(part, inner, CASED)
            some, at, which = np.unique(block.hashes, return_index=True, return_inverse=True)
            place.append(which + sum(map(len, hashes)))
            hashes.append(some)
            first.append(block.starts[at] + offsets[lo])
            size.append(block.ends[at] - block.starts[at])
            counts += np.diff(block.offsets).tolist()
        if not place:
            return np.zeros(0, U), np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(0, np.uint32), np.zeros(1, np.int64)
        some, at, which = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        if len(self.hashes) + len(some) > REMEMBERED:
            self._forget()
        near = np.searchsorted(self.hashes, some)
        new = np.flatnonzero(np.append(self.hashes, U(0))[near] != some) if len(self.hashes) else np.arange(len(some))
        if len(new):
            begin = np.concatenate(first)[at[new]]
            ends = begin + np.concatenate(size)[at[new]]
            known = len(self.begin) - 1
            self._learn([data[a:b].decode() for a, b in zip(begin.tolist(), ends.tolist())])
            self.hashes = np.insert(self.hashes, near[new], some[new])
            self.codes = np.insert(self.codes, near[new], np.arange(known, known + len(new)))
            near = np.searchsorted(self.hashes, some)
        runs = which[np.concatenate(place)]
        ids, ends = gather(self.ids, self.begin, self.codes[near][runs])
        begin = np.cumsum(counts)
        return some, runs, begin, ids.astype(np.uint32), ends[begin]

    def decode(self, ids: np.ndarray) -> str:
        """Tokens with a space between, word ends and special tokens as they stand in the vocabulary."""
        return " ".join(map(self.vocabulary.tokens.__getitem__, ids.tolist()))


def chunks(texts: pa.Array, most: int = BLOCK_CHARS) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about `most` characters; a longer text stands alone."""
    part, size = [], 0
    for value in texts:
        text = value.as_py()
        if part and size + len(text or "") > most:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text or "")
    if part:
        yield part


def ship(spark: SparkSession, path: str) -> str:
    """Send the tokenizer file to every executor; returns the name to open it by there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


@cache
def encoder(name: str) -> Encoder:
    """The encoder of a Python worker for a file sent with ship(); its tasks share the words it has met."""
    return Encoder(Vocabulary(SparkFiles.get(name)))


def with_ids(docs: DataFrame, tokenizer: str, text: str = "text", keep: list[str] | None = None, output: str = "ids", decoded: str = "decoded") -> DataFrame:
    """The `keep` columns (all by default), each text's ids and the text decoded from them.

    Null and empty texts have no ids and decode to an empty text.
    """
    name = ship(docs.sparkSession, tokenizer)

    def make():
        own = encoder(name)

        def compute(texts: pa.Array) -> list:
            all_ids, all_texts = [], []
            for part in chunks(texts):
                ids, begin = own.encode(part)
                each = [ids[a:b] for a, b in zip(begin[:-1], begin[1:])]
                all_ids += each
                all_texts += map(own.decode, each)
            return [pa.array(all_ids, pa.list_(pa.int32())), pa.array(all_texts, pa.string())]

        return compute

    return append_columns(docs, text, make, f"`{output}` array<int>, `{decoded}` string", keep)


def with_digests(docs: DataFrame, tokenizer: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The `keep` columns, the number of ids, and SHA-256 of the ids (little-endian, 32 bits each) and of the decoded text.

    Digests let two runs or two tokenizers be compared without moving the ids.
    """
    name = ship(docs.sparkSession, tokenizer)

    def make():
        own = encoder(name)

        def compute(texts: pa.Array) -> list:
            numbers, of_ids, of_texts = [], [], []
            for part in chunks(texts):
                ids, begin = own.encode(part)
                for a, b in zip(begin[:-1], begin[1:]):
                    of_ids.append(hashlib.sha256(ids[a:b].astype("<u4").tobytes()).hexdigest())
                    of_texts.append(hashlib.sha256(own.decode(ids[a:b]).encode()).hexdigest())
                numbers += np.diff(begin).tolist()
            return [pa.array(numbers, pa.int64()), of_ids, of_texts]

        return compute

    return append_columns(docs, text, make, "n_tokens long, ids_sha256 string, decoded_sha256 string", keep)


def with_lengths(docs: DataFrame, tokenizer: str, text: str = "text", keep: list[str] | None = None, output: str = "n_tokens") -> DataFrame:
    """The `keep` columns and the number of ids of each text."""
    name = ship(docs.sparkSession, tokenizer)

    def make():
        own = encoder(name)
        return lambda texts: [pa.array(np.concatenate([np.diff(own.encode(part)[1]) for part in chunks(texts)]) if len(texts) else [], pa.int64())]

    return append_columns(docs, text, make, f"`{output}` long", keep)
