"""Scoring of texts with an interpolated bigram model, run as a weighted backoff automaton.

A state of the automaton is the word just read, and the root stands for an unknown one. From a
state, an arc for every word seen after it in training leads on; for any other word a failure arc
leads to the root at the cost of the state's backoff weight, and the root knows every word and
one unknown word. A text starts in the state of a text's end and is read once from left to right.

The model of a large corpus fits no single machine. Documents are dealt into blocks of bounded
size; each asks for just the n-grams that it holds. Its own counts travel with the question, so
one exchange by n-gram both adds up the counts of the corpus and answers every block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikiframe.llm.words import BASE, Block, U, blocks, distinct, mix

#: Bytes of text in a block. There are as many shards, so that one holds about as many n-grams as a block asks for.
BLOCK_TEXT = 8 << 20
#: Share of the bigram estimate in the states of words seen once, and more often than that; the rest goes by the failure arc.
BIGRAM_SHARE = (0.3, 0.5)
END = U(0x5851F42D4C957F2D)


@dataclass
class Reading:
    """The tokens of a block's texts: keys of each word and of each pair with the word before, and where texts begin."""

    words: np.ndarray
    pairs: np.ndarray
    begin: np.ndarray


def read(texts: pa.Array | pa.ChunkedArray) -> Reading:
    """Words in lower case (A to Z), and an end after each text. Even keys are words, odd ones pairs."""
    words, begin = [], [np.zeros(1, np.int64)]
    for _, _, data, offsets in blocks(texts):
        block = Block(data, offsets)
        words.append(np.insert(block.hashes, block.offsets[1:], END))
        begin.append(begin[-1][-1] + block.offsets[1:] + np.arange(1, len(offsets)))
    word = np.concatenate(words) if words else np.zeros(0, U)
    before = np.append(END, word[:-1])[:len(word)]
    return Reading(word & ~U(1), mix(before * U(BASE) + word) | U(1), np.concatenate(begin))


def _edges(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's part of the sorted keys begins; shards are equal ranges of keys."""
    return np.append(np.searchsorted(keys, np.array([(s << 64) // shards for s in range(shards)], U)), len(keys))


def _packed(counts: np.ndarray) -> bytes:
    """Counts byte by byte, all lowest bytes first: the upper ones are mostly zero and shrink to nothing in a shuffle."""
    return counts.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


class Automaton:
    """States and arcs for the n-grams of one block. keys: sorted; counts: theirs in the training texts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, tokens: int, kinds: int):
        self.keys, self.counts = keys, counts
        self.all = tokens + kinds + 1

    def walk(self, reading: Reading) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token: its count, log10 probability by counts of words alone, and by the automaton."""
        count = self.counts[np.searchsorted(self.keys, reading.words)].astype(float)
        root = (count + 1) / self.all
        end = self.counts[np.searchsorted(self.keys, END & ~U(1))]
        state = np.append(end, count[:-1])[:len(count)]
        share = np.where(state > 1, BIGRAM_SHARE[1], BIGRAM_SHARE[0])
        arc = self.counts[np.searchsorted(self.keys, reading.pairs)] / np.maximum(state, 1)
        # Without training texts that end or go on, a state has no arcs and costs nothing to leave.
        chance = np.where(state > 0, share * arc + (1 - share) * root, root)
        return count, np.log10(root), np.log10(chance)


def score(docs: DataFrame, held_out: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Score every text by a model of all texts but the held-out ones.

    Columns: `key`, held_out, n_tokens, n_known (tokens that training has), train_tokens,
    base_score (word counts plus one) and score, both log10 of the whole text's probability.
    Null and empty texts are an end alone. Where held_out is null the text is learnt from.
    """
    source = docs.select(F.col(key).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).cast("string").alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    number = max(1, -(-size // BLOCK_TEXT))
    shards = number
    dealt = source.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(number)))

    def ask(table: pa.Table) -> pa.Table:
        reading = read(table["text"])
        keys, which = np.unique(np.concatenate([reading.words, reading.pairs]), return_inverse=True)
        learnt = np.repeat(~table["held_out"].to_numpy(), np.diff(reading.begin))
        counts = np.bincount(which, np.tile(learnt, 2), len(keys))
        edges = _edges(keys, shards)
        parts = list(zip(edges[:-1], edges[1:]))
        return pa.table({
            "shard": pa.array(range(shards), pa.int64()), "block": pa.array([table["block"][0].as_py()] * shards, pa.int64()),
            "keys": pa.array([keys[a:b].tobytes() for a, b in parts], pa.binary()), "counts": pa.array([_packed(counts[a:b]) for a, b in parts], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        each = [np.frombuffer(x.as_buffer(), U) for x in table["keys"]]
        keys, which = np.unique(np.concatenate(each), return_inverse=True)
        totals = np.bincount(which, np.concatenate([_unpacked(x) for x in table["counts"]]), len(keys)).astype(np.int64)
        words = totals[(keys & U(1)) == 0]
        begin = np.cumsum([0, *map(len, each)])
        return pa.table({
            "block": table["block"], "shard": table["shard"], "counts": pa.array([_packed(totals[which[a:b]]) for a, b in zip(begin[:-1], begin[1:])], pa.binary()),
            "tokens": pa.array([int(words.sum())] * len(each), pa.int64()), "kinds": pa.array([int((words > 0).sum())] * len(each), pa.int64())})

    def walk(table: pa.Table, answers: pa.Table) -> pa.Table:
        reading = read(table["text"])
        keys = distinct(np.concatenate([reading.words, reading.pairs]))
        answers = answers.sort_by("shard")
        counts = np.concatenate([_unpacked(x) for x in answers["counts"]])
        tokens, kinds = (sum(answers[c].to_pylist()) for c in ("tokens", "kinds"))
        count, base, chance = Automaton(keys, counts, tokens, kinds).walk(reading)
        known, base, chance = (np.add.reduceat(x, reading.begin[:-1]) for x in ((count > 0).astype(np.int64), base, chance))
        return pa.table([table["id"], table["held_out"], pa.array(np.diff(reading.begin)), pa.array(known), pa.array(np.full(len(known), tokens)), pa.array(base), pa.array(chance)], names=names)

    names = [key, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kind = docs.schema[key].dataType.simpleString()
    answers = dealt.groupBy("block").applyInArrow(ask, "shard long, block long, keys binary, counts binary").groupBy("shard").applyInArrow(
        answer, "block long, shard long, counts binary, tokens long, kinds long")
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        walk, f"`{key}` {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
