"""Quality classifier: supervised subword embeddings trained with numpy.

A text is a bag of features: its words, its pairs of neighbouring words and the three-byte
pieces of its bytes, upper and lower case apart, each hashed to a row of an embedding table.
The mean of the rows goes through a linear layer and a softmax. Tables and layer are learnt
together by stochastic gradient descent from a bounded sample of labelled texts.

The pair of two words is hashed from the difference of their hashes, so every word that
stands twice in a row gives the same feature, whatever the word is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wikiframe.llm.frames import append_columns, labelled_sample
from wikiframe.llm.words import CASED, Block, U, blocks, mix, spaced

#: Rows of the embedding table, as a power of two, and columns.
SLOT_BITS, WIDTH = 18, 8
PIECE = 3
#: What fits beside a slot into 32 bits.
MOST_TIMES = (1 << (32 - SLOT_BITS)) - 1
EPOCHS, RATE = 5, 0.5
#: At most this many labelled texts of each class are learnt from: 0 poor, 1 good.
SAMPLE = {0: 4000, 1: 6000}


def _slots(hashes: np.ndarray, kind: int) -> np.ndarray:
    return (mix(hashes + U(kind)) >> U(64 - SLOT_BITS)).astype(np.int32)


def _features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slots of the features of a block of texts, kind by kind, and where each text's begin."""
    data, offsets = spaced(data, offsets)
    block = Block(data, offsets, CASED)
    yield _slots(block.hashes, 1), block.offsets
    pairs = np.append(block.hashes[1:] - block.hashes[:-1], U(0))[:len(block.hashes)]
    inside = np.ones(len(pairs), bool)
    ends = block.offsets[1:][np.diff(block.offsets) > 0] - 1
    inside[ends] = False
    yield _slots(pairs[inside], 2), np.append(0, np.cumsum(inside))[block.offsets]
    at = np.arange(max(0, len(data) - PIECE + 1))
    starts = np.minimum(offsets, len(at))
    yield _slots(block.spans(at, at + PIECE), 3), starts


def _bags(texts: pa.Array) -> Iterator[np.ndarray]:
    """Feature slots of each text with how often it has them, in 32 bits each (none for a text without words).

    A slot that a text has more than MOST_TIMES times stands several times, one after the other.
    """
    for _, _, data, offsets in blocks(texts):
        kinds = list(_features(data, offsets))
        for i in range(len(offsets) - 1):
            own = np.concatenate([slots[begin[i]:begin[i + 1]] for slots, begin in kinds])
            if not len(kinds[0][0][kinds[0][1][i]:kinds[0][1][i + 1]]):
                own = own[:0]
            slot, times = np.unique(own, return_counts=True)
            if len(times) and times.max() > MOST_TIMES:
                parts = -(-times // MOST_TIMES)
                last = np.cumsum(parts) - 1
                rest = times - (parts - 1) * MOST_TIMES
                slot, times = np.repeat(slot, parts), np.full(parts.sum(), MOST_TIMES)
                times[last] = rest
            yield slot.astype(np.uint32) | times.astype(np.uint32) << np.uint32(SLOT_BITS)


def _shares(bag: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct slots of a bag with their shares, which sum to 1."""
    slots, times = (bag & np.uint32((1 << SLOT_BITS) - 1)).astype(np.int32), (bag >> np.uint32(SLOT_BITS)).astype(np.int64)
    if len(times) and times.max() == MOST_TIMES:
        first = np.flatnonzero(np.append(True, slots[1:] != slots[:-1]))
        slots, times = slots[first], np.add.reduceat(times, first)
    return slots, (times / max(1, times.sum())).astype(np.float32)


def train(bags: list[np.ndarray], labels: np.ndarray, seed: int = 1) -> np.ndarray:
    """Learn the embeddings and the layer; returns each slot's contribution to the log-odds of label 1, and last the bias.

    The softmax input is linear in the mean embedding, so the product of table and layer is
    all that scoring needs.
    """
    random = np.random.default_rng(seed)
    table = random.uniform(-1 / WIDTH, 1 / WIDTH, (1 << SLOT_BITS, WIDTH)).astype(np.float32)
    layer, bias = np.zeros((WIDTH, 2), np.float32), np.zeros(2, np.float32)
    steps, done = EPOCHS * len(bags), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(bags)):
            slots, shares = _shares(bags[i])
            rate = RATE * (1 - done / steps)
            done += 1
            mean = shares @ table[slots]
            out = mean @ layer + bias
            chance = np.exp(out - out.max())
            chance /= chance.sum()
            chance[labels[i]] -= 1
            back = layer @ chance
            layer -= rate * np.outer(mean, chance)
            bias -= rate * chance
            # A text spreads its step over many rows; the factor gives it the reach of a single-feature step.
            table[slots] -= np.outer(rate * shares * min(len(slots), 100), back)
    return np.append(table @ (layer[:, 1] - layer[:, 0]), bias[1] - bias[0]).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: dict[int, int] = SAMPLE, text: str = "text", key: str = "doc_id") -> np.ndarray:
    """Learn from at most `sample` labelled texts of each class, whole.

    Tasks turn the texts into bags of features, of at most 2^SLOT_BITS entries each, and one
    task trains on them; the driver gets the weights alone. Without texts of both classes every
    score is 0.5.
    """
    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([bag.tobytes() for bag in _bags(batch.column(0))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), found], names=["place", "label", "bag"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [batch for batch in batches if batch.num_rows]
        if not found:
            return
        table = pa.Table.from_batches(found)
        # The bags stay where they are, packed: sorting or unpacking them all would hold them twice.
        order = np.argsort(table["place"].to_numpy(), kind="stable")
        y = table["label"].to_numpy()[order]
        if len(set(y.tolist())) > 1:
            packed = [np.frombuffer(bag.as_buffer(), np.uint32) for bag in table["bag"]]
            weights = train([packed[i] for i in order], y)
            yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()]})

    rows = labelled_sample(docs, labels, label, sample, text, key).selectExpr("__text", f"xxhash64({key}) place", "int(__label) label")
    learnt = rows.mapInArrow(bags, "place long, label int, bag binary").repartition(1).mapInArrow(learn, "weights binary").first()
    return np.frombuffer(learnt.weights, np.float32) if learnt else np.zeros((1 << SLOT_BITS) + 1, np.float32)


def scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Chance of label 1 for each text."""
    out = np.zeros(len(texts))
    for lo, hi, data, offsets in blocks(texts):
        total, number = np.zeros(hi - lo), np.zeros(hi - lo)
        words = None
        for slots, begin in _features(data, offsets):
            sums = np.append(0, np.cumsum(weights[slots], dtype=np.float64))
            total += sums[begin[1:]] - sums[begin[:-1]]
            number += np.diff(begin)
            words = np.diff(begin) if words is None else words
        out[lo:hi] = np.where(words > 0, total / np.maximum(number, 1), 0)
    return 1 / (1 + np.exp(-np.clip(out + weights[-1], -30, 30)))


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", keep: list[str] | None = None, output: str = "quality") -> DataFrame:
    """The `keep` columns (all by default) and each text's quality from 0 to 1.

    Null, empty and blank texts get the score of the bias alone. Equal texts score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    return append_columns(docs, text, lambda: lambda texts: [scores(texts, shared.value)], f"`{output}` double", keep)
