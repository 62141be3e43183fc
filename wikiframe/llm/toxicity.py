"""Toxicity of documents from two Kneser-Ney language models, one per class.

Both models spell words byte by byte, each byte given up to five before it, so an insult is
recognised in inflected and misspelt forms that the training texts lack. The models of toxic
and of ordinary text have their own counts for n-grams of three bytes and more; below that,
and wherever a class has not met a context, both back off to the counts of all texts, so a
word that neither class knows well speaks for neither.

A word's evidence is the difference of its two log-likelihoods. Summed over a whole text it
would grow with the length, so it is normalised twice: by the number of words of the text,
and within its strongest pair of words, which a long ordinary text cannot dilute. A logistic
curve, fitted on labelled texts that the models have not seen, turns the two into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wikiframe.llm.frames import append_columns, labelled_sample
from wikiframe.llm.words import FOLDED, SPACE, Block, Lookup, Memo, U, blocks, spaced

ORDER = 6
SHARED_ORDERS = 2
DISCOUNT = 0.75
#: At most this many labelled texts of each class are learnt from: 0 ordinary, 1 toxic.
SAMPLE = {0: 6000, 1: 4000}
#: Every fourth labelled text is kept for the logistic curve.
CURVE_SHARE = 4
#: Tasks that count the sample's n-grams.
COUNTING_TASKS = 4
#: Columns of a finished table of one n-gram length, as Model.orders has them.
PARTS = ("gram", "share", "context", "weight")

CODES = FOLDED.copy()
CODES[SPACE] = CODES[32]


def _spelling(block: Block, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte of the given words, and the boundary after: word, position, and first byte its context may use."""
    start, size = block.starts[places], block.ends[places] - block.starts[places] + 1
    word = np.repeat(np.arange(len(places)), size)
    at = np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(start, size)
    return word, at, np.repeat(start - 1, size)


def _count(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Order, n-gram, context and count of the byte n-grams of the words of a block."""
    for _, _, data, offsets in blocks(texts):
        block = Block(*spaced(data, offsets), CODES)
        _, first, times = np.unique(block.hashes, return_index=True, return_counts=True)
        word, at, low = _spelling(block, first)
        for k in range(1, ORDER + 1):
            use = at - k + 1 >= low
            gram, some, which = np.unique(block.spans(at[use] - k + 1, at[use] + 1), return_index=True, return_inverse=True)
            context = block.spans(at[use][some] - k + 1, at[use][some])
            yield k, gram, context, np.bincount(which, times[word[use]], len(gram))


@dataclass
class Model:
    """orders: for each n-gram length its n-grams with their discounted shares, and contexts with their backoff weights, by class."""

    orders: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    curve: np.ndarray

    def evidence(self) -> "Evidence":
        return Evidence(self)


class Evidence:
    """Features of texts under a model; remembers the words it has met."""

    def __init__(self, model: Model):
        self.orders = [(Lookup(g), a, Lookup(c), b) for g, a, c, b in model.orders]
        self.curve = model.curve
        self.memo = Memo()

    def _words(self, block: Block, places: np.ndarray) -> np.ndarray:
        word, at, low = _spelling(block, places)
        chance = np.full((len(at), 2), 1 / 256)
        for k, (grams, share, contexts, weight) in enumerate(self.orders, 1):
            use = np.flatnonzero(at - k + 1 >= low)
            context = contexts.find(block.spans(at[use] - k + 1, at[use]))
            use, context = use[context >= 0], context[context >= 0]
            gram = grams.find(block.spans(at[use] - k + 1, at[use] + 1))
            chance[use] = np.where((gram >= 0)[:, None], share[gram], 0) + weight[context] * chance[use]
        return np.bincount(word, np.log(chance[:, 1] / chance[:, 0]), len(places))[:, None]

    def features(self, texts: pa.Array) -> np.ndarray:
        """Per text: mean evidence of its words, and of its strongest two (absent words count 0)."""
        out = np.zeros((len(texts), 2))
        for lo, _, data, offsets in blocks(texts):
            block = Block(*spaced(data, offsets), CODES)
            if not len(block.hashes):
                continue
            words, first, which = np.unique(block.hashes, return_index=True, return_inverse=True)
            value = self.memo.get(words, lambda new: self._words(block, first[new]))[which, 0].astype(float)
            counts = np.diff(block.offsets)
            full = np.flatnonzero(counts)
            of, begin = np.repeat(np.arange(len(full)), counts[full]), block.offsets[:-1][full]
            mean = np.add.reduceat(value, begin) / counts[full]
            best = np.maximum.reduceat(value, begin)
            top = np.flatnonzero(value == best[of])
            value[top[np.unique(of[top], return_index=True)[1]]] = -np.inf
            second = np.where(counts[full] > 1, np.maximum.reduceat(value, begin), 0)
            out[lo + full] = np.stack([mean, (best + second) / 2], 1)
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_inputs(self.features(texts)) @ self.curve, -30, 30)))


def _inputs(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), np.clip(features[:, 0], -2, 2), np.clip(features[:, 1], -30, 30) / 10])


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic curve by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (p - y) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _tables(counted: pa.Table) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Discounted shares and backoff weights from the counts that the tasks sent."""
    out = []
    order, label = counted["order"].to_numpy(), counted["label"].to_numpy()
    for k in range(1, ORDER + 1):
        rows = np.flatnonzero(order == k)
        parts = [[np.frombuffer(counted[name][int(i)].as_buffer(), kind) for i in rows] for name, kind in (("gram", U), ("context", U), ("times", np.float64))]
        gram, context, times = (np.concatenate(p) if p else np.zeros(0, U) for p in parts)
        of = np.repeat(label[rows], [len(p) for p in parts[0]]).astype(int)
        gram, first, which = np.unique(gram, return_index=True, return_inverse=True)
        count = np.stack([np.bincount(which[of == c], times[of == c], len(gram)) for c in (0, 1)], 1)
        if k <= SHARED_ORDERS:
            count = np.repeat(count.sum(1, keepdims=True), 2, 1)
        contexts, inside = np.unique(context[first], return_inverse=True)
        total = np.stack([np.bincount(inside, count[:, c], len(contexts)) for c in (0, 1)], 1)
        kinds = np.stack([np.bincount(inside, count[:, c] > 0, len(contexts)) for c in (0, 1)], 1)
        share = np.maximum(count - DISCOUNT, 0) / np.maximum(total[inside], 1)
        weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
        out.append((gram, share.astype(np.float32), contexts, weight.astype(np.float32)))
    return out


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: dict[int, int] = SAMPLE, text: str = "text", key: str = "doc_id") -> Model:
    """Learn from at most `sample` labelled texts of each class, whole.

    Tasks count the n-grams of their texts and one task adds the counts up, whose number the
    sample bounds; the driver gets the finished tables. Without texts of both classes every
    score is 0.5.
    """
    chosen = labelled_sample(docs, labels, label, sample, text, key)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[tuple[int, int], list] = {}
        for batch in batches:
            use = batch.column(2).to_numpy() % CURVE_SHARE > 0
            classes = batch.column(1).to_numpy(zero_copy_only=False)
            for c in (0, 1):
                for k, *arrays in _count(batch.column(0).filter(pa.array(use & (classes == c)))):
                    kept.setdefault((c, k), []).append(arrays)
        for (c, k), parts in kept.items():
            gram, first, which = np.unique(np.concatenate([p[0] for p in parts]), return_index=True, return_inverse=True)
            context, times = np.concatenate([p[1] for p in parts])[first], np.bincount(which, np.concatenate([p[2] for p in parts]))
            yield pa.RecordBatch.from_pydict({"label": [c], "order": [k], "gram": [gram.tobytes()], "context": [context.tobytes()], "times": [times.astype(float).tobytes()]})

    # The sample lies scattered over the whole table; a few tasks send far fewer repeated n-grams than many would.
    rows = chosen.selectExpr("__text", "int(__label) label", f"crc32(string({key})) part").repartition(COUNTING_TASKS)
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = [batch for batch in batches if batch.num_rows]
        if counted and len(set((table := pa.Table.from_batches(counted))["label"].to_pylist())) > 1:
            for k, parts in enumerate(_tables(table)):
                yield pa.RecordBatch.from_pydict({"order": [k]} | {name: [part.tobytes()] for name, part in zip(PARTS, parts)})

    counts = rows.mapInArrow(count, "label long, order long, gram binary, context binary, times binary").repartition(1)
    orders = sorted(counts.mapInArrow(add_up, "order long, " + ", ".join(f"{name} binary" for name in PARTS)).collect())
    if not orders:
        return Model([], np.zeros(3))
    model = Model([(np.frombuffer(o.gram, U), np.frombuffer(o.share, np.float32).reshape(-1, 2), np.frombuffer(o.context, U), np.frombuffer(o.weight, np.float32).reshape(-1, 2)) for o in orders], np.zeros(3))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        evidence = shared.value.evidence()
        for batch in batches:
            found = evidence.features(batch.column(0))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found[:, 0]), pa.array(found[:, 1])], names=["label", "mean", "top"])

    seen = rows.where(f"part % {CURVE_SHARE} = 0").mapInArrow(features, "label int, mean double, top double").toArrow()
    shared.unpersist()
    y = seen["label"].to_numpy().astype(float)
    model.curve = _logistic(_inputs(np.column_stack([seen["mean"].to_numpy(), seen["top"].to_numpy()])), y)
    return model


def score(docs: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None, output: str = "toxicity") -> DataFrame:
    """The `keep` columns (all by default) and each text's toxicity from 0 to 1.

    Null and empty texts get the score of a text without evidence. Equal texts score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        evidence = shared.value.evidence()
        return lambda texts: [evidence.score(texts)]

    return append_columns(docs, text, make, f"`{output}` double", keep)
