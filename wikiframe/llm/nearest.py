"""Exact top-k search by inner product: a KD-tree in every shard, searched best first.

Vectors are held in shards of bounded size. A shard's tree splits at the median of its widest
dimension and keeps for every node the tightest box around its points. For a query, a box's
corner gives the most that any point inside can score, so nodes are taken from the best bound
down and the search ends when no bound reaches the k-th score found so far. That score is carried
from shard to shard within a task.

Equal vectors count once in the trees: of each, only the k + 1 smallest ids can matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Points of a shard, of a leaf, and queries of a block.
SHARD, LEAF, BLOCK = 8192, 256, 1024


class Tree:
    """Points reordered so that every node's lie together, with the nodes' ranges, children and boxes."""

    def __init__(self, points: np.ndarray, ids: np.ndarray):
        order = np.argsort(ids)
        ranges, children = [(0, len(ids))], []
        at = 0
        while at < len(ranges):
            lo, hi = ranges[at]
            inside = points[order[lo:hi]]
            spread = inside.max(0) - inside.min(0)
            if hi - lo <= LEAF or not spread.any():
                children.append(-1)
            else:
                middle = (hi - lo) // 2
                order[lo:hi] = order[lo:hi][np.argpartition(inside[:, spread.argmax()], middle)]
                children.append(len(ranges))
                ranges += [(lo, lo + middle), (lo + middle, hi)]
            at += 1
        self.points, self.ids, self.ranges, self.children = points[order], ids[order], ranges, children
        self.low = np.array([self.points[lo:hi].min(0) for lo, hi in ranges])
        self.high = np.array([self.points[lo:hi].max(0) for lo, hi in ranges])

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The most that a point of each node can score, for each query."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, own: int, bounds: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the k best that score `least` or more, going through nodes from the best bound down."""
        scores, ids = np.zeros(0), np.zeros(0, np.int64)
        heap = [(-bounds[0], 0)]
        while heap:
            bound, node = heappop(heap)
            if -bound < least:
                break
            child = self.children[node]
            if child >= 0:
                heappush(heap, (-bounds[child], child))
                heappush(heap, (-bounds[child + 1], child + 1))
                continue
            lo, hi = self.ranges[node]
            new, names = self.points[lo:hi] @ query, self.ids[lo:hi]
            use = (names != own) & (new >= least)
            scores, ids = np.append(scores, new[use]), np.append(ids, names[use])
            first = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[first], ids[first]
            if len(scores) == k:
                least = scores[-1]
        return scores, ids


def _packed(rows: DataFrame, group: list[str], size: int) -> DataFrame:
    """Rows of each group's vectors in packs of about `size`: the ids and all components, as binary numbers.

    The number of packs follows from a count, and a hash of the id deals the vectors out.
    """
    counts = rows.groupBy(*group).agg(F.ceil(F.count("*") / size).alias("packs"))
    dealt = rows.join(F.broadcast(counts), group).withColumn("pack", F.pmod(F.xxhash64("id"), "packs"))

    def pack(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return pa.table({"width": table["width"][:1], "pack": table["pack"][:1], "ids": [ids.astype(np.int64).tobytes()], "vectors": [flat.astype(np.float64).tobytes()]})

    return dealt.select("width", "pack", "id", "vector").groupBy("width", "pack").applyInArrow(pack, "width int, pack long, ids binary, vectors binary")


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5, vector: str = "vector", key: str = "id") -> DataFrame:
    """For each query its k best candidates by inner product, ties to the smaller id, never the query's own id.

    Returns query_id, rank (from 1), the candidate's id and the score. Vectors of whole numbers are
    scored exactly as long as a score stays below 2^53. Null vectors, and those with null or
    non-finite components, take no part; a query meets candidates of its own width only.
    Fewer than k candidates are all returned.
    """
    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & finite).withColumn("width", F.size("vector"))

    # The rank filter works within each task before rows of equal vectors meet.
    equal = Window.partitionBy("vector").orderBy("id")
    distinct = usable(candidates).withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1).drop("copy")
    shards = _packed(distinct, ["width"], SHARD)
    blocks = _packed(usable(queries), ["width"], BLOCK).select("width", F.col("pack").alias("block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    tasks = shards.join(blocks, "width")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, built = None, None
        reached: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                width, shard, ids, vectors, block, query_ids, query_vectors = (c[row] for c in batch.columns)
                width = width.as_py()
                if built != (width, shard.as_py()):
                    built = width, shard.as_py()
                    tree = Tree(np.frombuffer(vectors.as_buffer()).reshape(-1, width), np.frombuffer(ids.as_buffer(), np.int64))
                names, points = np.frombuffer(query_ids.as_buffer(), np.int64), np.frombuffer(query_vectors.as_buffer()).reshape(-1, width)
                bounds = tree.bounds(points)
                # The k-th score of earlier shards ends the search early in this one.
                before = reached.get((width, block.as_py()), np.full(len(names), -np.inf))
                out = [[], [], []]
                for i in np.flatnonzero(bounds[:, 0] >= before):
                    scores, found = tree.search(points[i], names[i], bounds[i], k, before[i])
                    if len(scores) == k:
                        before[i] = max(before[i], scores[-1])
                    out[0].append(np.full(len(found), names[i]))
                    out[1].append(found)
                    out[2].append(scores)
                reached[width, block.as_py()] = before
                if out[0]:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in out], names=["query_id", key, "score"])

    found = tasks.select("width", "pack", "ids", "vectors", "block", "query_ids", "query_vectors").mapInArrow(search, f"query_id long, `{key}` long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", key, "score")
