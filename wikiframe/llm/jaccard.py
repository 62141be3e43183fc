"""Near-duplicate documents: an exact join on the Jaccard similarity of five-word shingles.

Texts with equal shingle sets are one set from the start. A set can only have a partner if at
least four fifths of its shingles occur elsewhere too, so sets are first struck off by counting,
over all documents, shingles that no other set holds. What remains, mostly copies and texts made
of common passages, is grouped by shared rare shingles: of two similar sets, ordered from rare to
frequent, the leading fifths have a shingle in common.

Within a group the sets become a signature tree. Every node holds the OR of its sets' bitmaps and
the range of their sizes, which bound the overlap that any two sets below two nodes can have. Two
trees (or one with itself) are walked together, and only pairs of leaves that may still reach the
threshold, and are not yet connected, are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikiframe.llm.words import BASE, Block, U, blocks, mix, shingles
from wikiframe.operators.graph import connected_components
from wikiframe.session import cut_lineage

#: Sets are similar when SHARED * union <= WHOLE * intersection.
SHARED, WHOLE = 80, 100
SHINGLE = 5
#: Shingles are counted in this many parts, each over the sets that the parts before left.
PARTS = 3
#: Words of a set's bitmap, sets in a leaf, and shingles that one task compares at once.
BITMAP, LEAF, CHUNK = 32, 16, 2_000_000


def _spare(size: str) -> str:
    """SQL for the number of shingles a set may have that its partner lacks."""
    return f"({size} - ceil({size} * {SHARED} / {WHOLE}))"


def shingle_sets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each block of texts: all sets' distinct hashes, ascending within a text, and where each text's begin."""
    for lo, hi, data, offsets in blocks(texts):
        block = Block(data, offsets)
        values, of = shingles(block.hashes, block.offsets, SHINGLE)
        order = np.argsort(values)
        order = order[np.argsort(of[order], kind="stable")]
        values, of = values[order], of[order]
        new = np.ones(len(values), bool)
        new[1:] = (values[1:] != values[:-1]) | (of[1:] != of[:-1])
        yield values[new], np.searchsorted(of[new], np.arange(hi - lo + 1))


def _sets(docs: DataFrame, text: str, keep: list[str], hashes: str) -> DataFrame:
    """The `keep` columns with each text's set: a name that equal sets share, the size, and hashes ('' for none, or those of one part)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for values, begin in shingle_sets(batch.column(len(keep))):
                sums = np.append(U(0), np.cumsum(mix(values + U(BASE))))
                size = np.diff(begin)
                name = mix(sums[begin[1:]] - sums[begin[:-1]] + size.astype(U)).view(np.int64)
                columns = [batch.column(i).slice(at, len(size)) for i in range(len(keep))]
                at += len(size)
                if hashes:
                    if hashes == "part":
                        use = values % U(PARTS) == 0
                        begin, values = np.append(0, np.cumsum(use))[begin], values[use]
                    columns.append(pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(values.view(np.int64))))
                yield pa.RecordBatch.from_arrays([*columns, pa.array(name), pa.array(size)], names=[*keep, *["hashes"] * bool(hashes), "set", "n_shingles"])

    fields = ", ".join([f"{c} long" for c in keep] + ["hashes array<long>"] * bool(hashes) + ["set long, n_shingles long"])
    return docs.select(*keep, F.col(text).cast("string").alias("__text")).mapInArrow(run, fields)


def _alone(rows: DataFrame) -> DataFrame:
    """How many of a set's hashes (rows of set, hash) no other set has."""
    return rows.groupBy("hash").agg(F.min("set").alias("set"), F.max("set").alias("other")).where("set = other").groupBy("set").agg(F.count("*").alias("alone"))


def _candidates(docs: DataFrame, named: DataFrame, text: str) -> DataFrame:
    """Sets that may have a partner, with all their hashes: columns set, n_shingles, hashes."""
    first = _sets(docs, text, [], "part").select("set", F.explode("hashes").alias("hash"))
    left = (
        named.where("n_shingles > 0").groupBy("set", "n_shingles").agg(F.min("row").alias("row")).join(_alone(first), "set", "left")
        .na.fill(0, ["alone"]).where(f"alone <= {_spare('n_shingles')}")
    )
    chosen = left.select("row", F.col("set").alias("wanted"), "alone")
    texts = docs.join(chosen, "row").select("wanted", "alone", text)
    sets = cut_lineage(_sets(texts, text, ["wanted", "alone"], "all").where("set = wanted").drop("wanted"))
    for part in range(1, PARTS):
        # An unsigned remainder, as numpy takes it: 2^64 leaves 1 when divided by 3.
        rows = sets.select("set", F.explode(F.filter("hashes", lambda h: F.pmod(h + F.when(h < 0, 1).otherwise(0), F.lit(PARTS)) == part)).alias("hash"))
        counted = _alone(rows).withColumnRenamed("alone", "more")
        names = sets.select("set", "n_shingles", "alone").join(counted, "set", "left").na.fill(0, ["more"]).where(f"alone + more <= {_spare('n_shingles')}")
        sets = cut_lineage(sets.drop("alone").join(names.select("set", (F.col("alone") + F.col("more")).alias("alone")).distinct(), "set"))
    return sets


def _groups(sets: DataFrame) -> DataFrame:
    """Sets that share a shingle among their rarest, as columns set and group; others are left out."""
    rows = sets.select("set", "n_shingles", F.explode("hashes").alias("hash"))
    often = rows.groupBy("hash").agg(F.count("*").alias("sets"), F.min("set").alias("a"), F.max("set").alias("b")).where("a < b").select("hash", "sets")
    shared = rows.join(often, "hash").groupBy("set", "n_shingles").agg(F.sort_array(F.collect_set(F.struct("sets", "hash"))).alias("shared"))
    # Shingles that no other set has come first in the order, and can match nothing.
    leading = shared.withColumn("take", F.expr(f"int({_spare('n_shingles')} + 1 - (n_shingles - size(shared)))")).where("take > 0")
    keys = leading.select("set", F.explode(F.expr("slice(shared, 1, take).hash")).alias("hash"))
    keys = cut_lineage(keys)
    centres = keys.groupBy("hash").agg(F.min("set").alias("centre"))
    edges = keys.join(centres, "hash").where("set != centre").select("set", "centre").distinct()
    return _components(edges, "set", "centre").withColumnRenamed("component", "group")


def _components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Connected sets by their smallest member: columns set and component."""
    links = cut_lineage(edges.select(F.lit(0).alias("wiki_db"), F.col(a).alias("src"), F.col(b).alias("dst")))
    nodes = links.select("wiki_db", F.explode(F.array("src", "dst")).alias("page_id")).distinct()
    found = connected_components(nodes, links)
    return found.select(F.col("page_id").alias("set"), F.col("component_id").alias("component"))


class SignatureTree:
    """Sets sorted so that similar ones lie together, halved down to small leaves."""

    def __init__(self, sets: list[np.ndarray], connected: np.ndarray):
        """connected: a label for each set; sets of one label need no comparison."""
        order = sorted(range(len(sets)), key=lambda i: (sets[i][0], len(sets[i])))
        self.order = np.array(order)
        self.sets, self.connected = [sets[i] for i in order], connected[self.order]
        self.sizes = np.array([len(s) for s in self.sets])
        maps = np.zeros((len(sets), BITMAP * 64), bool)
        maps[np.repeat(np.arange(len(sets)), self.sizes), np.concatenate(self.sets) % U(BITMAP * 64)] = True
        self.maps = np.packbits(maps, axis=1).view(U)
        self.excess = self.sizes - np.bitwise_count(self.maps).sum(1)
        self.nodes: list[tuple] = []
        self._build(0, len(sets))

    def _build(self, lo: int, hi: int) -> int:
        at = len(self.nodes)
        self.nodes.append(())
        halves = (self._build(lo, (lo + hi) // 2), self._build((lo + hi) // 2, hi)) if hi - lo > LEAF else None
        sizes = self.sizes[lo:hi]
        self.nodes[at] = lo, hi, halves, np.bitwise_or.reduce(self.maps[lo:hi]), sizes.min(), sizes.max(), self.excess[lo:hi].max()
        return at


def _may_link(one: tuple, two: tuple) -> bool:
    """Whether sets below two nodes can overlap enough.

    Two sets share at most the bits that both maps have, plus the shingles that fell on a bit
    already set, of which the set with fewer is the limit.
    """
    most = min(one[5], two[5], int(np.bitwise_count(one[3] & two[3]).sum()) + min(one[6], two[6]))
    return (SHARED + WHOLE) * most >= SHARED * (one[4] + two[4])


def links(one: SignatureTree, two: SignatureTree | None = None) -> Iterator[tuple[int, int]]:
    """Similar pairs, as places in the given lists, that connect what is connected by similarity; of a tree with itself, or of two trees."""
    other = two or one
    label = {id(one): one.connected, id(other): other.connected}
    stack = [(0, 0)]
    while stack:
        i, j = stack.pop()
        a, b = one.nodes[i], other.nodes[j]
        same = two is None and i == j
        if not same and not _may_link(a, b):
            continue
        left, right = one.connected[a[0]:a[1]], other.connected[b[0]:b[1]]
        if (left == left[0]).all() and (right == left[0]).all():
            continue
        if a[2] and b[2]:
            pairs = [(x, y) for x in a[2] for y in b[2]]
            # Neighbours first: they connect most sets, and what is connected is passed over.
            stack += sorted((p for p in pairs if not same or p[0] <= p[1]), key=lambda p: p[0] == p[1])
            continue
        if a[2] or b[2]:
            stack += [(x, j) for x in a[2]] if a[2] else [(i, y) for y in b[2]]
            continue
        shared = np.bitwise_count(one.maps[a[0]:a[1], None] & other.maps[None, b[0]:b[1]]).sum(2)
        sizes, widths = one.sizes[a[0]:a[1], None], other.sizes[None, b[0]:b[1]]
        most = np.minimum(np.minimum(sizes, widths), shared + np.minimum(one.excess[a[0]:a[1], None], other.excess[None, b[0]:b[1]]))
        for x, y in np.argwhere((SHARED + WHOLE) * most >= SHARED * (sizes + widths)):
            p, q = a[0] + x, b[0] + y
            if same and p >= q or one.connected[p] == other.connected[q]:
                continue
            s, t = one.sets[p], other.sets[q]
            common = np.count_nonzero(t[np.minimum(np.searchsorted(t, s), len(t) - 1)] == s)
            if WHOLE * common >= SHARED * (len(s) + len(t) - common):
                old, new = other.connected[q], one.connected[p]
                for labels in label.values():
                    labels[labels == old] = new
                yield int(one.order[p]), int(other.order[q])


def _compare(work: DataFrame) -> DataFrame:
    """Links found in each task: rows of task, group, side, set, component and hashes to pairs of sets.

    A task holds small groups whole, one after the other, or one or two chunks of a large group.
    Sets of side 0 are compared with each other, those of side 1 only with those of side 2.
    """
    def run(table: pa.Table) -> pa.Table:
        group, side, name, component = (table[c].to_numpy() for c in ("group", "side", "set", "component"))
        hashes = table["hashes"].combine_chunks()
        begin, values = hashes.offsets.to_numpy(), hashes.values.to_numpy().view(U)
        order = np.lexsort((name, side, group))
        out = [[], []]
        for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            if not len(rows):
                continue
            parts = [rows[side[rows] == s] for s in ((1, 2) if side[rows[0]] else (0,))]
            if not all(map(len, parts)):
                continue  # Few long sets can leave a chunk empty.
            trees = [SignatureTree([values[begin[r]:begin[r + 1]] for r in part], component[part].copy()) for part in parts]
            for a, b in links(*trees):
                out[0].append(name[parts[0][a]])
                out[1].append(name[parts[-1][b]])
        return pa.table({"a": pa.array(out[0], pa.int64()), "b": pa.array(out[1], pa.int64())})

    return work.groupBy("task").applyInArrow(run, "a long, b long")


def _similar(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of similar sets that connect each class of near-duplicates.

    A group of more than CHUNK shingles is dealt into chunks. Each is compared with itself and
    with the next; chunks further apart are compared only in groups that this leaves in parts.
    """
    grouped = sets.select("set", "n_shingles", F.transform("hashes", lambda h: h).alias("hashes")).join(groups, "set").dropDuplicates(["set"])
    sizes = groups.join(sets.select("set", "n_shingles"), "set").groupBy("group").agg(F.ceil(F.sum("n_shingles") / CHUNK).alias("chunks"), F.sum("n_shingles").alias("all"))
    total = sizes.agg(F.sum("all")).first()[0] or 0
    bins = max(1, total // (CHUNK // 8))
    rows = cut_lineage(grouped.join(sizes.drop("all"), "group").withColumn("chunk", F.expr("pmod(xxhash64(set, 1), chunks)")))
    small = rows.where("chunks = 1").select(F.expr(f"concat('bin ', pmod(xxhash64(group), {bins}))").alias("task"), "group", F.lit(0).alias("side"), "set", F.col("set").alias("component"), "hashes")
    large = rows.where("chunks > 1").withColumn("component", F.col("set"))
    itself = large.select(F.expr("concat_ws(' ', group, chunk)").alias("task"), "group", F.lit(0).alias("side"), "set", "component", "hashes")

    def across(rows: DataFrame, pairs: str) -> DataFrame:
        """Each row once for every pair of chunks (first, second) that its chunk belongs to."""
        each = rows.withColumn("pair", F.explode(F.expr(pairs)))
        return each.select(F.expr("concat_ws(' ', group, pair.first, pair.second)").alias("task"), "group", F.expr("1 + int(chunk = pair.second)").alias("side"), "set", "component", "hashes")

    beside = "filter(transform(array(chunk - 1, chunk), c -> named_struct('first', c, 'second', c + 1)), p -> p.first >= 0 AND p.second < chunks)"
    found = cut_lineage(_compare(small.unionByName(itself).unionByName(across(large, beside))))
    many = rows.where("chunks > 2")
    if many.isEmpty():
        return found
    joined = many.join(_components(found, "a", "b"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    parted = joined.groupBy("group").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("group")
    apart = "filter(transform(sequence(0L, chunks - 1), c -> named_struct('first', least(c, chunk), 'second', greatest(c, chunk))), p -> p.second - p.first > 1)"
    return found.unionByName(_compare(across(joined.join(parted, "group"), apart)))


def _row(text: str, key: str) -> Column:
    """Names a row by its id and text, as ids can be missing or shared."""
    return F.xxhash64(F.col(key).cast("long"), F.col(text).cast("string"))


def _classes(docs: DataFrame, text: str, key: str) -> tuple[DataFrame, DataFrame]:
    """Every row as row, id, set and n_shingles; and for each set with shingles its class (component) and first row, that of the smallest id."""
    docs = docs.select(_row(text, key).alias("row"), F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    named = cut_lineage(_sets(docs, "text", ["row", "id"], ""))
    sets = _candidates(docs, named, "text")
    found = _components(_similar(sets, _groups(sets)), "a", "b")
    first = F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "row")).alias("first")
    return named, named.where("n_shingles > 0").groupBy("set").agg(first).join(found, "set", "left").withColumn("component", F.coalesce("component", "set"))


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Columns `key`, n_shingles and component_id: the smallest id that links of similarity 0.8 or more lead to.

    Words are runs of bytes other than ASCII white space, A to Z in lower case. A text of fewer
    than five words has its whole sequence as the one shingle; without words it has none and is
    linked with nothing. Every row stays, also those without an id or with equal ids; component_id
    is null where no row of the class has an id.
    """
    named, classes = _classes(docs, text, key)
    smallest = classes.groupBy("component").agg(F.min("first.id").alias("component_id"))
    members = classes.join(smallest, "component").select("set", "component_id")
    return named.join(members, "set", "left").select(
        F.col("id").alias(key), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def without_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row of each class of near-duplicates: that of the smallest id, or any if none has an id.

    Texts without words are nobody's copy; of those only rows equal in id and text become one.
    """
    named, classes = _classes(docs, text, key)
    first = classes.groupBy("component").agg(F.min("first").alias("first")).select(F.col("first.row").alias("__row"))
    kept = first.unionByName(named.where("n_shingles = 0").select(F.col("row").alias("__row")))
    return docs.withColumn("__row", _row(text, key)).join(kept, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")
