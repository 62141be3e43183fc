"""Removal of lines that many documents share, such as notices and navigation.

Lines are compared by hash. The hashes are dealt to tasks by range and sorted by line and then by
document, the largest id first, so a task sees the first occurrence of a line, which stays, before
all others, and streams through lines of any frequency. A line at the edge of a range may go on in
the next one; only its counts are exchanged. What comes back is no text but, for each document that
loses lines, a compressed bitmap of those that stay.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikiframe.session import work_dir

WHITE = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
OCCURRENCE = "h1 long, h2 long, id long, part long, digest long, position int"


def _rows(docs: DataFrame, text: str, key: str) -> list:
    """What tells a row from others: its id, and a digest of its text."""
    return [F.col(f"`{key}`").cast("long").alias("id"), F.xxhash64(F.col(f"`{text}`").cast("string")).alias("digest")]


def keep_bitmaps(docs: DataFrame, text: str = "text", key: str = "doc_id", documents: int = 5, length: int = 40) -> DataFrame:
    """The lines that stay in each document that loses some: id, digest of its text, keep.

    A line's key is the line without white space around it and in small letters (A to Z only).
    Lines whose key has at least `length` characters and occurs in at least `documents` documents
    stay only in the document of the largest id that holds it. `keep` holds one bit for each line,
    1 if it stays, packed and compressed by zlib; lines after its end stay. Rows with the same id
    are one document; rows without one are documents of their own texts, and rank below all ids.
    """
    lines = docs.select(*_rows(docs, text, key), F.posexplode(F.split(F.col(f"`{text}`").cast("string"), "\n")).alias("position", "line"))
    lines = lines.withColumn("line", F.trim("line", F.lit(WHITE))).where(F.length("line") >= length)
    line = F.translate("line", CAPITALS, CAPITALS.lower())
    part = F.when(F.col("id").isNull(), F.col("digest")).otherwise(0)
    order = ["h1", "h2", F.desc_nulls_last("id"), F.desc("part")]
    hashes = lines.select(F.xxhash64(line).alias("h1"), F.xxhash64(F.lit(1), line).alias("h2"), "id", part.alias("part"), "digest", "position")
    path = work_dir(docs.sparkSession, "lines")
    hashes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        lambda batches: _later_occurrences(batches, documents), f"{OCCURRENCE}, documents long").write.parquet(path)
    found = docs.sparkSession.read.parquet(path)

    first = F.max(F.struct("id", "part"))
    edges = (  # at most two rows from each task
        found.where("documents is not null").groupBy("h1", "h2").agg(first.alias("first"), F.sum("documents").alias("total"))
        .where(F.col("total") >= documents).select("h1", "h2", "first"))
    undecided = found.where("documents is null and h1 is not null").join(F.broadcast(edges), ["h1", "h2"])
    dropped = found.where("h1 is null").select("id", "digest", "position").unionByName(
        undecided.where(~F.struct("id", "part").eqNullSafe(F.col("first"))).select("id", "digest", "position"))
    return dropped.groupBy("id", "digest").agg(F.collect_set("position").alias("positions")).mapInArrow(_bitmaps, "id long, digest long, keep binary")


def _later_occurrences(batches: Iterator[pa.RecordBatch], documents: int) -> Iterator[pa.RecordBatch]:
    """Of sorted occurrences, those that go, without their hashes.

    The first and the last line of a task may continue in another: their occurrences come with
    hashes where they are not decided, and one row for each gives its first document here and its
    number of documents. At most the occurrences in `documents` - 1 documents wait for a decision.
    """
    names = [*(part.split()[0] for part in OCCURRENCE.split(", ")), "documents"]
    waiting, opening = None, True
    line = last = first = None  # the line in progress, its latest and its first document
    seen = 0  # documents of the line in progress that wait no more

    def rows(table: pa.RecordBatch, decided: bool) -> pa.RecordBatch:
        columns = table.columns
        if decided:
            columns = [pa.nulls(len(table), pa.int64())] * 2 + columns[2:]
        return pa.RecordBatch.from_arrays([*columns, pa.nulls(len(table), pa.int64())], names=names)

    def edge(count: int) -> pa.RecordBatch:
        values = [*line, *first, None, None, count]
        return pa.RecordBatch.from_arrays([pa.array([v], pa.int32() if n == "position" else pa.int64()) for n, v in zip(names, values)], names=names)

    def place(batch: pa.RecordBatch, i: int) -> tuple[tuple, tuple]:
        h1, h2, doc, part = (batch.column(c)[i].as_py() for c in range(4))
        return (h1, h2), (doc, part)

    for batch in batches:
        if not len(batch):
            continue
        if waiting is not None:
            batch = pa.Table.from_batches([waiting, batch]).combine_chunks().to_batches()[0]
        values = [batch.column(c).fill_null(0).to_numpy() for c in range(4)] + [batch.column(2).is_null().to_numpy(zero_copy_only=False)]
        change = [np.concatenate([[True], v[1:] != v[:-1]]) for v in values]
        new_line = change[0] | change[1]
        new_doc = new_line | change[2] | change[3] | change[4]
        starts = np.append(np.flatnonzero(new_line), len(batch))
        number = np.cumsum(new_doc)
        nth = number - np.repeat(number[starts[:-1]], np.diff(starts))
        head, head_doc = place(batch, 0)
        if head == line and waiting is None:  # goes on from the batch before
            nth[:starts[1]] += seen - (head_doc == last)
        elif line is not None and opening and head != line:
            yield edge(seen)
            opening = False
        total = nth[starts[1:] - 1] + 1
        gone = (np.repeat(total, np.diff(starts)) >= documents) & (nth > 0)
        if opening:
            first = first if line is not None else head_doc
            line = head
            yield rows(batch.slice(0, starts[1]), decided=False)
            gone[:starts[1]] = False
            if len(starts) > 2:
                yield edge(int(total[0]))
                opening = False
        if gone.any():
            yield rows(batch.filter(pa.array(gone)), decided=True)
        tail, tail_doc = place(batch, len(batch) - 1)
        if len(starts) > 2 or tail != line:
            first = place(batch, int(starts[-2]))[1]
        line, last, waiting, seen = tail, tail_doc, None, int(total[-1])
        if not opening and seen < documents:
            waiting = batch.slice(int(starts[-2]))
    if line is not None:
        if waiting is not None:
            yield rows(waiting, decided=False)
        yield edge(seen)


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compressed bits of the lines that stay, from the positions of those that go."""
    for batch in batches:
        keep = []
        for positions in batch.column(2):
            gone = np.asarray(positions.values)
            bits = np.ones((gone.max() // 8 + 1) * 8, bool)
            bits[gone] = False
            keep.append(zlib.compress(np.packbits(bits).tobytes(), 1))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(keep, pa.binary())], names=["id", "digest", "keep"])


def without_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", documents: int = 5, length: int = 40) -> DataFrame:
    """The documents without the lines that keep_bitmaps drops, with n_lines before and n_dropped.

    Lines end at a line feed only. A null or empty text is one empty line and becomes ''. Columns
    named n_lines or n_dropped, in any case, give way to the new ones; repeated rows are all returned.
    """
    others = [c for c in docs.columns if c != text and c.lower() not in ("n_lines", "n_dropped")]
    bitmaps = keep_bitmaps(docs, text, key, documents, length)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("others"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"), *_rows(docs, text, key))
    same = rows["id"].eqNullSafe(bitmaps["id"]) & (rows["digest"] == bitmaps["digest"])
    joined = rows.join(bitmaps, same, "left").select("others", "text", "keep")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, before, gone = [], [], []
            for value, keep in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                before.append(value.count("\n") + 1)
                gone.append(0)
                if keep is not None:
                    lines = value.split("\n")
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:len(lines)]
                    stay = np.concatenate([bits, np.ones(len(lines) - len(bits), np.uint8)])
                    value = "\n".join(line for line, stays in zip(lines, stay) if stays)
                    gone[-1] = len(lines) - int(stay.sum())
                kept.append(value)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.string()), pa.array(before), pa.array(gone)], names=["others", "text", "n_lines", "n_dropped"])

    fields = joined.schema["others"].dataType.simpleString()
    result = joined.mapInArrow(run, f"others {fields}, text string, n_lines long, n_dropped long")
    return result.select(*[F.col("text").alias(c) if c == text else F.col(f"others.`{c}`") for c in docs.columns if c == text or c in others], "n_lines", "n_dropped")
