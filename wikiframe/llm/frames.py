"""Shared ways to run numpy work over DataFrames of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def append_columns(docs: DataFrame, text: str, make: Callable[[], Callable[[pa.Array], list]], schema: str, keep: list[str] | None = None) -> DataFrame:
    """The `keep` columns (all by default) with columns computed from the text column.

    make() runs once in each task and returns the function from a batch of texts to its new
    columns, so a task can keep what it has learnt between batches. A kept column whose name
    equals a new one, in any case, gives way to the new one.
    """
    added = T._parse_datatype_string(schema)
    taken = {f.name.lower() for f in added}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    fields = [docs.schema[c] for c in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            columns = [batch.column(i) for i in range(len(kept))]
            new = compute(batch.column(len(kept)))
            yield pa.RecordBatch.from_arrays(columns + [x if isinstance(x, pa.Array) else pa.array(x) for x in new], names=[*kept, *added.names])

    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias("__text"))
    return source.mapInArrow(run, T.StructType(fields + added.fields))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: dict[int, int], text: str = "text", key: str = "doc_id") -> DataFrame:
    """Whole texts of at most per_class[v] documents labelled v, chosen by a hash of their id.

    Ids labelled both ways or not at all take no part. Only the chosen ids, at most the sum
    of the bounds, are broadcast to the scan of the documents.
    """
    clean = (
        labels.where(F.col(label).isin(list(per_class)) & F.col(key).isNotNull())
        .groupBy(key).agg(F.min(label).alias("__label"), F.max(label).alias("__other"))
        .where("__label = __other").drop("__other")
    )
    chosen = None
    for value, most in per_class.items():
        part = clean.where(F.col("__label") == value).orderBy(F.xxhash64(key), key).limit(most)
        chosen = part if chosen is None else chosen.unionByName(part)
    return docs.select(key, F.col(text).alias("__text")).join(F.broadcast(chosen), key).select("__text", "__label", key)
