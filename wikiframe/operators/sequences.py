"""Ordered scans over groups that may be huge (a sandbox page, a bot account).

A window partitioned by a group key puts the whole group in one task. Here
each group is cut into buckets along the order (for example revision-id or
time ranges): windows run per (group, bucket), and a small per-bucket
summary, windowed per group over its buckets only, carries positions,
previous values and running sums across bucket edges. No task holds more
than one bucket of one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    lag_cols: Sequence[str] = (),
    sum_cols: Sequence[str] = (),
    prefix: str = "",
) -> DataFrame:
    """Add, per group `keys` in `order`:

    * `{prefix}pos`: 1-based position in the group;
    * `{prefix}prev_<c>` for each lag column: the value in the previous row;
    * `{prefix}cum_<c>` for each sum column: running sum up to this row.

    `bucket` must not decrease along `order` within a group.
    """
    keys, order = list(keys), list(order)
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    local = b.withColumn("_lpos", F.row_number().over(w))
    for c in lag_cols:
        local = local.withColumn(f"_lag_{c}", F.lag(c).over(w))
    for c in sum_cols:
        local = local.withColumn(f"_lsum_{c}", F.sum(c).over(running))
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.sum(c).alias(f"_s_{c}") for c in sum_cols]
    if lag_cols:
        aggs.append(F.max_by(F.struct(*lag_cols), F.struct(*order)).alias("_last"))
    summary = b.groupBy(*keys, "_bucket").agg(*aggs)
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    for c in sum_cols:
        summary = summary.withColumn(f"_soff_{c}", F.coalesce(F.sum(f"_s_{c}").over(before), F.lit(0)))
    if lag_cols:
        summary = summary.withColumn("_plast", F.lag("_last").over(wb))
    keep = [*keys, "_bucket", "_off"] + [f"_soff_{c}" for c in sum_cols] + (["_plast"] if lag_cols else [])
    out = local.join(summary.select(*keep), [*keys, "_bucket"])
    out = out.withColumn(f"{prefix}pos", (F.col("_off") + F.col("_lpos")).cast("long"))
    for c in lag_cols:
        out = out.withColumn(
            f"{prefix}prev_{c}",
            F.when(F.col("_lpos") == 1, F.col("_plast")[c]).otherwise(F.col(f"_lag_{c}")),
        )
    for c in sum_cols:
        out = out.withColumn(f"{prefix}cum_{c}", F.col(f"_soff_{c}") + F.col(f"_lsum_{c}"))
    drop = ["_bucket", "_lpos", "_off", "_plast"] + [f"_lag_{c}" for c in lag_cols]
    drop += [f"_lsum_{c}" for c in sum_cols] + [f"_soff_{c}" for c in sum_cols]
    return out.drop(*drop)
