"""An article table kept as layers, so a newer snapshot rewrites only what changed.

Layer 0 is a full conversion; each merge adds one layer holding the rows of
inserted and updated pages and a tombstone for each removed page. The
current table is, per key (lang, title), the row of the highest layer,
without tombstones. Unchanged pages are never rewritten. Every row carries
the page's latest revision id, which decides whether a page changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import ARTICLE_COLUMNS

KEY = ["lang", "title"]


def current(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a layered article table (ARTICLE columns plus rev_id)."""
    layers = spark.read.parquet(path)
    cols = [c for c in layers.columns if c not in ("layer",)]
    latest = layers.groupBy(*KEY).agg(F.max_by(F.struct(*cols), "layer").alias("r"))
    return latest.select("r.*").where(~F.col("tombstone")).drop("tombstone")


def write_base(articles: DataFrame, path: str) -> None:
    """Write layer 0 from converted articles with a rev_id column."""
    articles.withColumn("tombstone", F.lit(False)).withColumn("layer", F.lit(0)).write.partitionBy(
        "layer", "type"
    ).mode("errorifexists").parquet(path)


def merge_snapshot(spark: SparkSession, path: str, snapshot: DataFrame) -> DataFrame:
    """Merge a newer snapshot (ARTICLE columns plus rev_id) by (lang, title).

    Returns one row per action (inserted, updated, unchanged, deleted) with
    the number of pages; only inserted and updated rows and tombstones of
    deleted pages are written, as a new layer.
    """
    layers = spark.read.parquet(path)
    next_layer = (layers.agg(F.max("layer")).first()[0] or 0) + 1
    old = current(spark, path).select(*KEY, F.col("rev_id").alias("old_rev"))
    new = snapshot.withColumn("_new", F.lit(True))
    joined = new.join(old, KEY, "full_outer")
    action = (
        F.when(F.col("_new").isNull(), F.lit("deleted"))
        .when(F.col("old_rev").isNull(), F.lit("inserted"))
        .when(~F.col("old_rev").eqNullSafe(F.col("rev_id")), F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    classified = joined.withColumn("action", action)
    # Count before writing: writing into the table refreshes every plan that reads it.
    counts = {r["action"]: r["pages"] for r in classified.groupBy("action").count().withColumnRenamed(
        "count", "pages").collect()}
    changed = classified.where(F.col("action").isin("inserted", "updated")).select(
        *ARTICLE_COLUMNS, "rev_id", F.lit(False).alias("tombstone")
    )
    gone = classified.where(F.col("action") == "deleted").select(*KEY)
    tomb_cols = [
        F.col(c) if c in KEY else F.lit(None).cast(layers.schema[c].dataType).alias(c)
        for c in ARTICLE_COLUMNS + ["rev_id"]
    ]
    tombstones = gone.select(*tomb_cols).withColumn("type", F.lit("_deleted")).withColumn(
        "tombstone", F.lit(True)
    )
    (
        changed.unionByName(tombstones)
        .withColumn("layer", F.lit(next_layer))
        .write.partitionBy("layer", "type")
        .mode("append")
        .parquet(path)
    )
    actions = ("inserted", "updated", "unchanged", "deleted")
    return spark.createDataFrame([(a, int(counts.get(a, 0))) for a in actions], "action string, pages long")
