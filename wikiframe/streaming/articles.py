"""The article table kept up to date from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.pages import PAGE_KEY
from ..plans.change_reports import articles_for_states
from ..schema import ARTICLE_COLUMNS
from ..sources.storage import path_exists
from .changes import PageStateJob, page_states


#: A batch that touches more pages than this has its revisions found by a shuffle of the revision table.
BROADCAST_PAGES = 1 << 20


def revisions_of(states: DataFrame, revisions: DataFrame) -> DataFrame:
    """The rows of the revision table that hold the current revision of a page in `states`.

    A batch touches few of all revisions, so its keys go to the revisions, and no other text is shuffled.
    """
    wanted = states.where(~F.col("deleted") & F.col("rev_id").isNotNull()).select("wiki_db", "rev_id").distinct()
    few = wanted.limit(BROADCAST_PAGES + 1).count() <= BROADCAST_PAGES
    return revisions.join(F.broadcast(wanted), ["wiki_db", "rev_id"], "left_semi") if few else revisions


class ArticleTable:
    """Articles by wiki and page, merged batch by batch from change events that arrive once each.

    A micro-batch brings the page table up to date and converts only the pages it touches. Their
    records are written under changes/batch_id=N, overwritten when the batch is retried; a page that
    is deleted or has no revision leaves a row without a type there. The table is, for each page,
    its record of the highest batch. After every `compact_every` batches it is written as a new base
    under base/upto=N, and only the changes after it are merged from then on.
    """

    def __init__(self, out_dir: str, revisions: DataFrame, site_wikis: DataFrame, compact_every: int = 16):
        self.out = out_dir.rstrip("/")
        self.revisions, self.site_wikis, self.compact_every = revisions, site_wikis, compact_every
        self.pages = PageStateJob(f"{self.out}/pages", compact_every)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.pages.process(batch, batch_id)
        touched = batch.where(F.col("page_id").isNotNull()).select(*PAGE_KEY).distinct()
        summary = self.pages.summary(spark).join(touched, PAGE_KEY, "left_semi")
        states = page_states(summary).join(summary.select(*PAGE_KEY, "ns"), PAGE_KEY)
        articles = articles_for_states(states, revisions_of(states, self.revisions), self.site_wikis)
        touched.join(articles, PAGE_KEY, "left").write.mode("overwrite").parquet(f"{self.out}/changes/batch_id={batch_id}")
        if (batch_id + 1) % self.compact_every == 0:
            self._merged(spark, batch_id).write.mode("overwrite").parquet(f"{self.out}/base/upto={batch_id}")

    def _merged(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The newest base (older than batch `before`, if given) with all changes after it."""
        rows = spark.read.parquet(f"{self.out}/changes")
        if path_exists(spark, f"{self.out}/base"):
            bases = spark.read.parquet(f"{self.out}/base").withColumnRenamed("upto", "batch_id")
            if before is not None:
                bases = bases.where(F.col("batch_id") < before)
            newest = bases.agg(F.max("batch_id")).first()[0]
            if newest is not None:
                rows = rows.where(F.col("batch_id") > newest).unionByName(bases.where(F.col("batch_id") == newest))
        latest = rows.groupBy(*PAGE_KEY).agg(F.max("batch_id").alias("batch_id"))
        return rows.join(latest, [*PAGE_KEY, "batch_id"]).where(F.col("type").isNotNull()).select(*PAGE_KEY, *ARTICLE_COLUMNS)

    def table(self, spark: SparkSession) -> DataFrame:
        """wiki_db, page_id and the article record of every live page."""
        return self._merged(spark)
