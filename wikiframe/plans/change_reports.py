"""Reports over the change-event feed (the recent_changes table) in batch form.

The streaming forms of the same jobs are in `wikiframe.streaming.changes`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.history import utc_date
from ..sources.tables import read_table
from ..streaming import changes as S
from .convert import to_articles


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.earliest_arrivals(read_table(spark, tables_dir, "recent_changes"))


def recent_activity_by_wiki(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily edits, bot edits, creations, deletions, moves and active users per wiki."""
    e = _events(spark, tables_dir)
    is_edit = F.col("change_type").isin(*S.EDIT_TYPES)
    is_log = F.col("change_type") == "log"
    return (
        e.withColumn("day", utc_date(F.col("event_ts")))
        .groupBy("wiki_db", "day")
        .agg(
            F.count(F.when(is_edit, 1)).alias("edits"),
            F.count(F.when(is_edit & F.col("is_bot"), 1)).alias("bot_edits"),
            F.count(F.when(F.col("change_type") == "new", 1)).alias("creations"),
            F.count(F.when(is_log & (F.col("log_type") == "delete"), 1)).alias("deletions"),
            F.count(F.when(is_log & (F.col("log_type") == "move"), 1)).alias("moves"),
            F.count_distinct("user_name").alias("users"),
        )
    )


RECENT_ACTIVITY_BY_WIKI_SQL = """
WITH e AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_ts) AS rn FROM recent_changes
  ) WHERE rn = 1
)
SELECT wiki_db, (event_ts AT TIME ZONE 'UTC')::DATE AS day,
       count(*) FILTER (WHERE change_type IN ('edit', 'new')) AS edits,
       count(*) FILTER (WHERE change_type IN ('edit', 'new') AND is_bot) AS bot_edits,
       count(*) FILTER (WHERE change_type = 'new') AS creations,
       count(*) FILTER (WHERE change_type = 'log' AND log_type = 'delete') AS deletions,
       count(*) FILTER (WHERE change_type = 'log' AND log_type = 'move') AS moves,
       count(DISTINCT user_name) AS users
FROM e GROUP BY ALL
"""


def dedupe_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form: each event once, from its earliest arrival."""
    return _events(spark, tables_dir)


def page_state_from_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the page table kept up to date from the change feed."""
    return S.page_states(S.page_state_summary(_events(spark, tables_dir)))


def edit_rate_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the ten-minute edit windows (late events not counted)."""
    return S.edit_rate_windows(read_table(spark, tables_dir, "recent_changes"))


def late_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the late-event side table."""
    return S.late_change_events(read_table(spark, tables_dir, "recent_changes"))


def articles_for_states(states: DataFrame, revisions: DataFrame, site_wikis: DataFrame) -> DataFrame:
    """Article records of live pages (not deleted, with a revision) from their page state.

    The text is that of the state's revision ('' if deleted text); lang is the
    wiki's. Deleted pages give no row.
    """
    live = states.where(~F.col("deleted") & F.col("rev_id").isNotNull())
    texts = revisions.select("wiki_db", "rev_id", "text").dropDuplicates(["wiki_db", "rev_id"])
    rows = (
        live.join(texts, ["wiki_db", "rev_id"], "left")
        .join(F.broadcast(site_wikis.select("wiki_db", "lang")), "wiki_db", "left")
        .select("wiki_db", "page_id", "title", "ns", F.coalesce("text", F.lit("")).alias("text"), "lang")
    )
    return to_articles(rows, F.col("lang"))


def refresh_articles_from_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article records re-converted for pages changed in the feed (deleted pages removed)."""
    summary = S.page_state_summary(_events(spark, tables_dir))
    states = summary.select(
        "wiki_db", "page_id", "title", "rev_id", "ns", F.coalesce("deleted", F.lit(False)).alias("deleted")
    )
    return articles_for_states(
        states, read_table(spark, tables_dir, "page_revisions"), read_table(spark, tables_dir, "site_wikis")
    )
