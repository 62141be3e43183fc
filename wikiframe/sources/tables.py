"""The wiki tables, stored as one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WIKI_TABLES = (
    "site_wikis",
    "wiki_pages",
    "page_revisions",
    "raw_page_xml",
    "recent_changes",
    "page_assessments",
    "mention_queries",
    "added_redirects",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
