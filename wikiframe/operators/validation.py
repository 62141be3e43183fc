"""Checks of the page list: repeated rows and titles shared by several pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pages import PAGE_KEY, distinct_pages


def duplicate_page_records(wiki_pages: DataFrame) -> DataFrame:
    """kind 'repeated_page' (a page listed more than once) and 'shared_title'
    (a title held by several page ids; the lowest id is reported)."""
    repeated = (
        wiki_pages.groupBy(*PAGE_KEY)
        .agg(F.first("title").alias("title"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.lit("repeated_page").alias("kind"), "wiki_db", "page_id", "title", "copies")
    )
    shared = (
        distinct_pages(wiki_pages)
        .groupBy("wiki_db", "title")
        .agg(F.min("page_id").alias("page_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.lit("shared_title").alias("kind"), "wiki_db", "page_id", "title", "copies")
    )
    return repeated.unionByName(shared)


def write_distinct_pages(wiki_pages: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the page list with one row per (wiki_db, page_id)."""
    distinct_pages(wiki_pages).write.mode(mode).parquet(path)
