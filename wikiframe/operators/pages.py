"""Page-level building blocks: page list, current text, namespace labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import wiki_title
from ..schema import NAMESPACE_LABELS, UNKNOWN_LABEL

PAGE_KEY = ["wiki_db", "page_id"]


def namespace_label(ns: Column) -> Column:
    """Label of a namespace number as the type filter sees it ('Unknown' if unlisted)."""
    mapping = F.create_map(*[x for k, v in NAMESPACE_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, ns), F.lit(UNKNOWN_LABEL))


def distinct_pages(wiki_pages: DataFrame) -> DataFrame:
    """One row per (wiki_db, page_id); repeated rows of the page list are copies."""
    return wiki_pages.dropDuplicates(PAGE_KEY)


def distinct_revisions(revisions: DataFrame) -> DataFrame:
    """One row per (wiki_db, rev_id); repeated revision rows are copies."""
    return revisions.dropDuplicates(["wiki_db", "rev_id"])


def latest_text(revisions: DataFrame) -> DataFrame:
    """(wiki_db, page_id, rev_id, text) of each page's highest rev_id.

    An aggregate with map-side combine: each task keeps one candidate per page
    before the shuffle, so a page holding a large share of all revisions (a
    sandbox) costs one row per task, not all its history.
    """
    return revisions.groupBy(*PAGE_KEY).agg(
        F.max("rev_id").alias("rev_id"),
        F.max_by("text", "rev_id").alias("text"),
    )


def wiki_langs(site_wikis: DataFrame) -> DataFrame:
    """(wiki_db, lang): one row per wiki, a dimension that does not grow with the data."""
    return site_wikis.select("wiki_db", "lang")


def current_pages(wiki_pages: DataFrame, revisions: DataFrame, site_wikis: DataFrame) -> DataFrame:
    """Distinct pages with their language and current wikitext ('' when none).

    Columns: wiki_db, page_id, ns, title, redirect_title, lang, rev_id, text.
    The page list joins the per-page texts as an inner join, so the text side
    (the large one) keeps its partitioning and drives the parallelism of
    everything computed from the text; pages without any revision are added
    with an empty text. The wiki table is broadcast: it has one row per wiki.
    """
    pages = distinct_pages(wiki_pages).select("wiki_db", "page_id", "ns", "title", "redirect_title")
    texts = latest_text(revisions.select("wiki_db", "page_id", "rev_id", "text"))
    with_text = texts.join(pages, PAGE_KEY)
    without = pages.join(texts.select(*PAGE_KEY), PAGE_KEY, "left_anti").select(
        "*", F.lit(None).cast("long").alias("rev_id"), F.lit(None).cast("string").alias("text")
    )
    cols = ["wiki_db", "page_id", "ns", "title", "redirect_title", "rev_id", "text"]
    both = with_text.select(*cols).unionByName(without.select(*cols))
    return both.join(F.broadcast(wiki_langs(site_wikis)), "wiki_db", "left").select(
        "wiki_db",
        "page_id",
        "ns",
        "title",
        "redirect_title",
        "lang",
        "rev_id",
        F.coalesce("text", F.lit("")).alias("text"),
    )


def with_wiki_title(df: DataFrame, title: str = "title", out: str = "wiki_title") -> DataFrame:
    return df.withColumn(out, wiki_title(F.col(title)))
