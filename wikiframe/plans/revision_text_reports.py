"""Reports that read the wikitext of every revision, not only the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.extract import barrier, parse_wikitext
from ..operators.history import REV_ID_BUCKET
from ..operators.pages import PAGE_KEY, distinct_pages, wiki_langs
from ..operators.sequences import scan
from ..session import cut_lineage, spread
from ..sources.tables import read_table

REVISION = [*PAGE_KEY, "rev_id"]


def parsed_revisions(revisions: DataFrame, site_wikis: DataFrame) -> DataFrame:
    """Every revision row with a text, parsed with its wiki's language (repeated rows stay)."""
    texts = revisions.where(F.col("text").isNotNull()).select(*REVISION, "text")
    texts = spread(texts, *REVISION).join(F.broadcast(wiki_langs(site_wikis)), "wiki_db", "left")
    return parse_wikitext(texts, "text", F.col("lang"), F.lit(""))


def link_diffs(links: DataFrame) -> DataFrame:
    """Ids added and removed by each revision of (wiki_db, page_id, rev_id, ids), in rev_id order.

    The history of a page is cut into ranges of revision ids, so a page that holds
    much of all revisions is compared by many tasks.
    """
    ordered = scan(links, PAGE_KEY, ["rev_id"], F.floor(F.col("rev_id") / F.lit(REV_ID_BUCKET)), lag_cols=["rev_id", "ids"])
    before = F.coalesce("prev_ids", F.array().cast("array<string>"))
    changes = F.array(
        F.struct(F.lit("added").alias("change"), F.array_except("ids", before).alias("ids")),
        F.struct(F.lit("removed").alias("change"), F.array_except(before, "ids").alias("ids")),
    )
    return (
        ordered.select(*REVISION, "prev_rev_id", F.inline(changes))
        .select(*REVISION, "prev_rev_id", F.explode("ids").alias("id"), "change")
    )


def page_link_diffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links that each revision adds to or removes from its page."""
    parsed = parsed_revisions(read_table(spark, tables_dir, "page_revisions"), read_table(spark, tables_dir, "site_wikis"))
    ids = F.flatten(F.transform("links", lambda found: F.transform(found, lambda link: link["id"])))
    links = barrier(parsed.select(*REVISION, F.array_distinct(F.array_compact(ids)).alias("ids")))
    return link_diffs(cut_lineage(links.dropDuplicates(["wiki_db", "rev_id"])))


def paragraph_authorship(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revision and author that first brought each current paragraph into its page.

    Paragraphs are compared by their SHA-256 digest, so no text is shuffled; the first
    revision of a paragraph is a minimum, which combines before the shuffle.
    """
    revisions = read_table(spark, tables_dir, "page_revisions")
    parsed = parsed_revisions(revisions, read_table(spark, tables_dir, "site_wikis"))
    digests = barrier(parsed.select(*REVISION, F.transform("paragraphs", lambda p: F.sha2(p, 256)).alias("digests")))
    paragraphs = cut_lineage(digests.select(*REVISION, F.posexplode("digests").alias("para_idx", "digest")))
    listed = distinct_pages(read_table(spark, tables_dir, "wiki_pages")).select(*PAGE_KEY)
    latest = revisions.groupBy(*PAGE_KEY).agg(F.max("rev_id").alias("rev_id")).join(listed, PAGE_KEY)
    current = paragraphs.join(latest, REVISION, "left_semi").select(*PAGE_KEY, "para_idx", "digest").distinct()
    first = paragraphs.groupBy(*PAGE_KEY, "digest").agg(F.min("rev_id").alias("rev_id"))
    edits = revisions.select(
        "wiki_db", "rev_id", F.col("rev_ts").alias("added_ts"),
        F.coalesce("contributor.user_name", "contributor.ip").alias("author"),
    ).dropDuplicates(["wiki_db", "rev_id"])
    return (
        current.join(first, [*PAGE_KEY, "digest"])
        .join(edits, ["wiki_db", "rev_id"])
        .select(*PAGE_KEY, "para_idx", "rev_id", "added_ts", "author")
    )
