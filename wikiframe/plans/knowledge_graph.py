"""Each wiki as a table of triples."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, work_dir
from .category_reports import members_of
from .entity_reports import aliases
from .link_reports import load_graph
from .page_reports import infoboxes_of


def _facts(rows: DataFrame, predicate: Column, value: str, subject: str = "page_id") -> DataFrame:
    return rows.where(F.col(value).isNotNull()).select(
        "wiki_db", F.col(subject).alias("subject"), predicate.alias("predicate"), F.col(value).cast("string").alias("object")
    )


def knowledge_graph(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """One triple per fact: types, names, links, redirects, categories and infobox values of pages.

    The triples are written to `path` (a fresh work folder by default) and read back. Only
    infobox facts can repeat, so only they are compared with each other.
    """
    g = load_graph(spark, tables_dir, "text", "category_links")
    boxes = infoboxes_of(g.pages)
    triples = [
        _facts(g.pages, F.lit("type"), "type"),
        _facts(g.pages, F.lit("title"), "title"),
        _facts(aliases(g), F.lit("alias"), "alias"),
        _facts(cut_lineage(g.edges()), F.lit("links_to"), "dst_page_id", "src_page_id"),
        _facts(g.chains, F.lit("redirects_to"), "final_page_id"),
        _facts(members_of(g.pages), F.lit("in_category"), "category"),
        _facts(boxes, F.concat(F.lit("infobox:"), "key"), "value").distinct(),
    ]
    path = path or work_dir(spark, "knowledge-graph")
    reduce(DataFrame.unionByName, triples).write.parquet(path)
    return spark.read.parquet(path)
