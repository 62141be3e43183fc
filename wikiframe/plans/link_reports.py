"""Link-graph, redirect and category reports over the current wikitext.

The parse of every page runs once per report and is materialised in the
shared checkpoint folder, because several branches of each report (title
keys, redirects, links, types) read it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import wikitext as W
from ..functions.text import clean_title_key
from ..operators import graph as G
from ..operators.extract import barrier, without_nowiki
from ..operators.pages import PAGE_KEY, wiki_langs
from ..operators.related import related_pages
from ..session import cut_lineage
from ..sources.tables import read_table
from .page_reports import links_of, parsed_pages


@dataclass
class LinkGraph:
    pages: DataFrame  # wiki_db, page_id, ns, title, type, redirect, links, ...
    keys: DataFrame  # wiki_db, key, page_id
    chains: DataFrame  # wiki_db, page_id, final_page_id, hops, status
    links: DataFrame | None  # wiki_db, page_id, type, para_idx, link_idx, anchor, id, start, end

    def articles(self) -> DataFrame:
        return self.pages.where(F.col("type") == "Article")

    def article_links(self) -> DataFrame:
        return self.links.where(F.col("type") == "Article").select(
            "wiki_db", F.col("page_id").alias("src_page_id"), "id"
        )

    def edges(self) -> DataFrame:
        return G.link_edges(self.article_links(), self.keys, self.chains)


def load_graph(spark: SparkSession, tables_dir: str, *extra: str, with_links: bool = True) -> LinkGraph:
    """Parsed pages, title keys, resolved redirect chains and (unless
    `with_links` is False) the paragraph links; redirect-only reports skip the
    link extraction, about a quarter of the parse."""
    cols = ["ns", "title", "type", "redirect", *(["links"] if with_links else []), *extra]
    pages = cut_lineage(parsed_pages(spark, tables_dir, *dict.fromkeys(cols)))
    keys = G.title_keys(pages)
    redirects = pages.where(F.col("redirect").isNotNull()).select(
        *PAGE_KEY, F.col("redirect").alias("target")
    )
    chains = cut_lineage(G.redirect_chains(redirects, keys))
    links = links_of(pages, "type") if with_links else None
    return LinkGraph(pages=pages, keys=keys, chains=chains, links=links)


def _titles(graph: LinkGraph) -> DataFrame:
    return graph.pages.select(*PAGE_KEY, "title")


# ------------------------------------------------------------------ redirects


def redirect_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every redirect followed to its final page: ok, broken or loop."""
    return load_graph(spark, tables_dir, with_links=False).chains


def double_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redirects whose target is itself a redirect (self-redirects included)."""
    g = load_graph(spark, tables_dir, with_links=False)
    red = g.pages.where(F.col("redirect").isNotNull()).select(*PAGE_KEY, F.col("redirect").alias("target"))
    via = G.resolve(red, g.keys, "target", "via_page_id")
    via_red = red.select("wiki_db", F.col("page_id").alias("via_page_id"), F.col("target").alias("via_target"))
    return (
        via.join(via_red, ["wiki_db", "via_page_id"])
        .join(g.chains.select(*PAGE_KEY, "final_page_id"), PAGE_KEY)
        .select(*PAGE_KEY, "via_page_id", "via_target", "final_page_id")
    )


def broken_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redirects whose own target names no page of their wiki."""
    g = load_graph(spark, tables_dir, with_links=False)
    red = g.pages.where(F.col("redirect").isNotNull()).select(*PAGE_KEY, F.col("redirect").alias("target"))
    return G.resolve(red, g.keys, "target", "to").where(F.col("to").isNull()).select(*PAGE_KEY, "target")


def stale_redirect_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redirects to a section that is no heading of the page they lead to.

    Redirects created after the page list (`added_redirects`) are checked as well.
    """
    g = load_graph(spark, tables_dir, "lang", "text", with_links=False)
    added = read_table(spark, tables_dir, "added_redirects").dropDuplicates(PAGE_KEY)
    added = added.join(F.broadcast(wiki_langs(read_table(spark, tables_dir, "site_wikis"))), "wiki_db", "left")
    known = g.pages.where(F.col("redirect").isNotNull()).join(added, PAGE_KEY, "left_anti")
    columns = [*PAGE_KEY, "lang", "text"]
    texts = without_nowiki(known.select(*columns).unionByName(added.select(*columns)))
    redirects = barrier(
        texts.select(
            *PAGE_KEY,
            W.redirect_target(F.col("text"), F.col("lang")).alias("id"),
            W.redirect_section(F.col("text"), F.col("lang")).alias("fragment"),
        )
    ).where(F.col("id").isNotNull() & (F.col("fragment") != ""))
    reached = cut_lineage(
        G.link_targets(redirects, g.keys, g.chains)
        .where(F.col("dst_page_id").isNotNull())
        .select(*PAGE_KEY, F.col("dst_page_id").alias("target_page_id"), "fragment")
    )
    targets = g.pages.select("wiki_db", F.col("page_id").alias("target_page_id"), "text").join(
        reached, ["wiki_db", "target_page_id"], "left_semi"
    )
    headings = without_nowiki(targets).select(
        "wiki_db", "target_page_id", F.explode(W.heading_names(F.col("text"))).alias("fragment")
    )
    return reached.join(headings, ["wiki_db", "target_page_id", "fragment"], "left_anti").select(
        *PAGE_KEY, "target_page_id", "fragment"
    )


def redirect_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages whose dump redirect element disagrees with the redirect in their text."""
    pages = parsed_pages(spark, tables_dir, "redirect_title", "redirect")
    element = clean_title_key(F.col("redirect_title"))
    out = pages.select(*PAGE_KEY, element.alias("element"), F.col("redirect").alias("text_target"))
    return out.where(~F.col("element").eqNullSafe(F.col("text_target")))


# ------------------------------------------------------------------ link graph


def link_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article link graph with redirects resolved, weighted by occurrences."""
    return load_graph(spark, tables_dir).edges()


def _inbound(g: LinkGraph) -> DataFrame:
    return G.inbound_link_counts(g.articles(), cut_lineage(g.edges()))


def inbound_link_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-links, in-occurrences and out-links of every article."""
    return _inbound(load_graph(spark, tables_dir))


def related_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten articles most related to each by the articles that link to both."""
    g = load_graph(spark, tables_dir)
    articles = cut_lineage(g.articles().select(*PAGE_KEY))
    to_articles = g.edges().join(articles.withColumnRenamed("page_id", "dst_page_id"), ["wiki_db", "dst_page_id"], "left_semi")
    totals = articles.groupBy("wiki_db").agg(F.count("*").alias("pages"))
    return related_pages(cut_lineage(to_articles.select("wiki_db", "src_page_id", "dst_page_id")), totals)


def top_linked_pages(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k articles with the most distinct linking articles, per wiki."""
    g = load_graph(spark, tables_dir)
    ranked = G.top_by(_inbound(g), k, [F.col("in_links").desc(), F.col("page_id").asc()])
    return ranked.join(_titles(g), PAGE_KEY).select("wiki_db", "rank", "page_id", "title", "in_links")


def orphan_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles no other article links to."""
    g = load_graph(spark, tables_dir)
    return (
        _inbound(g)
        .where(F.col("in_links") == 0)
        .join(_titles(g), PAGE_KEY)
        .select(*PAGE_KEY, "title")
    )


def dead_end_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles whose links lead to no existing page."""
    g = load_graph(spark, tables_dir)
    sources = g.edges().select("wiki_db", F.col("src_page_id").alias("page_id")).distinct()
    totals = g.links.groupBy(*PAGE_KEY).agg(F.count(F.lit(1)).alias("links_total"))
    return (
        g.articles()
        .select(*PAGE_KEY)
        .join(sources, PAGE_KEY, "left_anti")
        .join(totals, PAGE_KEY, "left")
        .select(*PAGE_KEY, F.coalesce("links_total", F.lit(0)).cast("long").alias("links_total"))
    )


def reciprocal_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of articles linking to each other."""
    return G.reciprocal_links(load_graph(spark, tables_dir).edges())


def wanted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing pages (red links) ranked by how many articles link to them."""
    g = load_graph(spark, tables_dir)
    pairs = g.article_links().groupBy("wiki_db", "src_page_id", "id").agg(F.count(F.lit(1)).alias("n"))
    missing = G.resolve(pairs, g.keys, "id", "to").where(F.col("to").isNull())
    return missing.groupBy("wiki_db", "id").agg(
        F.count(F.lit(1)).alias("source_pages"), F.sum("n").cast("long").alias("links")
    )


def disambiguation_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate pages offered by every disambiguation page, redirects followed."""
    g = load_graph(spark, tables_dir)
    links = g.links.where(F.col("type") == "Disambiguation").select(
        "wiki_db", "page_id", "para_idx", "link_idx", "id"
    )
    resolved = G.link_targets(links, g.keys, g.chains)
    return resolved.select(
        "wiki_db", "page_id", "para_idx", "link_idx", "id", F.col("dst_page_id").alias("target_page_id")
    )


def page_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every article over its wiki's resolved link graph."""
    g = load_graph(spark, tables_dir)
    edges = cut_lineage(g.edges())
    nodes = (
        g.articles()
        .select(*PAGE_KEY)
        .unionByName(edges.select("wiki_db", F.col("dst_page_id").alias("page_id")))
        .distinct()
    )
    e = edges.where(F.col("src_page_id") != F.col("dst_page_id")).select(
        "wiki_db", F.col("src_page_id").alias("src"), F.col("dst_page_id").alias("dst")
    )
    return G.pagerank(nodes, e, tol=1e-6)


def link_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weakly connected components of each wiki's article link graph."""
    g = load_graph(spark, tables_dir)
    edges = cut_lineage(g.edges())
    nodes = (
        g.articles()
        .select(*PAGE_KEY)
        .unionByName(edges.select("wiki_db", F.col("dst_page_id").alias("page_id")))
        .distinct()
    )
    e = edges.where(F.col("src_page_id") != F.col("dst_page_id")).select(
        "wiki_db", F.col("src_page_id").alias("src"), F.col("dst_page_id").alias("dst")
    )
    return G.connected_components(nodes, e)


def heavy_link_targets_approx(spark: SparkSession, tables_dir: str, k: int = 100,
                              max_items_tracked: int = 65536) -> DataFrame:
    """Approximate top-k most-linked pages per wiki from a frequent-items sketch.

    Every link occurrence to an article (self-links aside) feeds one mergeable
    frequent-items sketch per wiki (approx_top_k): tasks build partial
    sketches, the shuffle carries only sketches, and the estimate of a
    heavy target is exact up to the sketch's error bound.
    """
    g = load_graph(spark, tables_dir)
    occ = G.link_targets(
        g.article_links().withColumn("n", F.lit(1)), g.keys, g.chains
    ).where(F.col("dst_page_id").isNotNull() & (F.col("dst_page_id") != F.col("src_page_id")))
    articles = g.articles().select("wiki_db", F.col("page_id").alias("dst_page_id"))
    occ = occ.join(articles, ["wiki_db", "dst_page_id"], "left_semi")
    top = occ.groupBy("wiki_db").agg(
        F.expr(f"approx_top_k(dst_page_id, {int(k)}, {int(max_items_tracked)})").alias("top")
    )
    return top.select("wiki_db", F.posexplode("top").alias("pos", "t")).select(
        "wiki_db",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("t.item").alias("page_id"),
        F.col("t.count").cast("long").alias("est_occurrences"),
    )
