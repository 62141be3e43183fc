"""Link and redirect graphs of a wiki.

A link id or redirect target resolves to the page of the same wiki whose
title, cleaned like a link id, equals it. Redirects are followed by pointer
doubling: every round each unfinished redirect jumps to where its current
destination's pointer leads, so a chain of length L finishes in about
log2(L) rounds, each one join. A chain that is still open once the jump
length exceeds the number of redirect pages of its wiki must run in a loop.

Joins on a link target use the pre-aggregated (source, target) pairs, and
adaptive execution splits a hot target's partition; no side is broadcast
because every side grows with the wiki.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import clean_title_key
from ..session import cut_lineage
from .pages import PAGE_KEY

OK, BROKEN, LOOP = "ok", "broken", "loop"


def title_keys(pages: DataFrame) -> DataFrame:
    """(wiki_db, key, page_id): the page each cleaned title resolves to.

    Should two pages clean to the same key, the lower page id wins.
    """
    return (
        pages.select("wiki_db", clean_title_key(F.col("title")).alias("key"), "page_id")
        .where(F.col("key").isNotNull())
        .groupBy("wiki_db", "key")
        .agg(F.min("page_id").alias("page_id"))
    )


def resolve(df: DataFrame, keys: DataFrame, id_col: str, out: str = "resolved_id") -> DataFrame:
    """Left-join a cleaned id column to the page it names (NULL if none)."""
    k = keys.select("wiki_db", F.col("key").alias(id_col), F.col("page_id").alias(out))
    return df.join(k, ["wiki_db", id_col], "left")


def redirect_chains(redirects: DataFrame, keys: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Follow every redirect to its final page.

    `redirects`: (wiki_db, page_id, target) with cleaned targets.
    Returns (wiki_db, page_id, final_page_id, hops, status) with status
    'ok' (a non-redirect page reached in `hops` steps), 'broken' (a target
    resolves to no page; hops = steps taken before) or 'loop'.
    """
    red = redirects.select(*PAGE_KEY, "target").dropDuplicates(PAGE_KEY)
    first = resolve(red, keys, "target", "nxt")
    is_redirect = red.select("wiki_db", F.col("page_id").alias("nxt"), F.lit(True).alias("nxt_is_redirect"))
    state = first.join(is_redirect, ["wiki_db", "nxt"], "left").select(
        *PAGE_KEY,
        F.col("nxt").alias("dst"),
        F.lit(1).alias("len"),
        F.when(F.col("nxt").isNull(), F.lit(BROKEN))
        .when(F.col("nxt_is_redirect").isNull(), F.lit(OK))
        .otherwise(F.lit("open"))
        .alias("end"),
    )
    state = cut_lineage(state)
    if max_rounds is None:
        # A chain that ends has fewer links than the wiki has redirects pointing at
        # redirects (all still open now), so log2 of that count rounds suffice.
        open_now = state.where(F.col("end") == "open").groupBy("wiki_db").count().agg(F.max("count")).first()[0]
        max_rounds = int(math.ceil(math.log2((open_now or 0) + 1))) + 1 if open_now else 0
    for _ in range(max_rounds):
        nxt = state.select(
            "wiki_db",
            F.col("page_id").alias("dst"),
            F.col("dst").alias("dst2"),
            F.col("len").alias("len2"),
            F.col("end").alias("end2"),
        )
        open_ = state.where(F.col("end") == "open").join(nxt, ["wiki_db", "dst"], "left")
        advanced = open_.select(
            *PAGE_KEY,
            F.col("dst2").alias("dst"),
            (F.col("len") + F.col("len2")).alias("len"),
            F.col("end2").alias("end"),
        )
        state = cut_lineage(state.where(F.col("end") != "open").unionByName(advanced))
        if state.where(F.col("end") == "open").limit(1).count() == 0:
            break
    return state.select(
        *PAGE_KEY,
        F.when(F.col("end") == OK, F.col("dst")).alias("final_page_id"),
        F.when(F.col("end") == OK, F.col("len"))
        .when(F.col("end") == BROKEN, F.col("len") - 1)
        .cast("int")
        .alias("hops"),
        F.when(F.col("end") == "open", F.lit(LOOP)).otherwise(F.col("end")).alias("status"),
    )


def link_targets(links: DataFrame, keys: DataFrame, chains: DataFrame) -> DataFrame:
    """Resolve (wiki_db, src_page_id, id, occurrences) rows to a final page.

    Adds target_page_id (the page the id names) and dst_page_id (that page,
    or its redirect's final page; NULL when nothing or a broken/looping
    redirect is reached).
    """
    resolved = resolve(links, keys, "id", "target_page_id")
    final = chains.select(
        "wiki_db",
        F.col("page_id").alias("target_page_id"),
        F.lit(True).alias("via_redirect"),
        F.col("final_page_id"),
    )
    out = resolved.join(final, ["wiki_db", "target_page_id"], "left")
    return out.withColumn(
        "dst_page_id",
        F.when(F.col("via_redirect").isNull(), F.col("target_page_id")).otherwise(F.col("final_page_id")),
    ).drop("via_redirect", "final_page_id")


def link_edges(article_links: DataFrame, keys: DataFrame, chains: DataFrame) -> DataFrame:
    """One edge per (wiki_db, src_page_id, dst_page_id) with link occurrences.

    `article_links`: (wiki_db, src_page_id, id), one row per link occurrence.
    Links are counted per (source, id) before resolution, so the join sees
    each distinct pair once.
    """
    pairs = article_links.groupBy("wiki_db", "src_page_id", "id").agg(F.count(F.lit(1)).alias("n"))
    resolved = link_targets(pairs, keys, chains).where(F.col("dst_page_id").isNotNull())
    return resolved.groupBy("wiki_db", "src_page_id", "dst_page_id").agg(
        F.sum("n").cast("long").alias("occurrences")
    )


def inbound_link_counts(articles: DataFrame, edges: DataFrame) -> DataFrame:
    """in_links, in_occurrences and out_links of every article (self-links excluded)."""
    no_self = edges.where(F.col("src_page_id") != F.col("dst_page_id"))
    inbound = no_self.groupBy("wiki_db", F.col("dst_page_id").alias("page_id")).agg(
        F.count(F.lit(1)).alias("in_links"), F.sum("occurrences").alias("in_occurrences")
    )
    outbound = no_self.groupBy("wiki_db", F.col("src_page_id").alias("page_id")).agg(
        F.count(F.lit(1)).alias("out_links")
    )
    return (
        articles.select(*PAGE_KEY)
        .join(inbound, PAGE_KEY, "left")
        .join(outbound, PAGE_KEY, "left")
        .select(
            *PAGE_KEY,
            F.coalesce("in_links", F.lit(0)).cast("long").alias("in_links"),
            F.coalesce("in_occurrences", F.lit(0)).cast("long").alias("in_occurrences"),
            F.coalesce("out_links", F.lit(0)).cast("long").alias("out_links"),
        )
    )


def top_by(df: DataFrame, k: int, order_cols, partition: str = "wiki_db") -> DataFrame:
    """Rows ranked 1..k per partition; Spark keeps a per-task top k before the shuffle."""
    w = Window.partitionBy(partition).orderBy(*order_cols)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def reciprocal_links(edges: DataFrame) -> DataFrame:
    """Unordered pairs of distinct pages linking to each other (page_a < page_b)."""
    fwd = edges.where(F.col("src_page_id") < F.col("dst_page_id")).select(
        "wiki_db", F.col("src_page_id").alias("page_a"), F.col("dst_page_id").alias("page_b")
    )
    back = edges.where(F.col("src_page_id") > F.col("dst_page_id")).select(
        "wiki_db", F.col("dst_page_id").alias("page_a"), F.col("src_page_id").alias("page_b")
    )
    return fwd.join(back, ["wiki_db", "page_a", "page_b"], "left_semi")


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 200) -> DataFrame:
    """Stationary random-surfer rank per wiki, by power iteration.

    `nodes`: (wiki_db, page_id); `edges`: distinct (wiki_db, src, dst) without
    self-edges. Dangling mass is spread uniformly over the wiki's nodes.
    The edge table carries each source's out-degree and is partitioned by
    source once, so each round shuffles only the rank contributions.
    """
    nodes = nodes.select(*PAGE_KEY).distinct()
    n_per_wiki = nodes.groupBy("wiki_db").agg(F.count(F.lit(1)).cast("double").alias("n"))
    out_deg = edges.groupBy("wiki_db", "src").agg(F.count(F.lit(1)).cast("double").alias("deg"))
    e = edges.join(out_deg, ["wiki_db", "src"]).repartition("wiki_db", "src").cache()
    has_out = out_deg.select("wiki_db", F.col("src").alias("page_id"), F.lit(True).alias("has_out"))
    base = nodes.join(F.broadcast(n_per_wiki), "wiki_db").join(has_out, PAGE_KEY, "left")
    base = base.select(*PAGE_KEY, "n", F.coalesce("has_out", F.lit(False)).alias("has_out")).cache()
    ranks = base.select(*PAGE_KEY, (F.lit(1.0) / F.col("n")).alias("rank"))
    for i in range(max_iter):
        contrib = (
            e.join(ranks.select("wiki_db", F.col("page_id").alias("src"), "rank"), ["wiki_db", "src"])
            .groupBy("wiki_db", F.col("dst").alias("page_id"))
            .agg(F.sum(F.col("rank") / F.col("deg")).alias("inflow"))
        )
        dangling = (
            ranks.join(base.where(~F.col("has_out")).select(*PAGE_KEY), PAGE_KEY)
            .groupBy("wiki_db")
            .agg(F.sum("rank").alias("dangling"))
        )
        new = (
            base.join(contrib, PAGE_KEY, "left")
            .join(F.broadcast(dangling), "wiki_db", "left")
            .select(
                *PAGE_KEY,
                (
                    (1 - damping) / F.col("n")
                    + damping * (F.coalesce("inflow", F.lit(0.0)) + F.coalesce("dangling", F.lit(0.0)) / F.col("n"))
                ).alias("rank"),
            )
        )
        new = cut_lineage(new)
        delta = (
            new.join(ranks.withColumnRenamed("rank", "old"), PAGE_KEY)
            .agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")))
            .first()[0]
        )
        ranks = new
        if delta is None or delta < tol:
            return ranks
    raise RuntimeError(f"ranks still change by {delta} after {max_iter} rounds")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Weakly connected components by alternating large-star / small-star rounds.

    `nodes`: (wiki_db, page_id); `edges`: (wiki_db, src, dst), direction
    ignored. Returns (wiki_db, page_id, component_id = smallest page id of the
    component, size). Converges in O(log n) rounds; each round is two
    aggregations and two joins over the edge list.
    """
    und = edges.select("wiki_db", F.col("src").alias("u"), F.col("dst").alias("v")).where(
        F.col("u") != F.col("v")
    )
    cur = (
        und.select("wiki_db", F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
        .distinct()
    )

    def both(df):
        return df.unionByName(df.select("wiki_db", F.col("v").alias("u"), F.col("u").alias("v")))

    def fingerprint(df):
        return df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("wiki_db", "u", "v"))).first()

    prev = fingerprint(cur)
    while True:
        # large star: every neighbour larger than u links to the minimum of u's closed neighbourhood
        sym = both(cur)
        m = sym.groupBy("wiki_db", "u").agg(F.min("v").alias("mv")).select(
            "wiki_db", "u", F.least("u", "mv").alias("m")
        )
        large = (
            sym.where(F.col("v") > F.col("u"))
            .join(m, ["wiki_db", "u"])
            .select("wiki_db", F.col("v").alias("u"), F.col("m").alias("v"))
        )
        # The small star reads this three times; written out, its exchanges are planned once.
        large = cut_lineage(large.select("wiki_db", F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct())
        # small star: u and its smaller neighbours link to the smallest of them
        oriented = large.select("wiki_db", F.col("v").alias("a"), F.col("u").alias("b"))  # b < a
        ms = oriented.groupBy("wiki_db", "a").agg(F.min("b").alias("m"))
        small = (
            oriented.join(ms, ["wiki_db", "a"])
            .select("wiki_db", F.col("b").alias("x"), "m")
            .unionByName(ms.select("wiki_db", F.col("a").alias("x"), "m"))
            .where(F.col("x") != F.col("m"))
            .select("wiki_db", F.least("x", "m").alias("u"), F.greatest("x", "m").alias("v"))
            .distinct()
        )
        cur = cut_lineage(small)
        fp = fingerprint(cur)
        if fp == prev:
            break
        prev = fp
    # converged: a set of stars; each non-centre node points to its centre (the minimum)
    labels = cur.groupBy("wiki_db", F.col("v").alias("page_id")).agg(F.min("u").alias("component_id"))
    all_nodes = nodes.select(*PAGE_KEY).distinct()
    labelled = all_nodes.join(labels, PAGE_KEY, "left").select(
        *PAGE_KEY, F.coalesce("component_id", "page_id").alias("component_id")
    )
    sizes = labelled.groupBy("wiki_db", "component_id").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, ["wiki_db", "component_id"]).select(
        *PAGE_KEY, "component_id", "size"
    )
