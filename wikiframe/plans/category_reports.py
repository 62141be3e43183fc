"""Category membership and category-tree reports.

Category links are read from every page's own wikitext (templates are not
expanded). A category is named by its link's name, cleaned like a link id
and without prefix, so localized and English prefixes name one category.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_title_key
from ..operators.pages import PAGE_KEY
from ..schema import CATEGORY_NS, FILE_NS
from ..session import cut_lineage
from .page_reports import categories_of, parsed_pages


def members_of(parsed: DataFrame) -> DataFrame:
    """One row per (wiki, category, member page) of parsed pages with ns and category_links."""
    cats = categories_of(parsed, "ns").select(
        "wiki_db", "page_id", "ns", "cat_idx", clean_title_key(F.col("anchor")).alias("category"), "sort_key"
    ).where(F.col("category").isNotNull())
    return cats.groupBy("wiki_db", "category", "page_id").agg(
        F.first("ns").alias("member_ns"),
        F.min_by("sort_key", "cat_idx").alias("sort_key"),
    )


def members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return members_of(parsed_pages(spark, tables_dir, "ns", "category_links"))


def category_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (wiki, category, member page) with the member's namespace and sort key."""
    return members(spark, tables_dir).select("wiki_db", "category", "page_id", "member_ns", "sort_key")


def category_page_name(title) -> F.Column:
    """The category a category page stands for: its title after the first ':', cleaned."""
    return clean_title_key(F.regexp_replace(title, r"^[^:]*:", ""))


def category_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member pages, subcategories and files of every category, and whether its page exists."""
    parsed = cut_lineage(parsed_pages(spark, tables_dir, "ns", "title", "category_links"))
    m = members_of(parsed)
    sizes = m.groupBy("wiki_db", "category").agg(
        F.count(F.when(F.col("member_ns") != CATEGORY_NS, 1)).alias("pages"),
        F.count(F.when(F.col("member_ns") == CATEGORY_NS, 1)).alias("subcats"),
        F.count(F.when(F.col("member_ns") == FILE_NS, 1)).alias("files"),
    )
    cat_pages = (
        parsed.where(F.col("ns") == CATEGORY_NS)
        .select("wiki_db", category_page_name(F.col("title")).alias("category"))
        .distinct()
        .withColumn("has_page", F.lit(True))
    )
    return sizes.join(cat_pages, ["wiki_db", "category"], "left").select(
        "wiki_db", "category", "pages", "subcats", "files", F.coalesce("has_page", F.lit(False)).alias("has_page")
    )


def uncategorized_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles whose own text places them in no category."""
    parsed = parsed_pages(spark, tables_dir, "title", "type", "category_links")
    keyed = parsed.select(
        *PAGE_KEY,
        "title",
        "type",
        F.size(F.filter("category_links", lambda c: clean_title_key(c["anchor"]).isNotNull())).alias("n"),
    )
    return keyed.where((F.col("type") == "Article") & (F.col("n") == 0)).select(*PAGE_KEY, "title")


def category_edges(parsed: DataFrame) -> DataFrame:
    """(wiki_db, category, parent): a category page placed in a parent category."""
    m = members_of(parsed).where(F.col("member_ns") == CATEGORY_NS).select(
        "wiki_db", "page_id", F.col("category").alias("parent")
    )
    cat_pages = parsed.where(F.col("ns") == CATEGORY_NS).select(
        *PAGE_KEY, category_page_name(F.col("title")).alias("category")
    )
    return cat_pages.join(m, PAGE_KEY).select("wiki_db", "category", "parent").distinct()


def ancestors(edges: DataFrame) -> DataFrame:
    """Transitive closure of category edges with the fewest-edges depth.

    Semi-naive breadth-first expansion: each round joins only the newly
    found (category, ancestor) pairs with the edge list and keeps pairs not
    seen before, so a cycle ends the walk.
    """
    e = edges.select("wiki_db", F.col("category").alias("via"), "parent")
    frontier = edges.select("wiki_db", "category", F.col("parent").alias("ancestor"), F.lit(1).alias("depth"))
    frontier = closure = cut_lineage(frontier)
    for depth in count(2):
        step = (
            frontier.select("wiki_db", "category", F.col("ancestor").alias("via"))
            .join(e, ["wiki_db", "via"])
            .select("wiki_db", "category", F.col("parent").alias("ancestor"))
            .distinct()
            .join(closure, ["wiki_db", "category", "ancestor"], "left_anti")
            .withColumn("depth", F.lit(depth))
        )
        step = cut_lineage(step)
        if step.limit(1).count() == 0:
            break
        # each level is written once; the closure is the levels side by side
        closure = closure.unionByName(step)
        frontier = step
    return closure.select("wiki_db", "category", "ancestor", F.col("depth").cast("int"))


def category_ancestors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ancestor of every category in the category tree, with its shortest distance."""
    parsed = cut_lineage(parsed_pages(spark, tables_dir, "ns", "title", "category_links"))
    return ancestors(category_edges(parsed))


def cyclic_core(edges: DataFrame) -> DataFrame:
    """The edges left when categories without a parent or without a subcategory are removed again and again.

    Only cycles, and paths from one to another, remain: next to nothing of an ordinary tree.
    """
    left = edges.count()
    while True:
        parents = edges.select("wiki_db", F.col("parent").alias("category")).distinct()
        children = edges.select("wiki_db", F.col("category").alias("parent")).distinct()
        kept = cut_lineage(edges.join(parents, ["wiki_db", "category"], "left_semi").join(children, ["wiki_db", "parent"], "left_semi"))
        now = kept.count()
        if now == left:
            return kept
        edges, left = kept, now


def cycle_groups(edges: DataFrame) -> DataFrame:
    """(wiki_db, category, group) of the categories on cycles; those that lie on a common one share their first name as group.

    In the core, each category learns the first name that leads up to it. A category that learns its
    own forms a group with those below it that learnt the same; the search goes on without them.
    """
    rest, found = cyclic_core(edges), None
    while not rest.isEmpty():
        names = cut_lineage(rest.select("wiki_db", "category").distinct().withColumn("group", F.col("category")))
        changed = True
        while changed:
            told = rest.join(names, ["wiki_db", "category"]).select("wiki_db", F.col("parent").alias("category"), F.col("group").alias("heard"))
            told = told.groupBy("wiki_db", "category").agg(F.min("heard").alias("heard"))
            both = cut_lineage(names.join(told, ["wiki_db", "category"], "left"))
            changed = not both.where("heard < group").isEmpty()
            names = both.select("wiki_db", "category", F.least("group", "heard").alias("group"))
        names = cut_lineage(names)
        above = names.select("wiki_db", F.col("category").alias("parent"), "group")
        inside = cut_lineage(rest.join(names, ["wiki_db", "category"]).join(above, ["wiki_db", "parent", "group"]))
        reached = newest = names.where(F.col("category") == F.col("group"))
        while not newest.isEmpty():
            up = newest.select("wiki_db", F.col("category").alias("parent"), "group")
            newest = cut_lineage(
                inside.join(up, ["wiki_db", "parent", "group"], "left_semi").select("wiki_db", "category", "group").distinct()
                .join(reached, ["wiki_db", "category"], "left_anti"))
            reached = reached.unionByName(newest)
        reached = cut_lineage(reached)
        found = reached if found is None else found.unionByName(reached)
        done = reached.select("wiki_db", "category")
        rest = cyclic_core(rest.join(done, ["wiki_db", "category"], "left_anti").join(done.withColumnRenamed("category", "parent"), ["wiki_db", "parent"], "left_anti"))
    if found is None:
        return rest.select("wiki_db", "category", F.col("parent").alias("group"))
    # A category between two cycles forms a group of its own without being on one.
    return found.join(edges_within(edges, found).select("wiki_db", "category").distinct(), ["wiki_db", "category"], "left_semi")


def edges_within(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """The edges whose two ends belong to one group."""
    above = groups.select("wiki_db", F.col("category").alias("parent"), "group")
    return edges.join(groups, ["wiki_db", "category"]).join(above, ["wiki_db", "parent", "group"]).select("wiki_db", "category", "parent")


def tree_depth(categories: DataFrame, edges: DataFrame) -> DataFrame:
    """Longest distance of every category to a root, categories on a common cycle counting as one.

    Round k keeps the groups from which a walk of k edges leads upwards; the last round that
    keeps a group is its depth. Between groups there are no cycles, so the rounds end.
    """
    key = ["wiki_db", "category"]
    groups = cycle_groups(edges)
    grouped = cut_lineage(
        categories.unionByName(edges.select(*key))
        .distinct()
        .join(groups, key, "left")
        .select(*key, F.coalesce("group", "category").alias("group"))
    )
    parents = grouped.select("wiki_db", F.col("category").alias("parent"), F.col("group").alias("up"))
    steps = cut_lineage(
        edges.join(grouped, key)
        .join(parents, ["wiki_db", "parent"])
        .where(F.col("group") != F.col("up"))
        .select("wiki_db", "group", "up")
        .distinct()
    )
    level = steps.select("wiki_db", "group").distinct()
    levels = grouped.select("wiki_db", "group", F.lit(0).alias("depth"))
    for depth in count(1):
        level = cut_lineage(level)
        if level.isEmpty():
            break
        levels = levels.unionByName(level.withColumn("depth", F.lit(depth)))
        level = steps.join(level.withColumnRenamed("group", "up"), ["wiki_db", "up"]).select("wiki_db", "group").distinct()
    depths = levels.groupBy("wiki_db", "group").agg(F.max("depth").alias("depth"))
    return grouped.join(depths, ["wiki_db", "group"]).select(*key, "depth")


def category_tree_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest distance of every category to a root category."""
    parsed = cut_lineage(parsed_pages(spark, tables_dir, "ns", "title", "category_links"))
    named = parsed.where(F.col("ns") == CATEGORY_NS).select("wiki_db", category_page_name(F.col("title")).alias("category"))
    categories = members_of(parsed).select("wiki_db", "category").unionByName(named.where(F.col("category").isNotNull()))
    return tree_depth(categories, cut_lineage(category_edges(parsed).where(F.col("category").isNotNull())))


def shortest_cycles(edges: DataFrame) -> DataFrame:
    """wiki_db, category and cycle_length of every category on a cycle; only categories that share one are searched."""
    paths = ancestors(cut_lineage(edges_within(edges, cycle_groups(edges))))
    return paths.where(F.col("category") == F.col("ancestor")).select("wiki_db", "category", F.col("depth").alias("cycle_length"))


def category_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories that are, directly or indirectly, their own parent."""
    parsed = cut_lineage(parsed_pages(spark, tables_dir, "ns", "title", "category_links"))
    return shortest_cycles(cut_lineage(category_edges(parsed).where(F.col("category").isNotNull())))
