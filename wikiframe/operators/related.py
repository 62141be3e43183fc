"""Relatedness of pages by the pages that link to both."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import spread

#: Targets of a linking page that are paired at once; a page with more of them is spread over tasks.
BLOCK = 512
#: A page with more linking pages than this may round to the relatedness of pages with the same ones.
EXACT = 50_000


def related_pages(edges: DataFrame, totals: DataFrame, k: int = 10, block: int | None = None) -> DataFrame:
    """The k pages most related to each: wiki_db, page_id, rank, related_page_id, common, relatedness.

    edges: (wiki_db, src_page_id, dst_page_id); totals: (wiki_db, pages), one row per wiki. With in(x)
    the pages other than x that link to x, relatedness is 1 - (ln max - ln common) / (ln pages - ln min)
    over the sizes of in(a), in(b) and what they share. Values are compared after rounding to six
    decimals, ties go to the lower id; those that round to 0 or less are left out.

    The link table is multiplied with itself. Pages with the same linking pages, like the many that
    only one list names, form a class, and only the first page of a class takes part. A class of more
    than k pages needs no other, for its members are wholly related. The targets of a linking page are
    cut into blocks, and each pair of blocks is a row of its own that any task may expand; tasks add
    up their pairs, each in one direction only, before these are shuffled.
    """
    size, more = block or BLOCK, k + 1
    links = edges.where("src_page_id != dst_page_id").select("wiki_db", F.col("src_page_id").alias("src"), F.col("dst_page_id").alias("page_id")).distinct()
    same = ["wiki_db", "n", "x1", "x2"]
    profiles = links.groupBy("wiki_db", "page_id").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("src")).alias("x1"), F.bit_xor(F.xxhash64(F.lit(1), "src")).alias("x2"))
    members = profiles.withColumn("place", F.row_number().over(Window.partitionBy(*same).orderBy("page_id")))
    classes = members.where(F.col("place") <= more).groupBy(*same).agg(
        F.min("page_id").alias("first"), F.sort_array(F.collect_list("page_id")).alias("lowest"), (F.count("*") == more).alias("full"))
    classes = classes.withColumn("full", F.col("full") & (F.col("n") <= EXACT))

    target = F.struct("full", F.col("page_id").alias("id"), "n")
    named = links.join(classes.select("wiki_db", F.col("first").alias("page_id"), "n", "full"), ["wiki_db", "page_id"])
    sizes = named.groupBy("wiki_db", "src").agg(F.ceil(F.count("*") / size).alias("blocks"))
    blocks = (
        named.join(sizes, ["wiki_db", "src"]).groupBy("wiki_db", "src", "blocks", F.pmod(F.xxhash64("page_id"), F.col("blocks")).alias("own"))
        .agg(F.sort_array(F.collect_list(target)).alias("targets")))
    block_key = ["src", "own", "other", "wiki_db"]
    left = blocks.select("wiki_db", "src", "own", F.explode(F.sequence("own", F.col("blocks") - 1)).alias("other"), F.col("targets").alias("a"))
    right = blocks.select("wiki_db", "src", F.explode(F.sequence(F.lit(0).cast("long"), "own")).alias("own"), F.col("own").alias("other"), F.col("targets").alias("b"))
    # Full classes stand last in a block, so those after a page that is not full are all its partners there.
    partners_of = F.expr("CASE WHEN own < other AND a.full THEN filter(b, t -> NOT t.full) WHEN own < other THEN b WHEN NOT a.full THEN slice(b, at + 2, size(b)) END")
    pairs = (
        spread(left.join(right, block_key), "own", "other", "src", "wiki_db").select("wiki_db", "own", "other", F.posexplode("a").alias("at", "a"), "b")
        .select("wiki_db", "a", F.explode(partners_of).alias("b")))
    ordered = pairs.select("wiki_db", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    once = ordered.groupBy("a", "b", "wiki_db").agg(F.count("*").alias("common"))
    both = once.select("wiki_db", "common", F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))).where("NOT a.full")
    counts = both.select("wiki_db", F.col("a.id").alias("a"), F.col("a.n").alias("na"), F.col("b.id").alias("b"), F.col("b.n").alias("nb"), "common")
    alone = classes.select("wiki_db", F.col("first").alias("a"), F.col("n").alias("na"), F.col("first").alias("b"), F.col("n").alias("nb"), F.col("n").alias("common"))

    value = 1 - (F.log(F.greatest("na", "nb")) - F.log("common")) / (F.log("pages") - F.log(F.least("na", "nb")))
    valued = counts.unionByName(alone).join(F.broadcast(totals), "wiki_db").select("wiki_db", "a", "b", "common", value.alias("relatedness"))
    # What rounds to more than 0; rounding itself is slow, so the sort gets it ready-made.
    valued = valued.where(F.col("relatedness") >= 5e-7).withColumn("rounded", F.round("relatedness", 6))
    # A page among the k best has fewer than k classes before its own, each with a page before it, or k with the page itself.
    best = Window.partitionBy("a", "wiki_db").orderBy(F.desc("rounded"), "b")
    near = valued.withColumn("place", F.row_number().over(best)).where(F.col("place") <= more).drop("place")

    whole = members.join(classes.select(*same, F.col("first").alias("a")), same).select("wiki_db", "a", "page_id")
    partners = classes.select("wiki_db", F.col("first").alias("b"), F.explode("lowest").alias("related_page_id"))
    found = near.join(partners, ["wiki_db", "b"]).join(whole, ["wiki_db", "a"]).where("page_id != related_page_id")
    order = Window.partitionBy("page_id", "wiki_db").orderBy(F.desc("rounded"), "related_page_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "wiki_db", "page_id", "rank", "related_page_id", "common", "relatedness")
