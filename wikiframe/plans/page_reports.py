"""Per-page reports over the current wikitext of every page.

Each function takes a SparkSession and the folder holding the wiki tables
(`wiki_pages`, `page_revisions`, `site_wikis`, …, one Parquet each) and
returns a DataFrame. The current text of a page is its highest-rev_id
revision; pages are parsed with their wiki's language.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import wikitext as W
from ..functions.infobox import infobox_facts as infobox_facts_in
from ..functions.text import java_trim, upper_first, wiki_title
from ..operators.classify import with_page_type
from ..operators.extract import barrier, parse_wikitext, read_markup
from ..operators.pages import current_pages, distinct_pages, namespace_label
from ..session import spread
from ..sources.tables import read_table


def load_current_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_pages(
        read_table(spark, tables_dir, "wiki_pages"),
        read_table(spark, tables_dir, "page_revisions"),
        read_table(spark, tables_dir, "site_wikis"),
    )


def parsed_pages(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Current pages with parsed columns and the final page type.

    Categories, external links and highlights are all that the page holds, not
    only those of its running text. With `columns`, only wiki_db, page_id and
    those columns are kept, behind a barrier, so later filters on them do not
    re-run the parse.
    """
    pages = read_markup(spread(load_current_pages(spark, tables_dir), "page_id", "wiki_db"), "text", F.col("lang"))
    parsed = with_page_type(parse_wikitext(pages, "text", F.col("lang"), "title")).withColumns(
        {
            "category_links": F.col("written_categories"),
            "externalLinks": F.col("written_external_links"),
            "highlights": F.col("written_highlights"),
        }
    ).drop("written_categories", "written_external_links", "written_highlights")
    if not columns:
        return parsed
    return barrier(parsed.select("wiki_db", "page_id", *columns))


def namespace_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """wiki_db, page_id, ns, label: the type-filter label of every page's namespace."""
    pages = distinct_pages(read_table(spark, tables_dir, "wiki_pages"))
    return pages.select("wiki_db", "page_id", "ns", namespace_label(F.col("ns")).alias("label"))


NAMESPACE_LABEL_SQL = """
SELECT DISTINCT wiki_db, page_id, ns,
  CASE ns WHEN 0 THEN 'Article' WHEN 2 THEN 'User' WHEN 4 THEN 'Project' WHEN 6 THEN 'File'
          WHEN 10 THEN 'Template' WHEN 12 THEN 'Help' WHEN 14 THEN 'Category'
          WHEN 100 THEN 'Portal' WHEN 108 THEN 'Book' WHEN 118 THEN 'Draft'
          WHEN 828 THEN 'Module' WHEN 2300 THEN 'Gadget' WHEN 2302 THEN 'Gadget'
          ELSE 'Unknown' END AS label
FROM wiki_pages
"""


def wiki_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """wiki_db, page_id, title, wiki_title (each U+0020 replaced by '_')."""
    pages = distinct_pages(read_table(spark, tables_dir, "wiki_pages"))
    return pages.select("wiki_db", "page_id", "title", wiki_title(F.col("title")).alias("wiki_title"))


WIKI_TITLE_SQL = """
SELECT DISTINCT wiki_db, page_id, title, replace(title, ' ', '_') AS wiki_title FROM wiki_pages
"""


def paragraphs_of(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "wiki_db", "page_id", F.posexplode("paragraphs").alias("para_idx", "paragraph")
    ).select("wiki_db", "page_id", F.col("para_idx").cast("int"), "paragraph")


def page_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per kept paragraph of every page, numbered from 0."""
    return paragraphs_of(parsed_pages(spark, tables_dir, "paragraphs"))


def links_of(parsed: DataFrame, *extra: str) -> DataFrame:
    """One row per paragraph link: para_idx, link_idx, anchor, id, start, end."""
    per_para = parsed.select(
        "wiki_db", "page_id", *extra, F.posexplode("links").alias("para_idx", "plinks")
    )
    return per_para.select(
        "wiki_db",
        "page_id",
        *extra,
        F.col("para_idx").cast("int").alias("para_idx"),
        F.posexplode("plinks").alias("link_idx", "link"),
    ).select(
        "wiki_db",
        "page_id",
        *extra,
        "para_idx",
        F.col("link_idx").cast("int").alias("link_idx"),
        "link.anchor",
        "link.id",
        "link.start",
        "link.end",
    )


def paragraph_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every internal link of every kept paragraph with code-point offsets."""
    return links_of(parsed_pages(spark, tables_dir, "links"))


def categories_of(parsed: DataFrame, *extra: str) -> DataFrame:
    return parsed.select(
        "wiki_db", "page_id", *extra, F.posexplode("category_links").alias("cat_idx", "c")
    ).select(
        "wiki_db",
        "page_id",
        *extra,
        F.col("cat_idx").cast("int"),
        "c.anchor",
        "c.id",
        "c.sort_key",
    )


def page_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's category links in text order: anchor (name) and cleaned id."""
    return categories_of(parsed_pages(spark, tables_dir, "category_links")).select(
        "wiki_db",
        "page_id",
        "cat_idx",
        "anchor",
        "id",
        F.lit(0).alias("start"),
        F.lit(0).alias("end"),
    )


def external_links_of(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "wiki_db", "page_id", F.posexplode("externalLinks").alias("ext_idx", "x")
    ).select(
        "wiki_db",
        "page_id",
        F.col("ext_idx").cast("int"),
        "x.anchor",
        "x.id",
        "x.start",
        "x.end",
    )


def external_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's bracketed external links: id = url, anchor = label."""
    return external_links_of(parsed_pages(spark, tables_dir, "externalLinks"))


def page_highlights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bold and italic phrases of each page, as plain text, in page order."""
    return (
        parsed_pages(spark, tables_dir, "highlights")
        .select("wiki_db", "page_id", F.posexplode("highlights").alias("hl_idx", "phrase"))
        .select("wiki_db", "page_id", F.col("hl_idx").cast("int"), "phrase")
    )


def page_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redirect target of every page whose wikitext is a redirect."""
    return (
        parsed_pages(spark, tables_dir, "redirect")
        .where(F.col("redirect").isNotNull())
        .select("wiki_db", "page_id", F.col("redirect").alias("target"))
    )


def page_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final page type of every page."""
    return parsed_pages(spark, tables_dir, "type")


def page_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages per wiki and final type, as the partitioned article table holds them."""
    return (
        parsed_pages(spark, tables_dir, "type")
        .groupBy("wiki_db", "type")
        .agg(F.count(F.lit(1)).alias("pages"))
    )


def word_count(paragraphs) -> F.Column:
    """Maximal runs of non-white-space characters (Unicode white space) over all paragraphs."""
    return F.aggregate(
        paragraphs,
        F.lit(0).cast("long"),
        lambda acc, p: acc + F.size(F.regexp_extract_all(p, F.lit(r"(?U)\S+"), 0)),
    )


def page_text_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size features of each page's current text."""
    parsed = parsed_pages(spark, tables_dir, "text", "paragraphs", "links", "category_links", "externalLinks")
    links = F.aggregate("links", F.lit(0), lambda acc, ls: acc + F.size(ls))
    return parsed.select(
        "wiki_db",
        "page_id",
        F.octet_length("text").cast("long").alias("text_bytes"),
        F.size("paragraphs").alias("paragraphs"),
        word_count(F.col("paragraphs")).alias("words"),
        links.alias("links"),
        F.size("category_links").alias("categories"),
        F.size("externalLinks").alias("external"),
    )


# A template use: exactly two '{' (no third on either side), then the name up to
# the first '|', '}', '{' or line break.
TEMPLATE_USE = r"(?<!\{)\{\{(?!\{)([^|{}\n]*)"


def template_names(text) -> F.Column:
    """array<string> of normalised template names used in wikitext (with repeats)."""
    cleaned = W.remove_nowiki_spans(W.strip_comments(W.normalize_breaks(text)))
    raw = F.regexp_extract_all(cleaned, F.lit(TEMPLATE_USE), 1)
    names = F.transform(
        raw, lambda n: upper_first(F.regexp_replace(java_trim(n), r"[ _]+", " "))
    )
    return F.filter(names, lambda n: (n != "") & ~n.startswith("#"))


def template_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages and total uses of each template name, per wiki."""
    pages = load_current_pages(spark, tables_dir)
    uses = pages.select("wiki_db", "page_id", F.explode(template_names(F.col("text"))).alias("name"))
    return uses.groupBy("wiki_db", "name").agg(
        F.countDistinct("page_id").alias("pages"), F.count(F.lit(1)).alias("uses")
    )


def infoboxes_of(pages: DataFrame) -> DataFrame:
    """One row per infobox and filled parameter of pages with a text column."""
    text = W.remove_nowiki_spans(W.strip_comments(F.col("text")))
    boxed = pages.where(F.col("text").rlike("(?i)infobox")).select("wiki_db", "page_id", text.alias("text"))
    return boxed.select("wiki_db", "page_id", infobox_facts_in(F.col("text")).alias("facts")).select(
        "wiki_db", "page_id", F.inline("facts")
    )


def infobox_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and value of every filled infobox parameter of each page."""
    return infoboxes_of(load_current_pages(spark, tables_dir))


def link_host(url) -> F.Column:
    host = F.lower(F.regexp_extract(url, r"//([^/:?#]*)", 1))
    return F.regexp_replace(host, r"^www\.", "")


def external_link_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """External link rows and distinct linking pages per host."""
    links = external_links_of(parsed_pages(spark, tables_dir, "externalLinks"))
    return (
        links.select("wiki_db", "page_id", link_host(F.col("id")).alias("host"))
        .groupBy("wiki_db", "host")
        .agg(F.count(F.lit(1)).alias("links"), F.countDistinct("page_id").alias("pages"))
    )
