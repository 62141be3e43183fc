"""Wikitext extraction as a DataFrame transform.

`parse_wikitext` adds the parsed outputs of a wikitext column to any
DataFrame; the rules are in `wikiframe.functions.wikitext`. Each stage is its
own projection and every stage input that a rule reads more than once is a
column of the stage before, so Catalyst evaluates each costly expression once
per row (it does not merge projections when that would copy an expression).
The row count never changes: broken markup stays as text.

Consumers that filter on parsed columns should call `barrier` first:
otherwise the optimizer pushes the filter below the projections and
evaluates the parse twice, once in the filter and once in the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import wikitext as W
from ..functions.brackets import without_closed

# Columns added by parse_wikitext.
PARSED_COLUMNS = [
    "redirect",
    "is_disambiguation",
    "category_links",
    "externalLinks",
    "highlights",
    "paragraphs",
    "links",
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wikitext(df: DataFrame, text="text", lang="en", title="title") -> DataFrame:
    """Add redirect, is_disambiguation, category_links, externalLinks,
    highlights, paragraphs and links, computed from the wikitext column.

    `lang` is a language code for the whole DataFrame, or a Column holding
    it per row. NULL text is parsed as "".
    """
    lang_c = lang
    keep = [c for c in df.columns if c not in PARSED_COLUMNS and not c.startswith("_wt")]
    s0 = df.select(
        *keep,
        W.normalize_nowiki_tags(
            W.strip_comments(W.normalize_breaks(F.coalesce(_col(text), F.lit(""))))
        ).alias("_wt0"),
    )
    s1 = s0.select(*keep, W.strip_refs(W.mask_nowiki(F.col("_wt0"))).alias("_wt1"))
    s2 = s1.select(
        *keep,
        W.redirect_target(F.col("_wt1"), lang_c).alias("redirect"),
        (
            W.uses_disambiguation_template(F.col("_wt1"), lang_c)
            | W.has_disambiguation_suffix(F.coalesce(_col(title), F.lit("")), lang_c)
        ).alias("is_disambiguation"),
        W.strip_templates(F.col("_wt1")).alias("_wt1t"),
    )
    done = ["redirect", "is_disambiguation"]
    s2 = s2.select(*keep, *done, W.cut_at_tables(F.col("_wt1t")).alias("_wt1p"))
    s2 = s2.select(*keep, *done, without_closed("_wt1p", "{|", "|}").alias("_wt2"))
    s3 = s2.select(
        *keep,
        *done,
        W.categories(F.col("_wt2"), lang_c).alias("category_links"),
        W.mark_files(W.strip_categories(F.col("_wt2"), lang_c), lang_c).alias("_wt2m"),
    )
    done.append("category_links")
    s3 = s3.select(*keep, *done, W.cut_at_links(F.col("_wt2m")).alias("_wt2p"))
    s3 = s3.select(*keep, *done, W.unmark_files(without_closed("_wt2p", W.FILE + "[[", "]]", other="[[")).alias("_wt3"))
    s4 = s3.select(
        *keep,
        *done,
        W.external_links(F.col("_wt3")).alias("externalLinks"),
        W.replace_external_links(F.col("_wt3")).alias("_wt4"),
    )
    done.append("externalLinks")
    s5 = s4.select(
        *keep,
        *done,
        W.highlights(F.col("_wt4")).alias("highlights"),
        W.split_paragraphs(W.strip_formatting(F.col("_wt4"))).alias("_wt5"),
    )
    done.append("highlights")
    s6 = s5.select(*keep, *done, W.link_pieces(F.col("_wt5")).alias("_wt5p"))
    s6 = s6.select(*keep, *done, W.paragraphs_with_links("_wt5p").alias("_wt6"))
    return s6.select(
        *keep,
        *done,
        F.transform("_wt6", lambda x: x["text"]).alias("paragraphs"),
        F.transform("_wt6", lambda x: x["links"]).alias("links"),
    )


def read_markup(df: DataFrame, text="text", lang="en") -> DataFrame:
    """Add written_categories, written_external_links and written_highlights.

    They hold what the page's author wrote, wherever it stands: categories also
    inside references, templates and tables, external links also inside templates,
    tables and captions, highlights also inside tables and captions. parse_wikitext
    gives only those of the running text, as the article table holds them.
    """
    s0 = df.select(
        "*",
        W.normalize_nowiki_tags(
            W.strip_comments(W.normalize_breaks(F.coalesce(_col(text), F.lit(""))))
        ).alias("_wm0"),
    )
    s1 = s0.select(*df.columns, W.mask_nowiki(F.col("_wm0")).alias("_wm1"))
    s2 = s1.select("*", W.strip_refs(F.col("_wm1")).alias("_wm2"))
    s3 = s2.select("*", W.replace_external_links(W.strip_templates(F.col("_wm2"))).alias("_wm3"))
    return s3.select(
        *df.columns,
        W.categories(F.col("_wm1"), lang).alias("written_categories"),
        W.external_links(F.col("_wm2")).alias("written_external_links"),
        W.highlights(F.col("_wm3")).alias("written_highlights"),
    )


def without_nowiki(df: DataFrame, text: str = "text") -> DataFrame:
    """The text column without comments, markup inside nowiki masked, NULL as ""."""
    clean = W.normalize_nowiki_tags(W.strip_comments(W.normalize_breaks(F.coalesce(F.col(text), F.lit("")))))
    return df.withColumn(text, clean).withColumn(text, W.mask_nowiki(F.col(text)))


def barrier(df: DataFrame) -> DataFrame:
    """Stop the optimizer from pushing later filters into the columns computed so far.

    The rows pass through a one-element generator, which filters cannot be
    moved below; only the selected columns are computed.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def article_categories(category_links: Column) -> Column:
    """The article table's category records: (anchor, id, 0, 0)."""
    return F.transform(
        category_links,
        lambda c: F.struct(
            c["anchor"].alias("anchor"),
            c["id"].alias("id"),
            F.lit(0).alias("start"),
            F.lit(0).alias("end"),
        ),
    )
