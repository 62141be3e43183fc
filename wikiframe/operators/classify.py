"""Page classification: base type and its two corrections.

Base type: Disambiguation when the text uses a disambiguation template or
the title ends with a disambiguation suffix; else Redirect when the text
names a redirect target; else HelpTalk for namespace 13; else the namespace
label. Corrections, in order, each applied only to pages the other left alone:

* a Disambiguation page with a redirect target and exactly one paragraph
  link (occurrences over all paragraphs) is a Redirect;
* an Article whose first paragraph contains a "may refer to" phrase and is
  shorter than a threshold (in UTF-16 code units) is a Disambiguation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import utf16_length
from ..schema import HELP_TALK_NS, HELP_TALK_TYPE
from .pages import namespace_label

MAY_REFER_TO = "may refer to"
MAY_REFER_TO_MAX_LENGTH = 110


def base_type(ns: Column, redirect: Column, is_disambiguation: Column) -> Column:
    return (
        F.when(is_disambiguation, F.lit("Disambiguation"))
        .when(redirect.isNotNull(), F.lit("Redirect"))
        .when(ns == HELP_TALK_NS, F.lit(HELP_TALK_TYPE))
        .otherwise(namespace_label(ns))
    )


def link_count(links: Column) -> Column:
    """Link occurrences over all paragraphs; a NULL inner list counts as empty."""
    return F.aggregate(links, F.lit(0), lambda acc, ls: acc + F.coalesce(F.size(ls), F.lit(0)))


def final_type(
    ns: Column,
    redirect: Column,
    is_disambiguation: Column,
    paragraphs: Column,
    links: Column,
    phrase: str = MAY_REFER_TO,
    max_length: int = MAY_REFER_TO_MAX_LENGTH,
) -> Column:
    base = base_type(ns, redirect, is_disambiguation)
    false_disambiguation = (
        (base == "Disambiguation")
        & redirect.isNotNull()
        & (F.coalesce(link_count(F.coalesce(links, F.array())), F.lit(0)) == 1)
    )
    first = F.get(F.coalesce(paragraphs, F.array().cast("array<string>")), 0)
    may_refer_to = (
        (base == "Article")
        & F.coalesce(first.contains(phrase), F.lit(False))
        & F.coalesce(utf16_length(first) < max_length, F.lit(False))
    )
    return (
        F.when(false_disambiguation, F.lit("Redirect"))
        .when(may_refer_to, F.lit("Disambiguation"))
        .otherwise(base)
    )


def with_page_type(df: DataFrame, out: str = "type", ns: str = "ns") -> DataFrame:
    """Add the final page type to a DataFrame that went through parse_wikitext."""
    return df.withColumn(
        out,
        final_type(
            F.col(ns),
            F.col("redirect"),
            F.col("is_disambiguation"),
            F.col("paragraphs"),
            F.col("links"),
        ),
    )
