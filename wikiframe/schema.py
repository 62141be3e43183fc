"""Schemas of the article table and the namespace tables."""

from __future__ import annotations

from pyspark.sql import types as T

# One link of an article: display text, cleaned target and code-point offsets.
LINK = T.StructType(
    [
        T.StructField("anchor", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("start", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
    ]
)

# The article record, one row per converted page, in the column order written.
ARTICLE = T.StructType(
    [
        T.StructField("categories", T.ArrayType(LINK)),
        T.StructField("externalLinks", T.ArrayType(LINK)),
        T.StructField("highlights", T.ArrayType(T.StringType())),
        T.StructField("integerNamespace", T.IntegerType()),
        T.StructField("lang", T.StringType()),
        T.StructField("links", T.ArrayType(T.ArrayType(LINK))),
        T.StructField("paragraphs", T.ArrayType(T.StringType())),
        T.StructField("redirect", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("wikiTitle", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)

ARTICLE_COLUMNS = [f.name for f in ARTICLE.fields]

# Namespace number -> label used by the type filter; every other number is "Unknown".
NAMESPACE_LABELS = {
    0: "Article",
    2: "User",
    4: "Project",
    6: "File",
    10: "Template",
    12: "Help",
    14: "Category",
    100: "Portal",
    108: "Book",
    118: "Draft",
    446: "Unknown",
    710: "Unknown",
    828: "Module",
    2300: "Gadget",
    2302: "Gadget",
}

UNKNOWN_LABEL = "Unknown"

# Namespace 13 (help talk) is "Unknown" to the filter but has its own final type.
HELP_TALK_NS = 13
HELP_TALK_TYPE = "HelpTalk"

CATEGORY_NS = 14
FILE_NS = 6
