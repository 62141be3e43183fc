"""Wikitext rules as Spark column expressions.

Each rule is a function from Columns to a Column, built only from Spark's
built-in string, regex and higher-order array functions, so the whole parse
runs inside the JVM, row by row, with no Python on the executors.

Rules, applied in order:

1. Line breaks: ``\\r\\n`` becomes ``\\n``. Comments are removed (an unclosed
   comment runs to the end). Markup characters inside ``<nowiki>`` are masked
   with private-use characters so that no later rule sees them; they are put
   back at the end. ``<ref …/>`` and ``<ref>…</ref>`` are removed.
2. Redirect: optional white space, a redirect keyword in any case, optional
   spaces or a colon, then ``[[target]]`` or ``[[target|…]]``.
3. Disambiguation: a disambiguation template, or a title ending with the
   language's disambiguation suffix.
4. Templates ``{{…}}`` are removed innermost first, up to 8 levels, then
   tables ``{| … |}`` of any depth. Nothing is expanded; unclosed markup stays text.
5. Categories ``[[Category:Name|sort key]]`` are collected and removed, then
   file links with their captions, whatever these hold. ``[[:Category:X]]`` is an ordinary link.
6. External links ``[url label]`` are collected; the label stays in the text.
7. Highlights: bold and italic spans on one line, as plain text. Then quote
   marks, other HTML tags and heading lines are removed.
8. Link ids: leading ``:`` and ``#fragment`` dropped, trimmed, runs of spaces or
   underscores turned into one ``_``, first letter upper-cased.
9. Paragraphs: blank lines split; each list item is its own paragraph without
   its marker; other line breaks become one space; each paragraph is trimmed.
10. Offsets: each paragraph is split at its links, entities are decoded in the
    pieces, and 0-based end-exclusive code-point offsets are summed up, so
    ``paragraph[start:end] == anchor``.

Only character classes are repeated inside the patterns (never an alternation
over single characters), because Java's regex engine recurses on repeated
groups and a large template would overflow the stack.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import LINK
from . import locales
from .arrays import running
from .brackets import cut_at
from .text import clean_link_id, decode_entities, has_visible_char, java_trim, once

# Characters masked inside <nowiki>, and the private-use characters standing in for them.
NOWIKI_CHARS = "[]{}|'<>=*#:;&~_"
NOWIKI_MASKS = "".join(chr(0xE000 + i) for i in range(len(NOWIKI_CHARS)))

TEMPLATE_LEVELS = 8

COMMENT = r"(?s)<!--.*?(?:-->|\z)"
# Letter case is ignored in the names alone: every place of a text is tried faster against a plain first character.
REF_SELF_CLOSING = r"<(?i:ref)\b[^>]*/>"
REF_PAIRED = r"(?s)<(?i:ref)(?:\s[^>]*)?>.*?</(?i:ref)\s*>"
INNERMOST_TEMPLATE = r"\{\{[^{}]*\}\}"
# Marks of a table, but not the ends of a template or of a parameter with an empty default.
TABLE_MARKS = r"(?<!\{)\{\||\|\}(?!\})"
# [[target]] or [[target|anchor]]; the anchor may hold further '|'.
LINK_PATTERN = r"\[\[([^\[\]|]*)(?:\|([^\[\]]*))?\]\]"
EXTERNAL_LINK = r"(?<!\[)\[((?:https?:)?//[^\s\[\]]+)(?:[ \t]+([^\]\n]*))?\]"
HIGHLIGHT = r"'''''([^\n]+?)'''''|'''([^\n]+?)'''|''([^\n]+?)''"
QUOTE_RUN = r"'{2,}"
# HTML and extension tags that wikitext allows; other "<name>" text is shown as it is.
HTML_TAG_NAMES = (
    "abbr b bdi bdo big blockquote br caption center chem cite code data dd del dfn div dl dt em font "
    "gallery h1 h2 h3 h4 h5 h6 hr i includeonly ins kbd li mark math noinclude nowiki ol onlyinclude p "
    "poem pre q rb ref references rp rt rtc ruby s samp section small span strike strong sub sup "
    "syntaxhighlight table td templatedata th time tr tt u ul var wbr"
).split()
HTML_TAG = r"(?i)</?(?:" + "|".join(HTML_TAG_NAMES) + r")(?:\s[^<>]*)?/?>"
HEADING_LINE = r"(?m)^[ \t]*=+[^\n]*=[ \t]*$"
# A heading: the same number of '=' at both ends of a line.
HEADING = r"(?md)^(={1,6})(?!=)([^\n]*[^=\n])\1(?U:[^\S\n]*)$"
LIST_MARKERS = r"^[*#:;]+"
# Paragraph boundary marker used while splitting; never present in decoded text.
BOUNDARY = "\u0001"


# ---------------------------------------------------------------- stage 1


def normalize_breaks(text: Column) -> Column:
    return F.replace(text, F.lit("\r\n"), F.lit("\n"))


def where_held(text: Column, part: str, change: Callable[[Column], Column]) -> Column:
    """change(text) if the text holds `part`, without which the change does nothing; a search for `part` is far cheaper."""
    return once(text, lambda t: F.when(F.contains(t, F.lit(part)), change(t)).otherwise(t))


def strip_comments(text: Column) -> Column:
    return where_held(text, "<!--", lambda t: F.regexp_replace(t, COMMENT, ""))


def normalize_nowiki_tags(text: Column) -> Column:
    """Drop <nowiki/> and spell every <nowiki>/</nowiki> tag the same way."""
    return where_held(text, "<", lambda t: F.regexp_replace(
        F.regexp_replace(t, r"<(?i:nowiki)\s*/>", ""), r"<(/?)(?i:nowiki)\s*>", "<$1nowiki>"))


def mask_nowiki(t: Column) -> Column:
    """Mask markup characters inside <nowiki>…</nowiki> (tags already normalised).

    `t` is referenced several times, so pass a column, not a costly expression.
    An unclosed <nowiki> is left as it is.
    """
    def piece(p: Column) -> Column:
        pos = F.instr(p, "</nowiki>")
        inside = F.substring_index(p, "</nowiki>", 1)
        after = F.substr(p, pos + F.lit(len("</nowiki>")))
        masked = F.translate(inside, NOWIKI_CHARS, NOWIKI_MASKS)
        return F.when(pos > 0, F.concat(masked, after)).otherwise(F.concat(F.lit("<nowiki>"), p))

    pieces = F.transform(F.split(t, "<nowiki>", -1), lambda p, i: F.when(i == 0, p).otherwise(piece(p)))
    joined = F.array_join(pieces, "")
    return F.when(F.instr(t, "<nowiki>") > 0, joined).otherwise(t)


def remove_nowiki_spans(text: Column) -> Column:
    """Remove <nowiki>…</nowiki> spans with their content (template counting)."""
    t = F.regexp_replace(text, r"(?i)<nowiki\s*/>", "")
    return F.regexp_replace(t, r"(?is)<nowiki\s*>.*?</nowiki\s*>", "")


def unmask(text: Column) -> Column:
    """Put masked characters back."""
    return once(text, _unmask)


def _unmask(t: Column) -> Column:
    """Few texts hold masked characters, and those of ASCII alone none, which their length in bytes tells."""
    masked = (F.octet_length(t) != F.length(t)) & t.rlike(f"[{NOWIKI_MASKS[0]}-{NOWIKI_MASKS[-1]}]")
    return F.when(masked, F.translate(t, NOWIKI_MASKS, NOWIKI_CHARS)).otherwise(t)


def strip_refs(text: Column) -> Column:
    return where_held(text, "<", lambda t: F.regexp_replace(F.regexp_replace(t, REF_SELF_CLOSING, ""), REF_PAIRED, ""))


def plain(text: Column) -> Column:
    """Decoded, unmasked text of a piece of markup-free output."""
    return once(text, lambda t: F.when(F.contains(t, F.lit("&")), unmask(decode_entities(t))).otherwise(_unmask(t)))


# ---------------------------------------------------------------- stages 2-3


def redirect_pattern(kw: locales.Keywords) -> str:
    return (
        r"(?iu)^\s*"
        + locales.alternation(kw.redirect)
        + r"\s*:?\s*\[\[([^\[\]|]*)(?:\|[^\[\]]*)?\]\]"
    )


def redirect_target(text: Column, lang) -> Column:
    """Cleaned redirect target read from the wikitext, NULL if none or empty."""
    raw = F.call_function(
        "regexp_extract", text, locales.per_lang_pattern(lang, redirect_pattern), F.lit(1)
    )
    return clean_link_id(unmask(raw))


def redirect_section(text: Column, lang) -> Column:
    """Section that a redirect leads to: its target after the first '#', '' if none."""
    raw = F.call_function(
        "regexp_extract", text, locales.per_lang_pattern(lang, redirect_pattern), F.lit(1)
    )
    return section_name(F.regexp_extract(raw, r"(?s)#(.*)", 1))


def section_name(markup: Column) -> Column:
    """Plain text of a section name, runs of white space or underscores as one space."""
    return F.trim(F.regexp_replace(plain(markup), r"(?U)[\s_]+", " "))


def heading_names(text: Column) -> Column:
    """array<string>: names of the headings of a text whose nowiki spans are masked."""
    found = F.regexp_extract_all(text, F.lit(HEADING), 2)
    return F.transform(
        found,
        lambda h: section_name(links_to_anchors(F.regexp_replace(F.regexp_replace(h, QUOTE_RUN, ""), HTML_TAG, ""))),
    )


def uses_disambiguation_template(text: Column, lang) -> Column:
    def test(kw: locales.Keywords) -> Column:
        pat = (
            r"\{\{\s*(?iu:"
            + locales.alternation(kw.disambiguation_templates)
            + r")\s*(?:\|[^{}]*)?\}\}"
        )
        return F.contains(text, F.lit("{{")) & text.rlike(pat)

    return locales.per_lang_test(lang, test)


def has_disambiguation_suffix(title: Column, lang) -> Column:
    def test(kw: locales.Keywords) -> Column:
        return title.rlike(r"(?iu)" + locales.alternation(kw.disambiguation_suffixes) + r"\z")

    return locales.per_lang_test(lang, test)


# ---------------------------------------------------------------- stage 4


def strip_templates(text: Column, levels: int = TEMPLATE_LEVELS) -> Column:
    t = text
    for _ in range(levels):
        t = where_held(t, "{{", lambda x: F.regexp_replace(x, INNERMOST_TEMPLATE, ""))
    return t


def cut_at_tables(text: Column) -> Column:
    """The text in pieces at its table marks, for brackets.without_closed; whole if it has no table."""
    return F.when(F.instr(text, "{|") > 0, cut_at(text, TABLE_MARKS)).otherwise(F.array(text))


# ---------------------------------------------------------------- stage 5


def category_pattern(kw: locales.Keywords) -> str:
    return (
        r"\[\[\s*((?iu)"
        + locales.alternation(kw.category)
        + r")\s*:([^\[\]|]*)(?:\|[^\[\]]*)?\]\]"
    )


# Stand before the start of a file link, and after the odd bracket of a run; neither occurs in XML text.
FILE, ODD = "\u0004", "\u0003"


def file_link_start(kw: locales.Keywords) -> str:
    return r"\[\[(?=\s*(?iu:" + locales.alternation(kw.file) + r")\s*:)"


CATEGORY_RECORD = T.StructType(
    [
        T.StructField("anchor", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("sort_key", T.StringType()),
    ]
)


def categories(text: Column, lang) -> Column:
    """array<struct<anchor, id, sort_key>> of the category links, in text order.

    anchor: the name as written, trimmed; id: prefix as written, ':' and the name, cleaned
    like a link id; sort_key: the text after '|', trimmed, NULL if none.
    Links with an empty name give no record.
    """
    pat = locales.per_lang_pattern(lang, category_pattern)
    matches = F.regexp_extract_all(text, pat, 0)

    def raw_record(m: Column) -> Column:
        bar = F.instr(m, "|")
        return F.struct(
            F.call_function("regexp_extract", m, pat, F.lit(2)).alias("name"),
            F.call_function("regexp_extract", m, pat, F.lit(1)).alias("prefix"),
            F.when(bar > 0, F.regexp_replace(F.substr(m, bar + F.lit(1)), r"\]\]\z", "")).alias("key"),
        )

    def record(r: Column) -> Column:
        return F.struct(
            java_trim(unmask(r["name"])).alias("anchor"),
            clean_link_id(unmask(F.concat(r["prefix"], F.lit(":"), r["name"]))).alias("id"),
            java_trim(unmask(r["key"])).alias("sort_key"),
        )

    recs = F.transform(F.transform(matches, raw_record), record)
    return F.filter(recs, lambda r: (r["anchor"] != "") & r["id"].isNotNull())


def strip_categories(text: Column, lang) -> Column:
    return F.regexp_replace(text, locales.per_lang_pattern(lang, category_pattern), "")


def mark_files(text: Column, lang) -> Column:
    """FILE before each start of a file link."""
    return F.regexp_replace(text, locales.per_lang_pattern(lang, file_link_start), FILE + "$0")


def cut_at_links(marked: Column) -> Column:
    """Marked text in pieces at its link marks, for brackets.without_closed; whole if it has no file link.

    ODD parts the first bracket of an odd run from the pairs after it.
    """
    text = marked
    for bracket in (r"\[", r"\]"):
        odd = rf"(?<!{bracket}){bracket}((?:{bracket}{bracket})++)(?!{bracket})"
        text = where_held(text, 3 * bracket[1], lambda t, odd=odd, first=bracket[1]: F.regexp_replace(t, odd, first + ODD + "$1"))
    return F.when(F.instr(marked, FILE) > 0, cut_at(text, FILE + r"?\[\[|\]\]")).otherwise(F.array(marked))


def unmark_files(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit(FILE), F.lit("")), F.lit(ODD), F.lit(""))


# ---------------------------------------------------------------- stage 6


def external_links(text: Column) -> Column:
    """array<LINK> of bracketed external links: id = url, anchor = label trimmed ('' if none)."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(EXTERNAL_LINK), 0),
        lambda m: F.struct(
            java_trim(unmask(F.regexp_extract(m, EXTERNAL_LINK, 2))).alias("anchor"),
            unmask(F.regexp_extract(m, EXTERNAL_LINK, 1)).alias("id"),
            F.lit(0).alias("start"),
            F.lit(0).alias("end"),
        ),
    )


def replace_external_links(text: Column) -> Column:
    return where_held(text, "//", lambda t: F.regexp_replace(t, EXTERNAL_LINK, "$2"))


# ---------------------------------------------------------------- stage 7


def links_to_anchors(text: Column) -> Column:
    return where_held(text, "[[", lambda t: F.regexp_replace(
        F.regexp_replace(t, r"\[\[[^\[\]|]*\|([^\[\]]*)\]\]", "$1"), r"\[\[([^\[\]|]*)\]\]", "$1"))


def highlights(text: Column) -> Column:
    """array<string>: plain text of bold and italic spans on one line, in order."""
    spans = F.regexp_extract_all(text, F.lit(HIGHLIGHT), 0)
    marked = F.transform(spans, lambda s: links_to_anchors(F.regexp_replace(s, QUOTE_RUN, "")))
    phrases = F.transform(marked, lambda s: java_trim(plain(s)))
    return F.filter(phrases, lambda p: p != "")


def strip_formatting(text: Column) -> Column:
    t = where_held(text, "=", lambda x: F.regexp_replace(x, HEADING_LINE, ""))
    t = where_held(t, "''", lambda x: F.regexp_replace(x, QUOTE_RUN, ""))
    return where_held(t, "<", lambda x: F.regexp_replace(x, HTML_TAG, ""))


# ---------------------------------------------------------------- stage 9


def split_paragraphs(text: Column) -> Column:
    """array<string> of trimmed paragraph markup (links still in [[…]] form)."""
    lines = F.split(text, "\n", -1)
    marked = F.transform(
        lines,
        lambda line: F.when(~has_visible_char(line), F.lit(BOUNDARY))
        .when(
            F.substring(line, 1, 1).isin("*", "#", ":", ";"),
            F.concat(F.lit(BOUNDARY), F.regexp_replace(line, LIST_MARKERS, ""), F.lit(BOUNDARY)),
        )
        .otherwise(line),
    )
    pieces = F.split(F.array_join(marked, "\n"), BOUNDARY, -1)
    return F.transform(pieces, lambda p: java_trim(F.replace(p, F.lit("\n"), F.lit(" "))))


# ---------------------------------------------------------------- stage 10

_PIECE = T.StructType(
    [
        T.StructField("gap", T.StringType()),
        T.StructField("anchor", T.StringType()),
        T.StructField("id", T.StringType()),
    ]
)


def _link_pieces(p: Column) -> Column:
    """A paragraph as [(gap, anchor, id)] pieces; the last piece has no link."""
    gaps = F.split(p, LINK_PATTERN, -1)
    matches = F.regexp_extract_all(p, F.lit(LINK_PATTERN), 0)
    raw = F.zip_with(
        gaps,
        matches,
        lambda g, m: F.struct(
            g.alias("g"), F.substr(m, F.lit(3), F.length(m) - 4).alias("inner")
        ),
    )

    def piece(x: Column) -> Column:
        inner = x["inner"]
        bar = F.instr(inner, "|")
        target = F.when(bar > 0, F.substring_index(inner, "|", 1)).otherwise(inner)
        anchor = F.when(bar > 0, F.substr(inner, bar + F.lit(1))).otherwise(inner)
        return F.struct(
            plain(x["g"]).alias("gap"),
            plain(anchor).alias("anchor"),
            clean_link_id(unmask(target)).alias("id"),
        )

    return F.transform(raw, piece)


def link_pieces(paragraph_markup: Column) -> Column:
    """array<array<struct<gap, anchor, id>>>: each paragraph cut at its links."""
    none = F.lit(None).cast("string")

    def pieces(p: Column) -> Column:
        whole = F.array(F.struct(plain(p).alias("gap"), none.alias("anchor"), none.alias("id")))
        return F.when(F.contains(p, F.lit("[[")), _link_pieces(p)).otherwise(whole)

    return F.transform(paragraph_markup, pieces)


def paragraphs_with_links(pieces: str) -> Column:
    """array<struct<text, links>> of the non-blank paragraphs of the array column `pieces`.

    Links have code-point offsets in the text of their paragraph.
    """
    link = LINK.simpleString()
    text = "array_join(transform(p, x -> concat(x.gap, coalesce(x.anchor, ''))), '')"
    starts = running("transform(p, x -> length(x.gap) + coalesce(length(x.anchor), 0))")
    record = (
        "if(x.anchor != '' AND x.id IS NOT NULL, struct(x.anchor AS anchor, x.id AS id, before + length(x.gap) AS start, "
        "before + length(x.gap) + length(x.anchor) AS `end`), NULL)")
    links = f"filter(zip_with(p, {starts}, (x, before) -> {record}), r -> r IS NOT NULL)"
    # Most paragraphs hold no link: their only piece is the text.
    whole = f"struct({text} AS text, if(size(p) > 1, {links}, CAST(array() AS array<{link}>)) AS links)"
    return F.filter(F.expr(f"transform({pieces}, p -> {whole})"), lambda x: has_visible_char(x["text"]))
