"""Text helpers shared by the wikitext rules and the reports."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable
from html.entities import html5

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters up to U+0020 are what Java's String.trim removes; Spark's trim
# removes only U+0020, so trimming and blank tests use this class instead.
CONTROL_OR_SPACE = r"[\x00-\x20]"

# Named HTML entities with their text, the frequent ones first: they are looked up in this order.
FREQUENT_ENTITIES = "nbsp amp lt gt quot ndash mdash hellip apos".split()
NAMED_ENTITIES = {name: html5[name + ";"] for name in FREQUENT_ENTITIES}
NAMED_ENTITIES |= {name[:-1]: text for name, text in html5.items() if name.endswith(";") and name[:-1] not in NAMED_ENTITIES}


def once(c: Column, use: Callable[[Column], Column]) -> Column:
    """use(c) with c computed once, however often it is read."""
    return F.get(F.transform(F.array(c), use), 0)


def java_trim(c: Column) -> Column:
    """Strip characters up to U+0020 from both ends (Java String.trim).

    Most strings have none there, which a look at both ends tells without a pattern.
    """
    def change(s: Column) -> Column:
        trimmed = F.regexp_replace(s, rf"^{CONTROL_OR_SPACE}+|{CONTROL_OR_SPACE}+$", "")
        return F.when((s < "!") | (F.substring(s, -1, 1) < "!"), trimmed).otherwise(s)

    return once(c, change)


def has_visible_char(c: Column) -> Column:
    """True when the string holds a character above U+0020 (Java: !s.trim.isEmpty).

    `c` is referenced more than once: pass a column or lambda variable.
    """
    return (c >= "!") | c.rlike(r"[^\x00-\x20]")


def _numbered_character(number: Column) -> Column:
    """The character of a reference such as #233 or #xE9, NULL if there is none."""
    code = F.when(number.rlike("^#[0-9]{1,7}$"), F.conv(F.substring(number, 2, 7), 10, 16)).when(
        number.rlike("^#[xX][0-9a-fA-F]{1,6}$"), F.substring(number, 3, 6))
    value = F.conv(code, 16, 10).cast("long")
    valid = value.between(1, 0x10FFFF) & ~value.between(0xD800, 0xDFFF)
    return F.when(valid, F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32"))


def decode_entities(c: Column) -> Column:
    """Decode every numeric and named HTML reference once; what is none stays as written.

    `c` is referenced more than once: pass a column or lambda variable.
    """
    named = F.from_json(F.lit(json.dumps(NAMED_ENTITIES)), "map<string,string>")

    def piece(p: Column) -> Column:
        name = F.regexp_extract(p, "^(#?[0-9A-Za-z]{1,31});", 1)
        found = F.when(name == "", None).when(name.startswith("#"), _numbered_character(name)).otherwise(F.try_element_at(named, name))
        return F.coalesce(F.concat(found, F.substr(p, F.length(name) + F.lit(2))), F.concat(F.lit("&"), p))

    parts = F.split(c, "&", -1)
    decoded = F.array_join(F.transform(parts, lambda p, i: F.when(i == 0, p).otherwise(piece(p))), "")
    return F.when(F.instr(c, "&") > 0, decoded).otherwise(c)


def upper_first(c: Column) -> Column:
    """Upper-case the first character, keep the rest.

    Spark's upper() is slow, so only characters after "z" go through it: a string before "a" starts
    with no small letter, and one from there to before "{" with one of a to z.
    """
    def change(s: Column) -> Column:
        rest = F.substring(s, 2, 2147483647)
        return F.when(s < "a", s).when(s < "{", F.concat(F.char(F.ascii(s) - 32), rest)).otherwise(F.concat(F.upper(F.substring(s, 1, 1)), rest))

    return once(c, change)


def clean_link_id(c: Column) -> Column:
    """Link target -> page id: drop a leading ':' and any '#fragment', trim,
    turn runs of spaces or underscores into one '_' and upper-case the first letter.
    An empty result is NULL."""
    def change(s: Column) -> Column:
        rest = F.substring_index(F.regexp_replace(s, r"^[\s_]*:", ""), "#", 1)
        return F.when(s.rlike(r"^:|#|" + UNTIDY_SPACE), _underscored(rest)).otherwise(F.replace(s, F.lit(" "), F.lit("_")))

    return F.nullif(upper_first(once(c, change)), F.lit(""))


#: White space or underscores at an end, or more than one in a row; without them a title's spaces turn into underscores one for one.
UNTIDY_SPACE = r"^[\s_]|[\s_]$|[\s_][\s_]"


def _underscored(s: Column) -> Column:
    """Trim, and turn runs of spaces or underscores into one '_'."""
    return F.regexp_replace(F.regexp_replace(s, r"^[\s_]+|[\s_]+$", ""), r"[ _]+", "_")


def clean_title_key(c: Column) -> Column:
    """Title -> the key a cleaned link id is compared with."""
    return F.nullif(upper_first(_underscored(c)), F.lit(""))


def wiki_title(c: Column) -> Column:
    """Each U+0020 becomes '_', one for one; nothing else changes."""
    return F.replace(c, F.lit(" "), F.lit("_"))


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units, as Java's String.length counts."""
    return F.floor(F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def _normalize_phrase(s: str | None) -> str | None:
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).casefold().split())


@F.pandas_udf(T.StringType())
def normalize_phrase(s: pd.Series) -> pd.Series:
    """NFC-normalise, case-fold, collapse Unicode white space runs to one space, trim.

    Spark has no NFC normalisation or full case folding, so this one small
    helper runs in Arrow batches on the executors.
    """
    return s.map(_normalize_phrase)
