"""Markup keywords per wiki language.

A dump is parsed under one language; its keywords are folded into literal
regular expressions when the plan is built. Tables that mix wikis carry the
language per row, and the pattern is then picked per row with a CASE
expression (Spark caches the compiled pattern while consecutive rows share it).
English keywords always apply; a language without an entry gets English only.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Keywords:
    redirect: tuple[str, ...]
    category: tuple[str, ...]
    file: tuple[str, ...]
    disambiguation_templates: tuple[str, ...]
    disambiguation_suffixes: tuple[str, ...]


# Markup keywords of each language: redirect, category, file prefixes,
# disambiguation templates and title suffixes.
KEYWORDS = {
    "en": Keywords(
        redirect=("#REDIRECT",),
        category=("Category",),
        file=("File", "Image"),
        disambiguation_templates=("disambiguation", "disambig", "dab"),
        disambiguation_suffixes=("(disambiguation)",),
    ),
    "de": Keywords(
        redirect=("#WEITERLEITUNG",),
        category=("Kategorie",),
        file=("Datei", "Bild"),
        disambiguation_templates=("Begriffsklärung",),
        disambiguation_suffixes=("(Begriffsklärung)",),
    ),
    "es": Keywords(
        redirect=("#REDIRECCIÓN",),
        category=("Categoría",),
        file=("Archivo", "Imagen"),
        disambiguation_templates=("desambiguación",),
        disambiguation_suffixes=("(desambiguación)",),
    ),
    "fr": Keywords(
        redirect=("#REDIRECTION",),
        category=("Catégorie",),
        file=("Fichier",),
        disambiguation_templates=("homonymie",),
        disambiguation_suffixes=("(homonymie)",),
    ),
}

ENGLISH = "en"


def keywords_for(lang: str | None) -> Keywords:
    """English keywords merged with those of `lang` (English only if unknown)."""
    en = KEYWORDS[ENGLISH]
    own = KEYWORDS.get(lang or ENGLISH)
    if own is None or own is en:
        return en

    def merge(a, b):
        return tuple(dict.fromkeys(b + a))

    return Keywords(
        redirect=merge(en.redirect, own.redirect),
        category=merge(en.category, own.category),
        file=merge(en.file, own.file),
        disambiguation_templates=merge(en.disambiguation_templates, own.disambiguation_templates),
        disambiguation_suffixes=merge(en.disambiguation_suffixes, own.disambiguation_suffixes),
    )


def alternation(words) -> str:
    """A non-capturing regex alternation of literal words, longest first."""
    return "(?:" + "|".join(re.escape(w) for w in sorted(words, key=len, reverse=True)) + ")"


def per_lang_pattern(lang, build) -> Column:
    """The regex `build(keywords)` as a Column for a literal or per-row language.

    `lang` is a Python string (one language for the whole job) or a Column.
    """
    if lang is None or isinstance(lang, str):
        return F.lit(build(keywords_for(lang)))
    expr = None
    for code in KEYWORDS:
        if code == ENGLISH:
            continue
        cond = lang == F.lit(code)
        pat = F.lit(build(keywords_for(code)))
        expr = F.when(cond, pat) if expr is None else expr.when(cond, pat)
    return expr.otherwise(F.lit(build(keywords_for(ENGLISH))))


def per_lang_test(lang, build_predicate) -> Column:
    """A boolean Column `build_predicate(keywords)` for a literal or per-row language.

    Used where the pattern must stay a literal (for example `rlike`, which would
    recompile a non-literal pattern on every row).
    """
    if lang is None or isinstance(lang, str):
        return build_predicate(keywords_for(lang))
    expr = None
    for code in KEYWORDS:
        if code == ENGLISH:
            continue
        cond = lang == F.lit(code)
        val = build_predicate(keywords_for(code))
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr.otherwise(build_predicate(keywords_for(ENGLISH)))
