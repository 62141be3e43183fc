"""Infobox parameters of a page's wikitext."""

from __future__ import annotations

import re

from pyspark.sql import functions as F
from pyspark.sql import types as T

FACT = T.StructType(
    [
        T.StructField("box_idx", T.IntegerType()),
        T.StructField("infobox", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
NAME = re.compile(r"\s*infobox", re.IGNORECASE)


def closed_pairs(text: str, opening: str, closing: str) -> list[tuple[int, int]]:
    """(start, end) of every closed pair of doubled brackets, inner pairs matched first."""
    starts, pairs = [], []
    for run in re.finditer(f"{re.escape(opening)}{{2,}}|{re.escape(closing)}{{2,}}", text):
        a, b = run.span()
        if text[a] == opening:
            starts.extend(range(a + (b - a) % 2, b, 2))
        else:
            for end in range(a + 2, b + 1, 2):
                if starts:
                    pairs.append((starts.pop(), end))
    return pairs


def blank(text: str, spans: list[tuple[int, int]]) -> str:
    """The text with the given spans overwritten, so that positions stay as they are."""
    out, at = [], 0
    for a, b in sorted(spans):
        if b > at:
            a = max(a, at)
            out += [text[at:a], "\0" * (b - a)]
            at = b
    return "".join(out) + text[at:]


def infobox_parameters(text: str) -> list[tuple[int, str, str, str]]:
    """(box_idx, infobox, key, value) of every filled parameter of every infobox.

    Infoboxes count from 0 by where they start, at any depth. A repeated key keeps its last value.
    """
    templates = sorted(closed_pairs(text, "{", "}"))
    facts, box = [], 0
    for i, (start, end) in enumerate(templates):
        named = NAME.match(text, start + 2, end - 2)
        if not named:
            continue
        body = text[start + 2 : end - 2]
        inner = []
        for a, b in templates[i + 1 :]:
            if a >= end:
                break
            inner.append((a - start - 2, b - start - 2))
        shown = blank(body, inner)
        shown = blank(shown, closed_pairs(shown, "[", "]"))
        bars = [m.start() for m in re.finditer(r"\|", shown)] + [len(body)]
        values = {}
        for a, b in zip(bars, bars[1:]):
            key, equals, value = body[a + 1 : b].partition("=")
            if equals:
                values[key.strip()] = value.strip()
        name = text[named.end() : start + 2 + bars[0]].strip()
        facts += [(box, name, k, v) for k, v in values.items() if k and v]
        box += 1
    return facts


@F.udf(T.ArrayType(FACT), useArrow=False)
def infobox_facts(text: str | None) -> list[tuple[int, str, str, str]]:
    """Infobox parameters of a text without comments and nowiki spans.

    Without Arrow, Python gets a hundred rows at a time and not ten thousand, which long texts need.
    """
    return infobox_parameters(text or "")
