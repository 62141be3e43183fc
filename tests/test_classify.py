"""Page classification: base type and its two corrections."""

import pytest
from pyspark.sql import functions as F

from wikiframe.operators.classify import final_type

LINK = "struct<anchor:string,id:string,start:int,end:int>"
PHRASE = "X may refer to:"


def link(i="A"):
    return (i, i, 0, 1)


CASES = [
    # (ns, is_disambiguation, redirect, paragraphs, links, expected)
    (0, True, "T", ["p"], [[link()]], "Redirect"),
    (0, True, "T", ["p", "q"], [[], [link()]], "Redirect"),
    (0, True, "T", ["p"], [[link(), link()]], "Disambiguation"),
    (0, True, "T", [], [], "Disambiguation"),
    (0, True, "T", None, None, "Disambiguation"),
    (0, True, None, ["p"], [[link()]], "Disambiguation"),
    (0, False, None, [PHRASE + "x" * (109 - len(PHRASE))], [[]], "Disambiguation"),
    (0, False, None, [PHRASE + "x" * (110 - len(PHRASE))], [[]], "Article"),
    (0, False, None, [PHRASE + "x" * (108 - len(PHRASE)) + "😀"], [[]], "Article"),
    (0, False, None, ["May Refer To"], [[]], "Article"),
    (0, False, None, ["intro", PHRASE], [[], []], "Article"),
    (0, False, None, [], [], "Article"),
    (0, False, None, None, None, "Article"),
    (0, True, "T", [PHRASE], [[link()]], "Redirect"),
    (0, False, "T", [PHRASE], [[link()]], "Redirect"),
    (14, False, None, [PHRASE], [[]], "Category"),
    (13, False, None, ["p"], [[]], "HelpTalk"),
    (1, False, None, ["p"], [[]], "Unknown"),
    (2302, False, None, ["p"], [[]], "Gadget"),
    (446, False, None, ["p"], [[]], "Unknown"),
    (12, True, None, ["p"], [[]], "Disambiguation"),
]


@pytest.mark.parametrize("ns,dis,redirect,paragraphs,links,expected", CASES)
def test_final_type(spark, ns, dis, redirect, paragraphs, links, expected):
    df = spark.createDataFrame(
        [(ns, dis, redirect, paragraphs, links)],
        f"ns int, dis boolean, redirect string, paragraphs array<string>, links array<array<{LINK}>>",
    )
    got = df.select(
        final_type(F.col("ns"), F.col("redirect"), F.col("dis"), F.col("paragraphs"), F.col("links"))
    ).first()[0]
    assert got == expected
