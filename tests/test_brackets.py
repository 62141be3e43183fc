"""Nested, unclosed and very long markup."""

import random
import re
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from wikiframe.functions.arrays import running
from wikiframe.functions.brackets import cut_at, without_closed
from wikiframe.functions.infobox import infobox_parameters
from wikiframe.functions.text import decode_entities
from wikiframe.operators.extract import parse_wikitext


def paragraphs(spark, *texts):
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "title string, text string")
    return [r.paragraphs for r in sorted(parse_wikitext(df).collect(), key=lambda r: int(r.title))]


def closed_removed(text, opening, closing, other):
    """The same by a stack of opening marks."""
    stack, gone = [], []
    for mark in re.finditer("|".join(re.escape(m) for m in (opening, closing, other)), text):
        if mark[0] != closing:
            stack.append(mark)
        elif stack:
            start = stack.pop()
            if start[0] == opening:
                gone.append((start.start(), mark.end()))
    return "".join(c for i, c in enumerate(text) if not any(a <= i < b for a, b in gone))


def test_closed_pairs_go_at_any_depth(spark):
    pick = random.Random(4)
    texts = ["".join(pick.choices(["<<", ">>", "((", "a", "b "], weights=[3, 4, 2, 3, 1], k=pick.randrange(60))) for _ in range(300)]
    texts += ["<<" * 700 + "x" + ">>" * 650, ">>" * 600 + "<<a>>b" * 400]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", cut_at(F.col("t"), r"<<|>>|\(\(").alias("pieces"))
    for row in df.select("t", without_closed("pieces", "<<", ">>", other="((").alias("kept")).collect():
        assert row.kept == closed_removed(row.t, "<<", ">>", "((")


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 5000])
def test_running_totals(spark, n):
    numbers = [random.Random(i).randrange(100) for i in range(n)]
    df = spark.createDataFrame([(numbers,)], "v array<int>")
    sums, highest = df.select(F.expr(running("v")), F.expr(running("v", "greatest(a, b)"))).first()
    assert sums == [sum(numbers[:i]) for i in range(n)] and highest == [max(numbers[:i], default=0) for i in range(n)]


def test_tables_and_files(spark):
    deep = "a{| 1\n" * 12 + "|} " * 12 + "b"
    got = paragraphs(
        spark, deep, "x {| lone { and {{{1}}} |} y", "x <nowiki>{{a|}}</nowiki> y", "open {| table", "[[File:a.png|x [[File:b.png|[[c]] [http://e.test d]]]]]z [[k]]",
        "[[File:a.png|[[b]] c", "[[link|[[File:a.png|b]]]]", "[[[c]]] [[File:x|[d]]]")
    assert got == [["a b"], ["x  y"], ["x {{a|}} y"], ["open {| table"], ["z k"], ["[[File:a.png|b c"], [], ["[c]"]]


def test_entities_are_decoded_once(spark):
    texts = {
        "caf&eacute; &euro;&alpha;": "café €α", "&#38;lt; &amp;lt;": "&lt; &lt;", "&#xE9;&#233;&#128512;": "éé😀", "&nosuch; AT&T & &;": "&nosuch; AT&T & &;",
        "&#xD800; &#0; &#99999999;": "&#xD800; &#0; &#99999999;", "": "", "&nbsp;": " "}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.d for r in df.select("t", decode_entities(F.col("t")).alias("d")).collect()} == texts


def test_links_of_a_long_paragraph(spark):
    text = "".join(f"[[Page {i}]] é " for i in range(3000))
    (row,) = parse_wikitext(spark.createDataFrame([("T", text)], "title string, text string")).collect()
    assert len(row.links[0]) == 3000 and all(row.paragraphs[0][x.start:x.end] == x.anchor == f"Page {i}" for i, x in enumerate(row.links[0]))


def test_infobox_name_after_any_white_space():
    assert infobox_parameters("{{" + " \n" * 60 + "infobox  river | length = 5 }}") == [(0, "river", "length", "5")]


UNCLOSED = """
from pyspark.sql import SparkSession
from wikiframe.operators.extract import parse_wikitext
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
df = spark.createDataFrame([("T", "[[File:x.jpg|thumb|" + "[[a]] " * 100000)], "title string, text string")
(row,) = parse_wikitext(df).collect()
assert len(row.links[0]) == 100000
print("one row")
"""


def test_unclosed_file_link_in_a_fresh_jvm(tmp_path):
    """A JVM that has not yet compiled the regex engine overflows its stack soonest."""
    script = tmp_path / "unclosed.py"
    script.write_text(f"import sys\nsys.path[:0] = {sys.path!r}\n{UNCLOSED}")
    done = subprocess.run([sys.executable, script], capture_output=True, text=True, timeout=600)
    assert "one row" in done.stdout, done.stderr[-2000:]
