"""Wikitext rules: golden cases and invariants of the parse."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wikiframe.functions.text import clean_link_id, has_visible_char, java_trim, upper_first
from wikiframe.operators.extract import parse_wikitext


def parse(spark, text, lang="en", title="T"):
    df = spark.createDataFrame([(title, text)], "title string, text string")
    return parse_wikitext(df, "text", lang, "title").collect()[0]


def test_standard_page(spark):
    text = (
        "{{Infobox|name={{lang|en}}}}\n"
        "'''Page 7''' is a ''web'' page about [[Page 8|this topic]] and [[Page 14]].<ref>note</ref>"
        " See [http://example.org/7 the site].\n\n== Text ==\nFirst line.\n\n[[Category:Source web]]\n"
    )
    r = parse(spark, text)
    assert r.paragraphs == ["Page 7 is a web page about this topic and Page 14. See the site.", "First line."]
    assert [(l.anchor, l.id, l.start, l.end) for l in r.links[0]] == [
        ("this topic", "Page_8", 27, 37),
        ("Page 14", "Page_14", 42, 49),
    ]
    assert r.links[1] == []
    assert [(c.anchor, c.id, c.sort_key) for c in r.category_links] == [("Source web", "Category:Source_web", None)]
    assert [(x.anchor, x.id) for x in r.externalLinks] == [("the site", "http://example.org/7")]
    assert r.highlights == ["Page 7", "web"]
    assert r.redirect is None and r.is_disambiguation is False


def test_offsets_count_code_points_and_skip_earlier_text(spark):
    r = parse(spark, "x and [[x]]")
    assert [(l.start, l.end) for l in r.links[0]] == [(6, 7)]
    r = parse(spark, "😀 [[A]]")
    assert [(l.start, l.end) for l in r.links[0]] == [(2, 3)]


def test_link_ids(spark):
    r = parse(spark, "[[blue river#Source]] [[:Category:X]] [[ foo__bar  baz ]] [[#Local|here]] [[Y|]]")
    links = r.links[0]
    assert [l.id for l in links] == ["Blue_river", "Category:X", "Foo_bar_baz"]
    # without a pipe the anchor is the target as written
    assert [l.anchor for l in links] == ["blue river#Source", ":Category:X", " foo__bar  baz "]
    assert r.paragraphs[0] == "blue river#Source :Category:X  foo__bar  baz  here "


def test_entities_decoded_in_pieces_and_nowiki(spark):
    r = parse(spark, "A &amp; [[B &amp; C|b &amp; c]] <nowiki>[[not a link]] ''x''</nowiki> &amp;nbsp;")
    p = r.paragraphs[0]
    assert p == "A & b & c [[not a link]] ''x'' &nbsp;"
    (l,) = r.links[0]
    assert p[l.start:l.end] == l.anchor == "b & c"
    assert r.highlights == []


def test_blank_paragraphs_and_nbsp(spark):
    r = parse(spark, "a\n\n \t \n\n \n\n b ")
    assert r.paragraphs == ["a", " ", "b"]


def test_list_items_are_paragraphs(spark):
    r = parse(spark, "Intro\n* one [[A]]\n# two\n: three\n; four\nnext\nline")
    assert r.paragraphs == ["Intro", "one A", "two", "three", "four", "next line"]
    assert [len(ls) for ls in r.links] == [0, 1, 0, 0, 0, 0]


@pytest.mark.parametrize(
    "lang,text,target",
    [
        ("en", "#REDIRECT [[target page]]", "Target_page"),
        ("en", "  #redirect: [[Target#Part|x]]", "Target"),
        ("de", "#WEITERLEITUNG [[Ziel]]", "Ziel"),
        ("de", "#weiterleitung [[Ziel]]", "Ziel"),
        ("es", "#redirección [[Destino]]", "Destino"),
        ("fr", "#REDIRECTION [[Cible]]", "Cible"),
        ("it", "#REDIRECT [[Meta]]", "Meta"),
        ("en", "#WEITERLEITUNG [[Ziel]]", None),
        ("en", "text\n#REDIRECT [[X]]", None),
        ("en", "#REDIRECT [[]]", None),
    ],
)
def test_redirects(spark, lang, text, target):
    assert parse(spark, text, lang).redirect == target


def test_disambiguation_signals(spark):
    assert parse(spark, "x {{disambiguation}}").is_disambiguation
    assert parse(spark, "x {{Dab|foo}}").is_disambiguation
    assert parse(spark, "x {{Begriffsklärung}}", "de").is_disambiguation
    assert not parse(spark, "x {{Begriffsklärung}}", "en").is_disambiguation
    assert parse(spark, "x", "fr", title="Paris (homonymie)").is_disambiguation
    assert parse(spark, "x", "fr", title="Paris (disambiguation)").is_disambiguation


def test_categories_by_language(spark):
    text = "[[Kategorie:Fluss|key ]] [[Category:River]] [[Catégorie:Rivière]] [[category : low]]"
    r = parse(spark, text, "de")
    assert [(c.anchor, c.id, c.sort_key) for c in r.category_links] == [
        ("Fluss", "Kategorie:Fluss", "key"),
        ("River", "Category:River", None),
        ("low", "Category:_low", None),
    ]
    # the French prefix is an ordinary link on a German wiki
    assert [l.id for l in r.links[0]] == ["Catégorie:Rivière"]


def test_templates_tables_files_comments(spark):
    text = (
        "<!-- hidden [[A]] -->{{a|{{b|{{c}}}}}} start {| class=x\n| [[T]] |} "
        "[[File:x.jpg|thumb|cap [[Inner]] [http://e.test e]]] end<ref name=a/> <!-- open"
    )
    r = parse(spark, text)
    assert r.paragraphs == ["start   end"]
    assert r.links == [[]]
    assert r.externalLinks == []


def test_deep_and_broken_markup_keep_one_row(spark):
    deep = "{{a" * 12 + "}}" * 12
    big_template = "{{big|" + "x" * 200_000 + "}} after"
    for text in [deep, "{{unclosed [[link", big_template, "[[a|" + "b" * 100_000, "''" * 50_000]:
        r = parse(spark, text)
        assert len(r.paragraphs) == len(r.links)
    assert parse(spark, big_template).paragraphs == ["after"]


def test_large_page(spark):
    line = "Word [[Link]] and '''bold''' text. "
    text = "\n\n".join([line * 20] * 3000)  # about 2 MB
    r = parse(spark, text)
    assert len(r.paragraphs) == 3000
    assert all(len(ls) == 20 for ls in r.links)


def test_null_text(spark):
    df = spark.createDataFrame([("T", None)], "title string, text string")
    r = parse_wikitext(df, "text", "en", "title").collect()[0]
    assert r.paragraphs == [] and r.links == [] and r.highlights == [] and r.category_links == []


pieces = st.sampled_from(
    ["word", " ", "\n", "\n\n", "[[A]]", "[[b c|d e]]", "'''", "''", "{{", "}}", "[[", "]]", "&amp;", "&nbsp;",
     "* ", "# ", "<ref>r</ref>", "<nowiki>[[n]]</nowiki>", "[http://x.test y]", "😀", "é", " ", "|", "=="]
)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(pieces, max_size=30).map("".join), min_size=1, max_size=8))
def test_parse_invariants(spark, texts):
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "title string, text string")
    rows = parse_wikitext(df, "text", "en", "title").collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert len(r.paragraphs) == len(r.links)
        for p, links in zip(r.paragraphs, r.links):
            assert any(ord(ch) > 0x20 for ch in p)
            for l in links:
                assert p[l.start:l.end] == l.anchor
                assert l.anchor and l.id


def test_only_the_first_letter_becomes_a_capital(spark):
    words = ["", "abc", "zeta", "Abc", "`x", "{x", "äb", "Äb", "ßa", "ǆa", "яб", "1a", "_a", "\U00010428b", "\U0001f600a", None]
    rows = spark.createDataFrame([(w,) for w in words], "w string").select("w", upper_first(F.col("w")).alias("u")).collect()
    assert [(r.w, r.u) for r in rows] == [(w, w and w[0].upper() + w[1:]) for w in words]


def test_fast_paths_agree_with_the_general_rules(spark):
    """Strings that need no cleaning skip it; those that do, with and without letters beyond ASCII, are cleaned as written."""
    targets = {
        "plain": "Plain", "two words": "Two_words", " lead": "Lead", "trail_": "Trail", "a  b": "A_b", "a _b": "A_b", "a\tb": "A\tb",
        ": x": "X", " :x": "X", "a#b": "A", "#b": None, "_": None, "": None, "élan vital": "Élan_vital", "a:b": "A:b"}
    rows = spark.createDataFrame([(k,) for k in targets], "s string").select("s", clean_link_id(F.col("s")).alias("id")).collect()
    assert {r.s: r.id for r in rows} == targets
    ends = ["a", " a", "a\n", "\x00a b\x1f", "", " ", "é ", "a\xa0"]
    rows = spark.createDataFrame([(x,) for x in ends], "s string").select("s", java_trim(F.col("s")).alias("t"), has_visible_char(F.col("s")).alias("v")).collect()
    controls = "".join(map(chr, range(33)))
    assert [(r.t, r.v) for r in rows] == [(x.strip(controls), bool(x.strip(controls))) for x in ends]
    r = parse(spark, "é <NoWiki>[[a]] &amp; ''b''</nowiki> [[c|d]]\n\n<nowiki>{{x}}</nowiki>")
    assert r.paragraphs == ["é [[a]] &amp; ''b'' d", "{{x}}"] and [(x.id, x.start) for x in r.links[0]] == [("C", 20)]
