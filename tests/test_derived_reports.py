"""Infobox facts, triples, search, authorship, link changes, tree depth and stale sections on small made-up wikis."""

import datetime as dt
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wikiframe.functions.infobox import infobox_parameters
from wikiframe.plans import category_reports as C
from wikiframe.plans import knowledge_graph as K
from wikiframe.plans import link_reports as L
from wikiframe.plans import page_reports as P
from wikiframe.plans import revision_text_reports as V

BOX = "{{Infobox city\n| name = Ada\n| at = {{coord|1|2}}\n| in = [[Beta|b]]\n| name = Adaville\n| empty =\n}}"
# page_id -> (ns, title, texts of its revisions); all made up for the test
PAGES = {
    1: (0, "Ada", ["[[Beta]] river.\n\nOld.", None, "River.\n\nOld.", f"{BOX}[[Beta]] [[gamma]] river river.\n\nOld.\n\n[[Category:Towns]]"]),
    2: (0, "Beta", ["== History ==\n<nowiki>\n== Hidden ==\n</nowiki>\n=== ''Early'' [[Ada|life]] ===\n== Odd ===\nA river town. [[Ada]]"]),
    3: (0, "To history", ["#REDIRECT [[Beta#History]]"]),
    4: (0, "To hidden", ["#REDIRECT [[Beta#Hidden]]"]),
    5: (0, "To life", ["#REDIRECT [[Beta#Early_ life]]"]),
    6: (0, "Twice", ["#REDIRECT [[To history#Odd]]"]),
    7: (0, "Gamma", [""]),
    10: (14, "Category:Towns", ["[[Category:Places]][[Category:Loop A]]"]),
    11: (14, "Category:Loop A", ["[[Category:Loop B]]"]),
    12: (14, "Category:Loop B", ["[[Category:Loop A]][[Category:Places]]"]),
    13: (14, "Category:Places", ["[[Category:Places]]"]),
}


@pytest.fixture(scope="module")
def wiki(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("wiki"))
    pages = [(i, "enwiki", ns, title, None) for i, (ns, title, _) in PAGES.items()]
    t0 = dt.datetime(2024, 1, 1)
    revisions = [
        ("enwiki", page * 100 + n, page, t0 + dt.timedelta(days=n), (f"editor{n}", n, None), text)
        for page, (_, _, texts) in PAGES.items() for n, text in enumerate(texts)
    ]
    tables = {
        "wiki_pages": (pages + pages[:2], "page_id long, wiki_db string, ns int, title string, redirect_title string"),
        "page_revisions": (revisions + revisions[:4], "wiki_db string, rev_id long, page_id long, rev_ts timestamp, "
                           "contributor struct<user_name:string,user_id:long,ip:string>, text string"),
        "site_wikis": ([("enwiki", "en")], "wiki_db string, lang string"),
        "added_redirects": ([(20, "enwiki", "New", "#REDIRECT [[Twice#Gone]]"), (21, "enwiki", "Lost", "#REDIRECT [[Nowhere#X]]"),
                             (4, "enwiki", "To hidden", "#REDIRECT [[Beta#History]]")],
                            "page_id long, wiki_db string, title string, text string"),
        "mention_queries": ([(1, "enwiki", "RIVER town, river"), (1, "enwiki", "RIVER town, river"), (2, "enwiki", "??"), (3, "dewiki", "river")],
                            "mention_id long, wiki_db string, surface string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_infobox_parameters_at_any_depth():
    text = "{{x|{{ INFOBOX a | k = {{Infobox b|p=q=r|s}} | l = [[u|v = w]] }}}} {{Infobox c|open=1 {{d}}"
    assert infobox_parameters(text) == [(0, "a", "k", "{{Infobox b|p=q=r|s}}"), (0, "a", "l", "[[u|v = w]]"), (1, "b", "p", "q=r")]
    assert infobox_parameters("}} {{{{ infobox") == []


def test_infobox_facts(spark, wiki):
    got = [(r.page_id, r.box_idx, r.infobox, r.key, r.value) for r in P.infobox_facts(spark, wiki).collect()]
    assert sorted(got) == [(1, 0, "city", "at", "{{coord|1|2}}"), (1, 0, "city", "in", "[[Beta|b]]"), (1, 0, "city", "name", "Adaville")]


def test_redirects_to_missing_sections(spark, wiki):
    got = {(r.page_id, r.target_page_id, r.fragment) for r in L.stale_redirect_targets(spark, wiki).collect()}
    assert got == {(6, 2, "Odd"), (20, 2, "Gone")}


def test_tree_depth_counts_a_cycle_once(spark, wiki):
    got = {r.category: r.depth for r in C.category_tree_depth(spark, wiki).collect()}
    assert got == {"Places": 0, "Loop_A": 1, "Loop_B": 1, "Towns": 2}


def test_link_changes_follow_the_history(spark, wiki):
    rows = [tuple(r)[1:] for r in V.page_link_diffs(spark, wiki).where("page_id = 1").collect()]
    assert sorted(rows, key=str) == sorted([
        (1, 100, None, "Beta", "added"), (1, 102, 100, "Beta", "removed"),
        (1, 103, 102, "Beta", "added"), (1, 103, 102, "Gamma", "added")], key=str)


def test_link_changes_replay_to_the_current_links(spark, sf001):
    changes = V.page_link_diffs(spark, sf001).groupBy("wiki_db", "page_id", "id").agg(
        F.count(F.when(F.col("change") == "added", 1)).alias("a"), F.count(F.when(F.col("change") == "removed", 1)).alias("r"))
    left = {(r.wiki_db, r.page_id, r.id) for r in changes.where("a > r").collect()}
    assert changes.where("a - r not in (0, 1)").count() == 0
    deleted = spark.read.parquet(f"{sf001}/page_revisions.parquet").groupBy("wiki_db", "page_id").agg(
        F.max_by(F.col("text").isNull(), "rev_id").alias("gone")).where("gone").select("wiki_db", "page_id")
    current = P.paragraph_links(spark, sf001).where("id is not null").select("wiki_db", "page_id", "id").distinct()
    gone = {tuple(r) for r in deleted.collect()}
    assert {x for x in left if x[:2] not in gone} == {tuple(r) for r in current.collect()}


def test_paragraphs_belong_to_their_first_revision(spark, wiki, sf001):
    got = {(r.para_idx, r.rev_id, r.author) for r in V.paragraph_authorship(spark, wiki).where("page_id = 1").collect()}
    assert got == {(0, 103, "editor3"), (1, 100, "editor0")}
    assert V.paragraph_authorship(spark, sf001).count() == P.page_paragraphs(spark, sf001).count()


def test_triples_are_distinct_and_closed(spark, wiki):
    rows = [tuple(r)[1:] for r in K.knowledge_graph(spark, wiki).collect()]
    assert len(rows) == len(set(rows))
    typed = Counter(s for s, p, _ in rows if p == "type")
    assert typed == Counter(list(PAGES))
    assert {int(o) for _, p, o in rows if p in ("links_to", "redirects_to")} <= set(typed)
    assert {(1, "links_to", "2"), (6, "redirects_to", "2"), (1, "in_category", "Towns"), (1, "infobox:name", "Adaville"),
            (2, "alias", "twice"), (2, "title", "Beta")} <= set(rows)


def test_infobox_texts_reach_python_in_small_batches(spark, capsys):
    pages = spark.createDataFrame([("w", i, "{{Infobox town|name=Ayr}}") for i in range(3)], "wiki_db string, page_id long, text string")
    facts = P.infoboxes_of(pages)
    facts.explain()
    assert "ArrowEvalPython" not in capsys.readouterr().out
    assert {(r.page_id, r.box_idx, r.infobox, r.key, r.value) for r in facts.collect()} == {(i, 0, "town", "name", "Ayr") for i in range(3)}
