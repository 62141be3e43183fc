"""Categories, external links and highlights wherever a page's author wrote them, and reports built on links."""

import os
import subprocess
import sys
from pathlib import Path

from wikiframe.operators.extract import parse_wikitext, read_markup
from wikiframe.plans import link_reports as L

# A made-up page with markup inside a caption, a table, a template and a reference.
PAGE = """'''River''' text<ref>[[Category:In ref]] [http://ref.test r] ''cited''</ref>
[[File:A.png|thumb|A ''small'' [http://caption.test map] of it]]
{| class="x"
| '''cell''' || [//table.test t] [[Category:In table|k]]
|}
{{Box|''hidden''|[https://template.test here]|[[Category:In template]]}}
<!-- [[Category:No]] [http://no.test] ''no'' --><nowiki>[[Category:No]] [http://no.test] ''no''</nowiki>"""


def test_markup_outside_the_running_text(spark):
    rows = spark.createDataFrame([(1, PAGE, "T"), (2, None, "T")], "id int, text string, title string")
    row, empty = read_markup(rows).orderBy("id").collect()
    assert [c.anchor for c in row.written_categories] == ["In ref", "In table", "In template"]
    assert [(e.id, e.anchor) for e in row.written_external_links] == [
        ("http://caption.test", "map"), ("//table.test", "t"), ("https://template.test", "here")]
    assert row.written_highlights == ["River", "small", "cell"]
    assert not empty.written_categories and not empty.written_external_links and not empty.written_highlights
    # the article table keeps to the running text
    article = parse_wikitext(rows.where("id = 1")).first()
    assert article.category_links == [] and article.externalLinks == [] and article.highlights == ["River"]


def test_heavy_link_targets_are_articles_with_their_counts(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    exact = {(r.wiki_db, r.page_id): r.in_occurrences for r in L.inbound_link_counts(spark, folder).collect()}
    rows = L.heavy_link_targets_approx(spark, folder).collect()
    assert rows and all(exact[r.wiki_db, r.page_id] == r.est_occurrences for r in rows)


def test_command_line_runs_as_a_script():
    root = Path(__file__).resolve().parents[1]
    done = subprocess.run(
        [sys.executable, str(root / "wikiframe" / "cli.py"), "--inputPath", "x"], env=os.environ | {"PYTHONPATH": str(root)}, capture_output=True, text=True, timeout=120)
    assert done.returncode == 1 and "usage" in done.stderr
