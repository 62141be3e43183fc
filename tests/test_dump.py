"""Dump files: page records, page fields, validation and the conversion job."""

import bz2
import gzip
import os

import pytest
from pyspark.sql import functions as F

from wikiframe.plans import convert as CV

# A small made-up export file: header, a page with attributes, an escaped
# end tag inside text, two revisions, an empty text and a cut-off last page.
DUMP = """<mediawiki>
  <siteinfo><sitename>Fixture</sitename></siteinfo>
  <page id="2">
    <title>A &amp; B  c</title>
    <ns>0</ns>
    <id>2</id>
    <revision><id>10</id><text xml:space="preserve">'''A''' joins [[Green Lake|the lake]] &lt;/page&gt; here.

[[Category:Rivers]]</text></revision>
  </page>
  <page>
    <title>History</title>
    <ns>0</ns>
    <revision><id>11</id><text>one</text></revision>
    <revision><id>12</id><text>two</text></revision>
  </page>
  <page>
    <title>Empty</title>
    <ns>13</ns>
    <revision><id>13</id><text bytes="0" /></revision>
  </page>
  <page>
    <title>Cut off</title>
    <ns>0</ns>
    <revision><text>never closed"""

BAD = """<mediawiki>
  <page><title>Bare & amp</title><ns>0</ns><revision><text>x</text></revision></page>
  <page><title>No ns</title><revision><text>x</text></revision></page>
  <page><title>Bad ns</title><ns> 4 </ns><revision><text>x</text></revision></page>
  <page><title>Good</title><ns>4</ns><revision><text>fine</text></revision></page>
</mediawiki>"""


def write(folder, name, text, opener=open):
    path = os.path.join(folder, name)
    with opener(path, "wt", encoding="utf-8") as f:
        f.write(text)
    return path


def numbered_dump(folder, name, pages, size=300):
    page = "  <page><title>{name} {i}</title><ns>0</ns><revision><text>" + "x" * size + "</text></revision></page>"
    return write(folder, name, "<mediawiki>\n" + "\n".join(page.format(name=name, i=i) for i in range(pages)) + "\n</mediawiki>")


def test_convert_parquet_and_json_round_trip(spark, scratch):
    src = write(scratch, "d.xml", DUMP)
    out_p, out_j = os.path.join(scratch, "p"), os.path.join(scratch, "j")
    CV.convert_dump(spark, src, out_p)
    CV.convert_dump(spark, src, out_j, output_format="json")
    assert sorted(p for p in os.listdir(out_p) if not p.startswith(".")) == ["_SUCCESS", "type=Article", "type=HelpTalk"]
    a = sorted(map(repr, CV.read_articles(spark, out_p).collect()))
    b = sorted(map(repr, CV.read_articles(spark, out_j, "json").collect()))
    assert a == b and len(a) == 3
    row = CV.read_articles(spark, out_p).where(F.col("integerNamespace") == 0).where(
        F.col("title") == "A & B  c").first()
    assert row.wikiTitle == "A_&_B__c" and row.timestamp is None and row.lang == "en"
    assert row.paragraphs == ["A joins the lake </page> here."]
    assert [(l.anchor, l.id, l.start, l.end) for l in row.links[0]] == [("the lake", "Green_Lake", 8, 16)]
    assert [(c.anchor, c.id, c.start, c.end) for c in row.categories] == [("Rivers", "Category:Rivers", 0, 0)]
    json_line = open([os.path.join(out_j, "type=HelpTalk", f) for f in os.listdir(os.path.join(out_j, "type=HelpTalk"))
                      if f.endswith(".json")][0]).read()
    assert '"redirect"' not in json_line and '"type"' not in json_line and '"paragraphs":[]' in json_line


def test_convert_options(spark, scratch):
    src = write(scratch, "d.xml", DUMP)
    with pytest.raises(ValueError):
        CV.convert_dump(spark, os.path.join(scratch, "missing"), os.path.join(scratch, "o"), output_format="csv")
    out = os.path.join(scratch, "o")
    CV.convert_dump(spark, src, out, types=["Unknown"])
    assert [r.type for r in CV.read_articles(spark, out).collect()] == ["HelpTalk"]
    with pytest.raises(FileExistsError):
        CV.convert_dump(spark, src, out)
    out2 = os.path.join(scratch, "o2")
    CV.convert_dump(spark, src, out2, types=["Redirect"])
    assert CV.read_articles(spark, out2).count() == 0
    out3 = os.path.join(scratch, "o3")
    CV.convert_dump(spark, src, out3, sample=2)
    assert sorted(r.title for r in CV.read_articles(spark, out3).collect()) == ["A & B  c", "History"]


def test_on_error(spark, scratch):
    src = write(scratch, "bad.xml", BAD)
    out = os.path.join(scratch, "fail")
    with pytest.raises(Exception):
        CV.convert_dump(spark, src, out)
    assert not os.path.exists(out)
    assert not [p for p in os.listdir(scratch) if p.startswith("fail")]
    out2, q = os.path.join(scratch, "drop"), os.path.join(scratch, "quarantine")
    CV.convert_dump(spark, src, out2, on_error="drop", quarantine_path=q)
    assert [r.title for r in CV.read_articles(spark, out2).collect()] == ["Good"]
    found = [(r.file_name, r.position, r.reason) for r in spark.read.parquet(q).orderBy("position").collect()]
    assert found == [("bad.xml", 0, "malformed_xml"), ("bad.xml", 1, "missing_ns"), ("bad.xml", 2, "bad_ns")]
    clean = os.path.join(scratch, "clean")
    CV.convert_dump(spark, write(scratch, "d.xml", DUMP), os.path.join(scratch, "all"), on_error="drop", quarantine_path=clean)
    assert spark.read.parquet(clean).count() == 0
