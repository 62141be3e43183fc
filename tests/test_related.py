"""Related pages against the formula applied to every pair."""

import math
import random
from collections import defaultdict

import pytest

from wikiframe.operators.related import related_pages
from wikiframe.plans import link_reports


def every_pair(edges, totals, k):
    inbound = defaultdict(set)
    for wiki, a, b in edges:
        if a != b:
            inbound[wiki, b].add(a)
    pages = defaultdict(list)
    for wiki, page in inbound:
        pages[wiki].append(page)
    out = {}
    for (wiki, a), x in inbound.items():
        found = []
        for b in pages[wiki]:
            y = inbound[wiki, b]
            common = len(x & y)
            if a != b and common:
                value = 1 - (math.log(max(len(x), len(y))) - math.log(common)) / (math.log(totals[wiki]) - math.log(min(len(x), len(y))))
                if round(value, 6) > 0:
                    found.append((-round(value, 6), b, common))
        for rank, (value, b, common) in enumerate(sorted(found)[:k], 1):
            out[wiki, a, rank] = (b, common, -value)
    return out


def found(rows):
    return {(r.wiki_db, r.page_id, r["rank"]): (r.related_page_id, r.common, round(r.relatedness, 6)) for r in rows}


@pytest.mark.parametrize("block", [3, 512])
def test_related_pages_equal_every_pair(spark, block):
    pick = random.Random(2)
    edges = [(w, pick.randrange(60), pick.randrange(60)) for w in ("a", "b") for _ in range(400)]
    edges += [("a", 61, p) for p in range(40, 130)] + [("a", 62, p) for p in range(100, 104)]  # lists that alone name many pages
    totals = {"a": 140, "b": 70}
    got = related_pages(
        spark.createDataFrame(edges + edges[:50], "wiki_db string, src_page_id long, dst_page_id long"),
        spark.createDataFrame(list(totals.items()), "wiki_db string, pages long"), k=4, block=block)
    assert found(got.collect()) == every_pair(edges, totals, 4)


def test_report_equals_every_pair(spark, sf001):
    graph = link_reports.load_graph(spark, sf001)
    articles = {(r.wiki_db, r.page_id) for r in graph.articles().collect()}
    totals = defaultdict(int)
    for wiki, _ in articles:
        totals[wiki] += 1
    edges = [(r.wiki_db, r.src_page_id, r.dst_page_id) for r in graph.edges().collect() if (r.wiki_db, r.dst_page_id) in articles]
    assert found(link_reports.related_articles(spark, sf001).collect()) == every_pair(edges, totals, 10)
