"""Topics of articles that the test builds."""

from collections import defaultdict

from wikiframe.plans import ml_reports


class Graph:
    """Stands for a loaded wiki; only its articles are asked for."""

    def __init__(self, frame):
        self.articles = lambda: frame


def test_topics_of_several_wikis(spark, monkeypatch):
    subjects = ["river lake water boat", "bread flour oven baker"]
    rows = [(wiki, i, [f"{subjects[i % 2]} number{i}"], [[(f"target{i % 2}",)]]) for wiki, n in (("a", 8), ("b", 12), ("small", 2)) for i in range(n)]
    articles = spark.createDataFrame(rows, "wiki_db string, page_id long, paragraphs array<string>, links array<array<struct<id string>>>")
    monkeypatch.setattr(ml_reports, "load_graph", lambda *_: Graph(articles))
    found = ml_reports.topic_clusters(spark, "", max_topics=2).collect()
    assert sorted((r.wiki_db, r.page_id) for r in found) == sorted(r[:2] for r in rows)
    topics = defaultdict(set)
    for r in found:
        topics[r.wiki_db, r.page_id % 2].add(r.topic)
    assert all(topics[wiki, 0] != topics[wiki, 1] and len(topics[wiki, 0]) == len(topics[wiki, 1]) == 1 for wiki in "ab")
    assert topics["small", 0] == topics["small", 1] == {0}
    monkeypatch.setattr(ml_reports, "load_graph", lambda *_: Graph(articles.limit(0)))
    assert ml_reports.topic_clusters(spark, "").count() == 0
