"""Cycles of the category tree against a search from every category."""

import random
from collections import defaultdict

import pytest

from wikiframe.plans import category_reports
from wikiframe.plans.category_reports import cycle_groups, shortest_cycles


def distances(edges):
    """Fewest edges from each category up to every other."""
    up = defaultdict(set)
    for a, b in edges:
        up[a].add(b)
    out = {}
    for start in list(up):
        level, seen, depth = up[start], {}, 1
        while level:
            seen |= dict.fromkeys(level, depth)
            level, depth = {p for c in level for p in up[c]} - set(seen), depth + 1
        out |= {(start, end): d for end, d in seen.items()}
    return out


@pytest.mark.parametrize("seed,n", [(1, 12), (2, 25), (3, 40)])
def test_groups_and_lengths(spark, seed, n):
    pick = random.Random(seed)
    edges = {(f"c{pick.randrange(n):02}", f"c{pick.randrange(n):02}") for _ in range(int(n * 1.3))}
    df = spark.createDataFrame([("w", *e) for e in edges] + [("x", "a", "b"), ("x", "b", "c")], "wiki_db string, category string, parent string")
    far = distances(edges)
    assert {(r.category, r.cycle_length) for r in shortest_cycles(df).collect()} == {(a, d) for (a, b), d in far.items() if a == b}
    common = {a: min(b for (x, b) in far if x == a and (b, a) in far) for a, b in far if a == b}
    assert {r.category: r.group for r in cycle_groups(df).collect()} == common


def test_no_full_closure(spark, monkeypatch):
    """A tree without cycles is never searched."""
    seen = []
    monkeypatch.setattr(category_reports, "ancestors", lambda edges, real=category_reports.ancestors: seen.append(edges.count()) or real(edges))
    df = spark.createDataFrame([("w", f"c{i}", f"c{i // 2}") for i in range(1, 60)], "wiki_db string, category string, parent string")
    assert [tuple(r) for r in shortest_cycles(df.where("category != parent")).collect()] == [] and seen == [0]
