"""Graph operators against brute-force versions on small made-up graphs."""

import random

import numpy as np
from pyspark.sql import functions as F

from wikiframe.operators import graph as G
from wikiframe.operators import history as Hx
from wikiframe.plans.category_reports import ancestors


def keys_df(spark, titles):
    return spark.createDataFrame([("w", t, i) for i, t in titles.items()], "wiki_db string, key string, page_id long").select(
        "wiki_db", "key", "page_id")


def test_redirect_chains(spark):
    # pages 1..9; redirects: 2->1 ok, 3->2->1 (2 hops), 4->missing, 5->6->5 loop, 7->7 self, 8->4 (broken after 1)
    titles = {i: f"P{i}" for i in range(1, 10)}
    red = spark.createDataFrame(
        [("w", 2, "P1"), ("w", 3, "P2"), ("w", 4, "Nope"), ("w", 5, "P6"), ("w", 6, "P5"), ("w", 7, "P7"), ("w", 8, "P4")],
        "wiki_db string, page_id long, target string",
    )
    got = {r.page_id: (r.final_page_id, r.hops, r.status) for r in G.redirect_chains(red, keys_df(spark, titles)).collect()}
    assert got == {
        2: (1, 1, "ok"), 3: (1, 2, "ok"), 4: (None, 0, "broken"), 5: (None, None, "loop"),
        6: (None, None, "loop"), 7: (None, None, "loop"), 8: (None, 1, "broken"),
    }


def brute_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in nodes}
    mins = {}
    for n, c in comp.items():
        mins[c] = min(mins.get(c, n), n)
    return {n: mins[comp[n]] for n in nodes}


def test_connected_components(spark):
    rnd = random.Random(3)
    nodes = list(range(1, 200))
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(150)] + [(i, i + 1) for i in range(50, 90)]
    ndf = spark.createDataFrame([("w", n) for n in nodes], "wiki_db string, page_id long")
    edf = spark.createDataFrame([("w", a, b) for a, b in edges], "wiki_db string, src long, dst long")
    got = {r.page_id: r.component_id for r in G.connected_components(ndf, edf).collect()}
    assert got == brute_components(nodes, edges)


def test_pagerank_matches_power_iteration(spark):
    rnd = random.Random(5)
    n = 40
    edges = sorted({(rnd.randrange(n), rnd.randrange(n)) for _ in range(90)})
    edges = [(a, b) for a, b in edges if a != b]
    ndf = spark.createDataFrame([("w", i) for i in range(n)], "wiki_db string, page_id long")
    edf = spark.createDataFrame([("w", a, b) for a, b in edges], "wiki_db string, src long, dst long")
    got = {r.page_id: r.rank for r in G.pagerank(ndf, edf, tol=1e-9).collect()}
    out = np.zeros(n)
    for a, _ in edges:
        out[a] += 1
    r = np.full(n, 1 / n)
    for _ in range(500):
        nxt = np.full(n, 0.15 / n) + 0.85 * r[out == 0].sum() / n
        for a, b in edges:
            nxt[b] += 0.85 * r[a] / out[a]
        r = nxt
    assert abs(sum(got.values()) - 1) < 1e-6
    for i in range(n):
        assert abs(got[i] - r[i]) / r[i] < 1e-4


def test_category_ancestors_with_cycle(spark):
    e = spark.createDataFrame(
        [("w", "A", "B"), ("w", "B", "C"), ("w", "C", "A"), ("w", "D", "A"), ("w", "D", "C")],
        "wiki_db string, category string, parent string",
    )
    got = {(r.category, r.ancestor): r.depth for r in ancestors(e).collect()}
    assert got[("A", "A")] == 3 and got[("D", "C")] == 1 and got[("D", "B")] == 2 and got[("D", "A")] == 1
    assert ("A", "D") not in got and len(got) == 3 * 3 + 3


def test_identity_reverts_brute_force(spark):
    rnd = random.Random(9)
    rows = []
    for page in range(1, 15):
        for k in range(rnd.randrange(1, 12)):
            rows.append(("w", page, page * 100 + k, rnd.choice(["a", "b", "c", None])))
    df = spark.createDataFrame(rows + rows[:5], "wiki_db string, page_id long, rev_id long, sha1 string")
    got = {(r.rev_id): (r.reverted_to, r.reverted) for r in Hx.identity_reverts(df).collect()}
    exp = {}
    by_page = {}
    for w, p, rid, s in rows:
        by_page.setdefault(p, []).append((rid, s))
    for p, revs in by_page.items():
        revs.sort()
        for i, (rid, s) in enumerate(revs):
            if s is None:
                continue
            for k in range(i - 1, -1, -1):
                if revs[k][1] == s and any(revs[m][1] != s for m in range(k + 1, i)):
                    exp[rid] = (revs[k][0], i - k - 1)
                    break
    assert got == exp


def test_bucketed_scan_matches_whole_group_window(spark):
    from pyspark.sql import Window

    from wikiframe.operators.sequences import scan

    rnd = random.Random(2)
    rows = [("w", rnd.randrange(3), i, rnd.choice(["a", "b", None]), rnd.randrange(5)) for i in range(400)]
    df = spark.createDataFrame(rows, "wiki_db string, page_id long, rev_id long, sha1 string, x int")
    w = Window.partitionBy("wiki_db", "page_id").orderBy("rev_id")
    exp = df.select(
        "rev_id",
        F.row_number().over(w).alias("pos"),
        F.lag("sha1").over(w).alias("prev_sha1"),
        F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum_x"),
    )
    for width in (1, 7, 1000):
        got = scan(df, ["wiki_db", "page_id"], ["rev_id"], F.floor(F.col("rev_id") / width),
                   lag_cols=["sha1"], sum_cols=["x"]).select("rev_id", "pos", "prev_sha1", "cum_x")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, exp.collect()))
