"""Removal of shared lines against a plain version."""

from __future__ import annotations

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from wikiframe.llm import lines

WHITE = " \t\n\x0b\x0c\r"


def plain(texts: dict, documents=5, length=40):
    """Text, lines and dropped lines of each id."""
    holders = defaultdict(set)
    small = str.maketrans(lines.CAPITALS, lines.CAPITALS.lower())
    for key, text in texts.items():
        for line in (text or "").split("\n"):
            holders[line.strip(WHITE).translate(small)].add(key)
    out = {}
    for key, text in texts.items():
        before = (text or "").split("\n")
        names = [line.strip(WHITE).translate(small) for line in before]
        stay = [line for line, name in zip(before, names) if len(name) < length or len(holders[name]) < documents or max(holders[name]) == key]
        out[key] = ("\n".join(stay), len(before), len(before) - len(stay))
    return out


def corpus():
    pick = random.Random(1)
    shared = [f"This is the shared line of text number {i}, long enough." for i in range(12)]
    texts = {1: None, 2: "", 3: "\n\n", 4: "é" * 39, 5: " \t" + "x" * 39 + "\r"}
    for i in range(6, 300):
        mine = [pick.choice(shared[:pick.randint(1, 12)]) for _ in range(pick.randint(0, 6))] + [f"Only document {i} holds this line of forty letters.", "short", "É" * 40, "x" * 39]
        pick.shuffle(mine)
        texts[i] = "\n".join(pick.choice(["", "  ", "\x0b"]) + (line.upper() if pick.random() < 0.3 else line) + pick.choice(["", "\r"]) for line in mine)
    return texts


@pytest.mark.parametrize("partitions", [1, 40])
def test_shared_lines_equal_a_plain_version(spark, partitions):
    texts = corpus()
    spark.conf.set("spark.sql.shuffle.partitions", partitions)  # with many, one line spans several
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        docs = spark.createDataFrame([(k, t, "kept") for k, t in texts.items()], "doc_id long, text string, id string").repartition(5)
        got = lines.without_repeated_lines(docs).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got} == plain(texts) and len(got) == len(texts) and {r.id for r in got} == {"kept"}


@pytest.mark.parametrize("size", [1, 2, 3, 7, 100])
@pytest.mark.parametrize("cut", [0, 4, 11, 30])
def test_stream_finds_later_occurrences_at_any_batch_size(size, cut):
    """Two tasks that part the sorted occurrences at `cut`, in batches of `size`."""
    pick = random.Random(size)
    rows = sorted({(line, 0, -pick.randrange(9), 0, 0, pick.randrange(3)) for line in (1, 1, 1, 2, 3, 3, 4) for _ in range(6)})
    while 0 < cut < len(rows) and rows[cut][:3] == rows[cut - 1][:3]:
        cut += 1
    rows = [(a, b, -c, d, e, f) for a, b, c, d, e, f in rows]
    found, undecided, edges = [], [], defaultdict(list)
    for part in (rows[:cut], rows[cut:]):
        names = ["h1", "h2", "id", "part", "digest", "position"]
        batches = [pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in part[i:i + size]], pa.schema([(n, pa.int32() if n == "position" else pa.int64()) for n in names])) for i in range(0, len(part), size)]
        for batch in lines._later_occurrences(iter(batches), 3):
            for r in batch.to_pylist():
                if r["documents"] is not None:
                    edges[r["h1"]].append((r["id"], r["documents"]))
                elif r["h1"] is None:
                    found.append((r["id"], r["position"]))
                else:
                    undecided.append(r)
    found += [(r["id"], r["position"]) for r in undecided if sum(n for _, n in edges[r["h1"]]) >= 3 and r["id"] != max(edges[r["h1"]])[0]]
    expected = []
    for line in {r[0] for r in rows}:
        holders = {r[2] for r in rows if r[0] == line}
        expected += [(r[2], r[5]) for r in rows if r[0] == line and len(holders) >= 3 and r[2] != max(holders)]
    assert sorted(found) == sorted(expected)


def test_rows_without_an_id_and_repeated_rows(spark):
    notice = "All rights reserved by the makers of this invented page."
    texts = [(None, f"{notice}\n{i}") for i in range(3)] + [(1, notice), (1, notice), (2, notice)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.text, r.n_dropped) for r in lines.without_repeated_lines(docs).collect())
    assert got == [(0, "0", 1), (0, "1", 1), (0, "2", 1), (1, "", 1), (1, "", 1), (2, notice, 0)]
    assert lines.without_repeated_lines(docs.limit(0)).collect() == []
