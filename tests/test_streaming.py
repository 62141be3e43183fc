"""Change-feed jobs: batch forms against sequential brute force, and the stream forms."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from wikiframe.streaming import changes as S
from wikiframe.streaming.articles import revisions_of

T0 = dt.datetime(2026, 11, 1)


def events(n=300, seed=1):
    """Made-up change events with redeliveries and late arrivals."""
    rnd = random.Random(seed)
    rows = []
    clock = T0
    for i in range(n):
        clock += dt.timedelta(seconds=rnd.randrange(1, 900))
        event_ts = clock - dt.timedelta(seconds=rnd.choice([1, 2, 5, 30, 4000, 90000]) if rnd.random() < 0.1 else 1)
        kind = rnd.choice(["edit", "edit", "new", "log", "categorize"])
        log_type = rnd.choice(["delete", "move"]) if kind == "log" else None
        page = rnd.randrange(1, 20) if kind != "categorize" else None
        row = (f"e{i}", rnd.choice(["enwiki", "dewiki"]), kind, event_ts, clock, page, 0, f"T{page}",
               rnd.randrange(1000) if kind in ("edit", "new") else None, None, rnd.choice(["u1", "u2", None]),
               rnd.random() < 0.3, log_type, log_type, f"M{i}" if log_type == "move" else None, None)
        rows.append(row)
        if rnd.random() < 0.05:
            again = list(row)
            again[4] = clock + dt.timedelta(days=rnd.choice([0, 1, 3]), seconds=5)
            rows.append(tuple(again))
    return rows


def sequential_late(rows):
    firsts = {}
    for r in sorted(rows, key=lambda r: (r[4], r[0])):
        firsts.setdefault(r[0], r)
    edits = sorted((r for r in firsts.values() if r[2] in ("edit", "new")), key=lambda r: (r[4], r[0]))
    running, late, counted = None, set(), []
    for r in edits:
        if running is not None and r[3] < running - dt.timedelta(hours=1):
            late.add(r[0])
        else:
            counted.append(r)
        running = r[3] if running is None else max(running, r[3])
    return late, counted


def test_dedupe_and_lateness_match_sequential(spark):
    rows = events()
    df = spark.createDataFrame(rows, S.CHANGE_EVENT)
    firsts = {r.event_id: r.received_ts for r in S.earliest_arrivals(df).collect()}
    assert len(firsts) == len({r[0] for r in rows})
    late, counted = sequential_late(rows)
    assert {r.event_id for r in S.late_change_events(df).collect()} == late
    windows = {}
    for r in counted:
        start = r[3].replace(minute=r[3].minute - r[3].minute % 10, second=0, microsecond=0)
        windows.setdefault((r[1], start), []).append(r)
    got = {(r.wiki_db, r.window_start): (r.edits, r.bot_edits, r.editors) for r in S.edit_rate_windows(df).collect()}
    exp = {k: (len(v), sum(1 for x in v if x[11]), len({x[10] for x in v if x[10]})) for k, v in windows.items()}
    assert got == exp


def test_page_state_matches_sequential_fold(spark):
    rows = events(seed=4)
    df = spark.createDataFrame(rows, S.CHANGE_EVENT)
    got = {(r.wiki_db, r.page_id): (r.title, r.rev_id, r.deleted) for r in
           S.page_states(S.page_state_summary(S.earliest_arrivals(df))).collect()}
    firsts = {}
    for r in sorted(rows, key=lambda r: (r[4], r[0])):
        firsts.setdefault(r[0], r)
    state = {}
    for r in sorted((r for r in firsts.values() if r[5] is not None), key=lambda r: (r[3], r[0])):
        t, rev, dele = state.get((r[1], r[5]), (None, None, False))
        if r[2] in ("edit", "new"):
            t, rev, dele = r[7], max(x for x in (rev, r[8]) if x is not None), False
        elif r[12] == "move":
            t = r[14]
        elif r[12] == "delete":
            dele = True
        state[(r[1], r[5])] = (t, rev, dele)
    assert got == state


def test_streaming_dedupe_and_windows_match_batch(spark, scratch):
    rows = sorted(events(seed=7), key=lambda r: (r[4], r[0]))
    src = os.path.join(scratch, "feed")
    chunks = [rows[i:i + 60] for i in range(0, len(rows), 60)]
    handler = S.EditRateJob(os.path.join(scratch, "out"))
    ckpt = os.path.join(scratch, "ckpt")
    for i, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, S.CHANGE_EVENT).coalesce(1).write.parquet(os.path.join(src, f"batch={i:03d}"))
        if i in (len(chunks) // 2, len(chunks) - 1):
            firsts = S.FirstArrivals(os.path.join(scratch, "firsts"), handler.process)
            S.run_stream(S.read_change_stream(spark, src, 1), firsts.process, ckpt)
    df = spark.createDataFrame(rows, S.CHANGE_EVENT)
    assert sorted(map(tuple, handler.windows(spark).collect())) == sorted(map(tuple, S.edit_rate_windows(df).collect()))
    assert {r.event_id for r in handler.late(spark).collect()} == {r.event_id for r in S.late_change_events(df).collect()}


def event(event_id, day, page=1, title="A"):
    """A made-up edit that arrives on the given day."""
    ts = T0 + dt.timedelta(days=day)
    return (event_id, "enwiki", "edit", ts, ts, page, 0, title, day, None, "u", False, None, None, None, None)


def test_redelivery_is_dropped_and_late_first_arrival_kept_at_any_distance(spark, scratch):
    firsts = S.FirstArrivals(scratch)
    batches = [[event("a", 1), event("a", 0)], [event("b", 50)], [event("a", 41), event("c", 10)]]
    for i, rows in enumerate([*batches, batches[-1]]):  # the last batch is retried
        firsts.process(spark.createDataFrame(rows, S.CHANGE_EVENT), min(i, 2))
    got = sorted((r.event_id, (r.event_ts - T0).days) for r in firsts.events(spark).collect())
    assert got == [("a", 0), ("b", 50), ("c", 10)]


def test_page_table_is_the_same_with_and_without_compaction(spark, scratch):
    rows = events(seed=9)
    plain = S.page_states(S.page_state_summary(spark.createDataFrame(rows, S.CHANGE_EVENT)))
    job = S.PageStateJob(scratch, compact_every=2)
    for i in range(5):
        job.process(spark.createDataFrame(rows[i::5], S.CHANGE_EVENT), i)
    job.process(spark.createDataFrame(rows[3::5], S.CHANGE_EVENT), 3)  # retried after its layer was written
    assert sorted(os.listdir(os.path.join(scratch, "layers"))) == ["upto=1", "upto=3"]
    assert sorted(map(str, job.table(spark).collect())) == sorted(map(str, plain.collect()))


def test_a_batch_takes_only_the_revisions_of_its_pages(spark):
    states = spark.createDataFrame(
        [("w", 1, 10, False), ("w", 2, 20, True), ("w", 3, None, False), ("v", 1, 30, False)], "wiki_db string, page_id long, rev_id long, deleted boolean")
    revisions = spark.createDataFrame([(w, r, f"{w}{r}") for w in "vw" for r in (10, 20, 30, 40)] + [("w", 10, "w10")], "wiki_db string, rev_id long, text string")
    assert sorted(r.text for r in revisions_of(states, revisions).collect()) == ["v30", "w10", "w10"]
