"""Repair of conversations against a search through all edits. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from wikiframe.llm import conversations


def cheapest(messages):
    """All results for messages in order, by trying edits from the cheapest on."""
    seen, faults = set(), []
    for role, text in messages:
        words = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    initials = [role[:1] for role, _ in messages]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, roles, left = heapq.heappop(heap)
        if i == len(messages) and re.fullmatch("(s?(ua)+)?", roles):
            lines = "\n".join(left).encode()
            return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(lines).hexdigest())
        if (i, roles[-1:] if len(roles) else "") in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((i, roles[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, audit + "I", i, roles + role[0], (*left, role + ":")))
        if i < len(messages):
            role, text = messages[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, roles, left))
            if faults[i] in ("", "truncated"):
                more = 5 * (faults[i] != "")
                heapq.heappush(heap, (cost + more, audit + "K", i + 1, roles + (role[:1] or "-"), (*left, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 1 + more, audit + "R", i + 1, roles + new[0], (*left, f"{new}:{text}")))


def repaired(spark, rows, **options):
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, Audit string")
    return {r.conv_id: tuple(r)[1:] for r in conversations.repair(table.repartition(3), **options).collect()}


def test_repair_equals_a_search_through_all_edits(spark):
    pick, rows, expected = random.Random(3), [], {}
    for conversation in range(400):
        messages = [
            (pick.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), pick.choice(["Yes.", "No!", "Is it?", "and then", " ", "", "Well.\n"]) + pick.choice(["", "", str(i) + "."]))
            for i in range(pick.randrange(1, 9))]
        rows += [(conversation, 10 + 2 * i, role, text, "kept out") for i, (role, text) in enumerate(messages)]
        expected[conversation] = (len(messages) - 1, *cheapest(messages))
    assert repaired(spark, rows) == expected


def test_odd_rows(spark):
    everyone = spark.createDataFrame([(1,), (5,), (5,), (None,)], "conv_id long")
    rows = [
        (1, None, "user", "Hello.", None), (1, 3, None, None, None), (1, 3, "assistant", "Hi.", None), (1, 7, "assistant", "Hi.", None), (1, 3, "assistant", "Hi.", None),
        (None, 1, "user", "Who?", None), (None, 2, "assistant", "Me.", None)]
    got = repaired(spark, rows, conversations=everyone)
    nothing = hashlib.sha256().hexdigest()
    assert got[5] == (0, 0, 0, 0, 0, 0, "", nothing)
    assert got[1] == (3, *cheapest([("user", "Hello."), (" ", " "), ("assistant", "Hi."), ("assistant", "Hi."), ("assistant", "Hi.")]))
    assert got[None] == (0, 0, 0, 0, 0, 0, "KK", hashlib.sha256(b"user:Who?\nassistant:Me.").hexdigest())
    assert repaired(spark, []) == {}


def test_long_conversation_spans_batches_and_spills(spark, monkeypatch):
    monkeypatch.setattr(conversations.Trail, "BLOCK", 100)
    trail = conversations.Trail()
    for i in range(250):
        trail.add(i)
    assert [list(part) for part in trail.backwards()] == [list(range(200, 250)), list(range(100, 200)), list(range(100))]
    rows = [(7, i, "user" if i % 2 == 0 or i == 15001 else "assistant", f"Message {i}.", None) for i in range(30000)]
    (got,) = repaired(spark, rows).values()
    lines = "\n".join(f"{'user' if i % 2 == 0 else 'assistant'}:Message {i}." for i in range(30000))
    assert got == (0, 0, 0, 0, 2, 1, "K" * 15001 + "R" + "K" * 14998, hashlib.sha256(lines.encode()).hexdigest())
