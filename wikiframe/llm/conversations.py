"""Repair of damaged conversations by the cheapest edits that make their turns alternate.

A sound conversation is empty, or an optional system message and then user and assistant in turn,
ending with the assistant. Messages can be kept, given the other role, deleted, or inserted empty.
The cheapest way is found while a conversation streams by: after each message only the best edits
for every way to go on are kept, with a running digest of what they leave. So a conversation of any
length needs little memory, however many Arrow batches it spans; one small number for each message
tells in the end which edits were chosen, and these numbers spill to a file of the task.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from tempfile import TemporaryFile

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Faults, also the order of messages alike in all else: the first of them is no duplicate.
SOUND, BLANK, TRUNCATED, DUPLICATE = range(4)
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: What may come next: anything, the first user message, an assistant message, or the next user message and the end.
START, OPENED, ASKED, ANSWERED = range(4)
NEXT = {START: (ASKED, b"user"), OPENED: (ASKED, b"user"), ASKED: (ANSWERED, b"assistant"), ANSWERED: (ASKED, b"user")}
KEPT = {(START, "s"): OPENED, (START, "u"): ASKED, (OPENED, "u"): ASKED, (ANSWERED, "u"): ASKED, (ASKED, "a"): ANSWERED}
#: Messages still missing for a sound end.
MISSING = {START: 0, OPENED: 2, ASKED: 1, ANSWERED: 0}
#: From any state two inserted messages, and the deletion of a system message, lead to where any other could go.
SLACK = 2 * INSERT + DELETE
LEGAL = {"su", "ua", "au"}
WHITE = " \t\n\x0b\x0c\r"
RESULT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Edits:
    """Steps from the best edits before a message to those after it, worked out once for each situation.

    A situation lists the states worth going on from with their extra cost, in the alphabetical
    order of their edits so far. Extra costs are bounded, so there are few situations.
    """

    def __init__(self):
        self.situations = [((START, 0),)]
        self.number = {self.situations[0]: 0}
        self.known: dict[tuple[int, str, int], int] = {}
        #: Of each step: the next situation, the cost, and for each state there (place before, edits, roles inserted, role or None).
        self.steps: list[tuple[int, int, list[tuple[int, str, list[bytes], bytes | None]]]] = []

    def step(self, situation: int, initial: str, fault: int) -> int:
        key = situation, initial, fault
        if key not in self.known:
            self.known[key] = len(self.steps)
            self.steps.append(self._work_out(*key))
        return self.known[key]

    def _work_out(self, situation: int, initial: str, fault: int):
        best: dict[int, tuple] = {}

        def offer(state, *way):
            best[state] = min(best.get(state, way), way)

        for place, (state, cost) in enumerate(self.situations[situation]):
            roles = []
            for inserted in range(3):
                before = cost + INSERT * inserted, place, "I" * inserted
                offer(state, before[0] + DELETE, place, before[2] + "D", roles, b"-")
                if fault in (SOUND, TRUNCATED):
                    spoilt = before[0] + CUT_OFF * (fault == TRUNCATED)
                    if (state, initial) in KEPT:
                        offer(KEPT[state, initial], spoilt, place, before[2] + "K", roles, b"")
                    offer(NEXT[state][0], spoilt + REROLE, place, before[2] + "R", roles, NEXT[state][1])
                state, role = NEXT[state]
                roles = [*roles, role]
        least = min(way[0] for way in best.values())
        kept = sorted((way[1:3], state, way) for state, way in best.items() if way[0] - least <= SLACK)
        after = tuple((state, way[0] - least) for _, state, way in kept)
        if after not in self.number:
            self.number[after] = len(self.situations)
            self.situations.append(after)
        return self.number[after], least, [(place, word, roles, None if role == b"-" else role) for _, _, (_, place, word, roles, role) in kept]


class Trail:
    """Numbers written one after the other and read back from the last; most of a long trail lies in a file."""

    BLOCK = 1 << 20

    def __init__(self):
        self.recent, self.file, self.blocks = array("I"), None, 0

    def add(self, number: int) -> None:
        self.recent.append(number)
        if len(self.recent) == self.BLOCK:
            self.file = self.file or TemporaryFile()  # private to the task; gone when it is closed
            self.recent.tofile(self.file)
            self.recent, self.blocks = array("I"), self.blocks + 1

    def backwards(self) -> Iterator[array]:
        yield self.recent
        for block in reversed(range(self.blocks)):
            self.file.seek(block * self.BLOCK * self.recent.itemsize)
            part = array("I")
            part.fromfile(self.file, self.BLOCK)
            yield part


class Conversation:
    """What is known of a conversation after some of its messages."""

    def __init__(self, edits: Edits):
        self.edits, self.situation, self.cost, self.trail = edits, 0, 0, Trail()
        self.left = [None]
        self.faults, self.illegal, self.before = [0, 0, 0, 0], 0, None
        self.first = self.last = None
        self.turns = 0

    def add(self, turn: int | None, role: str, text: str, fault: int) -> None:
        initial = role[:1]
        self.faults[fault] += 1
        if self.before is not None and self.before + initial not in LEGAL:
            self.illegal += 1
        self.before = initial
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        step = self.edits.step(self.situation, initial, fault)
        self.trail.add(step)
        self.situation, cost, ways = self.edits.steps[step]
        self.cost += cost
        self.left = [_written(self.left[place], roles, role.encode() if new == b"" else new, text) for place, _, roles, new in ways]

    def result(self) -> tuple:
        ends = self.edits.situations[self.situation]
        extra, place = min((cost + INSERT * MISSING[state], i) for i, (state, cost) in enumerate(ends))
        missing = MISSING[ends[place][0]]
        left = _written(self.left[place], [b"user", b"assistant"][2 - missing:], None, "")
        audit = ["I" * missing]
        for block in self.trail.backwards():
            words = []
            for step in reversed(block):
                place, word, _, _ = self.edits.steps[step][2][place]
                words.append(word)
            audit.append("".join(reversed(words)))
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *(self.faults[f] for f in (BLANK, DUPLICATE, TRUNCATED)), self.illegal, self.cost + extra, "".join(reversed(audit)), (left or hashlib.sha256()).hexdigest()


def _written(left, inserted: list[bytes], role: bytes | None, text: str):
    """The digest `left` (None: nothing yet) after empty messages of the inserted roles and one of `role`, if any."""
    if not inserted and role is None:
        return left
    lines = [r + b":" for r in inserted] + ([role + b":" + text.encode()] if role is not None else [])
    new = left.copy() if left else hashlib.sha256()
    new.update((b"\n" if left else b"") + b"\n".join(lines))
    return new


def repair(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", conversations: DataFrame | None = None) -> DataFrame:
    """Faults of every conversation, and the cheapest edits that make it sound.

    Messages are taken by turn (those without one first), then role and text; a null role or text
    is one space. The first fault of a message counts: blank, duplicate (its role and text came
    before) or truncated (it does not end with `.`, `!` or `?`). Keeping a message costs 0, the role
    user or assistant instead of its own 1, deleting it 2, an inserted empty message 5. Blank and
    duplicate messages must go; a truncated one that stays costs 5 more.

    One row per conversation: gaps in its turn numbers; blank, duplicate and truncated messages;
    illegal, the neighbours whose roles may not follow each other; cost; audit, the initials of
    the edits (Keep, Rerole, Delete, Insert) in order, the alphabetically first among the cheapest;
    repaired_sha256 of the repaired `role:text` lines. Messages without a conversation form one
    together. Conversations listed only in the table `conversations` have no messages: zeros, an
    empty audit and the digest of nothing. Other columns are ignored.
    """
    kind = messages.schema[conversation].dataType
    text_of = F.coalesce(F.col(f"`{text}`"), F.lit(" "))
    rows = messages.select(
        F.col(f"`{conversation}`").cast("string").alias("conversation"), F.col(f"`{turn}`").cast("long").alias("turn"),
        F.coalesce(F.col(f"`{role}`"), F.lit(" ")).alias("role"), text_of.alias("text")).repartition("conversation")
    earlier = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    ending = F.substring(F.rtrim("text", F.lit(WHITE)), -1, 1)
    fault = F.when(ending == "", BLANK).when(earlier, DUPLICATE).when(~ending.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    ordered = (
        rows.select("conversation", F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"), "role", "text", fault.alias("fault"))
        .sortWithinPartitions("conversation", "numbered", "turn", "role", "text", "fault"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edits, current, open_one = Edits(), None, None
        for batch in batches:
            done = []
            for key, numbered, number, who, what, wrong in zip(*(batch[c].tolist() for c in batch.columns)):
                if open_one is None or key != current:
                    if open_one:
                        done.append((current, *open_one.result()))
                    current, open_one = key, Conversation(edits)
                open_one.add(number if numbered else None, who, what, wrong)
            yield _frame(done)
        if open_one:
            yield _frame([(current, *open_one.result())])

    found = ordered.mapInPandas(run, f"conversation string, {RESULT}")
    names = [part.split()[0] for part in RESULT.split(", ")]
    if conversations is not None:
        everyone = conversations.select(F.col(f"`{conversation}`").cast("string").alias("one")).distinct()
        nothing = dict.fromkeys(names, 0) | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
        found = everyone.join(found, F.col("one").eqNullSafe(F.col("conversation")), "left").select(
            F.col("one").alias("conversation"), *[F.coalesce(n, F.lit(nothing[n])).alias(n) for n in names])
    return found.select(F.col("conversation").cast(kind).alias(conversation), *names)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["conversation", *(part.split()[0] for part in RESULT.split(", "))])
