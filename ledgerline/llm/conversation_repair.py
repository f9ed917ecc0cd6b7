"""Cheapest repair of broken conversations, found by a Viterbi search that forgets what is settled.

A repaired conversation is empty, or an optional system turn and then user and assistant
in turns. Each turn is kept, given another role or deleted, and empty turns may be
inserted. After every turn the search holds the cheapest way to each possible last role:
at most four survivors, as leaves of a tree of backpointers. References to its nodes are
counted, so the tree loses a branch with its last survivor. Once a turn has one node left,
all survivors share it, and the edits up to there are final and given out. Survivors that
can no longer win are let go, so that soon happens unless two ways stay equally good.

Ties go to the least text of edits over the whole conversation. Survivors therefore keep
their order: no text of edits up to a turn begins with another one, so whichever is less
stays less, whatever follows.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
UNFINISHED_COST = 3
# From any last role, an inserted and a deleted turn are enough to go on as from any other.
LARGEST_LEAD = COSTS[INSERT] + COSTS[DELETE]
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
ROLES = {"u": "user", "a": "assistant"}
SPACES = " \t\n\x0b\f\r"
BATCH_ROWS = 2_000

EDIT_SCHEMA = "conv_id long, turn long, old_role string, fault string, edit string, cost long, role string, text string"
_EDIT_ARROW = pa.schema(
    [("conv_id", pa.int64()), ("turn", pa.int64()), ("old_role", pa.string()), ("fault", pa.string()),
     ("edit", pa.string()), ("cost", pa.int64()), ("role", pa.string()), ("text", pa.string())]
)


def _after(last: str) -> str:
    """The role that an inserted or changed turn gets after ``last``."""
    return "a" if last == "u" else "u"


@cache
def _ways(last: str, initial: str, fault: str | None) -> dict[str, tuple[int, str]]:
    """Cost and edits of the best way to bring in a turn after ``last``, by the last role it leads to."""
    best: dict[str, tuple[int, str]] = {}
    for inserted in range(3):
        for edit in (DELETE, KEEP, REROLE):
            now, cost = last, COSTS[INSERT] * inserted + COSTS[edit]
            for _ in range(inserted):
                now = _after(now)
            if edit != DELETE:
                fits = edit == REROLE or initial == _after(now) or (initial == "s" and now == "")
                if fault in (BLANK, DUPLICATE) or not fits:
                    continue
                cost += UNFINISHED_COST * (fault == TRUNCATED)
                now = initial if edit == KEEP else _after(now)
            best[now] = min(best.get(now, (cost, "~")), (cost, INSERT * inserted + edit))
    return best


class _Node:
    """The edits that brought in one turn, the node before it, and how many survivors and nodes need this one."""

    __slots__ = ("before", "edits", "needed")

    def __init__(self, before: _Node | None, edits: str) -> None:
        self.before, self.edits, self.needed = before, edits, 1
        if before:
            before.needed += 1


class Repair:
    """The search over one conversation; turns go in one by one, final edits come out as soon as they are settled."""

    def __init__(self) -> None:
        self.survivors: list[tuple[int, str, _Node | None]] = [(0, "", None)]  # in the order of their edits
        self.open: deque[tuple[Any, list[_Node]]] = deque()  # turns with more than one node

    def add(self, turn: Any, initial: str, fault: str | None) -> Iterator[tuple[Any, str]]:
        """Bring in a turn; returns the settled turns with their edits."""
        best: dict[str, tuple[int, int, str]] = {}
        for place, (cost, last, _) in enumerate(self.survivors):
            for now, (more, edits) in _ways(last, initial, fault).items():
                way = (cost + more, place, edits)
                if now not in best or way < best[now]:
                    best[now] = way
        before = self.survivors
        bound = min(best.values())[0] + LARGEST_LEAD
        order = sorted((item for item in best.items() if item[1][0] <= bound), key=lambda item: item[1][1:])
        self.survivors = [(cost, now, _Node(before[place][2], edits)) for now, (cost, place, edits) in order]
        self.open.append((turn, [node for _, _, node in self.survivors]))
        for _, _, node in before:
            self._release(node)
        return self._settled()

    def finish(self) -> tuple[int, list[tuple[Any, str]], int]:
        """Total cost, the remaining turns with their edits, and the number of turns to insert at the end."""
        inserts = {"": 0, "a": 0, "u": 1, "s": 2}
        ends = [(cost + COSTS[INSERT] * inserts[last], place) for place, (cost, last, _) in enumerate(self.survivors)]
        cost, chosen = min(ends)
        for place, (_, _, node) in enumerate(self.survivors):
            if place != chosen:
                self._release(node)
        return cost, list(self._settled()), inserts[self.survivors[chosen][1]]

    def _release(self, node: _Node | None) -> None:
        while node:
            node.needed -= 1
            if node.needed:
                return
            node = node.before

    def _settled(self) -> Iterator[tuple[Any, str]]:
        while self.open:
            turn, nodes = self.open[0]
            left = [node for node in nodes if node.needed]
            if len(left) > 1:
                return
            self.open.popleft()
            left[0].before = None
            yield turn, left[0].edits


def _edited(conversation: Any, settled: Any, last: str) -> Iterator[tuple[str, tuple]]:
    """Rows of :data:`EDIT_SCHEMA` for settled turns, each with the last role after it."""
    for (turn, role, text, fault), edits in settled:
        for edit in edits:
            cost = COSTS[edit] + UNFINISHED_COST * (fault == TRUNCATED and edit in (KEEP, REROLE))
            if edit == DELETE:
                yield last, (conversation, turn, role, fault, edit, cost, None, None)
                continue
            last = role[:1] if edit == KEEP else _after(last)
            if edit == INSERT:
                yield last, (conversation, None, None, None, edit, cost, ROLES[last], "")
            else:
                yield last, (conversation, turn, role, fault, edit, cost, role if edit == KEEP else ROLES[last], text)


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Edits of all conversations, whose turns follow each other in order."""
    current, search, last, previous = None, None, "", None

    def rest() -> Iterator[tuple]:
        _, settled, inserted = search.finish()
        now = last
        for now, row in _edited(current, settled, last):
            yield row
        for _ in range(inserted):
            now = _after(now)
            yield current, None, None, None, INSERT, COSTS[INSERT], ROLES[now], ""

    for conversation, turn, role, text, repeated in rows:
        if search is None or conversation != current:
            if search is not None:
                yield from rest()
            current, search, last, previous = conversation, Repair(), "", None
        words = text.rstrip(SPACES)
        if not words:
            fault = BLANK
        elif repeated or previous == (role, text):
            fault = DUPLICATE
        else:
            fault = None if words[-1] in ".!?" else TRUNCATED
        previous = role, text
        for last, row in _edited(current, search.add((turn, role, text, fault), role[:1], fault), last):
            yield row
    if search is not None:
        yield from rest()


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    found: list[tuple] = []
    for row in _repaired(rows()):
        found.append(row)
        if len(found) == BATCH_ROWS:
            yield _batch(found, _EDIT_ARROW)
            found = []
    yield _batch(found, _EDIT_ARROW)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair the conversations of ``turns(conv_id, turn, role, text)``; one row per edit, in order.

    Returns ``conv_id``, ``turn`` and ``old_role`` (NULL if inserted), ``fault``, ``edit``
    (D, I, K or R), its ``cost``, and the repaired ``role`` and ``text`` (NULL if deleted).
    A turn's first fault counts: ``blank``, ``duplicate`` (its role and text occurred
    earlier) or ``truncated`` (does not end in ``.``, ``!`` or ``?``). Blank and duplicate
    turns are deleted, truncated ones cost 3 more unless deleted.

    Turns without a number come first; equal numbers go by role and text. A NULL role or
    text counts as one space. Rows without a ``conv_id`` form one conversation. Other columns are ignored. The
    rows of a conversation follow each other within a partition.
    """
    turns = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    # Turns that occur again later, by digest: few, so the texts themselves are moved only once.
    digest = F.md5(F.concat_ws("\n", "role", "text"))
    number = F.coalesce("turn", F.lit(-(2**63)))
    first = turns.groupBy(F.col("conv_id").alias("conv"), digest.alias("digest")).agg(F.min(number).alias("first"), F.max(number).alias("last"))
    first = first.where("first < last").select("conv", "digest", "first")
    again = F.col("conv_id").eqNullSafe(F.col("conv")) & (digest == F.col("digest")) & (number > F.col("first"))
    marked = turns.join(first, again, "left").select("conv_id", "turn", "role", "text", F.col("first").isNotNull().alias("repeated"))
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_repair_batches, EDIT_SCHEMA)


REPORT_SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)
_REPORT_ARROW = pa.schema(
    [(name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired_sha256", pa.string())]
)


class _Report:
    """Figures of one conversation, from its edits."""

    def __init__(self) -> None:
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.first = self.turn = self.before = None
        self.turns = self.illegal = self.cost = self.kept = 0
        self.audit: list[str] = []
        self.digest = hashlib.sha256()

    def add(self, turn: Any, old_role: str | None, fault: str | None, edit: str, cost: int, role: str | None, text: str | None) -> None:
        if edit != INSERT:
            if turn is not None and turn != self.turn:
                self.first = turn if self.first is None else self.first
                self.turn = turn
                self.turns += 1
            if self.before is not None and self.before + old_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.before = old_role[:1]
        if fault:
            self.faults[fault] += 1
        if edit != DELETE:
            self.digest.update(f"{chr(10) * (self.kept > 0)}{role}:{text}".encode())
            self.kept += 1
        self.audit.append(edit)
        self.cost += cost

    def row(self, conversation: Any) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return conversation, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def _report_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, report = None, None
    for batch in batches:
        found = []
        for conversation, *edit in zip(*(column.to_pylist() for column in batch.columns)):
            if report is None or conversation != current:
                if report is not None:
                    found.append(report.row(current))
                current, report = conversation, _Report()
            report.add(*edit)
        yield _batch(found, _REPORT_ARROW)
    if report is not None:
        yield _batch([report.row(current)], _REPORT_ARROW)


def repair_reports(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`, read in its order: faults, edits and a digest.

    ``gaps``: turn numbers missing between the first and the last. ``illegal``: neighbouring
    turns before the repair whose roles may not follow each other. ``audit``: the edits as one
    text. ``repaired_sha256``: digest of the repaired turns as lines ``role:text``.
    """
    return edits.mapInArrow(_report_batches, REPORT_SCHEMA)
