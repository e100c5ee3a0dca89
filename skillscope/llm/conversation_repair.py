"""Cheapest repair of conversations so that user and assistant take turns.

A Viterbi search reads each conversation once, turn by turn. For every state that the repaired
roles may be in, it keeps the cheapest edits as a path of a tree that grows from
the conversation's start. Once all paths share their first edits, these are final and leave memory.
Equally cheap paths are told apart by all their edits that are not final yet; how these compare so far
is kept as a rank, so no path is read again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3  # of a truncated turn that stays
# What the repaired roles end with: nothing yet, only a system turn, a user's turn, an assistant's turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
EDITS = "conv_id long, place long, edit string, role string, text string, turn long, given_role string, fault string, cost long"
CHECK_EVERY = 32  # edits that are not final, before the tree is first searched for final ones
BATCH_CHARS = 4 << 20


class Node:
    """An edit in the tree of paths. ``uses`` counts the nodes and path ends that rest on it."""

    __slots__ = ("before", "edit", "state", "row", "uses")

    def __init__(self, before, edit=None, state=EMPTY, row=None):
        self.before, self.edit, self.state, self.row, self.uses = before, edit, state, row, 0
        if before:
            before.uses += 1


def release(node: Node | None) -> None:
    """Take one use from a node, and drop all edits that nothing rests on any more."""
    while node:
        node.uses -= 1
        if node.uses > 0:
            return
        node.before, node = None, node.before


class Repair:
    """The search through one conversation. ``add`` and ``end`` return the edits that became final."""

    def __init__(self):
        self.root = Node(None)
        self.open = 0
        self.check_at = CHECK_EVERY
        # For each state: cost, rank and tail (which order equally cheap paths), last edit.
        self.paths = {}
        self.replace({EMPTY: (0, 0, "", self.root)})

    @staticmethod
    def with_inserts(paths: dict, made: list[Node]) -> dict:
        """The paths, and those that inserted turns after them make cheaper or first in order."""
        for _ in range(2):
            for state, target in ((EMPTY, USER), (SYSTEM, USER), (ASSISTANT, USER), (USER, ASSISTANT)):
                if state in paths:
                    cost, rank, tail, node = paths[state]
                    longer = (cost + COST[INSERT], rank, tail + INSERT)
                    if target not in paths or longer < paths[target][:3]:
                        made.append(Node(node, INSERT, target))
                        paths[target] = (*longer, made[-1])
        return paths

    def add(self, row: tuple, role: str, must_go: bool, truncated: bool) -> list[Node]:
        """Read one turn: whether it has to be deleted, or costs more because it is cut short."""
        best: dict[int, tuple] = {}

        def offer(state, edit, path, extra=0):
            offered = (path[0] + COST[edit] + extra, path[1], path[2] + edit)
            if state not in best or offered < best[state][:3]:
                best[state] = (*offered, path[3], edit)

        extra = TRUNCATED_COST if truncated else 0
        for state, path in self.paths.items():
            offer(state, DELETE, path)
            if not must_go:
                if (state, role[:1]) in NEXT:
                    offer(NEXT[state, role[:1]], KEEP, path, extra)
                offer(ASSISTANT if state == USER else USER, REROLE, path, extra)
        self.replace({state: (cost, rank, tail, Node(before, edit, state, row)) for state, (cost, rank, tail, before, edit) in best.items()})
        self.open += 1
        return self.final() if self.open >= self.check_at else []

    def replace(self, paths: dict) -> None:
        """Go on with these paths and those that inserted turns add, without any that cannot win."""
        made = [path[3] for path in paths.values()]
        paths = self.with_inserts(paths, made)
        # From an assistant's turn, all that may follow costs at most so much more than from these states.
        for state, most in ((EMPTY, COST[DELETE]), (SYSTEM, 0)):
            if state in paths and paths[state][0] > paths[ASSISTANT][0] + most:
                del paths[state]
        for path in paths.values():
            path[3].uses += 1
        for path in self.paths.values():
            release(path[3])
        for node in reversed(made):
            if node.before and not node.uses:
                release(node)
        # Two paths through the same turns differ in an edit, or one only has inserted turns more. The latter share a rank.
        ranked, head, rank = {}, None, -1
        for state, (cost, old, tail, node) in sorted(paths.items(), key=lambda p: p[1][1:3]):
            if head is None or old != head[0] or not tail.startswith(head[1]):
                head, rank = (old, tail), rank + 1
            ranked[state] = (cost, rank, tail[len(head[1]):], node)
        self.paths = ranked

    def final(self) -> list[Node]:
        """Edits that all paths share, which leave the tree."""
        node, path = next(iter(self.paths.values()))[3], []
        while node is not self.root:
            path.append(node)
            node = node.before
        shared = []
        ends = {id(p[3]) for p in self.paths.values()}
        while path and self.root.uses == 1 and id(self.root) not in ends:
            self.root = path.pop()
            self.root.before = None
            shared.append(self.root)
        self.open = len(path)
        self.check_at = max(CHECK_EVERY, 2 * self.open)
        return shared

    def end(self) -> list[Node]:
        """All edits left of the cheapest path whose last turn is an assistant's, or that has no turn."""
        best = min((self.paths[s] for s in (EMPTY, ASSISTANT) if s in self.paths), key=lambda p: p[:3])
        node, left = best[3], []
        while node is not self.root:
            left.append(node)
            node = node.before
        return left[::-1]


def repaired_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Edits as rows of EDITS, from rows (conv_id, turn, role, text, fault) in the order of conversations and turns."""
    current, search, place = None, None, 0

    def described(nodes: list[Node]) -> Iterator[tuple]:
        nonlocal place
        for node in nodes:
            turn, given, text, fault = node.row or (None, None, "", None)
            role = given if node.edit in (KEEP, DELETE) else ROLES[node.state]
            cost = COST[node.edit] + (TRUNCATED_COST if fault == "truncated" and node.edit != DELETE else 0)
            yield current, place, node.edit, role, text, turn, given, fault, cost
            place += 1

    for conv_id, turn, role, text, fault in rows:
        if search is None or conv_id != current:
            if search:
                yield from described(search.end())
            current, search, place = conv_id, Repair(), 0
        yield from described(search.add((turn, role, text, fault), role, fault in ("blank", "duplicate"), fault == "truncated"))
    if search:
        yield from described(search.end())


def with_faults(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, fault): the first fault of every turn, or null.

    blank: no visible character; duplicate: role and text of an earlier turn; truncated: the last visible
    character ends no sentence. All rows of a conversation are in one partition.
    """
    def spoken(text: Column) -> Column:
        return F.rtrim(text, F.lit(" \t\n\x0b\f\r"))

    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    return turns.repartition("conv_id").select("*", F.when(spoken(F.col("text")) == "", "blank").when(again, "duplicate").when(
        ~F.substring(spoken(F.col("text")), -1, 1).isin(".", "!", "?"), "truncated").alias("fault"))


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest edits that repair every conversation of turns (conv_id, turn, role, text), one row for each.

    Repaired roles are user and assistant in turn, from a user to an assistant, after one system turn at most; or
    nothing. ``edit`` is K (keep), R (give the other of the two roles), D (delete; the only way for blank and duplicate
    turns) or I (insert a turn without text); ``role`` and ``text`` are the result, of a deleted turn what it was.
    Roles go by their first letter. Of equally cheap repairs, the one whose edits come first in
    the alphabet counts. Turns are read by number, those without one first, ties by role and text. Null roles and
    texts are empty; rows without a conv_id form one conversation. Other columns are ignored.

    A task reads its conversations as a stream, so none has to fit in memory.
    """
    def edits(batches):
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
        waiting, size = [], 0
        for row in repaired_rows(rows):
            waiting.append(row)
            size += len(row[4]) + 100
            if size > BATCH_CHARS:
                yield record_batch(waiting)
                waiting, size = [], 0
        if waiting:
            yield record_batch(waiting)

    names = [c.split()[0] for c in EDITS.split(", ")]
    kinds = [pa.int64() if c.endswith(" long") else pa.string() for c in EDITS.split(", ")]

    def record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    order = ["conv_id", "turn", "role", "text", F.col("fault").eqNullSafe("duplicate")]
    return with_faults(turns).sortWithinPartitions(*order).mapInArrow(edits, EDITS)


def summaries(edits: DataFrame) -> DataFrame:
    """One row per conversation from its edits: what was wrong, the cost, the edits' letters and a digest of the repaired text.

    ``gaps`` counts missing turn numbers between the first and the last, ``illegal`` neighbours whose roles may not follow each other.
    """
    def summed(batches):
        def row():
            gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
            return {"conv_id": current, "gaps": gaps, **faults, "illegal": illegal, "cost": cost, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

        started = False
        for batch in batches:
            done = []
            for conv_id, edit, role, text, turn, given, fault, own_cost in zip(*(c.to_pylist() for c in batch.columns)):
                if not started or conv_id != current:
                    if started:
                        done.append(row())
                    started, current, cost, illegal, last, audit, turns = True, conv_id, 0, 0, None, [], None
                    faults, digest, first = dict.fromkeys(("blank", "duplicate", "truncated"), 0), hashlib.sha256(), True
                audit.append(edit)
                cost += own_cost
                if fault:
                    faults[fault] += 1
                if edit != INSERT:
                    illegal += last is not None and last + given[:1] not in ("su", "ua", "au")
                    last = given[:1]
                    if turn is not None and (not turns or turn != turns[1]):  # first, last and number of different ones
                        turns = (turns[0] if turns else turn, turn, turns[2] + 1 if turns else 1)
                if edit != DELETE:
                    digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                    first = False
            if done:
                yield pa.RecordBatch.from_pylist(done)
        if started:
            yield pa.RecordBatch.from_pylist([row()])

    return edits.select("conv_id", "edit", "role", "text", "turn", "given_role", "fault", "cost", "place").repartition("conv_id").sortWithinPartitions(
        "conv_id", "place").drop("place").mapInArrow(
        summed, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
