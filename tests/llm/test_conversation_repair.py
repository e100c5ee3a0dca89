"""Conversation repair against trying all edits. All chat turns are made up."""

import hashlib
import random
import re

import pytest

from skillscope.llm import conversation_repair
from skillscope.llm.conversation_repair import Repair

RIGHT = re.compile(r"(s?(ua)+)?$")


def cheapest_by_trial(turns):
    """(cost, edits) of the best repair of turns (role, must go, truncated), by trying every edit."""
    best = (4 * len(turns), "D" * len(turns))

    def go(at, roles, cost, edits, inserted):
        nonlocal best
        if cost > best[0]:
            return
        if at == len(turns) and RIGHT.match(roles):
            best = min(best, (cost, edits))
        if inserted < 2:
            for role in "ua":
                go(at, roles + role, cost + 3, edits + "I", inserted + 1)
        if at < len(turns):
            role, must_go, truncated = turns[at]
            go(at + 1, roles, cost + 4, edits + "D", 0)
            if not must_go:
                go(at + 1, roles + (role[:1] or "-"), cost + 3 * truncated, edits + "K", 0)
                for new in "ua":
                    go(at + 1, roles + new, cost + 3 + 3 * truncated, edits + "R", 0)

    go(0, "", 0, "", 0)
    return best


@pytest.mark.parametrize("check_every", [1, 32])
def test_repair_is_the_cheapest_and_first_in_order(monkeypatch, check_every):
    monkeypatch.setattr(conversation_repair, "CHECK_EVERY", check_every)
    rng = random.Random(1)
    for _ in range(150):
        turns = [(rng.choice(["user", "assistant", "system", "x", ""]), rng.random() < 0.15, rng.random() < 0.2) for _ in range(rng.randrange(5))]
        search = Repair()
        edits = [node for role, must_go, truncated in turns for node in search.add((), role, must_go, truncated)] + search.end()
        assert "".join(node.edit for node in edits) == cheapest_by_trial(turns)[1]


def test_edits_leave_memory_once_they_are_final():
    search, final = Repair(), 0
    for i in range(5000):
        final += len(search.add((), ("user", "assistant")[i % 2], False, i % 7 == 0))
        assert search.open <= conversation_repair.CHECK_EVERY
    assert final + len(search.end()) == 5000


def test_conversations_are_repaired_and_summed_up(spark):
    turns = [
        (1, 0, "system", "Be short."), (1, 1, "user", "Hi there!"), (1, 3, "assistant", "Hello."),  # turn 2 is missing
        (2, 0, "user", "A question?"), (2, 1, "user", "A question?"), (2, 2, "assistant", "An answer without end"),
        (3, None, None, None), (3, 0, "user", " \n"), (4, 0, "assistant", "x" * 300_000 + "."), (4, 0, "assistant", "x" * 300_000 + "."),
    ]
    rows = spark.createDataFrame([(*t, "mine", 1) for t in turns], "conv_id long, turn long, role string, text string, edit string, place int")
    edits = conversation_repair.repair(rows)
    assert [(r["edit"], r["role"], r["text"]) for r in edits.where("conv_id = 2").orderBy("place").collect()] == [
        ("K", "user", "A question?"), ("D", "user", "A question?"), ("K", "assistant", "An answer without end")]

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert sorted(map(tuple, conversation_repair.summaries(edits).collect())) == [
        (1, 1, 0, 0, 0, 0, 0, "KKK", digest("system:Be short.", "user:Hi there!", "assistant:Hello.")),
        (2, 0, 0, 1, 1, 1, 7, "KDK", digest("user:A question?", "assistant:An answer without end")),
        (3, 0, 2, 0, 0, 1, 8, "DD", digest()),
        (4, 0, 0, 1, 0, 1, 7, "IKD", digest("user:", "assistant:" + "x" * 300_000 + ".")),
    ]
    assert conversation_repair.summaries(conversation_repair.repair(rows.limit(0))).collect() == []
