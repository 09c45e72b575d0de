"""Repair of conversations against an exhaustive search, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from clickflow.llm import conversation_repair
from clickflow.llm.conversation_repair import cheapest_repair, conversation_hashes, repair_plans, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest_by_search(rows: list[tuple[str, str | None]]) -> tuple[int, str, list[str | None]]:
    """The least (cost, audit) over all sequences of edits, found by trying them in that order."""
    waiting, count = [(0, "", 0, "", ())], 0
    while True:
        cost, audit, at, roles, out = heapq.heappop(waiting)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(out)
        count += 1
        options = [(3, "I", 0, r) for r in "ua"]
        if at < len(rows):
            role, fault = rows[at]
            options.append((4, "D", 1, ""))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                options += [(extra, "K", 1, role[:1] or "-"), (3 + extra, "R", 1, "u"), (3 + extra, "R", 1, "a")]
        for price, edit, used, r in options:
            if re.fullmatch("s?(ua)*u?", roles + r):
                heapq.heappush(waiting, (cost + price, audit + edit, at + used, roles + r, (*out, *[(at if used else None, r)] * bool(r))))


def checked(rows: list[tuple]) -> list[tuple[str, str | None]]:
    """Role and fault of each turn of a conversation."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, out = set(), []
    for _, role, text in rows:
        said = text.rstrip(" \t\n\x0b\f\r")
        out.append((role, "blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated", text))
        seen.add((role, text))
    return out


@pytest.fixture(scope="module")
def conversations():
    draw = random.Random(12)
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool", ""]
    texts = ["Hello.", "Yes!", "and then", "", None, " \n", "Fine?  ", "No"]
    rows = [(c, draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts)) for c in range(60) for _ in range(c % 7)]
    return [*rows, *[(None, k, "user", "Hi.") for k in (1, 1, 4)]]


def test_repairs_are_the_cheapest(spark, conversations):
    frame = spark.createDataFrame(conversations, SCHEMA)
    plans = repair_plans(frame)
    hashes = {r["conv_id"]: r["sha256"] for r in conversation_hashes(repaired_turns(frame, plans)).collect()}
    got = {r["conv_id"]: r for r in plans.collect()}
    assert set(got) == {c for c, *_ in conversations}
    for conv_id, row in got.items():
        own = [r[1:] for r in conversations if r[0] == conv_id]
        rows = checked(own)
        cost, audit, out = cheapest_by_search([r[:2] for r in rows])
        assert (row["cost"], row["audit"]) == (cost, audit)
        faults = [f for _, f, _ in rows]
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows[:-1], rows[1:], strict=True))
        turns = {t for t, *_ in own if t is not None}
        assert row["gaps"] == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        names = {"u": "user", "a": "assistant"}
        edits = [e for e in audit if e != "D"]
        lines = [f"{rows[k][0] if e == 'K' else names[r]}:{'' if k is None else rows[k][2]}" for (k, r), e in zip(out, edits, strict=True)]
        assert hashes.get(conv_id) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


def test_long_conversations_are_parsed_in_spans(spark, monkeypatch):
    draw = random.Random(3)
    turns = "".join(draw.choices("suaxUA-", weights=[1, 9, 9, 1, 2, 2, 2], k=300))
    assert cheapest_repair([turns]) == cheapest_repair([turns[:7], turns[7:100], turns[100:]])
    rows = [(5, k, draw.choice(["user", "assistant"]), f"Line {k}.") for k in range(50)]
    frame = spark.createDataFrame(rows, SCHEMA)
    whole = repair_plans(frame).first()
    monkeypatch.setattr(conversation_repair, "SPAN", 8)
    assert repair_plans(frame).first() == whole


def test_no_conversations_need_no_repair(spark):
    frame = spark.createDataFrame([], SCHEMA)
    plans = repair_plans(frame)
    assert plans.count() == repaired_turns(frame, plans).count() == conversation_hashes(repaired_turns(frame, plans)).count() == 0
