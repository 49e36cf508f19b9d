"""Conversation repair against brute force.  All turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from vigie.llm import conversations
from vigie.llm.turn_lattice import TRUNCATED, UNUSABLE, WHOLE, cheapest_edits, turn_code

COMPLETE, BEGUN = re.compile(r"(s?(ua)+)?"), re.compile(r"s?(ua)*u?")


def search(turns: list[tuple[str, int]]) -> tuple[int, str, list[tuple[int | None, str]]]:
    """Cheapest first: cost, edits and (turn or None, role initial) of the repaired turns."""
    heap, seen = [(0, "", 0, "", [])], set()
    while True:
        cost, edits, at, roles, out = heapq.heappop(heap)
        if at == len(turns) and COMPLETE.fullmatch(roles):
            return cost, edits, out
        if (at, roles[-1:]) in seen:
            continue
        seen.add((at, roles[-1:]))
        steps = [("I", 5, at, role, None) for role in "ua"]
        if at < len(turns):
            initial, state = turns[at]
            steps.append(("D", 2, at + 1, "", None))
            if state != UNUSABLE:
                more = 5 if state == TRUNCATED else 0
                steps += [("K", more, at + 1, initial or "?", at)] + [("R", 1 + more, at + 1, role, at) for role in "ua"]
        for edit, price, then, role, source in steps:
            if BEGUN.fullmatch(roles + role):
                heapq.heappush(heap, (cost + price, edits + edit, then, roles + role, [*out, (source, role)] if role else out))


def expected(rows: list[tuple]) -> tuple:
    """Of one conversation's (turn, role, text)."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
    counts, seen, turns = [0, 0, 0], set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        fault = 0 if not words else 1 if (role, text) in seen else 2 if words[-1] not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            counts[fault] += 1
        turns.append((role[:1], UNUSABLE if fault in (0, 1) else TRUNCATED if fault == 2 else WHOLE))
    numbers = {t for t, *_ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, edits, out = search(turns)
    lines, kept = [], [e for e in edits if e != "D"]
    for edit, (source, role) in zip(kept, out, strict=True):
        name = rows[source][1] if edit == "K" else {"u": "user", "a": "assistant"}[role]
        lines.append(f"{name}:{rows[source][2] if source is not None else ''}")
    return gaps, *counts, illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_auction_finds_the_cheapest_edits():
    rng = random.Random(2)
    for _ in range(1500):
        turns = [(rng.choice("uauauas?"), rng.choice([WHOLE, WHOLE, WHOLE, TRUNCATED, UNUSABLE])) for _ in range(rng.randint(0, 40))]
        assert cheapest_edits(bytes(turn_code(*t) for t in turns)) == search(turns)[:2]


def test_long_conversations_take_linear_time():
    codes = bytes(turn_code(role, WHOLE) for role in "sua" + "ua" * 20_000 + "uu")
    assert cheapest_edits(codes) == (1, "K" * 40_004 + "R")


@pytest.fixture(scope="module")
def made_up_conversations() -> dict[int | None, list[tuple]]:
    rng = random.Random(4)
    texts = ["Yes.", "No!", "Well, it depends", "", " \n", None, "Why?  ", "A long answer. " * 400, "é.", "Fine. "]
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None, "User"]
    found = {
        conv: [(rng.choice([None, *range(n)] if n % 3 else range(n)), rng.choice(roles), rng.choice(texts)) for _ in range(n)]
        for conv, n in ((conv, rng.randint(1, 12)) for conv in range(150))
    }
    found[500] = [(i, ["user", "assistant"][i % 2], f"Line {i % 90}.") for i in range(700)]
    found[501] = [(3, "user", "Same.")] * 50  # repeated rows
    found[None] = [(0, "system", "Be kind."), (1, "user", "Hello.")]
    return found


def test_report_equals_brute_force(spark, made_up_conversations):
    rows = [(conv, *turn, "clash", 1) for conv, turns in made_up_conversations.items() for turn in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string, first_turn int").repartition(6)
    ids = spark.createDataFrame([(conv,) for conv in [*made_up_conversations, 999]], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(table, ids).collect()}
    assert found.pop(999) == (*[0] * 6, "", hashlib.sha256(b"").hexdigest())
    assert found == {conv: expected(turns) for conv, turns in made_up_conversations.items()}


def test_repaired_turns(spark):
    table = spark.createDataFrame(
        [("a", 1, "user", "Hi."), ("a", 2, "user", "Hello."), ("a", 4, "assistant", ""), ("b", 1, "system", "Be kind.")],
        "conv_id string, turn int, role string, text string",
    )
    plans = conversations.plan_repairs(table)
    assert {r.conv_id: (r.audit, r.cost, r.gaps) for r in plans.collect()} == {"a": ("KRD", 3, 1), "b": ("D", 2, 0)}
    repaired = [tuple(r) for r in conversations.apply_repairs(table, plans).collect()]
    assert repaired == [("a", 0, "user", "Hi.", "K"), ("a", 1, "assistant", "Hello.", "R")]


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair_report(empty, empty).count() == 0
    assert conversations.apply_repairs(empty, conversations.plan_repairs(empty)).count() == 0
