"""Repair of conversations against trying all edits. The turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from vidlytics.llm.conversations import inspect_conversations, repair_conversations, repair_digests

SOUND = re.compile(r"(s?(ua)+)?")
ROLES = {"u": "user", "a": "assistant"}
BLANK = " \t\n\x0b\x0c\r"


def cheapest(turns):
    """Least (cost, audit) and the repaired turns of up to five turns, by trying every edit of each."""
    best = None

    def extend(i, cost, audit, kept, spare):
        nonlocal best
        if best and cost > best[0]:
            return
        if i == len(turns) and SOUND.fullmatch("".join(r[:1] for r, _ in kept)) and (best is None or (cost, audit) < best[:2]):
            best = (cost, audit, kept)
        if spare:
            for role in ROLES.values():
                extend(i, cost + 2, audit + "I", [*kept, (role, "")], spare - 1)
        if i < len(turns):
            role, text, fault = turns[i]
            if fault in ("", "truncated"):
                more = fault == "truncated"
                extend(i + 1, cost + more, audit + "K", [*kept, (role, text)], spare)
                for new in ROLES.values():
                    extend(i + 1, cost + more + 2, audit + "R", [*kept, (new, text)], spare)
            extend(i + 1, cost + 3, audit + "D", kept, spare)

    extend(0, 0, "", [], 3)
    return best


def expected(rows):
    """The report of one conversation and its repaired turns."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).digest()))
    seen, turns = set(), []
    for _, role, text in rows:
        bare = text.rstrip(BLANK)
        turns.append((role, text, "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""))
        seen.add((role, text))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    cost, audit, kept = cheapest(turns)
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in kept).encode()).hexdigest()
    faults = [t[2] for t in turns]
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, digest), kept


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    out = []
    for conv in range(250):
        for turn in range(rng.randrange(1, 6)):
            number = rng.choice([turn, turn, turn, turn + 3, None])
            out.append((conv, number, rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]), rng.choice(["Yes.", "No!", "why", " \n", None, "", "Well?\n ", f"Fine {turn}."])))
    return [*out, (None, 1, "user", "Is it?"), (None, 2, "assistant", "It is."), (900, 1, "user", "x" * 300_000)]


@pytest.mark.parametrize("segment", [1000, 2])
def test_repairs_are_the_cheapest(spark, rows, segment):
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, audit string, shard int")
    grouped = defaultdict(list)
    for conv, *rest in rows:
        grouped[conv].append(rest)
    want = {conv: expected(r) for conv, r in grouped.items()}
    reports = inspect_conversations(turns, segment)
    assert {r[0]: tuple(r[1:]) for r in repair_digests(turns, reports).collect()} == {conv: w[0] for conv, w in want.items()}
    repaired = defaultdict(list)
    for r in sorted(repair_conversations(turns, reports).collect(), key=lambda r: r.turn):
        assert r.turn == len(repaired[r.conv_id])
        repaired[r.conv_id].append((r.role, r.text))
    assert repaired == {conv: w[1] for conv, w in want.items() if w[1]}


def test_one_long_conversation_spans_tasks(spark):
    """A conversation cut by many partitions and segments gives the sum of its parts."""
    turns = spark.range(30_000).selectExpr("7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, if(id % 100 = 0, '', '.')) AS text")
    report = inspect_conversations(turns.repartition(16)).first()
    assert tuple(report)[:7] == (7, 0, 0, 0, 300, 0, 300) and report.audit == "K" * 30_000


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_digests(turns, inspect_conversations(turns)).count() == 0
