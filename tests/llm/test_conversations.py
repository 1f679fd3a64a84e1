"""Conversation repair against a search over all edits. All turns are made up for these tests."""

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from obsmart.llm import conversations

BLANKS = " \t\n\x0b\x0c\r"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns, faults):
    """Cost, audit and lines of the best repair, by a search in order of cost and audit."""
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, state, lines = heapq.heappop(queue)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns) and state in ("", "a"):
            return cost, audit, lines
        options = [(3, "I", at, x, (f"{NAMES[x]}:",)) for x in FOLLOWS[state] if x in NAMES]
        if at < len(turns):
            options.append((4, "D", at + 1, state, ()))
            _, role, text = turns[at]
            stays = 3 * (faults[at] == "truncated")
            for x in FOLLOWS[state] if faults[at] not in ("blank", "duplicate") else "":
                if role[:1] == x:
                    options.append((stays, "K", at + 1, x, (f"{role}:{text}",)))
                elif x in NAMES:
                    options.append((stays + 3, "R", at + 1, x, (f"{NAMES[x]}:{text}",)))
        for more, edit, place, then, line in options:
            heapq.heappush(queue, (cost + more, audit + edit, place, then, lines + line))


def expected_reports(rows):
    by_conversation = {}
    for conversation, turn, role, text in rows:
        by_conversation.setdefault(conversation, []).append((turn, role or "", text or ""))
    for conversation, turns in by_conversation.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.sha256(t[2].encode()).hexdigest()))
        faults = []
        for i, (_, role, text) in enumerate(turns):
            said = text.rstrip(BLANKS)
            repeated = (role, text) in [t[1:] for t in turns[:i]]
            faults.append("blank" if not said else "duplicate" if repeated else "" if said[-1] in ".!?" else "truncated")
        numbers = {t[0] for t in turns if t[0] is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
        cost, audit, lines = cheapest(turns, faults)
        counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        yield (conversation, gaps, *counts, illegal, cost, audit), list(lines)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    said = ["Yes.", "No!", "Well", "", " \n", None, "Why? \t", "Böse\u0085", "Yes. "]
    found = []
    for conversation in [*range(300), None]:
        for turn in range(rng.randrange(1, 9)):
            number = None if rng.random() < 0.05 else turn * rng.choice([1, 1, 1, 2])
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
            found.append((conversation, number, role, rng.choice(said)))
    return found + [(1000, i, ("user", "assistant")[i % 2], f"{i}.") for i in range(3000)]


def test_repairs_match_a_search(spark, rows):
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    table = table.withColumn("letter", F.lit(1)).withColumn("audit", F.lit("x")).repartition(5)
    expected = dict(expected_reports(rows[:-3000]))  # without the long conversation, which needs no edit
    reports = conversations.diagnose(table)
    found = {tuple(r) for r in reports.collect()}
    assert found == set(expected) | {(1000, 0, 0, 0, 0, 0, 0, "K" * 3000)}
    lines = {}
    repaired = conversations.repair(table, reports).orderBy("conv_id", "place").collect()
    for row in repaired:
        lines.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
        if row.transcript_sha256:
            assert row.transcript_sha256 == hashlib.sha256("\n".join(lines[row.conv_id]).encode()).hexdigest()
    assert {k: v for k, v in lines.items() if k != 1000} == {r[0]: v for r, v in expected.items() if v}


def test_no_conversations(spark, rows):
    empty = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    reports = conversations.diagnose(empty)
    assert reports.count() == conversations.repair(empty, reports).count() == 0
    assert reports.schema["conv_id"].dataType.simpleString() == "string"
