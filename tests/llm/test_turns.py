"""Repair of conversations against a search over all edits.  All messages are made up
for the test, faults included."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from reelgraph.llm.ordered import digests
from reelgraph.llm.turns import cheapest_edits, plan_repairs, repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string, one string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def _search(rows):
    """The cheapest edits by best-first search: (cost, edits, repaired messages)."""
    heap, seen, found = [(0, "", 0, "", ())], set(), []
    while heap:
        cost, edits, at, state, out = heapq.heappop(heap)
        if (at, state) in seen:
            continue
        seen.add((at, state))
        if at == len(rows) and state in ("", "a"):
            found.append((cost, edits, out))
        other = [r for r in NEXT[state] if r != "s"]
        for r in other:
            heapq.heappush(heap, (cost + 3, edits + "I", at, r, (*out, (NAMES[r], ""))))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, state, out))
            extra = 3 * (fault == 1)
            if fault < 2:
                if role[:1] and role[:1] in NEXT[state]:
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, role[:1], (*out, (role, text))))
                for r in other:
                    heapq.heappush(heap, (cost + extra + 3, edits + "R", at + 1, r, (*out, (NAMES[r], text))))
    return min(found)


def test_edits_against_a_search():
    drawn = random.Random(5)
    for _ in range(400):
        rows = [(drawn.choice(["system", "user", "assistant", "tool"]), "x", drawn.choice([0, 0, 0, 1, 2]))
                for _ in range(drawn.randrange(12))]
        codes = bytes("suat".index(role[0]) + 4 * fault for role, _, fault in rows)
        assert cheapest_edits(codes) == _search(rows)[:2]


def _rows():
    drawn = random.Random(8)
    texts = ["Hello there.", "And then", "", " \n", None, "Fine!", "x" * 30_000, "Why?", "é "]
    rows = []
    for conv in range(40):
        for turn in range(drawn.randrange(1, 14)):
            role = drawn.choice(["system", "user", "user", "assistant", "assistant", None])
            rows.append((conv, None if turn == 0 and conv % 5 == 0 else turn * drawn.choice([1, 1, 2]), role, drawn.choice(texts)))
    rows += [(50, 1, "user", "Hi."), (50, 1, "user", "Hi.")] + [(51, None, "user", "Only.")]
    return rows


def test_conversations_with_faults(spark):
    rows = _rows()
    # Messages of one turn have no order of their own: keep one of each turn, or copies.
    rows = list({(r[0], r[1]): r for r in rows}.values()) + rows[-3:-2]
    table = spark.createDataFrame([(*r, "clashing", "names") for r in rows], SCHEMA)
    plans = plan_repairs(table).checkpoint()
    made = repair(table, plans).selectExpr("conv_id", "concat(role, ':', text) as line")
    hashes = {r.conv_id: r.line_sha256 for r in digests(made, "conv_id", "line", between="\n").collect()}
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    for conv in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0))
        turns = [r[1] for r in own if r[1] is not None]
        seen, faulty, counts = set(), [], [0, 0, 0]
        for _, _, role, text in own:
            role, text = role or "", text or ""
            solid = text.strip(" \t\n\v\f\r")
            kind = 0 if not solid else 1 if (role, text) in seen else 2 if solid[-1] not in ".!?" else None
            seen.add((role, text))
            if kind is not None:
                counts[kind] += 1
            faulty.append((role, text, {None: 0, 2: 1}.get(kind, 2)))
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(faulty, faulty[1:]))
        cost, edits, out = _search(faulty)
        gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
        assert found[conv] == (gaps, *counts, illegal, cost, edits)
        text = "\n".join(f"{role}:{text}" for role, text in out)
        assert hashes.get(conv, hashlib.sha256(b"").hexdigest()) == hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("partitions", [1, 7])
def test_repeated_rows_do_not_depend_on_partitions(spark, partitions):
    table = spark.createDataFrame([(*r, "", "") for r in _rows()], SCHEMA).repartition(partitions)
    expected = plan_repairs(spark.createDataFrame([(*r, "", "") for r in _rows()], SCHEMA)).collect()
    assert sorted(map(tuple, plan_repairs(table).collect())) == sorted(map(tuple, expected))


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    plans = plan_repairs(empty)
    assert plans.count() == 0
    assert repair(empty, plans).count() == 0
