"""Conversation repair against a search over all repairs, and by hand."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from tablewash.llm import conversation_repair as repair

TURN = "conv_id bigint, turn bigint, role string, text string"


def cheapest(roles, faults):
    """The least (cost, edits) of all repairs, by the cost of the edits alone."""
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, last = heapq.heappop(heap)
        if i == len(roles) and last in ("", "a"):
            return cost, edits
        if (i, last) in done:
            continue
        done.add((i, last))
        heapq.heappush(heap, (cost + 3, edits + "I", i, follows[last]))
        if i < len(roles):
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, last))
            if faults[i] not in "bd":
                left = 3 * (faults[i] == "t")
                heapq.heappush(heap, (cost + 3 + left, edits + "R", i + 1, follows[last]))
                if roles[i] == follows[last] or (roles[i], last) == ("s", ""):
                    heapq.heappush(heap, (cost + left, edits + "K", i + 1, roles[i]))


def test_search_finds_the_first_of_the_cheapest_repairs():
    rng = random.Random(1)
    for _ in range(5000):
        n = rng.randint(0, 10)
        roles, faults = "".join(rng.choices("suuaa x", k=n)), "".join(rng.choices("bdt-----", k=n))
        assert repair.cheapest_repair(roles, faults) == cheapest(roles, faults)


@pytest.mark.parametrize("roles", ["ua", "u", "s"])
def test_long_conversations(roles):
    n = 20_000
    cost, edits = repair.cheapest_repair((roles * n)[:n], "-" * n)
    assert cost == {"ua": 0, "u": 3 * n // 2, "s": 3 * (n - 2) + 4}[roles]
    assert sum(e != "I" for e in edits) == n


def by_hand(rows):
    """Every column of the report for one conversation's rows, which are in order."""
    seen, faults, roles = set(), "", "".join((role or " ")[0] for _, role, _ in rows)
    for _, role, text in rows:
        body = text.rstrip(" \t\n\v\f\r")
        faults += "b" if not body else "d" if (role, text) in seen else "-" if body[-1] in ".!?" else "t"
        seen.add((role, text))
    cost, audit = cheapest(roles, faults)
    lines, last, row = [], "", 0
    for edit in audit:
        if edit == "K":
            lines.append(f"{rows[row][1]}:{rows[row][2]}")
            last = roles[row]
        elif edit != "D":
            last = "a" if last == "u" else "u"
            lines.append({"u": "user", "a": "assistant"}[last] + ":" + (rows[row][2] if edit == "R" else ""))
        row += edit != "I"
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return (gaps, *(faults.count(f) for f in "bdt"), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_reports_equal_repairs_by_hand(spark):
    # Made-up turns with all kinds of damage.
    rng, talks = random.Random(2), {}
    texts = ["Yes.", "No", "é?\n", "", " \t", "Why!", "Well. ", "日本", "x" * 5000 + "."]
    for conv in range(150):
        rows = [(rng.choice([None, *range(12)]), rng.choice(["user", "assistant", "user", "assistant", "system", "", "tool"]), rng.choice(texts))
                for _ in range(rng.randint(1, 14))]
        talks[conv] = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2].encode()))
    rows = [(c, *r) for c, held in talks.items() for r in held]
    rng.shuffle(rows)
    turns = spark.createDataFrame([(*r, 1) for r in rows], TURN + ", place int").repartition(6)
    ids = spark.createDataFrame([(c,) for c in range(152)] + [(3,)], "conv_id bigint")
    found = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(turns, ids).collect()}
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == {c: by_hand(r) for c, r in talks.items()} | {150: nothing, 151: nothing}


def test_nulls_and_no_rows(spark):
    rows = [(None, None, None, None), (None, 3, "user", "Hi."), (None, 5, "assistant", "Hi.")]
    report = repair.repair_report(spark.createDataFrame(rows, TURN)).collect()
    assert [tuple(r)[:8] for r in report] == [(None, 1, 1, 0, 0, 1, 4, "DKK")]
    assert repair.repair_report(spark.createDataFrame([], TURN)).count() == 0
