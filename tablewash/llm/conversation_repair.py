"""Repair conversations whose turns were lost, blanked, repeated, cut off or given the wrong role.

A sound conversation may open with a system turn and then alternates between
user and assistant, who has the last word. The cheapest edits that restore
this are found by a branch-and-bound search over one letter per turn. Texts stay
in the cluster's tables and never enter the search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.functions.joins import join_totals
from tablewash.session import cut_lineage

BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
LEFT_TRUNCATED = 3
# The role that must follow each role; a conversation ends with nothing or an assistant's turn.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
FULL_ROLES = {"u": "user", "a": "assistant"}


class Edits(NamedTuple):
    """A sequence of edits as a chain from the last one back; beginnings are shared."""
    last: str
    before: Edits | None


def lower_bounds(roles: str, faults: str) -> list[dict[str, int]]:
    """What repairing the turns from each one on costs at least, by the role of the turn before them."""
    bounds = [{last: COSTS[INSERT] * missing for last, missing in (("", 0), ("s", 2), ("u", 1), ("a", 0))}]
    for role, fault in zip(reversed(roles), reversed(faults)):
        after = bounds[-1]
        gone = {last: COSTS[DELETE] + after[last] for last in NEXT}
        if fault not in (BLANK, DUPLICATE):
            left = LEFT_TRUNCATED if fault == TRUNCATED else 0
            for last, wanted in NEXT.items():
                kept = role == wanted or (role == "s" and not last)
                gone[last] = min(gone[last], left + (after[role] if kept else COSTS[REROLE] + after[wanted]))
        bounds.append({last: min(gone[last], COSTS[INSERT] + gone[wanted]) for last, wanted in NEXT.items()})
    return bounds[::-1]


def branches(roles: str, faults: str, i: int, last: str) -> Iterator[tuple[str, int, int, str]]:
    """The edits possible before turn ``i`` after a turn of role ``last``: edit, cost, next turn and last role."""
    wanted = NEXT[last]
    yield INSERT, COSTS[INSERT], i, wanted
    if i < len(roles):
        yield DELETE, COSTS[DELETE], i + 1, last
        if faults[i] not in (BLANK, DUPLICATE):
            left = LEFT_TRUNCATED if faults[i] == TRUNCATED else 0
            yield REROLE, COSTS[REROLE] + left, i + 1, wanted
            if roles[i] == wanted or (roles[i] == "s" and not last):
                yield KEEP, COSTS[KEEP] + left, i + 1, roles[i]


@lru_cache(maxsize=4096)
def cheapest_repair(roles: str, faults: str) -> tuple[int, str]:
    """The least cost of a sound conversation and its edits, the first in letter order among equals.

    ``roles`` holds the first letter of each turn's role and ``faults`` its
    fault. The search goes depth first over an explicit stack: the most promising
    edit first, then in letter order. The bounds drop beginnings that must end up
    dearer than the best repair known. The table of what was reached drops those
    that get to the same turn and role at no lower cost than an earlier one. When
    the stack is empty, no better repair is left.
    """
    bounds = lower_bounds(roles, faults)
    best: tuple[int, Edits | None] | None = None
    reached: dict[tuple[int, str], int] = {}
    stack = [(0, "", 0, None)]
    while stack:
        i, last, cost, edits = stack.pop()
        if (best and cost + bounds[i][last] > best[0]) or reached.get((i, last), cost + 1) <= cost:
            continue
        reached[i, last] = cost
        if i == len(roles) and last in COMPLETE:
            if best is None or cost < best[0]:
                best = cost, edits
            continue
        ahead = [(cost + extra + bounds[j][role], edit, j, role, cost + extra) for edit, extra, j, role in branches(roles, faults, i, last)]
        for _, edit, j, role, total in sorted(ahead, reverse=True):
            stack.append((j, role, total, Edits(edit, edits)))
    cost, edits = best
    letters = []
    while edits:
        letters.append(edits.last)
        edits = edits.before
    return cost, "".join(reversed(letters))


def repaired_places(roles: str, audit: str) -> tuple[list[int | None], list[str | None]]:
    """For each turn of the repaired conversation, the turn that it was (None: inserted) and its new role (None: as it was)."""
    places, new_roles, row, last = [], [], 0, ""
    for edit in audit:
        if edit != DELETE:
            last = roles[row] if edit == KEEP else NEXT[last]
            places.append(None if edit == INSERT else row)
            new_roles.append(None if edit == KEEP else FULL_ROLES[last])
        row += edit != INSERT
    return places, new_roles


def order_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns in order, as a stored table: ``conv_id``, ``turn``, ``role``, ``text`` and ``place``, which rises through the table.

    Turns without a number come first; those that share one follow by role and
    text. NULL roles and texts count as empty. Turns are dealt out by ranges, so a conversation of
    any length is sorted by many tasks.
    """
    order = ["conv_id", "turn", "role", "text"]
    named = turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).cast("bigint").alias("turn"),
                         F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    placed = named.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    return cut_lineage(placed, "ordered_turns")


def plan_repairs(ordered: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation of :func:`order_turns`.

    ``gaps`` counts turn numbers missing between the first and the last one.
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault: without a
    character, equal to an earlier turn in role and text, or without a closing mark.
    ``illegal`` counts neighbours whose roles may not follow each other. ``audit`` lists the edits that
    cost least (``K`` keep, ``R`` change the role, ``D`` delete, ``I`` insert), and
    ``repaired`` the places and new roles of the turns that result.
    Only two letters and a place of each turn come together in one task.
    """
    firsts = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when(~F.col("text").rlike(r"[^ \t-\r]"), BLANK).when(F.col("first").isNull(), DUPLICATE) \
        .when(~F.col("text").rlike(r"[.!?][ \t-\r]*\z"), TRUNCATED).otherwise(SOUND)
    initial = F.when(F.col("role") == "", " ").otherwise(F.substring("role", 1, 1))
    judged = ordered.join(firsts, "place", "left").select("conv_id", F.struct("place", "turn", initial.alias("initial"), fault.alias("fault")).alias("t"))
    numbers = F.filter("t.turn", lambda x: x.isNotNull())
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers)), F.lit(0))
    whole = judged.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.col("t.place").alias("places"), gaps.cast("bigint").alias("gaps"),
        F.array_join("t.initial", "").alias("roles"), F.array_join("t.fault", "").alias("faults"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = list(zip(batch["roles"].to_pylist(), batch["faults"].to_pylist()))
            found = [cheapest_repair(*c) for c in coded]
            kept = [repaired_places(roles, audit) for (roles, _), (_, audit) in zip(coded, found)]
            counts = {name: pa.array([faults.count(letter) for _, faults in coded], pa.int64())
                      for name, letter in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))}
            illegal = [sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:]))) for roles, _ in coded]
            yield pa.RecordBatch.from_pydict({
                "conv_id": batch["conv_id"], "places": batch["places"], "gaps": batch["gaps"], **counts,
                "illegal": pa.array(illegal, pa.int64()), "cost": pa.array([c for c, _ in found], pa.int64()),
                "audit": pa.array([a for _, a in found], pa.string()),
                "rows": pa.array([rows for rows, _ in kept], pa.list_(pa.int32())),
                "new_roles": pa.array([roles for _, roles in kept], pa.list_(pa.string()))})

    kind = ordered.schema["conv_id"].dataType.simpleString()
    planned = whole.mapInArrow(search, f"conv_id {kind}, places array<bigint>, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
                                       "illegal bigint, cost bigint, audit string, rows array<int>, new_roles array<string>")
    repaired = F.transform("rows", lambda row, i: F.struct(F.get("places", row).alias("place"), F.get("new_roles", i).alias("new_role")))
    return planned.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", repaired.alias("repaired"))


def repaired_turns(ordered: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: ``conv_id``, ``turn`` counted from 0, ``role`` and ``text``."""
    wanted = plans.select("conv_id", F.posexplode("repaired").alias("turn", "r")).select("conv_id", "turn", "r.place", "r.new_role")
    return wanted.join(ordered.select("place", "role", "text"), "place", "left").select(
        "conv_id", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, repair and a checksum of the repaired turns for each conversation.

    ``repaired_sha256`` is over lines of ``role:text``. Conversations of the table ``conversations``
    (``conv_id``) that have no turn left come with zeros and an empty repair. Repeated
    rows are duplicates to delete; an empty table gives no rows.
    """
    ordered = order_turns(turns)
    plans = cut_lineage(plan_repairs(ordered), "repairs")
    lines = repaired_turns(ordered, plans).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", F.concat("role", F.lit(":"), "text").alias("line")))).alias("turns"))
    sums = lines.select("conv_id", F.sha2(F.array_join("turns.line", "\n"), 256).alias("repaired_sha256"))
    report = join_totals(plans.drop("repaired"), sums, ["conv_id"], "left")
    if conversations is not None:
        report = join_totals(conversations.select("conv_id").distinct(), report, ["conv_id"], "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return report.select("conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
