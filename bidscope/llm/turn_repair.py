"""Repairs conversations whose turns were lost, repeated, emptied, cut off or given the wrong role.

A sound conversation has an optional system turn and then user and assistant in turn, the
assistant last. The cheapest repair is found by aligning the turns with each such sequence of
roles whose length can still beat the best repair so far. A table of edit costs is filled for
each one, only in the band that this best cost leaves reachable, and traced back to the edits.

Python sees only one letter and one fault per turn, never the texts.
"""

from __future__ import annotations

from functools import lru_cache
from math import inf

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHITE_SPACE = " \t\n\x0b\x0c\r"
STOPS = ".!?"
BLANK, DUPLICATE, TRUNCATED = "b", "d", "t"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What an unfinished turn adds to the cost unless it is deleted.
UNFINISHED = 5
ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: Turns aligned at once. Longer conversations are aligned stretch by stretch, which gives the
#: same result in time that grows with their length only.
STRETCH = 16


def _targets(last: str, length: int) -> list[str]:
    """Every way to go on for ``length`` turns after a turn of role ``last`` ('' at the start)."""
    roles = (("au" if last == "u" else "ua") * length)[:length]
    return [roles] if last or not length else [roles, "s" + roles[:-1]]


def align(roles: str, faults: str, target: str, limit: float, closing: bool) -> tuple[float, str]:
    """The cheapest edits that give the turns the roles of ``target``, and of these the first in text order.

    Costs above ``limit`` aren't followed up, and (inf, '') is returned if all are. Only a
    ``closing`` stretch may end with insertions; elsewhere they belong to the next stretch.
    """
    n, m = len(roles), len(target)

    def least(skipped: int) -> int:  # what it costs at least to shift the alignment so far
        return COST[INSERT] * skipped if skipped > 0 else -COST[DELETE] * skipped

    band = [d for d in range(-n, m + 1) if least(d) + least(m - n - d) <= limit]
    if not band:
        return inf, ""
    low, high = band[0], band[-1]

    def edits(i: int, j: int):
        """Edits at this point in text order: letter, cost, next point."""
        if i < n:
            yield DELETE, COST[DELETE], i + 1, j
        if j < m and target[j] != "s" and (i < n or closing):
            yield INSERT, COST[INSERT], i, j + 1
        if i < n and j < m and faults[i] not in (BLANK, DUPLICATE):
            extra = UNFINISHED if faults[i] == TRUNCATED else 0
            if roles[i] == target[j]:
                yield KEEP, COST[KEEP] + extra, i + 1, j + 1
            elif target[j] != "s":
                yield REROLE, COST[REROLE] + extra, i + 1, j + 1

    rest = {(n, m): 0.0}
    for i in range(n, -1, -1):
        for j in range(min(m, i + high), max(0, i + low) - 1, -1):
            if (i, j) != (n, m):
                rest[i, j] = min((cost + rest.get((k, l), inf) for _, cost, k, l in edits(i, j)), default=inf)
    total = rest.get((0, 0), inf)
    if total > limit or total == inf:
        return inf, ""
    i, j, audit = 0, 0, []
    while (i, j) != (n, m):
        letter, _, i, j = next(e for e in edits(i, j) if e[1] + rest.get((e[2], e[3]), inf) == rest[i, j])
        audit.append(letter)
    return total, "".join(audit)


@lru_cache(maxsize=100_000)
def repair(roles: str, faults: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of turns given by role initials and faults ('-' for none)."""
    best = {"": (0.0, "")}
    for start in range(0, max(len(roles), 1), STRETCH):
        part, flaws = roles[start : start + STRETCH], faults[start : start + STRETCH]
        closing = start + STRETCH >= len(roles)
        reached: dict[str, tuple[float, str]] = {}
        for last, (before, audit) in best.items():
            # Lengths near the number of turns first: they give a low cost to beat.
            for length in sorted(range(2 * len(part) + 2), key=lambda m: abs(m - len(part))):
                for target in _targets(last, length):
                    end = target[-1:] or last
                    if closing and end not in ("", "a"):
                        continue
                    known = min((v[0] for v in reached.values()), default=inf) if closing else reached.get(end, (inf,))[0]
                    cost, edits = align(part, flaws, target, known - before, closing)
                    if cost < inf:
                        reached[end] = min(reached.get(end, (inf, "")), (before + cost, audit + edits))
        best = reached
    cost, audit = min(best.values())
    return int(cost), audit


def repaired_turns(roles: str, audit: str) -> list[tuple[int | None, str | None]]:
    """What the edits leave: per turn the number of the old one (None: inserted) and its new role (None: kept)."""
    out: list[tuple[int | None, str | None]] = []
    at, last = 0, ""
    for edit in audit:
        if edit != DELETE:
            last = roles[at] if edit == KEEP else "a" if last == "u" else "u"
            out.append((None if edit == INSERT else at, None if edit == KEEP else ROLES[last]))
        at += edit != INSERT
    return out


KEPT = T.StructType([T.StructField("turn", T.IntegerType()), T.StructField("role", T.StringType())])
FOUND = T.StructType([T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType()), T.StructField("kept", T.ArrayType(KEPT))])


@F.pandas_udf(FOUND)
def _repairs(roles: pd.Series, faults: pd.Series) -> pd.DataFrame:
    found = [repair(r, f) for r, f in zip(roles, faults)]
    kept = [[{"turn": turn, "role": role} for turn, role in repaired_turns(r, audit)] for r, (_, audit) in zip(roles, found)]
    return pd.DataFrame({"cost": [cost for cost, _ in found], "audit": [audit for _, audit in found], "kept": kept})


def turn_fault(text: Column, earlier: Column) -> Column:
    """A turn's first fault: blank, a copy of an earlier turn (``earlier`` of them), or without a final stop."""
    said = F.rtrim(text, F.lit(WHITE_SPACE))
    return F.when(said == "", BLANK).when(earlier > 0, DUPLICATE).when(
        ~F.substring(said, -1, 1).isin(list(STOPS)), TRUNCATED).otherwise("-")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) to one row per conversation, repaired.

    Returns conv_id, gaps (missing turn numbers), the numbers of blank, duplicate and truncated
    turns and of illegal role changes, cost, audit (the edits' initials in order) and repaired
    (array of role and text). Turns are taken by number, NULL first, and turns with the same
    number by role and text. A NULL role or text counts as one space, so it is never kept as it
    is. Other columns are ignored, and an empty table gives no rows. A conversation is handled
    as one record, so its text has to fit into a task's memory.
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text")).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.withColumn("earlier", F.row_number().over(same) - 1).withColumn("fault", turn_fault(F.col("text"), F.col("earlier")))
    held = F.sort_array(F.collect_list(F.struct("turn", "role", "text", "earlier", "fault")))
    talks = rows.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1).alias("span"), held.alias("turns"),
        *[F.count_if(F.col("fault") == fault).alias(name) for fault, name in
          ((BLANK, "blank"), (DUPLICATE, "duplicate"), (TRUNCATED, "truncated"))])
    seen = F.size(F.array_distinct(F.array_compact("turns.turn")))
    # An empty role has no initial; like a foreign one, it fits nowhere.
    initials = F.array_join(F.transform("turns", lambda t: F.rpad(F.substring(t["role"], 1, 1), 1, " ")), "")
    talks = talks.withColumn("initials", initials).withColumn("found", _repairs("initials", F.array_join("turns.fault", "")))
    changes = F.transform(F.sequence(F.lit(1), F.length("initials")), lambda at: F.substring("initials", at, F.lit(2)))
    illegal = F.size(F.filter(changes, lambda pair: (F.length(pair) == 2) & ~pair.isin("su", "ua", "au")))

    def edited(kept: Column) -> Column:
        old = F.get("turns", kept["turn"])
        return F.struct(F.coalesce(kept["role"], old["role"]).alias("role"), F.coalesce(old["text"], F.lit("")).alias("text"))

    return talks.select(
        "conv_id", F.coalesce(F.col("span") - seen, F.lit(0)).cast("bigint").alias("gaps"), "blank", "duplicate", "truncated",
        illegal.cast("bigint").alias("illegal"), "found.cost", "found.audit", F.transform("found.kept", edited).alias("repaired"))
