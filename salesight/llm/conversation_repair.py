"""Repair of chat transcripts by the fewest edits that make their turns alternate.

A sound conversation is empty or reads: an optional system turn, then pairs of a user and
an assistant turn. Its roles' initials are thus one of the strings "", "ua", "sua", "uaua",
"suaua" and so on. Each conversation is aligned to every such string that could still be
the cheapest, nearest length first (Wagner-Fischer); the best cost so far bounds the
strings worth a look and the band of the table around its diagonal (Ukkonen).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

BLANKS = " \t\n\v\f\r"
#: What each edit costs. A cut-off turn that stays costs ``CUT_OFF`` more.
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
#: Conversations of more turns are aligned to all lengths at once.
LONG = 60
ROLES = {"u": "user", "a": "assistant"}

SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired array<struct<role: string, text: string>>")

# A turn as the alignment sees it: the initial of its role, and its fault.
SOUND, TRUNCATED, REFUSED = 0, 1, 2
Turn = tuple[str, int]


def keep_cost(turn: Turn, wanted: str) -> int | None:
    """Cost of a turn in the place of role ``wanted``; None if it can't stand there."""
    initial, fault = turn
    if fault == REFUSED or (wanted == "s" and initial != "s"):
        return None
    return (initial != wanted) * REROLE + (fault == TRUNCATED) * CUT_OFF


def length_cost(extra: int) -> int:
    """The least cost of a repair that ends with ``extra`` turns more than before."""
    return extra * INSERT if extra >= 0 else -extra * DELETE


def align(turns: tuple[Turn, ...], target: str, limit: int) -> tuple[int, str] | None:
    """Cheapest edits that turn the roles into ``target``, if they cost ``limit`` at most.

    Returns their cost and their initials (Delete, Insert, Keep, Rerole); of equally cheap
    ones, the least string. Cells off the band lie on no path within the limit.
    """
    n, m = len(turns), len(target)
    # Each step away from the straight way to the target's length has to be taken back.
    slack = (limit - length_cost(m - n)) // (DELETE + INSERT)
    if slack < 0:
        return None
    low, high = min(0, m - n) - slack, max(0, m - n) + slack
    never = limit + 1
    # rest[i][j]: cost of making target[j:] of turns[i:].
    rest = [dict() for _ in range(n + 1)]
    for i in range(n, -1, -1):
        row, below = rest[i], rest[i + 1] if i < n else {}
        for j in range(min(m, i + high), max(0, i + low) - 1, -1):
            best = 0 if i == n and j == m else never
            if i < n:
                best = min(best, below.get(j, never) + DELETE)
            if j < m and target[j] != "s":
                best = min(best, row.get(j + 1, never) + INSERT)
            if i < n and j < m and (kept := keep_cost(turns[i], target[j])) is not None:
                best = min(best, below.get(j + 1, never) + kept)
            row[j] = best
    cost = rest[0].get(0, never)
    if cost > limit:
        return None
    # Different edits have different letters, so the least letter at each step gives the least string.
    audit, i, j = [], 0, 0
    while i < n or j < m:
        left = rest[i][j]
        if i < n and rest[i + 1].get(j, never) + DELETE == left:
            audit.append("D")
            i += 1
        elif j < m and target[j] != "s" and rest[i].get(j + 1, never) + INSERT == left:
            audit.append("I")
            j += 1
        else:
            audit.append("K" if turns[i][0] == target[j] else "R")
            i, j = i + 1, j + 1
    return cost, "".join(audit)


def target_of(length: int) -> str:
    """The roles of a sound conversation of that many turns; one turn alone is none."""
    return "s" * (length % 2) + "ua" * (length // 2)


@lru_cache(maxsize=50_000)
def cheapest_edits(turns: tuple[Turn, ...]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits over sound conversations of all lengths."""
    n = len(turns)
    best = (n * DELETE, "D" * n)
    # Longer ones cost more than deleting every turn.
    for length in sorted(range(2, 3 * n + 1), key=lambda m: length_cost(m - n)):
        if length_cost(length - n) > best[0]:
            break
        found = align(turns, target_of(length), best[0])
        best = min(best, found or best)
    return best


def cheapest_edits_of_long(turns: list[Turn]) -> tuple[int, str]:
    """The same as ``cheapest_edits`` in time and memory that grow with the turns alone.

    What is left of a target depends on its length only through the next role, so the
    columns of all targets fold into four: before the start, after a system turn, after a
    user turn and after a whole pair.
    """
    start, system, user, pair = range(4)
    after = {start: {"s": system, "u": user}, system: {"u": user}, user: {"a": pair}, pair: {"u": user}}
    rest = [(0, 2 * INSERT, INSERT, 0)]
    for turn in reversed(turns):
        below = rest[-1]
        row = [min([below[state] + DELETE] + [below[then] + kept for role, then in after[state].items()
                                             if (kept := keep_cost(turn, role)) is not None]) for state in range(4)]
        # An insertion stays at the same turn; two in a row lead back to the same needs.
        for _ in range(2):
            row = [min(row[state], row[user if state != user else pair] + INSERT) for state in range(4)]
        rest.append(tuple(row))
    rest.reverse()
    audit, i, state = [], 0, start
    while i < len(turns) or rest[i][state]:
        left = rest[i][state]
        inserted = user if state != user else pair
        if i < len(turns) and rest[i + 1][state] + DELETE == left:
            audit.append("D")
            i += 1
        elif rest[i][inserted] + INSERT == left:
            audit.append("I")
            state = inserted
        else:
            role = min((r for r in after[state] if keep_cost(turns[i], r) is not None
                        and rest[i + 1][after[state][r]] + keep_cost(turns[i], r) == left),
                       key=lambda r: r != turns[i][0])
            audit.append("K" if role == turns[i][0] else "R")
            i, state = i + 1, after[state][role]
    return rest[0][start], "".join(audit)


def repaired_turns(rows: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The conversation after the edits of ``audit``; inserted turns have no text."""
    target = target_of(len(audit) - audit.count("D"))
    out, left = [], iter(rows)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)
        if edit != "D":
            out.append({"role": role if edit == "K" else ROLES[target[len(out)]], "text": text})
    return out


def repair(conv_id: int | None, numbers: list[int | None], rows: list[tuple[str, str]]) -> dict:
    """One conversation's faults, its cheapest edits and what they make of it."""
    turns, seen, faults = [], set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in rows:
        said = text.rstrip(BLANKS)
        fault = ("blank" if not said else "duplicate" if (role, text) in seen
                 else "truncated" if said[-1] not in ".!?" else None)
        if fault:
            faults[fault] += 1
        seen.add((role, text))
        turns.append((role[:1], SOUND if not fault else TRUNCATED if fault == "truncated" else REFUSED))
    cost, audit = cheapest_edits(tuple(turns)) if len(turns) <= LONG else cheapest_edits_of_long(turns)
    known = {number for number in numbers if number is not None}
    return {"conv_id": conv_id, "gaps": max(known) - min(known) + 1 - len(known) if known else 0, **faults,
            "illegal": sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
            "cost": cost, "audit": audit, "repaired": repaired_turns(rows, audit)}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and repaired turns of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns go by number, those without one first, equal numbers by role and text. A null
    role or text counts as empty; turns with a null ``conv_id`` form one conversation.

    Returns per conversation: ``gaps`` (turn numbers missing between its first and last),
    turns that are ``blank``, a ``duplicate`` of an earlier one or ``truncated`` (no mark at
    their end; the first fault counts), ``illegal`` (neighbours whose roles may not follow
    each other), the ``cost`` and ``audit`` of the edits, and the ``repaired`` turns. Blank
    and duplicate turns are always deleted. An empty table gives no rows.

    Spark sorts the turns, so a task holds one conversation at a time.
    """
    arrow = pa.schema([(name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal",
                                                       "cost")]
                      + [("audit", pa.string()),
                         ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        held, numbers, rows = (), [], []
        for batch in batches:
            for conv_id, number, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if held != (conv_id,):
                    if rows:
                        yield repair(*held, numbers, rows)
                    held, numbers, rows = (conv_id,), [], []
                numbers.append(number)
                rows.append((role or "", text or ""))
        if rows:
            yield repair(*held, numbers, rows)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, size = [], 0
        for conversation in conversations(batches):
            done.append(conversation)
            size += sum(len(turn["text"]) for turn in conversation["repaired"])
            if len(done) >= 2000 or size > 4_000_000:
                yield pa.RecordBatch.from_pylist(done, arrow)
                done, size = [], 0
        if done:
            yield pa.RecordBatch.from_pylist(done, arrow)

    ordered = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(work, SCHEMA)
