"""Conversation repair against a search over all edit strings, and on odd rows. All turns are made up."""

import random
import re

import pytest

from salesight.llm.conversation_repair import (REFUSED, TRUNCATED, cheapest_edits, cheapest_edits_of_long,
                                               repair_conversations)

SCHEMA = "conv_id long, turn long, role string, text string"


def searched(turns):
    """The cheapest edits, by trying them all."""
    best = [(3 * len(turns), "D" * len(turns))]

    def go(i, roles, cost, audit):
        if cost > best[0][0]:
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best[0] = min(best[0], (cost, audit))
        if i < len(turns):
            go(i + 1, roles, cost + 3, audit + "D")
            initial, fault = turns[i]
            if fault != REFUSED:
                stays = cost + (fault == TRUNCATED)
                go(i + 1, roles + (initial or "?"), stays, audit + "K")
                for role in "ua":
                    go(i + 1, roles + role, stays + 2, audit + "R")
        for role in "ua":
            go(i, roles + role, cost + 2, audit + "I")

    go(0, "", 0, "")
    return best[0]


def test_edits_are_the_cheapest_and_least():
    draw = random.Random(5)
    for _ in range(300):
        turns = tuple((draw.choice(["s", "u", "u", "a", "a", "", "x"]), draw.choice([0, 0, 0, TRUNCATED, REFUSED]))
                      for _ in range(draw.randrange(5)))
        assert searched(turns) == cheapest_edits(turns) == cheapest_edits_of_long(list(turns))


def test_long_conversations_follow_the_same_rule():
    draw = random.Random(6)
    turns = tuple((draw.choice("usaua"), draw.choice([0, 0, 0, 0, TRUNCATED, REFUSED])) for _ in range(60))
    assert cheapest_edits(turns) == cheapest_edits_of_long(list(turns))


def test_faults_gaps_and_repaired_turns(spark):
    turns = spark.createDataFrame([
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 1, "user", "Hello."), (1, 4, "assistant", "Hi"),
        (2, None, "assistant", "Yes."), (3, 7, None, None), (None, 1, "user", "A?"), (None, 2, "assistant", "B!"),
    ], SCHEMA).selectExpr("*", "1 as cost", "'x' as audit")
    found = {row["conv_id"]: row for row in repair_conversations(turns).collect()}
    assert set(found) == {1, 2, 3, None}
    first = found[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal) == (2, 0, 1, 1, 1)
    assert (first.cost, first.audit) == (4, "KKDK")
    assert [(t.role, t.text) for t in first.repaired] == [("system", "Be kind."), ("user", "Hello."), ("assistant", "Hi")]
    assert (found[2].audit, found[2].gaps) == ("IK", 0)
    assert [(t.role, t.text) for t in found[2].repaired] == [("user", ""), ("assistant", "Yes.")]
    assert (found[3].blank, found[3].audit, found[3].repaired) == (1, "D", [])
    assert (found[None].cost, found[None].audit) == (0, "KK")


@pytest.mark.parametrize("size", [0, 5000])
def test_empty_table_and_very_long_conversation(spark, size):
    turns = spark.range(size).selectExpr("1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role",
                                         "concat(id, '.') as text")
    rows = repair_conversations(turns).collect()
    assert [(r.cost, r.audit) for r in rows] == ([(0, "K" * size)] if size else [])
