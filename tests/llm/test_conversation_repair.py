"""Conversation repair against a search through all edits, and hand-worked rows."""

import hashlib
import itertools
import re

from strata.llm.conversation_repair import cheapest_edits, repair_conversations, repair_report

SCHEMA = "conv_id long, turn int, role string, text string, fault string, cost string"


def all_repairs(turns, inserts=3):
    """Every way to edit the turns, as cost, letters and the roles that are left."""
    if not turns:
        yield 0, "", ""
    if inserts:
        for role in "ua":
            for cost, edits, roles in all_repairs(turns, inserts - 1):
                yield cost + 5, "I" + edits, role + roles
    if turns:
        turn, rest = turns[0], list(all_repairs(turns[1:], inserts))
        extra = 5 if turn.isupper() else 0
        for cost, edits, roles in rest:
            yield cost + 2, "D" + edits, roles
            if turn != "-":
                yield cost + extra, "K" + edits, turn.lower() + roles
                for role in "ua":
                    yield cost + 1 + extra, "R" + edits, role + roles


def test_matches_search_through_all_edits():
    sound = re.compile(r"(s?(ua)+)?\Z")
    for n in range(4):
        for turns in itertools.product("sua-oUA", repeat=n):
            turns = "".join(turns)
            assert cheapest_edits(turns) == min((c, e) for c, e, roles in all_repairs(turns, 2) if sound.match(roles)), turns


def test_long_conversation():
    assert cheapest_edits("s" + "ua" * 3000) == (0, "K" * 6001)
    assert cheapest_edits("ua" * 2000 + "u") == (2, "K" * 4000 + "D")


def test_hand_worked_rows(spark):
    # Turns invented for the test.
    rows = [
        (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"), (1, 5, "user", "Why?"), (1, 5, "user", "Why?"), (1, 6, "assistant", "Because. "),
        (2, None, None, "A."), (2, 3, "assistant", None), (2, 4, "tool", "B?"),
        (3, 1, "user", "cut of"), (3, 2, "assistant", "ok."),
        (None, None, "user", "x."), (None, None, "user", "y."),
    ]
    df = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(3)
    got = {r.conv_id: r for r in repair_conversations(df).collect()}
    pick = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, [tuple(t) for t in r.repaired])
    assert pick(got[1]) == (2, 0, 1, 0, 1, 2, "KKKDK", [("user", "Hi."), ("assistant", "Hello!"), ("user", "Why?"), ("assistant", "Because. ")])
    assert pick(got[2]) == (0, 1, 0, 0, 2, 4, "RDR", [("user", "A."), ("assistant", "B?")])
    assert pick(got[3]) == (0, 0, 0, 1, 0, 4, "DD", [])
    assert pick(got[None]) == (0, 0, 0, 0, 1, 1, "KR", [("user", "x."), ("assistant", "y.")])

    ids = spark.createDataFrame([(1,), (1,), (9,), (None,)], "conv_id long")
    report = {r.conv_id: r for r in repair_report(df, ids).collect()}
    assert set(report) == {1, 9, None}
    assert report[9][1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert report[None].repaired_sha256 == hashlib.sha256(b"user:x.\nassistant:y.").hexdigest()
    assert repair_conversations(df.limit(0)).collect() == []
