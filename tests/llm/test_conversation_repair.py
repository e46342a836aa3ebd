"""Conversation repair against a search over the turns one by one.  All conversations are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from adpulse.llm.conversation_repair import repair_conversations, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, n long, kind string"
WHITE_SPACE = " \t\n\x0b\x0c\r"


def follows(before, initial):
    return initial in {"": "su", "s": "u", "u": "a", "a": "u"}[before] and initial != ""


def plain(turns):
    """Faults, cost, audit and result of one conversation, its turns in order."""
    faults, seen = [], set()
    for _, role, text in turns:
        bare = text.strip(WHITE_SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen
                      else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    best = {"": (0, "", ())}

    def put(found, state, option):
        if state not in found or option[:2] < found[state][:2]:
            found[state] = option

    def inserted(found):
        found = dict(found)
        for _ in range(3):
            for state, (cost, audit, out) in list(found.items()):
                for role in ("user", "assistant"):
                    if follows(state, role[0]):
                        put(found, role[0], (cost + 3, audit + "I", (*out, (role, ""))))
        return found

    for (_, role, text), fault in zip(turns, faults):
        found = {}
        extra = 3 * (fault == "truncated")
        for state, (cost, audit, out) in inserted(best).items():
            put(found, state, (cost + 4, audit + "D", out))
            if fault in ("blank", "duplicate"):
                continue
            if follows(state, role[:1]):
                put(found, role[0], (cost + extra, audit + "K", (*out, (role, text))))
            for other in ("user", "assistant"):
                if follows(state, other[0]):
                    put(found, other[0], (cost + 3 + extra, audit + "R", (*out, (other, text))))
        best = found
    ends = inserted(best)
    cost, audit, out = min((ends[s] for s in ("", "a") if s in ends), key=lambda e: e[:2])
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    digest = hashlib.sha256("\n".join("{}:{}".format(*t) for t in out).encode()).hexdigest()
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest), out


def check(spark, rows):
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(3)
    by_id = defaultdict(list)
    for conv, turn, role, text in rows:
        by_id[conv].append((turn, " " if role is None else role, " " if text is None else text))
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(turns).collect()}
    result = defaultdict(list)
    for r in repaired_turns(turns).orderBy("place").collect():
        result[r.conv_id].append((r.role, r.text))
    assert got.keys() == by_id.keys()
    for conv, own in by_id.items():
        own.sort(key=lambda t: (t[0] is not None, t[0] or 0))
        summary, out = plain(own)
        assert got[conv] == summary
        assert result[conv] == list(out)


def test_short_and_odd_conversations(spark):
    rnd = random.Random(11)
    roles = ["user", "assistant", "system", "user", "assistant", "tool", "", None, "unknown"]
    texts = ["Hello.", "Why?", "cut off", "", " \n", None, "漢字。", "Done! ", "a.b", "No."]
    rows = []
    for conv in [None, *range(400)]:
        turn = rnd.choice([None, 0, 5])
        for _ in range(rnd.randint(1, 9)):
            rows.append((conv, turn, rnd.choice(roles), rnd.choice(texts)))
            turn = (-1 if turn is None else turn) + rnd.randint(1, 3)
    check(spark, rows)


def test_repeated_rows_and_missing_turn_numbers(spark):
    check(spark, [(1, None, "user", "Again.")] * 5 + [(2, 3, "user", "Hi.")] * 2 + [(2, 4, "assistant", "Hi.")])


def test_a_conversation_of_many_batches(spark):
    rnd = random.Random(2)
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        check(spark, [(7, i, rnd.choice(["user", "assistant", "system"]), rnd.choice(["Yes {}.", "cut {}"]).format(i % 900))
                      for i in range(1500)] + [(i, 0, "user", "x") for i in (1, 9)])
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)


def test_conversations_without_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.")], "conv_id long, turn long, role string, text string")
    known = spark.createDataFrame([(1,), (1,), (2,)], "conv_id long")
    got = {r.conv_id: r for r in repair_conversations(turns, known).collect()}
    assert got[1].audit == "KI" and tuple(got[2])[1:] == (0,) * 6 + ("", hashlib.sha256(b"").hexdigest())
    assert repair_conversations(turns.limit(0)).collect() == [] == repaired_turns(turns.limit(0)).collect()
