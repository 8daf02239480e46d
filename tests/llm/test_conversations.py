"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from rentgauge.llm import conversations

TURNS = "conv_id bigint, turn bigint, role string, text string, place string"
SPACE = " \t\n\x0b\x0c\r"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        text = text or ""
        found.append("blank" if not text.strip(SPACE) else "duplicate" if (role, text) in seen
                     else "truncated" if text.rstrip(SPACE)[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(rows):
    """The cost and letters of the best repair, by a search that tries every edit."""
    found, done, queue = faults(rows), set(), [(0, "", 0, "")]
    while True:
        cost, edits, at, last = heapq.heappop(queue)
        if at == len(rows) and last in ("", "a"):
            return cost, edits
        if (at, last) in done:
            continue
        done.add((at, last))
        steps = [(3, "I", at, role) for role in "ua"]
        if at < len(rows):
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, last))
            if found[at] not in ("blank", "duplicate"):
                extra = 3 * (found[at] == "truncated")
                steps += [(extra, "K", at + 1, (rows[at][1] or "-")[:1])]
                steps += [(3 + extra, "R", at + 1, role) for role in "ua"]
        for more, letter, then, role in steps:
            if role in FOLLOWS[last]:
                heapq.heappush(queue, (cost + more, edits + letter, then, role))


def expected(rows):
    found, (cost, edits) = faults(rows), cheapest(rows)
    repaired, at = [], 0
    for edit in edits:
        role = "assistant" if repaired and repaired[-1][0] == "u" else "user"
        if edit != "D":
            repaired.append(f"{rows[at][1] if edit == 'K' else role}:{'' if edit == 'I' else rows[at][2]}")
        at += edit != "I"
    turns = [turn for turn, _, _ in rows if turn is not None]
    firsts = [(role or "")[:1] for _, role, _ in rows]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
            *(found.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(firsts, firsts[1:])), cost, edits,
            hashlib.sha256("\n".join(repaired).encode()).hexdigest())


def in_order(rows):
    chats = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        chats[conv_id].append((turn, role, text))
    for turns in chats.values():
        turns.sort(key=lambda t: [(v is not None, v if v is not None else 0) for v in t])
    return chats


def made_up(chats, longest):
    rng = random.Random(3)
    return [(chat or None, rng.choice([None, *range(12)]), rng.choice(["system", "user", "assistant", "tool", None]),
             rng.choice(["Yes.", "No!", "cut", " ", "", None, "Long? ", f"Turn {i}."]), "x")
            for chat in range(chats) for i in range(rng.randrange(1, longest))]


@pytest.mark.parametrize("batch", [10000, 3])
def test_repairs_equal_an_exhaustive_search(spark, batch):
    rows = made_up(250, 14)
    turns = spark.createDataFrame(rows, TURNS)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(turns, turns).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert found == {chat: expected(turns) for chat, turns in in_order(rows).items()}


def test_steps_rebuild_the_conversation(spark):
    rows = [(1, 0, "user", "Hi.", ""), (1, 1, "user", "And you?", ""), (1, 5, "assistant", "Fine", "")]
    steps = conversations.repair_steps(spark.createDataFrame(rows, TURNS)).orderBy("position").collect()
    assert [(s.position, s.edit, s.role, s.text, s.turn) for s in steps] == [
        (0, "K", "user", "Hi.", 0), (1, "I", "assistant", "", None), (2, "K", "user", "And you?", 1),
        (3, "K", "assistant", "Fine", 5)]


def test_a_long_conversation_and_empty_ones(spark):
    turns = spark.range(30000).selectExpr("7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role",
                                          "concat('Turn ', id, if(id = 9, repeat(' long', 50000), ''), '.') as text")
    listed = spark.createDataFrame([(7,), (8,), (None,)], "conv_id bigint")
    found = {r.conv_id: r for r in conversations.repair_report(turns, listed).collect()}
    assert found[7].audit == "K" * 30000 and found[7].cost == 0
    for empty in (found[8], found[None]):
        assert tuple(empty)[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert conversations.repair_report(turns.limit(0), turns.limit(0)).count() == 0
    assert conversations.repair_steps(turns.limit(0)).count() == 0
