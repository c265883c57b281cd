"""Conversation repair against an exhaustive search. All turns are made up for the tests."""

import heapq
import random
import re

from farebox.llm import conversations

SCHEMA = "conv_id long, turn int, role string, text string, audit string"


def exhaustive(turns):
    """The cheapest edits, least in ASCII order, by trying all in order of cost."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return edits, cost
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        options = [(3, "I", at, roles + r) for r in "ua"]
        if at < len(turns):
            turn, more = turns[at], 3 if turns[at].isupper() else 0
            options.append((4, "D", at + 1, roles))
            if turn != "-":
                options += [(3 + more, "R", at + 1, roles + r) for r in "ua"] + [(more, "K", at + 1, roles + turn.lower())]
        for extra, edit, to, said in options:
            if re.fullmatch("(s?(ua)*u?)?", said):
                heapq.heappush(heap, (cost + extra, edits + edit, to, said))


def test_search_finds_the_least_of_the_cheapest_edits():
    rng = random.Random(4)
    for _ in range(1500):
        turns = "".join(rng.choice("suaxSUAX-uauaua") for _ in range(rng.randrange(9)))
        assert conversations.cheapest_edits(turns) == exhaustive(turns), turns


def test_long_conversations_are_searched_in_one_go():
    turns = "".join(random.Random(1).choices("suaU-", k=20_000))
    edits, cost = conversations.cheapest_edits(turns)
    assert len(edits) - edits.count("I") == len(turns) and cost == conversations.least_costs(turns)[0][0]


def test_report(spark):
    """Null turns, roles and texts, a repeated turn, a missing number, an unknown role and conversations without turns."""
    turns = [(1, 1, "system", "Be kind."), (1, 2, "user", "Hi!"), (1, 4, "assistant", "Hello."), (1, 4, "assistant", "Hello."),
             (2, None, "user", None), (2, 1, "tool", "What is"), (2, 2, "assistant", "A day."), (3, None, None, "x.")]
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 4, None)], "conv_id long")
    frame = spark.createDataFrame([(*t, "own") for t in turns], SCHEMA)
    found = {r.conv_id: tuple(r)[1:-1] for r in conversations.repair_report(frame, ids).collect()}
    assert found == {
        1: (1, 0, 1, 0, 1, 4, "KKKD"), 2: (0, 1, 0, 1, 2, 10, "DRK"), 3: (0, 0, 0, 0, 0, 4, "D"),
        4: (0, 0, 0, 0, 0, 0, ""), None: (0, 0, 0, 0, 0, 0, ""),
    }
    repaired = {r.conv_id: [tuple(t) for t in r.repaired] for r in conversations.repair_conversations(frame).collect()}
    assert repaired[2] == [("user", "What is"), ("assistant", "A day.")] and repaired[3] == []
    assert conversations.repair_report(frame.limit(0), ids.limit(0)).count() == 0
