"""Conversation repair against a plain search over all edits.  All turns are made up for the tests."""

import heapq
import random
import re
from hashlib import sha256

from pantry.llm import turns

ROLES = {"s": "system", "u": "user", "a": "assistant", " ": " "}


def plainly(shape):
    """Cost and edits of the cheapest repair, from all edits in order of cost and letters."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(shape) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in "ua":
            heapq.heappush(queue, (cost + 3, edits + "I", at, roles + role))
        if at < len(shape):
            role, fault = shape[at]
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, roles))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                heapq.heappush(queue, (cost + extra, edits + "K", at + 1, roles + role))
                for new in "ua":
                    heapq.heappush(queue, (cost + 3 + extra, edits + "R", at + 1, roles + new))


def shapes(seed, n, longest):
    rng = random.Random(seed)
    return [[(rng.choice("suauaua "), rng.choice([None, None, None, "blank", "duplicate", "truncated"]))
             for _ in range(rng.randrange(longest + 1))] for _ in range(n)]


def test_search_finds_the_cheapest_first_edits():
    for shape in shapes(1, 300, 5):
        assert turns.cheapest_edits(shape, turns.START, turns.COMPLETE, True)[:2] == plainly(shape), shape


def test_segments_give_the_same_edits(monkeypatch):
    for shape in shapes(2, 150, 30):
        results = []
        for segment in (3, 100):
            monkeypatch.setattr(turns, "SEGMENT", segment)
            current, rows = turns._Repair(), []
            for i, (role, fault) in enumerate(shape):
                rows += current.add((i, ROLES[role], str(i), fault))
            results.append(rows + list(current.finish()) if shape else [])
        assert results[0] == results[1], shape


def test_repaired_conversations(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello there"), (1, 2, "assistant", "Hello."),
            (2, 5, "user", "Why?"), (2, 5, "user", "Why?"), (2, 9, "assistant", "So."),
            (3, 0, "assistant", None), (3, None, "user", " \t"),
            (4, None, None, "Lost."), (4, 2, "assistant", "Found!\n"),
            (None, 1, "user", "Who?"), (None, 2, "assistant", "You."),
            *[(5, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(300)]]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id bigint, turn bigint, role string, text string, fault string")
    found = {r.conv_id: r for r in turns.summarise(turns.repair(table)).collect()}
    digest = lambda *lines: sha256("\n".join(lines).encode()).hexdigest()
    assert found[1][1:] == (0, 0, 0, 1, 0, 3, "KKK", digest("system:Be kind.", "user:Hello there", "assistant:Hello."))
    assert found[2][1:] == (3, 0, 1, 0, 1, 4, "KDK", digest("user:Why?", "assistant:So."))
    assert found[3][1:] == (0, 2, 0, 0, 0, 8, "DD", digest())
    assert found[4][1:] == (0, 0, 0, 0, 1, 3, "RK", digest("user:Lost.", "assistant:Found!\n"))
    assert found[None].audit == "KK" and found[None].cost == 0
    assert found[5].audit == "K" * 300 and found[5].gaps == 0
    empty = turns.repair(table.limit(0))
    assert empty.collect() == [] and turns.summarise(empty).collect() == []


def test_inserted_turns_are_returned(spark):
    table = spark.createDataFrame([(1, 0, "assistant", "Hello.")], "conv_id int, turn int, role string, text string")
    rows = turns.repair(table).collect()
    assert [(r.edit, r.repaired_role, r.text, r.turn) for r in rows] == [
        ("I", "user", "", None), ("K", "assistant", "Hello.", 0)]
