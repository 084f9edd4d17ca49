"""Conversation repair against an exhaustive search.  All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from churnlab.llm.conversations import cheapest_edits, repair_report, repaired_turns

TURNS = "conv_id long, turn long, role string, text string"


def exhaustive(initials: str, faults: bytes) -> tuple[int, str]:
    """The cheapest edits by always extending the cheapest path so far; faults
    are 0 none, 1 truncated, 2 and 3 to be deleted."""
    waiting, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, roles = heapq.heappop(waiting)
        if i == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if (i, roles[-1:]) in seen:
            continue
        seen.add((i, roles[-1:]))
        other = "a" if roles[-1:] == "u" else "u"
        heapq.heappush(waiting, (cost + 3, edits + "I", i, roles + other))
        if i < len(initials):
            heapq.heappush(waiting, (cost + 4, edits + "D", i + 1, roles))
            if faults[i] < 2:
                stays = cost + 3 * faults[i]
                heapq.heappush(waiting, (stays + 3, edits + "R", i + 1, roles + other))
                if initials[i] == other or initials[i] == "s" and not roles:
                    heapq.heappush(waiting, (stays, edits + "K", i + 1, roles + initials[i]))


def test_edits_are_the_cheapest_and_alphabetically_first():
    rng = random.Random(6)
    for case in range(400):
        n = rng.randrange(12) if case < 360 else rng.randrange(60, 300)
        initials = "".join(rng.choices("suua x", k=n)) if case % 2 else "".join(rng.choices("ua", k=n))
        faults = bytes(rng.choices([0, 0, 0, 1, 2, 3], k=n))
        assert cheapest_edits(initials, faults) == exhaustive(initials, faults)


def test_report_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 4, "assistant", "Hi!"), (1, 4, "assistant", "Hi!"),
        (2, 0, "user", "One."), (2, 1, "user", "Two."), (2, 2, "assistant", "Three"),
        (3, None, None, None), (3, None, "user", " \t"), (4, 5, "tool", "x" * 200_000 + "."), (None, 0, "user", "No id?"),
    ]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 as audit", "2 as conversation", "3 as position")
    asked = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, 9, None)], "conv_id long")
    got = {r.conv_id: r for r in repair_report(turns, asked).collect()}
    assert len(got) == 6
    assert tuple(got[1])[1:8] == (2, 0, 1, 0, 1, 4, "KKKD")
    assert tuple(got[2])[1:8] == (0, 0, 0, 1, 1, 6, "KIKK")
    assert tuple(got[3])[1:8] == (0, 2, 0, 0, 1, 8, "DD")
    assert tuple(got[4])[1:8] == (0, 0, 0, 0, 0, 4, "D")
    assert tuple(got[None])[1:8] == (0, 0, 0, 0, 0, 3, "KI")
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(got[9])[1:] == (0, 0, 0, 0, 0, 0, "", nothing) and got[3].repaired_sha256 == nothing
    lines = {}
    for row in repaired_turns(turns).orderBy("position").collect():
        lines.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    assert lines[2] == ["user:One.", "assistant:", "user:Two.", "assistant:Three"]
    for conversation, own in lines.items():
        assert got[conversation].repaired_sha256 == hashlib.sha256("\n".join(own).encode()).hexdigest()
    assert repair_report(turns.limit(0)).count() == 0


def test_equal_turns_are_ordered_by_content(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a."), (1, 0, "assistant", "a."), (1, 0, "user", "b")]
    reports = [repair_report(spark.createDataFrame(order, TURNS)).first() for order in (rows, rows[::-1])]
    assert reports[0] == reports[1] and reports[0].duplicate == 1
