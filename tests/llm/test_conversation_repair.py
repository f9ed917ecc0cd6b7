"""Conversation repair against trying every sequence of edits. All turns are made up for the tests."""

import hashlib
import random
import re

from ledgerline.llm.conversation_repair import Repair, repair_conversations, repair_reports

SCHEMA = "conv_id long, turn long, role string, text string, edit string, first long"


def cheapest(turns):
    """Least cost, then least text of edits, by trying all of them."""
    best = (4 * len(turns), "D" * len(turns))

    def go(i, roles, cost, audit, inserted):
        nonlocal best
        if cost > best[0] or not re.fullmatch("s?(ua)*u?", roles):
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, audit))
        if inserted < 3:
            for role in "ua":
                go(i, roles + role, cost + 3, audit + "I", inserted + 1)
        if i < len(turns):
            initial, fault = turns[i]
            go(i + 1, roles, cost + 4, audit + "D", 0)
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                go(i + 1, roles + initial, cost + extra, audit + "K", 0)
                for role in "ua":
                    go(i + 1, roles + role, cost + extra + 3, audit + "R", 0)

    go(0, "", 0, "", 0)
    return best


def test_edits_equal_trying_all():
    chance = random.Random(3)
    for _ in range(300):
        turns = [(chance.choice("suat"), chance.choice([None, None, "truncated", "blank"])) for _ in range(chance.randrange(6))]
        search = Repair()
        edits = "".join(e for turn in turns for _, e in search.add(turn, *turn))
        cost, rest, inserted = search.finish()
        assert (cost, edits + "".join(e for _, e in rest) + "I" * inserted) == cheapest(turns), turns


def test_settled_edits_are_given_out_early():
    search, settled, most = Repair(), 0, 0
    for i in range(20_000):
        settled += len(list(search.add(i, "ua"[i % 2], None)))
        most = max(most, len(search.open))
    assert most <= 4 and settled >= 19_990


def test_reports_of_odd_conversations(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 3, "assistant", "Hello!"),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 1, "assistant", "cut of"), (2, 2, "user", "Hi."), (2, 3, "user", " \t"),
        (3, None, None, None), (4, None, "user", "A?"), (4, None, "user", "A?"), (4, 5, "tool", "x"),
        (None, 1, "user", "B."), (5, 7, "assistant", "é" * 100_000 + "."),
    ]
    random.Random(1).shuffle(rows)
    edits = repair_conversations(spark.createDataFrame([(*r, "clash", 9) for r in rows], SCHEMA))
    got = {r.conv_id: tuple(r)[1:] for r in repair_reports(edits).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (1, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hi.", "assistant:Hello!")),
        2: (0, 1, 2, 1, 2, 15, "KDKDD", digest("user:Hi.", "assistant:cut of")),
        3: (0, 1, 0, 0, 0, 4, "D", digest("")),
        4: (0, 0, 1, 1, 2, 10, "KDR", digest("user:A?", "assistant:x")),
        None: (0, 0, 0, 0, 0, 3, "KI", digest("user:B.", "assistant:")),
        5: (0, 0, 0, 0, 0, 3, "IK", digest("user:", f"assistant:{'é' * 100_000}.")),
    }
    repaired = edits.where("conv_id = 2 AND role IS NOT NULL").select("role", "text").collect()
    assert [tuple(r) for r in repaired] == [("user", "Hi."), ("assistant", "cut of")]
    assert repair_reports(repair_conversations(edits.where("false").select("conv_id", "turn", "role", "text"))).count() == 0
