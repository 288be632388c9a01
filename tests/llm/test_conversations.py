"""Conversation repair against a search through all edits; all turns are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re

from vitrine.llm.conversations import LETTERS, cheapest_edits, repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place int, letter string"


def searched(turns):
    """Cheapest edits of (initial, fault) turns: whole audits in order of cost, then ASCII."""
    waiting = [(0, "", 0, "")]
    while True:
        cost, audit, read, roles = heapq.heappop(waiting)
        if read == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in "ua":
            heapq.heappush(waiting, (cost + 2, audit + "I", read, roles + role))
        if read < len(turns):
            initial, fault = turns[read]
            heapq.heappush(waiting, (cost + 3, audit + "D", read + 1, roles))
            if fault < 2:
                heapq.heappush(waiting, (cost + fault, audit + "K", read + 1, roles + (initial or "-")))
                for role in "ua":
                    heapq.heappush(waiting, (cost + fault + 2, audit + "R", read + 1, roles + role))


def test_edits_equal_those_of_a_full_search():
    rng = random.Random(5)
    for length in [0, 1, 2, 3, 4, 5, 6] * 40:
        turns = [(rng.randrange(4), rng.choice((0, 0, 0, 1, 2, 3))) for _ in range(length)]
        letters = "".join(LETTERS[4 * fault + initial] for initial, fault in turns)
        assert cheapest_edits(letters) == searched([(("s", "u", "a", "")[initial], fault) for initial, fault in turns]), letters


def test_long_conversations_are_parsed_in_one_pass():
    cost, audit = cheapest_edits("1" + "12" * 200_000)
    assert cost == 2 and len(audit) == 400_002


def plain(rows):
    """Report and repaired turns of one conversation, worked out row by row."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    seen, turns, faults = set(), [], [0, 0, 0, 0]
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\f\r")
        fault = 2 if not body else 3 if (role, text) in seen else 1 if body[-1] not in ".!?" else 0
        seen.add((role, text))
        faults[fault] += 1
        turns.append((role[:1] if role[:1] in ("s", "u", "a") else "", fault))
    cost, audit = searched(turns)
    numbers = {t for t, _, _ in rows if t is not None}
    pairs = [a[0] + b[0] for a, b in zip(turns, turns[1:])]
    report = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults[2], faults[3], faults[1],
              sum(pair not in ("su", "ua", "au") for pair in pairs), cost, audit)
    given, repaired = iter(rows), []
    opened = len(audit.replace("D", "")) % 2
    for edit in audit:
        _, role, text = next(given) if edit != "I" else (None, None, "")
        if edit != "D":
            repaired.append((role if edit == "K" else ("user", "assistant")[(len(repaired) - opened) % 2], text))
    return report, repaired


def test_repair_of_odd_conversations(spark):
    rng = random.Random(8)
    texts = ["Yes.", "No!", "Really?", "cut off", "", None, " \n", "Fine. \n", "é", "Yes."]
    rows = [(conv, rng.choice((None, *range(9))), rng.choice(("user", "assistant", "user", "assistant", "system", "tool", "", None)), rng.choice(texts))
            for conv in range(60) for _ in range(rng.randrange(1, 7))]
    rows += [(None, 1, "user", "Hello."), (None, 3, "assistant", "Hello."), (70, 0, "user", "x" * 5_000_000 + "."), *[(71, 2, "user", "Again.")] * 5]
    report, turns = repair(spark.createDataFrame([(*row, 0, "x") for row in rows], SCHEMA))
    report = {row[0]: tuple(row[1:]) for row in report.collect()}
    repaired = {}
    for row in turns.orderBy("conv_id", "turn").collect():
        repaired.setdefault(row.conv_id, []).append((row.role, row.text))
    assert report.keys() == {row[0] for row in rows}
    for conv in report:
        assert (report[conv], repaired.get(conv, [])) == plain([row[1:] for row in rows if row[0] == conv]), conv


def test_a_conversation_longer_than_a_block(spark):
    frame = spark.range(9_000).selectExpr("1L as conv_id", "id div 2 * 3 as turn", "if(id % 2 = 0, 'assistant', 'user') as role", "concat(id, '.') as text")
    report, turns = repair(frame)
    row = report.first()
    assert (row.gaps, row.illegal, row.cost, row.audit) == (2 * 4499, 0, 4, "I" + "K" * 9_000 + "I")
    assert turns.count() == 9_002 and turns.where("edit = 'I'").count() == 2


def test_no_conversations(spark):
    report, turns = repair(spark.createDataFrame([], SCHEMA))
    assert report.count() == 0 and turns.count() == 0
