"""Repair of conversations whose turns are missing, repeated, empty, cut off or in the wrong role.

A conversation is an optional system turn, then exchanges of a user and an
assistant turn.  A generalised LR parser reads its turns and tries every edit at
once: keep a turn, give it another role, delete it, or insert an empty one.  The
stacks it builds share their nodes, and stacks with equal tops are merged into the
cheapest.  The parser needs one letter a turn, so a conversation of any length
passes through Spark in blocks and only its letters meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.storage import store

# The role grammar: what a stack's top becomes when it takes a role.  An "a" on top is a complete exchange.
TAKES = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
COMPLETE = ("", "a")

# Costs: Delete, Insert and Rerole; a turn that stays though it is cut off.
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1

# A turn is written as one letter for its role's initial and its first fault.
INITIALS = ("s", "u", "a", "")
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
LETTERS = "0123456789abcdef"

WHITE_SPACE = " \t\n\x0b\f\r"
BLOCK = 12  # a block holds at most 2 ** BLOCK turns
ROWS = 1 << 16  # edits in one Arrow batch


def _with_inserts(tops: dict[str, tuple]) -> tuple:
    """Add the tops that inserted turns lead to; a top is (cost, order of its audit, turns inserted last, top before them)."""
    waiting = list(tops)
    while waiting:
        top = waiting.pop()
        cost, order, inserted, before = tops[top]
        for role in ("u", "a"):
            new, found = TAKES[top].get(role), (cost + INSERT, order, inserted + 1, before)
            if new and (new not in tops or found < tops[new]):
                tops[new] = found
                waiting.append(new)
    return tuple(sorted((top, *rest) for top, rest in tops.items()))


@lru_cache(maxsize=None)
def _step(tops: tuple, letter: str) -> tuple[tuple, dict, int]:
    """Read one turn: the new tops, for each the edit that led there, and the cost they all share.

    Costs are kept relative to the cheapest top and audits by their order only,
    so few different arguments occur, and each is worked out once.
    """
    code = LETTERS.index(letter)
    initial, fault = INITIALS[code & 3], code >> 2
    found = {}
    for top, cost, order, inserted, before in tops:
        edits = [("D", DELETE, top)]
        if fault in (SOUND, TRUNCATED):
            stays = CUT_OFF if fault == TRUNCATED else 0
            if initial in TAKES[top]:
                edits.append(("K", stays, TAKES[top][initial]))
            edits += [("R", REROLE + stays, TAKES[top][role]) for role in ("u", "a") if role in TAKES[top]]
        for edit, price, new in edits:
            way = (cost + price, order, "I" * inserted + edit, before)
            if new not in found or way < found[new]:
                found[new] = way
    least = min(way[0] for way in found.values())
    audits = sorted({way[1:3] for way in found.values()})
    merged = {top: (way[0] - least, audits.index(way[1:3]), 0, top) for top, way in found.items()}
    return _with_inserts(merged), {top: way[2:] for top, way in found.items()}, least


def cheapest_edits(letters: str) -> tuple[int, str]:
    """The least cost of edits that make the turns a conversation, and their initials in order; ties go to the ASCII-least."""
    tops, total, steps = _with_inserts({"": (0, 0, 0, "")}), 0, []
    for letter in letters:
        tops, ways, least = _step(tops, letter)
        steps.append(ways)
        total += least
    cost, _, inserted, top = min(rest for end, *rest in tops if end in COMPLETE)
    audit = ["I" * inserted]
    for ways in reversed(steps):
        edits, top = ways[top]
        audit.append(edits)
    return total + cost, "".join(reversed(audit))


def _faults(letters: str) -> dict[str, int]:
    """How many turns have each fault, and how many neighbours are not system-user, user-assistant or assistant-user."""
    count = lambda fault: sum(letters.count(letter) for letter in LETTERS[4 * fault:4 * fault + 4])
    initials = letters.translate(str.maketrans(LETTERS, "sua-" * 4))
    legal = sum(initials.count(pair) for pair in ("su", "ua", "au"))
    return {"blank": count(BLANK), "duplicate": count(DUPLICATE), "truncated": count(TRUNCATED),
            "illegal": max(len(letters) - 1, 0) - legal}


def _gaps(parts: list[dict]) -> int:
    """Turn numbers missing between the lowest and the highest."""
    numbered = [part for part in parts if part["lowest"] is not None]
    if not numbered:
        return 0
    shared = sum(a["highest"] == b["lowest"] for a, b in pairwise(numbered))
    return numbered[-1]["highest"] - numbered[0]["lowest"] + 1 - sum(part["numbers"] for part in numbered) + shared


def _edits(parts: list[dict], audit: str) -> dict[str, np.ndarray]:
    """One entry per edit: the turn it applies to, and number and role in the repaired conversation."""
    edit = np.frombuffer(audit.encode(), np.uint8)
    inserted, deleted = edit == ord("I"), edit == ord("D")
    place = -1 - np.arange(len(edit)) - (parts[0]["first"] << 1)  # inserted turns have none; negative numbers spread them
    place[~inserted] = np.concatenate([part["first"] + np.arange(len(part["letters"])) for part in parts])
    turn = np.cumsum(~deleted) - 1
    opened = (turn[-1] + 1) % 2  # an odd number of turns begins with the system's
    return {"place": place, "turn": np.where(deleted, -1, turn), "edit": edit,
            "assistant": (turn - opened) % 2 == 1, "own_role": edit == ord("K")}


def _letters(turns: DataFrame) -> DataFrame:
    """Per conversation, its turns' letters in blocks (``parts``)."""
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    narrow = turns.select("conv_id", "turn", "place", "role", F.md5("text").alias("digest"),
                          F.when(trimmed == "", BLANK).when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
                          .otherwise(SOUND).alias("fault"))
    first = narrow.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    fault = F.when((F.col("fault") != BLANK) & F.col("is_first").isNull(), DUPLICATE).otherwise(F.col("fault"))
    initial = F.coalesce(*(F.when(F.startswith("role", F.lit(letter)), k) for k, letter in enumerate(INITIALS)))
    letter = F.substring(F.lit(LETTERS), 4 * fault + initial + 1, F.lit(1))
    blocks = (narrow.join(first, "place", "left").select("conv_id", "turn", "place", letter.alias("letter"))
              .groupBy("conv_id", F.shiftright("place", BLOCK).alias("block"))
              .agg(F.min("place").alias("first"), F.min("turn").alias("lowest"), F.max("turn").alias("highest"),
                   F.size(F.collect_set("turn")).cast("bigint").alias("numbers"),
                   F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "letter"))), lambda x: x["letter"]), "").alias("letters")))
    return blocks.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("first", "lowest", "highest", "numbers", "letters"))).alias("parts"))


REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the cheapest edits that give every conversation a legal order of roles.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``.  Turns count in order of
    ``turn`` (nulls first), then role and text.  Only a role's initial matters to
    the grammar.  A turn's first fault counts: blank, duplicate (role and text
    seen earlier in the conversation) or truncated (no end of a sentence).  Blank
    and duplicate turns are deleted.

    Returns two tables.  The report has one row per ``conv_id``: ``gaps`` in the
    turn numbers, turns that are ``blank``, ``duplicate`` and ``truncated``,
    ``illegal`` neighbours, and ``cost`` and ``audit`` of the edits (their
    initials: Keep, Rerole, Delete, Insert).  The other table holds the repaired
    turns: ``conv_id``, ``turn`` (from 0), ``role``, ``text`` and ``edit``.

    Null roles and texts count as empty, a null ``conv_id`` as a conversation of its
    own, and repeated rows as duplicates.  Other columns are ignored.  Texts are
    never gathered: one task holds at most the letters of a conversation, as many
    as its audit has.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    order = ("conv_id", "turn", "role", "text")
    turns = store(conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
                  .repartitionByRange("conv_id", "turn", "role").sortWithinPartitions(*order)
                  .select(*order, F.monotonically_increasing_id().alias("place")))

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, parts in enumerate(batch["parts"]):
                parts = parts.as_py()
                letters = "".join(part["letters"] for part in parts)
                cost, audit = cheapest_edits(letters)
                report = {"gaps": _gaps(parts), **_faults(letters), "cost": cost}
                edits = _edits(parts, audit)
                for start in range(0, len(audit), ROWS):
                    own = {name: values[start:start + ROWS] for name, values in edits.items()}
                    n, head = len(own["edit"]), int(start == 0)
                    once = lambda value, type: pa.array([value] * head + [None] * (n - head), type)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([batch["conv_id"][k].as_py()] * n, batch.schema.field("conv_id").type),
                        pa.array(own["place"]), pa.array(own["turn"], mask=own["turn"] < 0),
                        pa.array(np.where(own["assistant"], "assistant", "user"), pa.string(), mask=own["own_role"]),
                        pa.array(own["edit"].view("S1").astype(str), pa.string()),
                        *(once(report[name], pa.int64()) for name in REPORT), once(audit, pa.string())],
                        ["conv_id", "place", "turn", "new_role", "edit", *REPORT, "audit"])

    edits = store(_letters(turns).mapInArrow(
        parse, f"conv_id {kind}, place bigint, turn bigint, new_role string, edit string, "
               + ", ".join(f"{name} bigint" for name in REPORT) + ", audit string"))
    repaired = (edits.where("turn is not null").select("conv_id", "place", "turn", "new_role", "edit")
                .join(turns.select("place", "role", "text"), "place", "left")
                .select("conv_id", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit"))
    return edits.where("audit is not null").select("conv_id", *REPORT, "audit"), repaired
