"""Passages that repeat across documents wherever they begin and end, found word by word."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.arrow import WordReader, Words, mix, slices, text_bytes
from vitrine.llm.storage import release, store

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _over(join: Callable, x: np.ndarray, n: int) -> np.ndarray:
    """Join each n neighbours by doubling: n are covered by their first and their last 2^k."""
    length = 1
    while length < n:
        step = min(length, n - length)
        x = join(x[:-step], x[step:])
        length += step
    return x


def names(hashes: np.ndarray, n: int) -> np.ndarray:
    """A number for each n words in a row; equal words have equal numbers."""
    return _over(lambda a, b: mix(a * _ODD + b), hashes, n)


def whole(words: Words, n: int) -> np.ndarray:
    """Whether the n words from each one on belong to one document."""
    ends = np.repeat(words.first[1:], np.diff(words.first))
    return np.arange(n, len(ends) + 1) <= ends[:max(len(ends) - n + 1, 0)]


def _first_least(x: np.ndarray, n: int) -> np.ndarray:
    """Where the least of each n neighbours is; of equal ones, the first."""
    return _over(lambda a, b: np.where(x[b] < x[a], b, a), np.arange(len(x)), n)


@dataclass
class Windows:
    """The passages of n words in a slice of documents, each with an anchor: the least name of n/3 words within it.

    Equal passages have equal anchors at the same place, and neighbours mostly share one.
    """

    places: np.ndarray  # the passage's first word
    at: np.ndarray  # the anchor's first word
    anchors: np.ndarray
    names: np.ndarray

    @classmethod
    def of(cls, words: Words, n: int) -> Windows:
        short = max(n // 3, 1)
        places = np.flatnonzero(whole(words, n))
        if not len(places):
            return cls(places, places, *np.zeros((2, 0), np.uint64))
        least = names(words.hashes, short)
        at = _first_least(least, n - short + 1)[places]
        return cls(places, at, least[at], names(words.hashes, n)[places])


def repeated(docs: DataFrame, min_words: int) -> DataFrame:
    """Later copies of passages of ``min_words`` words: ``doc_id``, ``version`` and ``spans`` of bytes in the text.

    ``docs`` has ``doc_id``, ``version`` and ``text``, no null among them.  Words
    are what stands between ASCII white space.  The first copy, by doc_id, stays;
    one that overlaps it, as in a long run of one word, is no copy.

    Neighbouring passages with the same anchor are compared as one block.  All
    passages of a block that occurred before are later copies.  Passages are
    compared one by one only in the first copies of blocks that differ but share
    an anchor, as around an edited word, and there only where the words that a
    few neighbouring passages have in common, their core, occur again.
    """
    key = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, version bigint"
    step = max(min_words // 6, 1)

    def located(batch: pa.RecordBatch, words: Words, first: np.ndarray, last: np.ndarray, **named: np.ndarray) -> tuple[np.ndarray, dict[str, pa.Array]]:
        """The documents of the passages from ``first`` to ``last``, and where these stand in them."""
        owner = np.searchsorted(words.first, first, "right") - 1
        begins = text_bytes(batch["text"])[1][owner]
        numbers = {"place": first - words.first[owner], "windows": last - first + 1,
                   "start": words.starts[first] - begins, "end": words.ends[last + min_words - 1] - begins}
        return owner, {k: pa.array(v.astype(np.int32)) for k, v in numbers.items()} | {k: pa.array(v.view(np.int64)) for k, v in named.items()}

    def rows(batch: pa.RecordBatch, owner: np.ndarray, columns: dict[str, pa.Array]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({k: batch[k].take(pa.array(owner)) for k in ("doc_id", "version")} | columns)

    def find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(fold=False)
        for batch in slices(batches, "text"):
            words = reader.read(batch["text"])
            found = Windows.of(words, min_words)
            edges = np.flatnonzero(np.diff(found.at, prepend=-1, append=-1)) if len(found.at) else np.zeros(1, np.int64)
            first, last = edges[:-1], edges[1:] - 1
            block = mix(found.names[first] * _ODD + found.names[last]) + (last - first).astype(np.uint64)
            yield rows(batch, *located(batch, words, found.places[first], found.places[last], anchor=found.anchors[first], name=block))

    def find_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(fold=False)
        for batch in slices(batches, "text"):
            words = reader.read(batch["text"])
            found = Windows.of(words, min_words)
            counts = batch["blocks"].value_lengths().to_numpy(zero_copy_only=False)
            blocks = batch["blocks"].flatten()
            first = blocks.field("place").to_numpy() + np.repeat(words.first[:-1], counts)
            wanted = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(wanted, first, 1)
            np.add.at(wanted, first + blocks.field("windows").to_numpy(), -1)
            taken = np.cumsum(wanted)[found.places] > 0
            places, at = found.places[taken], found.at[taken]
            if not len(places):
                continue
            # equal passages begin equally far before their anchors, so they have equal cores
            core = at - (at - places) // step * step
            edges = np.flatnonzero((np.diff(core, prepend=-1) != 0) | (np.diff(at, prepend=-1) != 0))
            owner, columns = located(batch, words, places, places, name=found.names[taken])
            parts = pa.ListArray.from_arrays(pa.array([*edges, len(places)], pa.int32()), pa.StructArray.from_arrays([*columns.values()], [*columns]))
            anchors = names(words.hashes, min_words - step + 1)[core[edges]]
            yield rows(batch, owner[edges], {"anchor": pa.array(anchors.view(np.int64)), "passages": parts})

    def with_first(found: DataFrame) -> DataFrame:
        """``found`` with ``later``, whether a copy came before, and ``overlaps``, whether it reaches into this one."""
        first = found.groupBy("anchor", "name").agg(F.min(F.struct("doc_id", "version", "place")).alias("first"), F.count(F.lit(1)).alias("n"))
        same = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("version") == F.col("first.version"))
        ahead = F.col("place") - F.col("first.place")
        return found.join(first.where("n > 1").drop("n"), ["anchor", "name"], "left").withColumns({
            "later": F.coalesce(~same | (ahead >= min_words), F.lit(False)),
            "overlaps": F.coalesce(same & ahead.between(1, min_words - 1), F.lit(False))}).drop("first")

    def sharing(found: DataFrame) -> DataFrame:
        """The rows whose anchor occurs again."""
        found = store(found)
        again = store(found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"))
        near = store(found.join(again, "anchor", "left_semi"))
        release(found, again)
        return near

    near = sharing(docs.select("doc_id", "version", "text").mapInArrow(
        find_blocks, f"{key}, place int, windows int, start int, end int, anchor bigint, name bigint"))
    blocks = store(with_first(near))
    release(near)
    firsts = blocks.where("not later")
    differ = firsts.groupBy("anchor").agg(F.min("name").alias("a"), F.max("name").alias("b"), F.max("overlaps").alias("overlaps")).where("a <> b or overlaps")
    unsure = firsts.join(differ, "anchor", "left_semi").groupBy("doc_id", "version").agg(F.collect_set(F.struct("place", "windows")).alias("blocks"))
    parts = sharing(docs.join(unsure, ["doc_id", "version"]).select("doc_id", "version", "text", "blocks").mapInArrow(
        find_passages, f"{key}, anchor bigint, passages array<struct<place int, windows int, start int, end int, name bigint>>"))
    passages = parts.select("doc_id", "version", "anchor", F.inline("passages"))
    copies = with_first(passages).unionByName(blocks).where("later")
    spans = store(copies.groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    release(parts, blocks)
    return spans


def cut(text: str | None, gone: list[int] | None, starts: list[int] | None, ends: list[int] | None, min_words: int) -> tuple[str, int] | None:
    """The text without the lines ``gone`` and the spans of bytes, and how many lines went whole.

    ``gone`` has places among the lines that are not blank.  Of a span that
    touches one of them, what is beside them goes only if it has ``min_words``
    words by itself.  What is left of a line is joined by spaces; a line of which
    nothing is left goes.
    """
    if text is None:
        return None
    raw, merged = text.encode(), []
    lines = raw.split(b"\n")
    begins = list(accumulate((len(line) + 1 for line in lines), initial=0))
    filled = [n for n, line in enumerate(lines) if line.strip(b" ")] if gone else []
    taken = sorted(filled[place] for place in gone or ())
    gone = set(taken)
    heads, tails = [begins[n] for n in taken], [begins[n + 1] - 1 for n in taken]
    # where all lines are gone, nothing is left for the spans
    for start, end in sorted(zip(starts or (), ends or ())) if not taken or len(gone) < len(filled) else ():
        if merged and merged[-1][0] <= start and end <= merged[-1][1]:
            continue
        touched = range(bisect_right(tails, start), bisect_left(heads, end))
        for here, stop in zip([start, *(tails[k] for k in touched)], [*(heads[k] for k in touched), end]) if touched else ((start, end),):
            if touched:
                if stop - here < 2 * min_words - 1:  # too short for so many words
                    continue
                rest = raw[here:stop]
                if len(rest.split()) < min_words:
                    continue
                here, stop = stop - len(rest.lstrip()), here + len(rest.rstrip())
            if merged and here <= merged[-1][1]:
                merged[-1][1] = max(stop, merged[-1][1])
            else:
                merged.append([here, stop])
    kept, k = [], 0
    for number, (at, line) in enumerate(zip(begins, lines)):
        stop, here, parts = at + len(line), at, []
        while k < len(merged) and merged[k][0] < stop:
            parts.append(raw[here:max(merged[k][0], at)].strip())
            here = min(merged[k][1], stop)
            if merged[k][1] > stop:
                break
            k += 1
        if parts:
            line = b" ".join(p for p in [*parts, raw[here:stop].strip()] if p)
        if number not in gone and (line or not parts):
            kept.append(line)
    return b"\n".join(kept).decode(), len(lines) - len(kept)
