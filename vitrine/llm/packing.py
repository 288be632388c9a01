"""Packing tokenized documents into sequences by cutting-stock column generation."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.arrow import slices
from vitrine.llm.bpe import byte_of_char
from vitrine.llm.storage import store

# How byte-level vocabularies of this kind split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Id that closes each document.
DOCUMENT_END = 0
# White space in runs of this length and more is encoded apart: splitting it by the pattern exhausts the stack.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

#: Lengths are rounded up to multiples of at most this in the linear program, and of less where pieces are short.
GRAIN = 8
#: Rounding is finer than this share of the mean length.
FINENESS = 16
#: The linear program ends once it is proven to be this close to its optimum.
GAP = 5e-3
#: Knapsacks solved at most; any stage of the linear program is a valid packing.
ROUNDS = 5_000
#: Each length is ranked in parts of about this many pieces, at least in SPREAD parts.
RANKED = 100_000
SPREAD = 128


def byte_level_encoding(definition: bytes) -> tiktoken.Encoding:
    """The vocabulary of a byte-level ``tokenizers`` file as a ``tiktoken`` encoding: same ids, faster."""
    spec = json.loads(definition)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    to_byte = byte_of_char()
    ranks = {bytes(to_byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("byte level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The text's ids; special tokens in it count as such."""
    ids, done = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end()
        if end < len(text) and not text.startswith(tuple(encoding.special_tokens_set), end):
            end -= 1  # the last one belongs to the word that follows
        ids += encoding.encode(text[done:run.start()], allowed_special="all", disallowed_special=())
        ids += encoding._encode_single_piece(text[run.start():end])
        done = end
    return ids + encoding.encode(text[done:], allowed_special="all", disallowed_special=())


_ENCODINGS: dict[bytes, tiktoken.Encoding] = {}


def tokenized_pieces(docs: DataFrame, definition: bytes, capacity: int, with_ids: bool) -> DataFrame:
    """Tokenize each document and cut it every ``capacity`` ids; the last piece may be shorter."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    schema = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shared.value not in _ENCODINGS:
            _ENCODINGS[shared.value] = byte_level_encoding(shared.value)
        encoding = _ENCODINGS[shared.value]
        for batch in slices(batches, "text"):
            rows: list[tuple] = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.array([*encode(encoding, text), DOCUMENT_END], "<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity].tobytes()
                    rows.append((doc, start, len(piece) // 4, zlib.crc32(piece), len(ids), piece)[:6 if with_ids else 5])
            kinds = [pa.int64()] * 5 + [pa.binary()] * with_ids
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, schema + ", ids binary" * with_ids)


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable set of items that fits one sequence, by unbounded-knapsack dynamic programming."""
    worth, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        n = np.searchsorted(sizes, room, "right")
        worth[room] = worth[room - 1]
        if n:
            offers = worth[room - sizes[:n]] + values[:n]
            k = int(offers.argmax())
            if offers[k] > worth[room] + 1e-12:
                worth[room], choice[room] = offers[k], k
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return float(worth[capacity]), pattern


def patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns of items and how many sequences follow each, together holding exactly the demand.

    ``sizes`` ascend.  The linear program over patterns starts with one size per
    pattern; each round the knapsack finds the pattern that its prices favour
    most.  Whole parts of the solution are taken, and what they leave, at most
    one pattern's items per size, is packed best-fit, largest first.
    """
    m = len(sizes)
    basis = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1 / np.diag(basis))
    amounts = inverse @ demand
    for _ in range(ROUNDS):
        prices = inverse.sum(0)
        worth, pattern = best_pattern(np.maximum(prices, 0), sizes, capacity)
        if worth <= 1 + GAP:  # the optimum is at least the present amount divided by worth
            break
        change = inverse @ pattern
        steps = np.where(change > 1e-9, np.maximum(amounts, 0) / np.where(change > 1e-9, change, 1), np.inf)
        out = int(steps.argmin())
        basis[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        amounts = inverse @ demand
    counts = np.floor(np.maximum(amounts, 0) + 1e-6).astype(int)
    left = demand - (basis @ counts).astype(int)
    while (left < 0).any():  # floating-point noise rounded up: take one sequence back
        k = next(k for k in range(m) if counts[k] and (basis[:, k] * (left < 0)).any())
        counts[k] -= 1
        left = left + basis[:, k].astype(int)
    found = [(basis[:, k].astype(int), int(n)) for k, n in enumerate(counts) if n]
    bins, rooms = [], np.zeros(0, int)
    for k in range(m - 1, -1, -1):
        for _ in range(left[k]):
            fits = np.flatnonzero(rooms >= sizes[k])
            if len(fits):
                at = fits[rooms[fits].argmin()]
            else:
                at, rooms = len(bins), np.append(rooms, capacity)
                bins.append(np.zeros(m, int))
            bins[at][k] += 1
            rooms[at] -= sizes[k]
    return found + [(b, 1) for b in bins]


def pack(docs: DataFrame, definition: bytes, capacity: int = 1024, with_ids: bool = True) -> DataFrame:
    """Cut documents into pieces and lay them into sequences of at most ``capacity`` ids.

    ``definition`` is the content of a byte-level ``tokenizers`` file.  Each
    document is its ids and a closing 0, cut every ``capacity`` ids.  Returns per
    piece ``doc_id``, ``start`` (its document's ids before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id``, ``offset`` (the ids before it in its
    sequence) and, unless ``with_ids`` is off, ``ids``.

    Only the histogram of lengths, at most ``capacity`` rows, reaches the driver.
    Pieces of one length are ranked, and ranks are dealt to the patterns.  A
    null or empty text is the closing id alone.  Repeated rows are packed each
    by itself, as are rows without a doc_id; an empty table gives no pieces;
    other columns are ignored.
    """
    spark = docs.sparkSession
    pieces = store(tokenized_pieces(docs, definition, capacity, with_ids))
    lengths = pieces.groupBy("length").count().collect()
    mean = sum(n * count for n, count in lengths) / max(sum(count for _, count in lengths), 1)
    grain = max(1, min(GRAIN, int(mean) // FINENESS))
    whole = capacity // grain  # a piece that fills a sequence takes all of it, whatever the rounding
    histogram = {}
    for length, count in lengths:
        size = min(-(-length // grain), whole)
        histogram[size] = histogram.get(size, 0) + count
    pieces = pieces.withColumn("size", F.least(F.ceil(F.col("length") / grain), F.lit(whole)))
    sizes = np.array(sorted(histogram), int)
    demand = np.array([histogram[s] for s in sizes], int)
    rows, sequence, ranked = [], 0, np.zeros(len(sizes), int)
    for pattern, times in patterns(sizes, demand, whole) if len(sizes) else []:
        for k in np.flatnonzero(pattern):
            each = int(pattern[k])
            rows.append((int(sizes[k]), int(ranked[k]), int(ranked[k]) + each * times, each, sequence))
            ranked[k] += each * times
        sequence += times
    # at most as many rows as sizes times patterns, whatever the number of documents
    columns = np.array(rows, np.int64).reshape(-1, 5).T
    plan = spark.createDataFrame(pa.table([pa.array(c) for c in columns], ["size", "low", "high", "each", "first"]))

    salted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(max(SPREAD, max(histogram.values(), default=0) // RANKED))))
    parts = salted.groupBy("size", "part").agg(F.count(F.lit(1)).alias("n"))
    before = parts.select("size", "part", (F.sum("n").over(
        Window.partitionBy("size").orderBy("part")) - F.col("n")).alias("before"))
    rank = F.row_number().over(Window.partitionBy("size", "part").orderBy("doc_id", "start")) - 1
    ranked_pieces = salted.withColumn("rank", rank).join(before, ["size", "part"]).withColumn(
        "rank", F.col("rank") + F.col("before"))
    dealt = ranked_pieces.join(F.broadcast(plan.withColumnRenamed("size", "planned")), (F.col("size") == F.col("planned"))
                               & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
    order = Window.partitionBy("sequence_id").orderBy("size", "rank")
    return (dealt.withColumn("sequence_id", F.col("first") + F.floor((F.col("rank") - F.col("low")) / F.col("each")))
            .withColumn("offset", F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length"))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids))
