"""Near-duplicate documents by MinHash bands and sequential Bayesian verification."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.arrow import WordReader, mix, slices
from vitrine.llm.components import components, forest
from vitrine.llm.storage import release, store

#: Signature: BANDS bands of ROWS minimums each.
BANDS, ROWS = 24, 4
#: Signature positions compared before each decision to go on.
BATCH = 16
#: Documents of one bucket that a task compares with as many others.
CHUNK = 512

_FACTOR = np.random.default_rng(7).integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, words: int, reader: WordReader) -> list[np.ndarray]:
    """Each text's distinct runs of ``words`` words, as sorted 64-bit numbers.

    A shorter text has one run, the whole of it; a text without words has none.
    """
    read = reader.read(texts)
    h, first = read.hashes, read.first
    runs = h[:max(len(h) - words + 1, 0)].copy()
    for k in range(1, words):
        runs = mix(runs) + h[k:len(runs) + k]
    runs = mix(runs)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(runs[a:b - words + 1]))
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for k in range(a, b):
                whole = mix(whole) + h[k:k + 1]
            sets.append(mix(whole))
        else:
            sets.append(h[:0])
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The minimums of every non-empty set under each hash function: one row per set."""
    full = [s for s in sets if len(s)]
    out = np.zeros((len(sets), BANDS * ROWS), np.uint32)
    if full:
        numbers = np.concatenate(full)
        starts = np.cumsum([0, *map(len, full[:-1])])
        rows = np.flatnonzero([len(s) for s in sets])
        scratch = np.empty_like(numbers)
        for k, factor in enumerate(_FACTOR):
            np.multiply(numbers, factor, out=scratch)
            out[rows, k] = np.minimum.reduceat(scratch, starts) >> np.uint64(32)
    return out


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """Per document: the size of its shingle set, the set's digest, its signature and its band keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch["text"], words, reader)
            minimums = signatures(sets)
            keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(sets), 0)
            for k in range(ROWS):
                keys = mix(keys) + minimums[:, k::ROWS]
            keys = mix(keys).view(np.int64)
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(list(map(len, sets)), pa.int64()), pa.array(digests, pa.binary()),
                 pa.array([m.tobytes() for m in minimums], pa.binary()),
                 pa.ListArray.from_arrays(np.arange(0, len(sets) * BANDS + 1, BANDS, dtype=np.int32), keys.ravel())],
                ["doc_id", "n_shingles", "digest", "signature", "bands"])

    return docs.mapInArrow(run, "doc_id bigint, n_shingles bigint, digest binary, signature binary, bands array<bigint>")


@lru_cache
def least_matches(compared: int, similarity: float, miss: float) -> int:
    """The fewest matches among ``compared`` minimums that leave a pair in.

    With every similarity equally likely beforehand, a pair with m matches has
    at least ``similarity`` with the probability that m or fewer of
    ``compared`` + 1 draws succeed, each with that chance.
    """
    total, n = 0.0, compared + 1
    for m in range(compared + 1):
        total += comb(n, m) * similarity**m * (1 - similarity)**(n - m)
        if total >= miss:
            return m
    return compared


def plausible(pairs: DataFrame, sketches: DataFrame, similarity: float, miss: float) -> DataFrame:
    """Pairs whose signatures leave a similarity of ``similarity`` or more possible.

    Batches of minimums are compared one after another, and a pair goes as soon
    as the posterior probability of that similarity falls below ``miss``.
    """
    side = lambda name: sketches.select(F.col("doc_id").alias(name), F.col("signature").alias(f"{name}_signature"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint32).reshape(-1, BANDS * ROWS)
                           for c in ("a_signature", "b_signature"))
            alive, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for k in range(0, BANDS * ROWS, BATCH):
                matches = matches + (left[alive, k:k + BATCH] == right[alive, k:k + BATCH]).sum(1)
                stay = matches >= least_matches(k + BATCH, similarity, miss)
                alive, matches = alive[stay], matches[stay]
            yield batch.select(["a", "b"]).take(pa.array(alive))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "a bigint, b bigint")


def confirmed(pairs: DataFrame, docs: DataFrame, similarity_percent: int, words: int) -> DataFrame:
    """Pairs whose whole shingle sets reach the similarity, compared exactly."""
    pairs = store(pairs.distinct())
    ids = store(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())  # stored: Spark knows its size and moves no text for few ids
    texts = store(docs.join(ids, "doc_id", "left_semi"))
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"{name}_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in (y for x in slices(batches, "a_text") for y in slices([x], "b_text")):
            keep = []
            for one, other in zip(*(shingle_sets(batch[c], words, reader) for c in ("a_text", "b_text"))):
                common = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * common >= similarity_percent * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    found = store(pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "a_text", "b_text")
                  .mapInArrow(run, "a bigint, b bigint"))
    release(pairs, ids, texts)
    return found


def _alike(sets: list[np.ndarray], similarity_percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sets that reach the similarity, from a product of membership tables."""
    sizes = np.array(list(map(len, sets)))
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, element, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1  # the others are in no intersection
    column = np.cumsum(shared) - 1
    owner, column = owner[shared[element]], column[element[shared[element]]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(shared.sum()), 4096):
        low, high = np.searchsorted(column, (start, start + 4096))
        table = np.zeros((len(sets), 4096), np.float32)
        table[owner[low:high], column[low:high] - start] = 1
        common += table @ table.T
    common = common.astype(np.int64)
    return np.nonzero(np.triu(100 * common >= similarity_percent * (sizes[:, None] + sizes - common), 1))


def linked_within_buckets(members: DataFrame, docs: DataFrame, similarity_percent: int, words: int) -> DataFrame:
    """Links between members of each bucket, compared exactly, every one with every other.

    ``members`` has ``bucket`` and ``doc_id``.  A bucket is dealt out in parts of
    about CHUNK documents, and a task compares two parts.  It returns only as
    many links as connect what is connected, not all pairs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch["text"], words, reader)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "shingles"])

    def compare(table: pa.Table) -> pa.Table:
        ids = np.array(table["doc_id"])
        a, b = _alike([np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()], similarity_percent)
        root = forest(a, b, len(ids))
        moved = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"a": ids[moved], "b": ids[root[moved]]})

    members = store(members)
    ids = store(members.select("doc_id").distinct())
    sets = store(docs.join(ids, "doc_id", "left_semi").mapInArrow(run, "doc_id bigint, shingles binary"))
    parts = members.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / CHUNK).alias("parts"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    dealt = members.join(parts, "bucket").select("bucket", "doc_id", own.alias("own"), F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("other"))
    found = store(dealt.join(sets, "doc_id").groupBy("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
                  .applyInArrow(compare, "a bigint, b bigint").distinct())
    release(members, ids, sets)
    return found


def near_duplicates(docs: DataFrame, words: int = 5, similarity_percent: int = 80, miss: float = 1e-6) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of their word shingles.

    Words stand between ASCII white space, with A-Z taken as a-z.  Returns per
    row of ``docs`` (doc_id, text): ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest doc_id reachable over links, itself included) and ``kept``
    (it is its group's smallest).  Documents with equal sets are one node.  Each
    bucket's members are first compared with its first one; where this leaves
    the others in several groups, they are then compared in full.  ``miss`` is
    the probability at which a candidate pair is given up unseen; all others
    are confirmed on their full sets.

    Null and empty texts have no shingles and link with nothing.  Rows of one
    doc_id count as one document for links.  A row without doc_id links with
    nothing, is its own group (null) and is kept.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    sketches = store(sketch(docs, words))
    linkable = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = store(linkable.groupBy("digest").agg(F.min("doc_id").alias("node")))
    # the class's own row: rows that repeat its doc_id give the same node
    nodes = store(linkable.join(classes.withColumnRenamed("node", "doc_id"), ["digest", "doc_id"], "left_semi")
                  .dropDuplicates(["doc_id"]).select("doc_id", "signature", "bands"))
    listed = store(sketches.select("doc_id", "n_shingles", "digest"))
    release(sketches)
    members = nodes.select(F.explode("bands").alias("bucket"), "doc_id")
    first = members.groupBy("bucket").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = store(members.join(first, "bucket").select("bucket", "doc_id", "first"))
    near = buckets.where("first < doc_id").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()
    found = confirmed(plausible(near, nodes, similarity_percent / 100, miss), docs, similarity_percent, words)

    release(nodes)

    groups = components(found)
    placed = buckets.where("first < doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("group"))
    split = placed.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    more = linked_within_buckets(placed.join(split, "bucket", "left_semi").select("bucket", "doc_id"), docs, similarity_percent, words)
    release(buckets)
    groups = components(found.unionByName(more))

    answer = classes.join(groups, classes["node"] == groups["node"], "left").select(
        "digest", F.coalesce("component", classes["node"]).alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (listed.join(answer, "digest", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
