"""Near-duplicate embeddings by an exact subspace pigeonhole join."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import components, forest
from vitrine.llm.storage import store

#: Subspaces that the rotated vectors are split into.
BLOCKS = 4
#: Width of the cells, in multiples of a subspace's search radius.
WIDTH = 2.5
#: Vectors of one cell that a task compares with as many others.
CHUNK = 4096
# Room for rounding, so that no pair at the threshold is lost before it is verified.
SLACK = 1e-9


def _rotation(size: int) -> np.ndarray:
    """A fixed random rotation, which spreads each difference over all subspaces."""
    q, r = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def _bounds(size: int) -> np.ndarray:
    """Where the subspaces begin and end; fewer than BLOCKS if there are fewer components."""
    return np.unique(np.linspace(0, size, BLOCKS + 1).astype(int))


def _budgets(size: int, similarity: float) -> np.ndarray:
    """Each subspace's share of the greatest squared distance, in proportion to its components."""
    return (2 - 2 * similarity + SLACK) * np.diff(_bounds(size)) / size


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cells(vectors: DataFrame, similarity: float) -> DataFrame:
    """For each vector and subspace, the cell it lives in and all cells that its search range meets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.array(batch["size"])
            for n in np.unique(size).tolist():
                part = batch.filter(pa.array(size == n))
                raw = np.array(part["vector"].flatten(), np.float32).reshape(-1, n)
                packed = np.array([v.tobytes() for v in raw], object)
                rotated = _unit(raw.astype(float)) @ _rotation(n)
                for block, (start, budget) in enumerate(zip(_bounds(n), _budgets(n, similarity))):
                    radius = math.sqrt(budget)
                    first = rotated[:, start] / (WIDTH * radius)
                    home = np.floor(first).astype(np.int64)
                    low, high = (np.floor(first + side / WIDTH * (1 + SLACK)).astype(np.int64) for side in (-1, 1))
                    for cell, chosen in ((home, home == home), *((low + k, low + k <= high) for k in range(int((high - low).max()) + 1))):
                        rows, probes = np.flatnonzero(chosen), cell is not home
                        yield pa.RecordBatch.from_arrays(
                            [part["vec_id"].take(pa.array(rows)), part["label"].take(pa.array(rows)),
                             pa.array(np.full(len(rows), n)), pa.array(np.full(len(rows), block)), pa.array(cell[rows]),
                             pa.array(np.full(len(rows), probes)), pa.array(packed[rows], pa.binary())],
                            ["vec_id", "label", "size", "block", "cell", "probes", "vector"])

    return vectors.mapInArrow(run, f"vec_id bigint, label {vectors.schema['label'].dataType.simpleString()}, size bigint, "
                                   "block bigint, cell bigint, probes boolean, vector binary")


def _links(homes: np.ndarray, probes: np.ndarray, before: np.ndarray, block: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows at the similarity that ``block`` is the first subspace to find; ``before`` tells allowed pairs."""
    n = homes.shape[1]
    one, other = _unit(homes), _unit(probes)
    a, b = np.nonzero((one @ other.T >= similarity - SLACK) & before)
    exact = (homes[a] * probes[b]).sum(1) / (np.linalg.norm(homes[a], axis=1) * np.linalg.norm(probes[b], axis=1))
    a, b = a[exact >= similarity], b[exact >= similarity]
    turn = _rotation(n)
    gaps = np.add.reduceat((one[a] @ turn - other[b] @ turn)**2, _bounds(n)[:-1], axis=1)
    mine = (gaps <= _budgets(n, similarity)).argmax(1) == block
    return a[mine], b[mine]


def compare(similarity: float):
    """The comparison of one group: a chunk of a cell's own vectors with a chunk of those that search it."""
    def run(table: pa.Table) -> pa.Table:
        ids, asks = np.array(table["vec_id"]), np.array(table["probes"])
        vectors = np.frombuffer(b"".join(table["vector"].to_pylist()), np.float32).reshape(len(ids), -1).astype(float)
        homes, probes = np.flatnonzero(~asks), np.flatnonzero(asks)
        found = [(np.zeros(0, int), np.zeros(0, int))]
        for start in range(0, len(homes), 256):
            part = homes[start:start + 256]
            a, b = _links(vectors[part], vectors[probes], ids[part][:, None] < ids[probes], int(table["block"][0].as_py()), similarity)
            found.append((part[a], probes[b]))
        a, b = (np.concatenate(x) for x in zip(*found))
        names, place = np.unique(ids, return_inverse=True)
        count = np.bincount(place[a], minlength=len(names)) + np.bincount(place[b], minlength=len(names))
        root = forest(place[a], place[b], len(names))
        some = count > 0
        return pa.table({"vec_id": names[some], "n_links": count[some], "root": names[root[some]]})

    return run


def near_duplicates(embeddings: DataFrame, similarity: float = 0.98) -> DataFrame:
    """Vectors of equal label linked by a cosine of at least ``similarity``.

    Unit vectors at that cosine lie within a squared distance of 2 - 2 cos.  A
    rotation splits them into subspaces, each with its share of the distance:
    two close vectors stay within the share in at least one subspace.  A join
    over cells of each subspace finds them, and each pair is verified once, in
    double precision.

    Returns one row per vec_id: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest vec_id reachable, itself included) and
    ``kept`` (it is the smallest).  A vector links with nothing if it or its label
    is null, if it is empty or zero, or if a component is null or not finite;
    nor do vectors of different lengths link.  Of rows that repeat a vec_id the
    greatest counts.  Rows without a vec_id give one row, null and kept.
    """
    rows = embeddings.select(F.col("vec_id").cast("bigint"), "label", F.col("embedding").cast("array<float>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where("vec_id is not null and label is not null and size(vector) > 0").where(
        finite & F.exists("vector", lambda x: x != 0))
    single = usable.groupBy("vec_id").agg(F.max(F.struct("label", "vector")).alias("v")).select(
        "vec_id", "v.label", F.size("v.vector").cast("bigint").alias("size"), "v.vector")
    placed = store(cells(single, similarity))
    cell = ["label", "size", "block", "cell"]
    chunks = placed.groupBy(*cell).agg(*(F.ceil(F.count_if(x) / CHUNK).alias(n) for n, x in (("homes", ~F.col("probes")), ("askers", F.col("probes")))))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    dealt = placed.join(chunks.where("homes > 0 and askers > 0"), cell)
    dealt = (dealt.where("not probes").withColumns({"h": own("homes"), "p": every("askers")})
             .unionByName(dealt.where("probes").withColumns({"p": own("askers"), "h": every("homes")})))
    found = store(dealt.groupBy(*cell, "h", "p").applyInArrow(compare(similarity), "vec_id bigint, n_links bigint, root bigint"))
    groups = components(found.select("vec_id", "root"))
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    return (rows.select("vec_id").distinct().join(links, "vec_id", "left")
            .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
