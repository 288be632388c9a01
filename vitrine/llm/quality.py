"""Text quality scored by a sparse ensemble of rules over document statistics."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.arrow import WordReader, slices, text_bytes
from vitrine.llm.storage import store

#: Most labelled documents that the rules and their weights are fitted to.
SAMPLE = 20_000
#: Trees that rules are taken from, their depth, and the lasso's strength.
TREES, DEPTH, LASSO = 20, 3, 5e-4

STATISTICS = ("words", "word_length", "upper", "digits", "symbols", "marks", "bars", "lines", "repeats", "variety")

# Bytes counted per statistic.
_GROUPS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "symbols": b"#$%&*+<=>@\\^_`{}~/[]",
           "marks": b".,;:!?", "bars": b"|", "lines": b"\n"}


def statistics(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``stats``, one number per name in STATISTICS.

    Shares are of all bytes.  ``repeats`` is the share of words equal to the one
    before, ``variety`` the share of words that are new in the document.  All are
    0 for null and empty texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in slices(batches, "text"):
            raw, at = text_bytes(batch["text"])
            words = reader.read(batch["text"])
            size, count = np.maximum(np.diff(at), 1), np.diff(words.first)
            out = dict.fromkeys(STATISTICS)
            for name, group in _GROUPS.items():
                member = np.zeros(256, bool)
                member[list(group)] = True
                sums = np.concatenate([[0], np.cumsum(member[raw])])
                out[name] = (sums[at[1:]] - sums[at[:-1]]) / size
            owner = np.repeat(np.arange(len(count)), count)
            same = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
            order = np.lexsort((words.hashes, owner))
            h, o = words.hashes[order], owner[order]
            fresh = np.ones(len(h), bool)
            fresh[1:] = (h[1:] != h[:-1]) | (o[1:] != o[:-1])
            per = lambda who, weight=None: np.bincount(who, weight, minlength=len(count))
            out["words"] = count
            out["word_length"] = per(owner, words.ends - words.starts) / np.maximum(count, 1)
            out["repeats"] = per(owner[1:][same]) / np.maximum(count, 1)
            out["variety"] = per(o[fresh]) / np.maximum(count, 1)
            table = np.stack([out[name] for name in STATISTICS], 1).astype(float)
            stats = pa.ListArray.from_arrays(np.arange(0, table.size + 1, len(STATISTICS), dtype=np.int32), table.ravel())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], stats], ["doc_id", "stats"])

    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, "doc_id bigint, stats array<double>")


@dataclass(frozen=True)
class Rule:
    """A tree path: bounds (statistic, whether at most, threshold) that all must hold."""

    bounds: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self) -> Column:
        """The rule as a Spark condition on ``stats``."""
        out = F.lit(True)
        for name, at_most, threshold in self.bounds:
            value = F.get("stats", F.lit(STATISTICS.index(name)))
            out = out & (value <= threshold if at_most else value > threshold)
        return out


def tree_rules(description: str) -> set[Rule]:
    """Every path from a root, however short, in the printed form of a forest."""
    found, path = set(), []
    for line in description.splitlines():
        m = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if line.lstrip().startswith("Tree"):
            path = []
        elif m:
            depth = len(m[1])
            path = [p for p in path if p[0] < depth] + [(depth, (STATISTICS[int(m[2])], m[3] == "<=", float(m[4])))]
            found.add(Rule(tuple(sorted({bound for _, bound in path}))))
    return found


@dataclass(frozen=True)
class Model:
    """Rules with weights; the score is the logistic function of those that hold."""

    intercept: float
    rules: tuple[Rule, ...]

    def score(self) -> Column:
        """The probability of good quality as a Spark expression on ``stats``."""
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + F.when(rule.holds(), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit(stats: DataFrame, labels: DataFrame) -> Model:
    """Take rules from a random forest and keep those that a lasso logistic regression gives a weight.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1).  At most about SAMPLE
    labelled documents are used, chosen by the hash of doc_id.  With one label
    only, the model has no rules and scores its share of ones; with none, 0.5.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    rows = known.count()
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, SAMPLE / max(rows, 1))))
    sample = store(stats.join(chosen, "doc_id").select("stats", array_to_vector("stats").alias("features"), "label"))
    n, ones = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ones in (0, n):
        return Model(float(np.log((ones + 0.5) / (n - ones + 0.5))), ())
    sample = sample.coalesce(sample.sparkSession.sparkContext.defaultParallelism)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, subsamplingRate=0.7, seed=11).fit(sample)
    rules = sorted(tree_rules(forest.toDebugString), key=lambda r: r.bounds)
    held = sample.select("label", array_to_vector(F.array(*(r.holds().cast("double") for r in rules))).alias("features"))
    lasso = LogisticRegression(regParam=LASSO, elasticNetParam=1.0, maxIter=60).fit(held)
    weights = lasso.coefficients.toArray()
    return Model(float(lasso.intercept), tuple(Rule(r.bounds, float(w)) for r, w in zip(rules, weights) if w))


def score(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every whole text of ``docs`` after learning from ``labels`` (doc_id, quality).

    Returns per row ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from
    ``threshold`` on, else 0).  Null and empty texts are scored by their
    statistics, all 0.  Repeated rows give repeated results, labels without a
    value or a document are ignored, and of several labels of a document the
    greatest counts.
    """
    stats = store(statistics(docs))
    model = fit(stats, labels)
    return stats.select("doc_id", model.score().alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
