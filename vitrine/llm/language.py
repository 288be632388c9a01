"""Language identification by cross-parsing: which language's text explains a document in the fewest phrases."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.arrow import slices, text_bytes

#: Bytes of labelled text learned per language, and the characters of the longest piece taken for it.
SAMPLE_BYTES, LONGEST = 60_000, 4_000
#: A document is parsed in blocks of this many bytes; each begins a new phrase.
BLOCK = 2048

# White space, ASCII punctuation and digits as one space; A-Z as a-z.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:65] = _FOLD[91:97] = _FOLD[123:128] = 32
_FOLD[65:91] += 32


@dataclass
class Automaton:
    """Suffix automaton of one language's text: all its substrings and nothing else."""

    language: str
    size: int  # bytes of text
    moves: np.ndarray  # rows (state, byte, next state)

    @classmethod
    def of(cls, language: str, text: bytes) -> Automaton:
        """Build the automaton byte by byte."""
        following, link, length, last = [{}], [-1], [0], 0
        for byte in text:
            new = len(following)
            following.append({})
            length.append(length[last] + 1)
            link.append(0)
            p = last
            while p >= 0 and byte not in following[p]:
                following[p][byte] = new
                p = link[p]
            if p >= 0:
                q = following[p][byte]
                if length[p] + 1 == length[q]:
                    link[new] = q
                else:
                    twin = len(following)
                    following.append(dict(following[q]))
                    length.append(length[p] + 1)
                    link.append(link[q])
                    while p >= 0 and following[p].get(byte) == q:
                        following[p][byte] = twin
                        p = link[p]
                    link[q] = link[new] = twin
            last = new
        moves = [(s, b, t) for s, step in enumerate(following) for b, t in step.items()]
        return cls(language, len(text), np.array(moves, np.int32).reshape(-1, 3))


class Parser:
    """Counts, for many texts at once, the phrases that each language needs."""

    def __init__(self, automata: list[Automaton]):
        self.automata = automata
        used = np.unique(np.concatenate([a.moves[:, 1] for a in automata]))
        self.code = np.zeros(256, np.int32)  # 0: a byte of no language's text
        self.code[used] = np.arange(1, len(used) + 1)
        self.width = len(used) + 1
        tables, self.roots, base = [], [], 0
        for a in automata:
            states = int(a.moves[:, 2].max()) + 1
            root = np.zeros(self.width, np.int32)
            first = a.moves[a.moves[:, 0] == 0]
            root[self.code[first[:, 1]]] = first[:, 2]
            # where no longer match exists, a new phrase begins with this byte: odd numbers
            table = np.tile((root + base) * 2 + 1, (states, 1))
            table[a.moves[:, 0], self.code[a.moves[:, 1]]] = (a.moves[:, 2] + base) * 2
            tables.append(table)
            self.roots.append(base)
            base += states
        self.table = np.concatenate(tables).ravel()

    def phrases(self, texts: pa.Array) -> np.ndarray:
        """Phrases per text (row) and language (column): greedy longest matches."""
        raw, at = text_bytes(texts)
        codes = self.code[_FOLD[raw]]
        lengths = np.diff(at)
        blocks = -(-lengths // BLOCK)
        owner = np.repeat(np.arange(len(lengths)), blocks)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        starts = at[:-1][owner] + within * BLOCK
        sizes = np.minimum(at[1:][owner] - starts, BLOCK)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes, owner = starts[order], sizes[order], owner[order]
        state = np.repeat(np.array(self.roots, np.int64)[:, None], len(starts), 1)
        count = np.ones(state.shape, np.int32)
        live = len(starts) - np.searchsorted(sizes[::-1], np.arange(1, BLOCK + 1))
        for k in range(int(sizes[0]) if len(sizes) else 0):
            n = live[k]
            found = self.table[state[:, :n] * self.width + codes[starts[:n] + k]]
            state[:, :n] = found >> 1
            count[:, :n] += found & 1
        out = np.zeros((len(lengths), len(self.roots)), np.int64)
        np.add.at(out, owner, count.T)
        return out


def learn(labelled: DataFrame) -> list[Automaton]:
    """One automaton per language from about SAMPLE_BYTES of its labelled texts.

    ``labelled`` has ``text`` and ``lang``.  Texts are cut into pieces of at most
    LONGEST characters, which are chosen by their hash, so a repeated piece counts
    once, and languages with little text are learned from all of it.
    """
    pieces = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{LONGEST}}}"), F.lit(0))
    usable = labelled.where("text is not null and lang is not null").select("lang", F.explode(pieces).alias("text"))
    sizes = usable.select("lang", F.xxhash64("text").alias("name"), F.octet_length("text").alias("size")).distinct()
    dice = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    totals = sizes.groupBy("lang").agg(F.sum("size").alias("total")).collect()
    chosen = F.lit(False)
    for row in totals:
        chosen = chosen | ((F.col("lang") == row["lang"]) & (dice < 3 * SAMPLE_BYTES / max(row["total"], 1)))
    texts: dict[str, set[str]] = {row["lang"]: set() for row in totals}
    for row in usable.where(chosen).select("lang", "text").distinct().toLocalIterator():
        texts[row["lang"]].add(row["text"])
    automata = []
    for language, found in sorted(texts.items()):
        joined = bytearray()
        for text in sorted(found, key=lambda t: (hash_of(t), t)):
            if len(joined) < SAMPLE_BYTES:
                joined += _FOLD[np.frombuffer(text.encode(), np.uint8)].tobytes() + b"\n"
        if joined.strip():
            automata.append(Automaton.of(language, bytes(joined)))
    return automata


def hash_of(text: str) -> int:
    """A fixed pseudo-random order of texts."""
    import zlib
    return zlib.crc32(text.encode())


def lettered(text: Column) -> Column:
    """Whether a text has a letter; not so for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, automata: list[Automaton], *keep: Column) -> DataFrame:
    """Predict the language of every whole text.

    Returns the columns ``keep`` (``doc_id`` if none are named) with
    ``lang_pred``: the language whose text needs the fewest phrases, each
    weighed by the bits that point into that text (ties: the first by name), or
    ``und`` for a null text, a text without a letter, or where no language has
    been learned; and ``score``, from 0 (``und``) to 1: how far the other
    languages' costs stay behind.  Repeated rows give repeated results.
    """
    keep = keep or (F.col("doc_id"),)
    shared = docs.sparkSession.sparkContext.broadcast(automata)
    given = docs.select(F.struct(*keep).alias("kept"), F.when(lettered(F.col("text")), F.col("text")).otherwise("").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = Parser(shared.value) if shared.value else None
        bits = np.array([math.log2(a.size + 1) for a in shared.value])
        names = np.array([a.language for a in shared.value], object)
        for batch in slices(batches, "text"):
            known = np.diff(text_bytes(batch["text"])[1]) > 0
            languages, scores = np.full(len(known), "und", object), np.zeros(len(known))
            if parser:
                cost = parser.phrases(batch["text"]) * bits
                best = cost.min(1)
                sure = 1 / np.exp2(np.maximum(best[:, None] - cost, -60)).sum(1)
                languages = np.where(known, names[cost.argmin(1)], languages)
                scores = np.where(known, sure, scores)
            yield pa.RecordBatch.from_arrays([batch["kept"], pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                             ["kept", "lang_pred", "score"])

    kept = given.schema["kept"].dataType.simpleString()
    return given.mapInArrow(run, f"kept {kept}, lang_pred string, score double").select("kept.*", "lang_pred", "score")
