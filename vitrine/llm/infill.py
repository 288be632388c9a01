"""Fill-in-middle documents: a text's middle moves to its end, so that a model learns to fill gaps.

Every byte of a text belongs to one of four character classes, held in a
wavelet matrix.  Ranks of the classes count the tokens and the code points
before any byte; bisection on the ranks finds the byte where a token begins.
All documents of a slice are cut at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.arrow import slices, text_bytes

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Character classes: a byte within a character, a letter within a run of letters, the first of a run, any other character.
CONTINUED, LETTER, FIRST_LETTER, OTHER = range(4)


class WaveletMatrix:
    """Counts of each two-bit code in any beginning of a sequence, from one bit vector per binary digit."""

    def __init__(self, codes: np.ndarray):
        self.size = len(codes)
        self.levels = []
        for digit in (1, 0):
            bits = (codes >> digit & 1).astype(bool)
            packed = np.zeros(len(bits) // 64 + 1, np.uint64)
            packed.view(np.uint8)[:-(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
            before = np.zeros(len(packed), np.int64)
            np.cumsum(np.bitwise_count(packed[:-1]), out=before[1:])
            self.levels.append((packed, before, len(bits) - int(bits.sum())))
            codes = np.concatenate([codes[~bits], codes[bits]])

    def rank(self, code: int, end: np.ndarray) -> np.ndarray:
        """How many of the first ``end`` codes are ``code``."""
        start = np.zeros_like(end)
        for digit, (packed, before, zeros) in zip((1, 0), self.levels):
            ones = [before[at >> 6] + np.bitwise_count(packed[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
                    for at in (start, end)]
            start, end = [zeros + one if code >> digit & 1 else at - one for at, one in zip((start, end), ones)]
        return end - start


def character_classes(raw: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The class of each UTF-8 byte; no run of letters reaches over the beginning of a document."""
    small = raw | 32
    letter = (small >= ord("a")) & (small <= ord("z"))
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    begins = begins[begins < len(raw)]
    first[begins] = letter[begins]
    return np.select([first, letter, raw & 0xC0 == 0x80], [FIRST_LETTER, LETTER, CONTINUED], OTHER).astype(np.uint8)


class Boundaries:
    """Where tokens (runs of A-Z and a-z, and single other characters) begin in a slice of texts."""

    def __init__(self, raw: np.ndarray, at: np.ndarray):
        self.matrix = WaveletMatrix(character_classes(raw, at))
        self.begin, self.end = at[:-1], at[1:]
        self.before = self.tokens(self.begin)
        self.counts = self.tokens(self.end) - self.before

    def tokens(self, byte: np.ndarray) -> np.ndarray:
        """Tokens that begin before each byte."""
        return self.matrix.rank(FIRST_LETTER, byte) + self.matrix.rank(OTHER, byte)

    def characters(self, byte: np.ndarray) -> np.ndarray:
        """Code points that begin before each byte."""
        return byte - self.matrix.rank(CONTINUED, byte)

    def byte_after(self, tokens: np.ndarray) -> np.ndarray:
        """Per document, the byte at which its first ``tokens`` tokens have ended."""
        low, high = self.begin.copy(), self.end.copy()
        while (low < high).any():
            middle = (low + high) // 2
            after = np.minimum(middle + 1, self.end)  # a document whose place is found may stand at its end already
            enough = self.tokens(after) - self.before > tokens  # the next token has begun here
            low, high = np.where(enough | (low == high), low, middle + 1), np.where(enough, middle, high)
        return low


OUTPUT = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                    ("middle_chars", pa.int64()), ("output", pa.string())])


def _cut(batch: pa.RecordBatch, plain_percent: int, suffix_first_percent: int) -> pa.RecordBatch:
    raw, at = text_bytes(batch["text"])
    places = Boundaries(raw, at)
    draws = [batch[f"draw{k}"].to_numpy() for k in range(4)]
    cuts = [draw % (places.counts + 1) for draw in draws[:2]]
    first, second = places.byte_after(np.minimum(*cuts)), places.byte_after(np.maximum(*cuts))
    prefix = places.characters(first) - places.characters(places.begin)
    middle = places.characters(second) - places.characters(first)
    data = raw.tobytes()
    p, s, m = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
    forms, outputs = [], []
    for begin, a, b, end, plain, suffix_first in zip(
            places.begin.tolist(), first.tolist(), second.tolist(), places.end.tolist(),
            (draws[2] % 100 >= 100 - plain_percent).tolist(), (draws[3] % 100 < suffix_first_percent).tolist()):
        text = data[begin:end]
        if plain or not text or p in text or s in text or m in text:
            forms.append("plain")
            outputs.append(text)
        elif suffix_first:
            forms.append("spm")
            outputs.append(b"".join((s, data[b:end], p, data[begin:a], m, data[a:b])))
        else:
            forms.append("psm")
            outputs.append(b"".join((p, data[begin:a], s, data[b:end], m, data[a:b])))
    plain = np.array([form == "plain" for form in forms], bool)
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"], pa.array(places.counts), pa.array(forms, pa.string()), pa.array(prefix, mask=plain), pa.array(middle, mask=plain),
         pa.array(outputs, pa.binary()).cast(pa.string())], schema=OUTPUT)


def move_middles(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Cut every text at two token boundaries and put its middle last.

    Returns ``doc_id``, ``n`` (tokens), ``form``, ``prefix_chars`` and
    ``middle_chars`` (code points, null for plain texts) and ``output``: for
    ``psm`` prefix, suffix, middle, for ``spm`` suffix, prefix, middle, each
    after its mark; for ``plain`` the text as it is.

    The SHA-256 of ``seed:doc_id`` draws the cuts and the form, so equal rows give
    equal results in any order.  Null texts count as empty; empty texts and
    those that contain a mark stay plain.  Other columns are ignored.  A text
    is worked on whole, by itself where it is longer than a slice.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint").alias(f"draw{k}") for k in range(4)]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield _cut(batch, plain_percent, suffix_first_percent)

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), *draws)
    return rows.mapInArrow(cut, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restore(output: Column, form: Column) -> Column:
    """The text from which :func:`move_middles` made ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
