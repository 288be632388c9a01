"""Byte-pair encoding by forced boundaries, equal to the tokenizer file's own library.

A vocabulary token is a string of bytes, so two neighbouring bytes that stand
side by side inside no token can never end up in one token: every text is
certainly cut between them.  The text is split at such cuts, each distinct
fragment is encoded by itself, and the fragments' ids are concatenated.  White
space stands in no token, and each word carries a closing mark, so the ends of
words are forced cuts like any other.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from vitrine.llm.arrow import slices

#: Pieces of text remembered per Python worker before its memory is emptied.
REMEMBERED = 500_000

# In text given to the merger: the end of a word, a cut, and the end of a piece.
# All three are white space, which no word contains.
WORD_END, CUT, PIECE_END = " ", "\t", "\n"

# Letters and digits up to here are classified by one regular expression;
# others by the tokenizer library, whose Unicode tables may be of another age.
COMMON = "ɏ"


def byte_of_char() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin characters stand for themselves, and the characters from
    U+0100 on for the other bytes, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ForcedBoundaryEncoder:
    """Encodes and decodes whole texts with a vocabulary that marks the ends of words."""

    def __init__(self, definition: bytes):
        spec = json.loads(definition)
        suffix = spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or "(?!)")
        vocab = {t: i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.names = {i: t.encode() for t, i in [*vocab.items(), *self.special.items()]}
        to_byte = byte_of_char()
        ranks, inside = {}, np.zeros(65536, bool)
        for token, i in vocab.items():
            ends = token.endswith(suffix) and token != suffix
            raw = bytes(to_byte[c] for c in (token[:-len(suffix)] if ends else token)) + WORD_END.encode() * ends
            ranks[raw] = i
            codes = np.frombuffer(raw, np.uint8).astype(np.int32)
            inside[codes[:-1] * 256 + codes[1:]] = True
        self.forced = ~inside
        self.piece_end = ranks[PIECE_END.encode()]
        self.merger = tiktoken.Encoding("fragments", pat_str=rf"[^{CUT}{PIECE_END}]+|{PIECE_END}", mergeable_ranks=ranks,
                                        special_tokens={})
        words = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(f"{PIECE_END}|{words}")
        self.other_words = pre_tokenizers.Split(Regex(words), "removed", invert=True)
        self.known: dict[bytes, tuple[bytes, bytes]] = {}

    def _words(self, pieces: list[str]) -> str:
        """The pieces' normalised words, each with its end mark, and an end mark after each piece."""
        folded = unicodedata.normalize("NFC", PIECE_END.join(pieces)).replace("Σ", "σ").lower() + PIECE_END
        if max(folded) <= COMMON:
            found = self.words.findall(folded)
        else:
            found = []
            for piece in folded[:-1].split(PIECE_END):
                if piece.isascii() or max(piece) <= COMMON:
                    found += self.words.findall(piece)
                else:
                    found += [word for word, _ in self.other_words.pre_tokenize_str(piece)]
                found.append(PIECE_END)
        return WORD_END.join(found).replace(PIECE_END + WORD_END, PIECE_END)

    def learn(self, pieces: list[bytes]) -> None:
        """Encode pieces of text that hold no white space, split at every forced cut."""
        raw = np.frombuffer(self._words([p.decode() for p in pieces]).encode(), np.uint8)
        # a cut inside a character is left out, so that each fragment is text
        cuts = self.forced[raw[:-1].astype(np.int32) * 256 + raw[1:]] & ((raw[1:] & 0xC0) != 0x80)
        marked = np.insert(raw, np.flatnonzero(cuts) + 1, ord(CUT)).tobytes().decode()
        ids = np.array(self.merger.encode_ordinary(marked), "<u4")
        ends = np.flatnonzero(ids == self.piece_end).tolist()
        raw_ids, names, start = ids.tobytes(), list(map(self.names.__getitem__, ids.tolist())), 0
        for piece, end in zip(pieces, ends, strict=True):
            self.known[piece] = raw_ids[4 * start:4 * end], b" ".join([*names[start:end], b""])
            start = end + 1

    def encode(self, texts: Iterable[str]) -> Iterator[tuple[bytes, bytes]]:
        """For each text its ids (unsigned 32-bit, little-endian) and the text they decode to (UTF-8)."""
        parts = []
        for text in texts:
            found, start = [], 0
            for m in self.specials.finditer(text) if "<" in text else ():
                found += [text[start:m.start()].encode().split(), m[0]]
                start = m.end()
            parts.append([*found, text[start:].encode().split()])
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if new := {p for found in parts for part in found if isinstance(part, list) for p in part} - self.known.keys():
            self.learn(list(new))
        for found in parts:
            ids, names = [], []
            for part in found:
                if isinstance(part, list):
                    for i, n in map(self.known.__getitem__, part):
                        ids.append(i)
                        names.append(n)
                else:
                    ids.append(self.special[part].to_bytes(4, "little"))
                    names.append(part.encode() + b" ")
            yield b"".join(ids), b"".join(names)[:-1]


_ENCODERS: dict[bytes, ForcedBoundaryEncoder] = {}


def encoder(definition: bytes) -> ForcedBoundaryEncoder:
    """This process's encoder for a tokenizer file's contents, built once."""
    key = hashlib.sha1(definition).digest()
    if key not in _ENCODERS:
        _ENCODERS[key] = ForcedBoundaryEncoder(definition)
    return _ENCODERS[key]


def encode_documents(docs: DataFrame, definition: bytes, with_output: bool = True) -> DataFrame:
    """Encode every whole text of ``docs`` (doc_id, text) and decode the ids again.

    ``definition`` is the content of a ``tokenizers`` file whose BPE model marks
    the ends of words.  Per row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of
    the ids as little-endian unsigned 32-bit integers), ``decoded_sha256`` (of
    the decoded text in UTF-8) and, unless ``with_output`` is off, ``ids`` (those
    bytes) and ``decoded``.  A null or empty text has no ids and decodes to the
    empty text; repeated rows give repeated results; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    if with_output:
        schema += ", ids binary, decoded string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(shared.value)
        for batch in slices(batches, "text"):
            found = list(tool.encode(batch["text"].to_pylist()))
            columns = [batch["doc_id"], pa.array([len(i) // 4 for i, _ in found], pa.int64()),
                       pa.array([hashlib.sha256(i).hexdigest() for i, _ in found], pa.string()),
                       pa.array([hashlib.sha256(n).hexdigest() for _, n in found], pa.string())]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_output:
                columns += [pa.array([i for i, _ in found], pa.binary()), pa.array([n.decode() for _, n in found], pa.string())]
                names += ["ids", "decoded"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, schema)
