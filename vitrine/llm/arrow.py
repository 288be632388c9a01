"""Arrow batches of documents in bounded pieces, and their words as numbers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; a longer document is worked on by itself.
SLICE_BYTES = 1 << 20

# ASCII white space (tab to carriage return, and space), and A-Z in lower case.
_SPACE = np.zeros(256, bool)
_SPACE[[*range(9, 14), 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_SEED = np.random.default_rng(20)
_BYTE = _SEED.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def slices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds a bounded amount of text in ``column``."""
    for batch in batches:
        sizes = np.diff(offsets(batch[column]))
        start, size = 0, 0
        for i, n in enumerate(sizes.tolist()):
            if size and size + n > SLICE_BYTES:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        if start < batch.num_rows:
            yield batch.slice(start)


def offsets(texts: pa.Array) -> np.ndarray:
    """Where each text begins in the array's bytes, and where the last one ends."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts as one array, and the offset of each text in it."""
    at = offsets(texts)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


@dataclass
class Words:
    """Words of a slice of documents: what stands between ASCII white space."""

    hashes: np.ndarray  # one unsigned 64-bit integer per word
    first: np.ndarray  # per document, the number of its first word; at the end, of all words
    starts: np.ndarray  # byte positions
    ends: np.ndarray


class WordReader:
    """Splits and hashes words with array operations only; with ``fold``, A-Z is taken as a-z."""

    def __init__(self, fold: bool = True):
        self.values = _BYTE[_LOWER] if fold else _BYTE
        self.up = self.down = np.zeros(0, np.uint64)

    def read(self, texts: pa.Array) -> Words:
        """The words of all texts; no null among them."""
        raw, at = text_bytes(texts)
        n = len(raw)
        if n >= len(self.up):
            size = max(n + 1, SLICE_BYTES + 1)
            self.up, self.down = _powers(int(_BASE), size), _powers(pow(int(_BASE), -1, 2**64), size)
        word = ~_SPACE[raw]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        heads = at[:-1][at[:-1] < n]
        begins[heads] = word[heads]  # no word reaches into the next document
        stops = word.copy()
        stops[:-1] &= ~word[1:] | begins[1:]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.values[raw] * self.up[:n], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * self.down[starts])
        return Words(hashes, np.searchsorted(starts, at), starts, ends)
