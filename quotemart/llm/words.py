"""Vectorised words of many texts: one 64-bit hash per word.

Words are maximal runs of bytes other than space and ``\\t`` to ``\\r``.  A word's
hash is a polynomial over its bytes, taken from prefix sums of the whole
buffer, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 3
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20_240_229)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Bytes of text that are hashed at once; temporary arrays take about 40 times as much.
CHUNK_BYTES = 2_000_000


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = values.astype(np.uint64, copy=True) + np.uint64((seed * 0x9E3779B97F4A7C15) & (2**64 - 1))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def _powers(log_size: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << log_size
    up, down = np.full(size, _BASE, dtype=np.uint64), np.full(size, pow(_BASE, -1, 2**64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def prefix_sums(buffer: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`span_hashes` takes any span's hash."""
    up, _ = _powers(max(21, int(len(buffer)).bit_length()))
    sums = np.zeros(len(buffer) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[buffer] * up[:len(buffer)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans, the same wherever in a buffer the bytes stand."""
    _, down = _powers(max(21, int(len(sums) - 1).bit_length()))
    return mix((sums[ends] - sums[starts]) * down[starts])


class Words:
    """Words of a list of texts in order.

    ``hashes`` and ``starts``/``ends`` (byte positions in ``buffer``) have one
    entry per word; text ``i`` owns the words ``first[i]:first[i + 1]``.
    """

    def __init__(self, texts: list[bytes]):
        joined = b"\n".join(texts) + b"\n"
        self.buffer = np.frombuffer(joined, dtype=np.uint8)
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        self.offsets = np.concatenate([[0], np.cumsum(lengths + 1)])
        inside = ~_IS_SPACE[self.buffer]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside]).view(np.int8)))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.first = np.searchsorted(self.starts, self.offsets)
        self.hashes = span_hashes(prefix_sums(self.buffer), self.starts, self.ends)


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and where each text's runs begin.

    A text with fewer words has one shingle of all its words, and a text
    without words has none.
    """
    w, first = words.hashes, words.first
    counts = np.diff(first)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(begins[-1]) + np.repeat(first[:-1] - begins[:-1], runs)
    last = np.repeat(first[1:], runs)
    combined = np.zeros(len(at), dtype=np.uint64)
    padded = np.concatenate([w, np.zeros(width, dtype=np.uint64)])
    for i in range(width):
        combined = mix(combined * np.uint64(31) + np.where(at + i < last, padded[at + i], np.uint64(i)))
    return combined, begins


def text_chunks(column: pa.ChunkedArray | pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(row of the first text, texts as UTF-8) in pieces of about ``chunk_bytes``; a longer text comes alone."""
    texts, begin, size = [], 0, 0
    for i, text in enumerate(column.cast(pa.large_binary()).to_pylist()):
        if texts and size + len(text) > chunk_bytes:
            yield begin, texts
            texts, begin, size = [], i, 0
        texts.append(text)
        size += len(text)
    if texts:
        yield begin, texts
