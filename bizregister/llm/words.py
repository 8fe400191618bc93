"""Words of whole text batches as flat numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Every word gets a 64-bit hash without becoming a
Python object: random values of its bytes are summed as a polynomial, read
off prefix sums over the whole batch. The same sums give the hash of any run
of words or characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes of text that are hashed at once; the arrays then stay near the processor.
BLOCK = 1 << 19
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1), modulo 2**64."""
    out = np.full(n, base, U64)
    out[:1] = 1
    return np.cumprod(out, dtype=U64)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums of values[i] * BASE**i, starting with 0."""
    out = np.zeros(len(values) + 1, U64)
    np.cumsum(values * powers(BASE, len(values)), out=out[1:])
    return out


_BYTES = mix(np.arange(1, 257, dtype=U64) * U64(BASE))
_FOLDED = _BYTES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]
_UP, _DOWN = powers(BASE, BLOCK), powers(BASE_INVERSE, BLOCK)


class Words(NamedTuple):
    """offsets[i]:offsets[i+1] are the words of text i; data[starts[j]:ends[j]] is word j."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each text starts; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """The words of each text with their hashes; ``fold_case`` reads A-Z as a-z."""
    data, at = text_bytes(texts)
    solid = np.zeros(len(data) + 2, bool)
    np.logical_not(SPACES[data], out=solid[1:-1])
    cut = np.zeros(len(data) + 1, bool)  # a text starts or ends here
    cut[at] = True
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | cut))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | cut))
    hashes = np.zeros(len(starts), U64)
    table, first = _FOLDED if fold_case else _BYTES, 0
    while first < len(starts):
        begin = starts[first]
        past = max(first + 1, int(np.searchsorted(ends, begin + BLOCK, "right")))
        size = int(ends[past - 1] - begin)
        up, down = (_UP, _DOWN) if size <= BLOCK else (powers(BASE, size), powers(BASE_INVERSE, size))
        sums = np.zeros(size + 1, U64)
        np.cumsum(table[data[begin:begin + size]] * up[:size], out=sums[1:])
        a, b = starts[first:past] - begin, ends[first:past] - begin
        hashes[first:past] = mix((sums[b] - sums[a]) * down[a])
        first = past
    return Words(data, starts, ends, np.searchsorted(starts, at), hashes)


def by_size(batch: pa.RecordBatch, column: str, most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``most`` bytes of text; a longer text stands alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        past = max(first + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(first, past - first)
        first = past
