"""Words, shingles and their 64-bit hashes for whole Arrow columns of text.

A word is a run of letters, digits and non-ASCII characters; everything else
separates words.  Hashes are computed with array operations over the column's
bytes, block by block, so memory doesn't depend on the length of the texts.
ASCII capitals count as small letters; lower-case the
text first where that should hold for all letters.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95  # odd, so that powers of it have inverses modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
#: Which bytes belong to words, and which to the tokens between white space.
WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
TOKEN_BYTES = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(_BASE, BLOCK_BYTES)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), BLOCK_BYTES)


class Words(NamedTuple):
    """Hashes and byte positions of all words; text i has words first[i] to first[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column and each text's offsets; a null counts as empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def range_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums modulo 2**64 of the values from first[i] to first[i + 1]."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def _hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of each byte run, from one running sum over each block of bytes."""
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        origin = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, origin + BLOCK_BYTES, "right")))
        if ends[at] - origin > BLOCK_BYTES:  # one run longer than a block: hash its blocks, then those hashes
            cuts = np.arange(origin, ends[at] + BLOCK_BYTES, BLOCK_BYTES).clip(max=ends[at])
            parts = _hash_runs(data, cuts[:-1], cuts[1:])
            hashes[at] = np.bitwise_xor.reduce(mix(parts + np.arange(len(parts), dtype=np.uint64) * GOLDEN))
        else:
            block = data[origin : ends[stop - 1]]
            sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(_BYTE_VALUE[block] * _POWER[: len(block)], out=sums[1:])
            a, b = starts[at:stop] - origin, ends[at:stop] - origin
            hashes[at:stop] = mix((sums[b] - sums[a]) * _INVERSE[a])
        at = stop
    return hashes


def find_words(texts: pa.Array, inside_bytes: np.ndarray = WORD_BYTES) -> Words:
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = inside_bytes[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[:-1] & (edge[:-1] | ~np.concatenate(([False], inside[:-2])))) if len(data) else offsets[:0]
    ends = np.flatnonzero(inside[:-1] & (edge[1:] | ~inside[1:])) + 1 if len(data) else offsets[:0]
    return Words(_hash_runs(data, starts, ends), starts, ends, np.searchsorted(starts, offsets))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's begin.

    A text of fewer words has one shingle of all of them; one without words
    has none.
    """
    counts = np.diff(words.first)
    per_text = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    first = np.concatenate(([0], np.cumsum(per_text)))
    owner = np.repeat(np.arange(len(counts)), per_text)
    at = words.first[owner] + np.arange(first[-1]) - first[owner]
    last = words.first[owner + 1]
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate((words.hashes, np.zeros(size, np.uint64)))
    for k in range(size):
        out = mix(out * GOLDEN + np.where(at + k < last, padded[at + k], np.uint64(0)) + np.uint64(k))
    return out, first


def slices(texts: pa.Array, most_bytes: int = 4 << 20) -> list[tuple[int, int]]:
    """Row ranges of about ``most_bytes`` of text, to bound the arrays made from them."""
    _, offsets = text_bytes(texts)
    cuts = np.searchsorted(offsets, np.arange(most_bytes, offsets[-1], most_bytes))
    cuts = np.unique(np.concatenate(([0], cuts, [len(texts)])))
    return list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))


def long_lists(values: np.ndarray) -> pa.Array:
    """A two-dimensional array as a column of equally long lists of longs."""
    rows, width = values.shape
    return pa.ListArray.from_arrays(
        pa.array(np.arange(rows + 1) * width, pa.int32()), pa.array(values.reshape(-1).view(np.int64))
    )
