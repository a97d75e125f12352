"""Texts as Arrow and numpy arrays: cutting at spaces, and 64-bit hashes of words and word n-grams.

These helpers work on UTF-8 bytes. ASCII separators never occur inside a
multi-byte character, so cutting bytes at them is safe for any language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = bytes([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Bytes of text that one step of a task works on at once.
STEP_BYTES = 8_000_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def small_parts(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``STEP_BYTES`` of text, at least one row each."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    step = np.cumsum(sizes, dtype=np.int64) // STEP_BYTES
    starts = np.flatnonzero(np.diff(step, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def cut_texts(texts: pa.Array, cuts: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts between sorted byte positions ``cuts``, and how many each text has."""
    bounds = np.append(cuts, offsets[-1]).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(cuts), pa.py_buffer(bounds), pa.py_buffer(data))
    return pieces, np.diff(np.searchsorted(cuts, offsets))


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array without nulls, and the offsets of its texts in them."""
    texts = pa.concat_arrays([texts.cast(pa.string())]) if texts.offset == 0 else pa.array(texts.to_pylist(), pa.string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1)
    return np.frombuffer(data, np.uint8, bounds[-1]) if data else np.zeros(0, np.uint8), bounds


def folding(separators: bytes = SEPARATORS) -> bytes:
    """A table for ``bytes.translate``: A-Z to lower case, separators to a space."""
    table = bytearray(range(256))
    for c in range(ord("A"), ord("Z") + 1):
        table[c] = c + 32
    for c in separators:
        table[c] = 0x20
    return bytes(table)


class _Powers:
    """Powers of the hash base and of its inverse, as far as the longest text so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            size = 1 << max(16, n.bit_length())
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(folded: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of each word of a text whose separators are spaces."""
    data = np.frombuffer(folded, np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = data != 0x20
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.zeros(0, np.uint64)
    up, down = _Powers.of(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return starts, ends, mixed((sums[ends] - sums[starts]) * down[starts])


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """64-bit hashes of all runs of ``n`` words; of all words as one run if there are fewer."""
    n = min(n, len(words))
    if not n:
        return words
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total = mixed(total * np.uint64(_BASE) + words[i: len(words) - n + 1 + i])
    return total
