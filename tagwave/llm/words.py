"""Words of UTF-8 texts as numpy arrays: where they lie, which text they are in, and 64-bit hashes.

Works on the bytes of an Arrow string column, so a task handles millions of words without a Python
object for each.  Equal words have equal hashes in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

BLOCK_BYTES = 1 << 20
LONG_WORD = 256
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SECOND = np.uint64(0xC2B2AE3D27D4EB4F)


def byte_table(inside) -> np.ndarray:
    """A 256-entry truth table of the bytes for which ``inside`` holds."""
    return np.array([bool(inside(b)) for b in range(256)])


#: Every byte but space and TAB to CR.
NOT_SPACE = byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: ASCII digits, lower-case ASCII letters and every byte of a non-ASCII character.
LETTER_OR_DIGIT = byte_table(lambda b: 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80)
_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive runs of whole texts of about ``most`` bytes: first row, bytes, offsets.

    Null texts are empty.  A text longer than ``most`` is a run of its own.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def find(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every longest run of bytes in ``table``; runs end with their text."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = table[data]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    before, after = inside[:-2].copy(), inside[2:].copy()
    before[cuts] = False
    after[cuts - 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number, scrambled."""
    x = (x ^ (x >> np.uint64(32))) * _MULTIPLIER
    return x ^ (x >> np.uint64(29))


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each word."""
    padded = np.zeros(len(data) + 8, dtype=np.uint8)
    padded[:len(data)] = data
    eight = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    length = ends - starts
    out = length.astype(np.uint64) * _SECOND
    active = np.flatnonzero(length <= LONG_WORD)
    done = 0
    while len(active):
        left = length[active] - done
        part = eight[starts[active] + done]
        short = left < 8
        part[short] &= (np.uint64(1) << (left[short] * 8).astype(np.uint64)) - np.uint64(1)
        out[active] = mix(out[active] + part * _SECOND)
        active, done = active[left > 8], done + 8
    for i in np.flatnonzero(length > LONG_WORD):
        out[i] = xxhash.xxh64_intdigest(data[starts[i]:ends[i]].tobytes())
    return out


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every ``n`` consecutive word hashes, built from runs of 1, 2, 4, ... words."""
    if len(words) < n:
        return np.zeros(0, dtype=np.uint64)
    run, size, out, done = words, 1, None, 0
    while True:
        if n & size:
            out = run[:len(words) - n + 1] if out is None else mix(
                out * _SECOND + run[done:done + len(words) - n + 1])
            done += size
        if done == n:
            return mix(out + np.uint64(n))
        run, size = mix(run[:-size] * _MULTIPLIER + run[size:]), size * 2


def winnowed(words: np.ndarray, rows: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Windows of ``length`` words in runs of neighbours that share their least ``gram``-word hash.

    ``words`` are word hashes and ``rows`` their texts; a window never spans two texts.  Equal windows have
    the same least hash wherever they stand.  Returns each run's first word, number of windows and least
    hash, and the hashes of all windows in order.
    """
    whole = gram_hashes(words, length)
    at = np.flatnonzero(rows[length - 1:] == rows[:len(whole)]) if len(whole) else np.zeros(0, dtype=np.int64)
    if not len(at):
        return at, at, whole[at], whole[at]
    least = gram_hashes(words, gram)
    if length > gram:
        least = np.lib.stride_tricks.sliding_window_view(least, length - gram + 1).min(axis=1)
    least = least[at]
    new = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (rows[at[1:]] != rows[at[:-1]])])
    return at[new], np.diff(np.r_[new, len(at)]), least[new], whole[at]


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned hashes as the signed 64-bit values that Spark keeps in a bigint."""
    return x.view(np.int64)


def lists(counts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """``values`` cut into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), pa.array(values))
