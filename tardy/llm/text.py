"""Word splitting and hashing over many texts at once, for the operators that run Python inside Spark tasks.

A task receives Arrow batches of texts. These helpers cut a batch into slices of bounded size, find the words of a
slice with a table of word bytes, and give every word a 64-bit hash, all with array operations. A text is never
cut: a slice holds at least one whole text, however long.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; one longer text makes a slice of its own.
SLICE_BYTES = 2_000_000

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: 1 for the bytes of a word in `[^\x20\x09-\x0D]+`.
NOT_BLANK = bytes(b != 32 and not 9 <= b <= 13 for b in range(256))
#: 1 for the bytes of a word of lower-cased ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = bytes(48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256))

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SECOND = np.uint64(0xBF58476D1CE4E5B9)


class Words(NamedTuple):
    """Words of several texts: byte range and hash of each, and the first word of each text plus one end mark."""

    data: bytes
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    offset: np.ndarray


def slices(batch: pa.RecordBatch, text: str = "text", size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut a batch into runs of rows whose texts have at most `size` bytes together; a null text counts as empty."""
    if not batch.num_rows:
        return
    column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
        yield batch.slice(at, to - at), column.slice(at, to - at).to_pylist()
        at = to


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(31))) * SECOND
    return x ^ (x >> np.uint64(29))


def hash_ranges(data: bytes, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range, eight bytes at a time. `data` needs eight spare bytes at its end."""
    view = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    length = end - start
    out = mix(length.astype(np.uint64) * MULTIPLIER)
    left, at, who = length, start, None
    while len(at):
        part = view[at] & np.where(left >= 8, np.uint64(2**64 - 1), (np.uint64(1) << (np.minimum(left, 7) * 8).astype(np.uint64)) - np.uint64(1))
        if who is None:
            out = mix((out ^ part) * MULTIPLIER)
            who = np.flatnonzero(left > 8)
            left, at = left[who] - 8, at[who] + 8
        else:
            out[who] = mix((out[who] ^ part) * MULTIPLIER)
            more = left > 8
            who, left, at = who[more], left[more] - 8, at[more] + 8
    return out


def words(texts: list[bytes], word_bytes: bytes, lower: bool = True) -> Words:
    """Find and hash the words of each text; `word_bytes` has a 1 for every byte value that belongs to a word."""
    data = b"\n".join([b"", *texts, b"\n\n\n\n\n\n\n\n"])
    if lower:
        data = data.translate(LOWER)
    inside = np.frombuffer(data.translate(word_bytes), np.int8)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    offset = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return Words(data, start, end, hash_ranges(data, start, end), np.searchsorted(start, offset), offset)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of `n` neighbouring word hashes; the last n - 1 places have none."""
    count = max(0, len(hashes) - n + 1)
    out = np.full(count, n, np.uint64)
    for k in range(n):
        out = (out ^ hashes[k : k + count]) * MULTIPLIER
        out ^= out >> np.uint64(32)
    return mix(out)


def ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Positions start[0], start[0] + 1, ... of `length[0]` items, then those of the next range, and so on."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(int(length.sum()))
