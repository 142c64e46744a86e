"""Words of whole Arrow text batches as numpy arrays: positions and 64-bit hashes, without a loop over words."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in slices of about this many bytes, so memory does not depend on the batch size.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 2048

MULTIPLIER = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))


def byte_map(separators: bytes, lower: bool) -> np.ndarray:
    """Table that sends separator bytes to 0 and, with ``lower``, A-Z to a-z.

    A NUL character that doesn't separate becomes 0xFF, a byte that UTF-8 never uses.
    """
    table = np.arange(256, dtype=np.uint8)
    table[0] = 0xFF
    if lower:
        table[65:91] += 32
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


SPACES = b" \t\n\x0b\x0c\r"
# Words between white space, case kept or A-Z lowered.
PLAIN = byte_map(SPACES, lower=False)
LOWERED = byte_map(SPACES, lower=True)
# Words of letters, digits and non-ASCII characters; other ASCII characters separate.
ALPHANUMERIC = byte_map(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), lower=True)


class Words(NamedTuple):
    """Words of several texts: byte ranges in ``data``, hashes, and where each text's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about SLICE_BYTES of text; a longer text is a slice of its own."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, start = np.cumsum(size, dtype=np.int64), 0
        while start < len(size):
            done = total[start - 1] if start else 0
            end = min(max(int(np.searchsorted(total, done + SLICE_BYTES, "right")), start + 1), start + SLICE_ROWS)
            yield batch.slice(start, end - start)
            start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and each text's offset; a null text is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(column) else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def _power(name: str, factor: int, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        steps = np.full(n, factor, np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[name][:n]


def find_words(column: pa.Array, table: np.ndarray) -> Words:
    """Words of each text: maximal runs of bytes that ``table`` keeps.

    A word's hash is a polynomial in its mapped bytes, taken as a difference of running
    sums.  Sums restart in pieces cut between words, so long texts need no long arrays.
    """
    raw, offsets = text_bytes(column)
    mapped = table[raw]
    inside = mapped != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(raw))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    a = 0
    while a < len(starts):
        b = max(int(np.searchsorted(ends, starts[a] + SLICE_BYTES, "right")), a + 1)
        low, high = starts[a], ends[b - 1]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(BYTE_CODES[mapped[low:high]] * _power("up", MULTIPLIER, high - low), out=sums[1:])
        part = sums[ends[a:b] - low] - sums[starts[a:b] - low]
        hashes[a:b] = mix(part * _power("down", pow(MULTIPLIER, -1, 1 << 64), high - low)[starts[a:b] - low])
        a = b
    return Words(raw, starts, ends, hashes, np.searchsorted(starts, offsets))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words (none when there are fewer).

    Two neighbouring runs make one of twice their size, so the steps grow with the logarithm
    of ``length``.
    """
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    total, size = hashes, 1
    for bit in f"{length:b}"[1:]:
        total = total[:-size] * np.uint64(pow(MULTIPLIER, size, 1 << 64)) + total[size:]
        size *= 2
        if bit == "1":
            total = total[:-1] * np.uint64(MULTIPLIER) + hashes[size:]
            size += 1
    return mix(total + np.uint64(length))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup batches sorted by ``keys`` so that no group is cut; yields rows and the groups' boundaries."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        if not len(table):
            continue
        bounds = group_bounds(table, keys)
        cut = int(bounds[-2])
        if cut:
            yield table.slice(0, cut).combine_chunks(), bounds[:-1]
        rest = table.slice(cut)
    if rest is not None and len(rest):
        yield rest.combine_chunks(), np.array([0, len(rest)])


def group_bounds(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Row numbers at which the value of ``keys`` changes, with 0 and the row count."""
    change = np.zeros(len(table) - 1, bool)
    for key in keys:
        values = table.column(key).to_numpy()
        change |= values[1:] != values[:-1]
    return np.concatenate([[0], np.flatnonzero(change) + 1, [len(table)]])
