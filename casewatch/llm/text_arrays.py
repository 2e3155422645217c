"""Texts of Arrow batches as byte arrays, and hashes of their words, for
operators that work on whole columns of text with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_HASHED_AT_ONCE = 1 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_OF_BYTE = np.random.default_rng(20210131).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix64(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def utf8_slices(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = 1 << 20, max_rows: int = 4096
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields ``(first_row, bytes, offsets)`` for runs of rows.

    A run holds at most ``max_rows`` rows and about ``max_bytes`` bytes; a
    longer text is a run of its own.  A null text counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), row + max_rows, len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _POWERS
    if len(_POWERS[0]) < n:
        inverse = pow(_BASE, -1, 1 << 64)
        ones = [np.full(n, base, np.uint64) for base in (_BASE, inverse)]
        for x in ones:
            x[0] = 1
        _POWERS = tuple(np.cumprod(x, dtype=np.uint64) for x in ones)
    return _POWERS


_POWERS: tuple[np.ndarray, np.ndarray] = (np.zeros(0, np.uint64), np.zeros(0, np.uint64))


class Words(NamedTuple):
    """Every word's 64-bit hash, its row, and where its bytes begin and end."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Finds and hashes the words of a run of texts.

    A word is a run of bytes other than the ASCII white-space characters,
    with A-Z lower-cased.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, none)
    space = _SPACE[data]
    filled = offsets[:-1] < offsets[1:]
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    before[offsets[:-1][filled]] = True
    after[offsets[1:][filled] - 1] = True
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _HASHED_AT_ONCE, "right")))
        lo, hi = starts[i], ends[j - 1]
        power, inverse = _powers(max(int(hi - lo), _HASHED_AT_ONCE))
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(_OF_BYTE[_LOWER[data[lo:hi]]] * power[: hi - lo], out=sums[1:])
        hashes[i:j] = (sums[ends[i:j] - lo] - sums[starts[i:j] - lo]) * inverse[starts[i:j] - lo]
        i = j
    rows = np.searchsorted(offsets, starts, "right") - 1
    return Words(mix64(hashes + (ends - starts).astype(np.uint64)), rows, starts, ends)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroups batches that are ordered by the integer column ``key``.

    Yields ``(table, bounds)``: no group is cut between two tables, and
    ``bounds`` are the row numbers at which groups begin, and the row count.
    """
    rest: list[pa.RecordBatch] = []

    def with_bounds(parts: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(parts)
        keys = table[key].to_numpy()
        return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        if rest and rest[-1].column(batch.schema.get_field_index(key))[-1].as_py() != keys[0]:
            yield with_bounds(rest)
            rest = []
        other = np.flatnonzero(keys != keys[-1])
        cut = int(other[-1]) + 1 if len(other) else 0
        if cut:
            yield with_bounds([*rest, batch.slice(0, cut)])
            rest = []
        rest.append(batch.slice(cut))
    if rest:
        yield with_bounds(rest)
