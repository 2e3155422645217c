"""Byte strings that repeat across documents, found by sorting suffixes through their first bytes.

Suffixes that share a string of ``length`` bytes also share the piece of it
with the least hash, so each suffix is sorted in the bucket of that piece.  The
suffixes around one piece follow each other in their text and travel together
as a run.  Pieces that one document alone has are dropped first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.llm.storage import split_by_keys, stored
from casewatch.llm.text_arrays import mix64, utf8_slices, whole_groups

#: Pieces among which a string's bucket is chosen.
CHOICES = 32
#: Suffixes in a run at most.
RUN_SUFFIXES = 256
#: Runs of a bucket that are sorted together; a larger bucket is dealt over several first.
BUCKET_RUNS = 5000
#: Bits of the map that tells which pieces repeat, at least and at most: 128 megabytes,
#: however many there are.  In a fuller map more runs travel in vain.
MAP_BITS = 1 << 23, 1 << 30
#: Largest count of large buckets that is broadcast, at 16 bytes each.
BROADCAST_BUCKETS = 500_000
#: Pieces that a task counts before it passes them on.
HELD_PIECES = 1 << 22
SLICE_BYTES = 1 << 17

_PLACE = np.uint64((1 << 24) - 1)


def _words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, without copying; eight zeros must end ``data``."""
    return np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each item's number as often as it counts, and a running number from 0 beside it."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


class Runs(NamedTuple):
    """Runs of suffixes: row, first byte within the text, count, piece's hash, and first byte within the data."""

    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    pieces: np.ndarray
    at: np.ndarray


def find_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Runs:
    """Deals the suffixes of at least ``length`` bytes into runs with one piece each."""
    piece = length - CHOICES + 1
    found = []
    for lo in range(0, max(len(data) - length + 1, 0), int(_PLACE) - length):
        part = data[lo : lo + int(_PLACE)]
        words = _words_at(np.append(part, np.zeros(8, np.uint8)))
        many = len(part) - piece + 1
        hashes = words[:many].copy()
        for at in [*range(8, piece - 8, 8), piece - 8]:
            hashes = mix64(hashes) + words[at : at + many]
        hashes = mix64(hashes)
        least = (hashes & ~_PLACE) | np.arange(many, dtype=np.uint64)
        reach = 1
        while reach < CHOICES:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        place = np.arange(lo, lo + len(least))
        rows = np.searchsorted(offsets, place, "right") - 1
        inside = np.flatnonzero(place + length <= offsets[rows + 1])
        chosen, rows = least[inside], rows[inside]
        pieces = hashes[chosen & _PLACE]
        # In text that repeats itself one piece comes again and again; such a run is cut at a fixed length.
        first = np.flatnonzero(np.append(True, (pieces[1:] != pieces[:-1]) | (rows[1:] != rows[:-1]))[: len(rows)])
        counts = np.diff(np.append(first, len(rows)))
        owner, nth = _spread(-(-counts // RUN_SUFFIXES))
        first = first[owner] + nth * RUN_SUFFIXES
        counts = np.minimum(counts[owner] - nth * RUN_SUFFIXES, RUN_SUFFIXES)
        at = place[inside[first]]
        found.append((rows[first], at - offsets[rows[first]], counts, pieces[first], at))
    none = (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    return Runs(*(np.concatenate(x) for x in zip(none, *found)))


def _counted_pieces(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pieces and the documents that have them, counted in parts of the hash's first 16 bits.

        A part lists the other 48 bits of its pieces, six bytes each.
        """
        found, held = [], 0
        for batch in chain(batches, [None]):
            for _, data, offsets in utf8_slices(batch.column(0), SLICE_BYTES) if batch else ():
                runs = find_runs(data, offsets, length)
                order = np.lexsort((runs.pieces, runs.rows))
                pieces, rows = runs.pieces[order], runs.rows[order]
                found.append(pieces[np.append(True, (pieces[1:] != pieces[:-1]) | (rows[1:] != rows[:-1]))[: len(rows)]])
                held += len(found[-1])
            if held > (0 if batch is None else HELD_PIECES):
                pieces, counts = np.unique(np.concatenate(found), return_counts=True)
                parts = pieces >> np.uint64(48)
                first = np.flatnonzero(np.append(True, parts[1:] != parts[:-1]))
                sizes = np.diff(np.append(first, len(parts)))
                others, counts = (x.view(np.uint8).reshape(-1, 8) for x in (pieces, counts))
                columns = [_slices(np.ascontiguousarray(x[:, :6]).ravel(), first * 6, sizes * 6) for x in (others, counts)]
                yield pa.RecordBatch.from_arrays([pa.array(parts[first].astype(np.int32)), *columns], names=["part", "pieces", "counts"])
                found, held = [], 0

    return run


def _six_bytes(values: pa.ChunkedArray) -> np.ndarray:
    packed = np.frombuffer(b"".join(values.to_pylist()), np.uint8).reshape(-1, 6)
    wide = np.zeros((len(packed), 8), np.uint8)
    wide[:, :6] = packed
    return wide.view(np.int64).ravel()


def _repeated_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the lists of each part and keeps the pieces of several documents."""
    for table, bounds in whole_groups(batches, "part"):
        part = np.repeat(table["part"].to_numpy().astype(np.int64), [len(x) // 6 for x in table["pieces"].to_pylist()])
        pieces, counts = part << 48 | _six_bytes(table["pieces"]), _six_bytes(table["counts"])
        order = np.argsort(pieces, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(pieces[order]) != 0))
        counts = np.add.reduceat(counts[order], first)
        yield pa.RecordBatch.from_arrays(
            [pa.array(pieces[order][first[counts > 1]]), pa.array(counts[counts > 1])], names=["piece", "docs"]
        )


def _slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Parts of ``data`` as an array of byte strings."""
    ends = np.cumsum(sizes)
    where = np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
    offsets = np.append(0, ends).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[where])])


def _likely_runs(length: int, repeated):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The runs whose piece may repeat, with their bytes."""
        bits = np.frombuffer(repeated.value, np.uint8)
        mask = np.uint64(len(bits) * 8 - 1)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, data, offsets in utf8_slices(batch.column(1), SLICE_BYTES):
                found = find_runs(data, offsets, length)
                for shift in (np.uint64(0), np.uint64(32)):
                    bit = found.pieces >> shift & mask
                    likely = (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1) > 0
                    found = Runs(*(x[likely] for x in found))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(found.pieces.view(np.int64)),
                        pa.array(ids[row + found.rows]),
                        pa.array(found.starts),
                        _slices(data, found.at, found.counts + length - 1),
                    ],
                    names=["piece", "doc_id", "start", "bytes"],
                )

    return run


def repeated_windows(buckets: np.ndarray, docs: np.ndarray, starts: np.ndarray, data: np.ndarray, length: int) -> np.ndarray:
    """Tells which suffixes begin with a string that a smaller document has in the same bucket.

    The suffixes that begin at ``starts`` in ``data`` are sorted by eight bytes
    at a time, most significant first, and only through ``length`` bytes.
    After each pass those that stand alone are left out.  What is equal after
    the last pass is a repeated string.
    """
    words = _words_at(data)
    repeated = np.zeros(len(starts), bool)
    open_, group = np.arange(len(starts)), buckets
    for depth in [*range(0, length - 8, 8), length - 8]:
        digit = words[starts[open_] + depth]
        order = np.lexsort((digit, group))
        open_, group, digit = open_[order], group[order], digit[order]
        new = np.append(True, (group[1:] != group[:-1]) | (digit[1:] != digit[:-1]))[: len(open_)]
        group = np.cumsum(new) - 1
        many = np.bincount(group)[group] > 1
        open_, group = open_[many], group[many]
    if len(open_):
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        least = np.minimum.reduceat(docs[open_], first)
        repeated[open_] = docs[open_] > np.repeat(least, np.diff(np.append(first, len(open_))))
    return repeated


def _spans(docs: np.ndarray, starts: np.ndarray, ends: np.ndarray, found: pa.Array | None = None) -> pa.RecordBatch:
    columns = [pa.array(docs), pa.array(starts), pa.array(ends), pa.nulls(len(docs), pa.binary()) if found is None else found]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "end", "bytes"])


def _sorted_buckets(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The repeated spans of each run, without bytes.

        Of buckets that are dealt over several, also the suffixes that no
        smaller document of their deal has, each with its bytes.
        """
        for table, bounds in whole_groups(batches, "bucket"):
            bucket = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            docs, starts, dealt = (table[x].to_numpy() for x in ("doc_id", "start", "dealt"))
            runs = table["bytes"].combine_chunks()
            offsets, data = (np.frombuffer(x, kind) for x, kind in zip(runs.buffers()[1:], (np.int32, np.uint8)))
            offsets, data = offsets[: len(docs) + 1].astype(np.int64), np.append(data, np.zeros(8, np.uint8))
            counts = np.diff(offsets) - length + 1
            # A run that a smaller document has from end to end needs no sorting.
            code = runs.dictionary_encode().indices.to_numpy()
            order = np.lexsort((docs, code, bucket))
            new = np.append(True, (code[order][1:] != code[order][:-1]) | (bucket[order][1:] != bucket[order][:-1]))
            whole = np.empty(len(docs), bool)
            whole[order] = docs[order] > docs[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
            yield _spans(docs[whole], starts[whole], starts[whole] + counts[whole] + length - 1)
            rest = np.flatnonzero(~whole & (dealt | (np.bincount(bucket[~whole], minlength=len(bounds))[bucket] > 1)))
            owner, nth = _spread(counts[rest])
            owner = rest[owner]
            again = repeated_windows(bucket[owner], docs[owner], offsets[owner] + nth, data, length)
            run, at = owner[again], nth[again]
            edge = np.flatnonzero((run[1:] != run[:-1]) | (at[1:] != at[:-1] + 1))
            first, last = (np.append(0, edge + 1), np.append(edge, len(run) - 1)) if len(run) else (edge, edge)
            yield _spans(docs[run[first]], starts[run[first]] + at[first], starts[run[first]] + at[last] + length)
            left = ~again & dealt[owner]
            run, at = owner[left], nth[left]
            texts = _slices(data, offsets[run] + at, np.full(len(run), length))
            yield _spans(docs[run], starts[run] + at, starts[run] + at + length, texts)

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(0, batch.num_rows, 256):
            ids, texts, spans = batch.slice(row, 256).columns
            texts = texts.cast(pa.binary()).to_pylist()
            kept, merged = [], []
            starts_of, ends_of = (spans.values.field(i).to_numpy() for i in (0, 1))
            bounds = spans.offsets.to_pylist()
            for text, begin, end in zip(texts, bounds[:-1], bounds[1:]):
                if begin == end:
                    merged.append([])
                    kept.append(text)
                    continue
                order = begin + np.argsort(starts_of[begin:end], kind="stable")
                starts, reach = starts_of[order], np.maximum.accumulate(ends_of[order])
                first = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
                reach = np.minimum(reach, len(text))
                lo, hi = starts[first].tolist(), reach[np.append(first[1:], len(starts)) - 1].tolist()
                merged.append([{"start": a, "end": b} for a, b in zip(lo, hi)])
                kept.append(b"".join(text[a:b] for a, b in zip([0, *hi], [*lo, len(text)])))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([ids, pa.array(merged, kind), pa.array(kept, pa.binary())], names=["doc_id", "removed", "kept"])


def _map_of(pieces: DataFrame, count: int) -> bytes:
    """A map of bits, 16 or more for each of the ``count`` pieces, in which two of each are set."""
    bits = min(max(1 << (16 * count).bit_length(), MAP_BITS[0]), MAP_BITS[1])
    bit = F.explode(F.array(*(F.shiftrightunsigned("piece", x).bitwiseAND(F.lit(bits - 1)) + 1 for x in (0, 32))))
    filled = (
        pieces.select(bit.alias("bit"))
        .groupBy(F.bitmap_bucket_number("bit").alias("number"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    )
    whole = bytearray(bits // 8)
    for row in filled.toLocalIterator() if bits > MAP_BITS[0] * 32 else filled.collect():
        at = (row["number"] - 1) * 4096
        whole[at : at + 4096] = row["bits"]
    return bytes(whole)


def without_repeated_bytes(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Removes every byte of a string of ``length`` bytes that also stands in a document with a smaller id.

    Texts are taken as UTF-8 and judged as they come, not by what is left of
    them; strings may overlap.  ``length`` is at least 40.

    Returns ``(doc_id, removed, kept)`` for each row: the removed spans, in order
    and apart from each other, as bytes from ``start`` up to ``end``, and the
    bytes that are left, which may end within a character.  A null text counts
    as empty.  Rows that share an id count as one document, and all lose what
    one of them loses at its place; rows without an id stay whole and take
    nothing from others.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    known = texts.where("doc_id IS NOT NULL")
    parts = known.select("text").mapInArrow(_counted_pieces(length), "part int, pieces binary, counts binary")
    parts = parts.repartition("part").sortWithinPartitions("part").mapInArrow(_repeated_pieces, "piece long, docs long")
    pieces = stored(parts, "repeated-pieces")
    count, many = pieces.agg(F.count("*"), F.count_if(F.col("docs") > BUCKET_RUNS)).first()
    repeated = docs.sparkSession.sparkContext.broadcast(_map_of(pieces, count))
    runs = known.mapInArrow(_likely_runs(length, repeated), "piece long, doc_id long, start long, bytes binary")
    large = pieces.where(f"docs > {BUCKET_RUNS}").selectExpr("piece", f"docs div {BUCKET_RUNS} + 1 AS deals")
    deal = F.pmod(F.xxhash64("doc_id", "start"), F.coalesce("deals", F.lit(1)))
    # A bucket's number has 32 bits: where two buckets share one, their strings still differ.
    buckets = runs.join(F.broadcast(large) if many <= BROADCAST_BUCKETS else large, "piece", "left").select(
        F.hash("piece", deal).alias("bucket"), F.col("deals").isNotNull().alias("dealt"), "doc_id", "start", "bytes"
    )
    in_order = lambda df: (
        df.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_sorted_buckets(length), "doc_id long, start long, end long, bytes binary")
    )
    spans = stored(in_order(buckets), "repeated-bytes")
    # What came first in each deal of a large bucket meets again, string by string.
    firsts = spans.where("bytes IS NOT NULL").select(F.hash("bytes").alias("bucket"), F.lit(False).alias("dealt"), "doc_id", "start", "bytes")
    again = stored(in_order(firsts), "repeated-bytes")
    spans = spans.where("bytes IS NULL").unionByName(again).select("doc_id", "start", "end")
    likely, others = split_by_keys(texts, "doc_id", spans.select("doc_id"))
    kind = "array<struct<start: bigint, end: bigint>>"
    none = F.array().cast(kind)
    cut = (
        likely.join(spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "doc_id", "left")
        .select("doc_id", "text", F.coalesce("spans", none).alias("spans"))
        .mapInArrow(_cut, f"doc_id long, removed {kind}, kept binary")
    )
    return cut.unionByName(others.select("doc_id", none.alias("removed"), F.col("text").cast("binary").alias("kept")))
