"""Vector bin packing of tokenised examples into training sequences."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.llm.tokens import encoding

POOL = 512
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Limits(NamedTuple):
    """What one sequence may hold at most."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


class _Packer:
    """Packs the examples of one task.

    Open examples wait in a pool of fixed size.  A sequence repeatedly takes
    the example whose demand has the largest dot product with the room left,
    both as shares of the limits; where none fits whole, the best one is cut.
    """

    def __init__(self, limits: Limits, first_id: int):
        self.limits, self.next_id = limits, first_id
        self.examples: list[tuple[int | None, bytes]] = [(None, b"")] * POOL
        self.start = np.zeros(POOL, np.int64)
        self.size = np.zeros(POOL, np.int64)
        self.before = np.zeros(POOL, np.int64)  # tokens of the example in front of what waits here
        self.plain = np.zeros(POOL, np.int64)  # tokens at the front that bear no loss
        self.free = list(range(POOL))

    def add(self, doc_id: int | None, ids: bytes, loss_tokens: int, before: int) -> None:
        at = self.free.pop()
        self.examples[at], self.before[at] = (doc_id, ids), before
        self.start[at], self.size[at] = 0, len(ids) // 4
        self.plain[at] = self.size[at] - loss_tokens

    def sequence(self) -> list[tuple]:
        """Fills and closes one sequence: (place in the pool, start, length) of its pieces."""
        room = np.array(self.limits, np.int64)
        limits = np.array(self.limits, float)
        pieces = []
        while room[0] and room[1]:
            left = self.size - self.start
            open_ = np.flatnonzero(left)
            if not len(open_):
                break
            loss = self.size[open_] - np.maximum(self.start[open_], self.plain[open_])
            left = left[open_]
            share = room / limits / limits
            score = left * share[0] + share[1] + loss * share[2]
            fits = (left <= room[0]) & (loss <= room[2])
            best = int(np.argmax(np.where(fits, score, -1.0) if fits.any() else score))
            at, length = open_[best], int(left[best])
            if not fits[best]:
                before_loss = max(0, int(self.plain[at] - self.start[at]))
                length = min(length, int(room[0]), before_loss + int(room[2]))
                if not length:
                    break
            begin = int(self.start[at])
            borne = max(0, begin + length - max(begin, int(self.plain[at])))
            room -= (length, 1, borne)
            pieces.append((at, begin, length))
            self.start[at] += length
        return pieces

    def rows(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for at, start, length in pieces:
            doc_id, ids = self.examples[at]
            before, own = int(self.before[at]), ids[4 * start : 4 * (start + length)]
            yield doc_id, before + start, length, own, before + int(self.size[at]), self.next_id, offset
            offset += length
        self.next_id += 1

    def closed(self, pieces: list[tuple]) -> Iterator[tuple]:
        """The rows of a sequence, in several if it isn't full."""
        full = sum(x[2] for x in pieces) == self.limits.tokens
        return self.rows(pieces) if full else self.parts(pieces)

    def whole(self, doc_id: int | None, ids: bytes) -> tuple[int, list[tuple]]:
        """Full sequences from the front of a long example, and how many tokens they take."""
        step, tokens = self.limits.tokens, len(ids) // 4
        starts = range(0, tokens - step + 1, step)
        first = self.next_id
        self.next_id += len(starts)
        rows = [(doc_id, at, step, ids[4 * at : 4 * (at + step)], tokens, first + i, 0) for i, at in enumerate(starts)]
        return len(starts) * step, rows

    def release(self) -> None:
        self.free = np.flatnonzero(self.start == self.size).tolist()
        for at in self.free:
            self.examples[at] = (None, b"")

    def parts(self, pieces: list[tuple]) -> Iterator[tuple]:
        """Cuts a part-filled sequence into ones whose lengths are powers of two."""
        total = sum(x[2] for x in pieces)
        rest = pieces[::-1]
        while total:
            room = 1 << (total.bit_length() - 1)
            total -= room
            own = []
            while room:
                at, start, length = rest.pop()
                if length > room:
                    rest.append((at, start + room, length - room))
                    length = room
                own.append((at, start, length))
                room -= length
            yield from self.rows(own)


def _packing(limits: Limits):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(limits, TaskContext.get().partitionId() << 36)
        types = [pa.int64()] * 3 + [pa.large_binary()] + [pa.int64()] * 3
        names = [column.split()[0] for column in SCHEMA.split(", ")]
        out: list[tuple] = []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=names)

        for batch in batches:
            for doc_id, ids, *loss in zip(*(column.to_pylist() for column in batch.columns)):
                tokens = len(ids or b"") // 4
                loss_tokens = loss[0] if loss else None
                if not tokens:
                    continue
                taken = 0
                if loss_tokens is None and limits.loss_tokens >= limits.tokens:
                    taken, rows = packer.whole(doc_id, ids)
                    out += rows
                if taken < tokens:
                    loss_bearing = tokens - taken if loss_tokens is None else min(max(loss_tokens, 0), tokens)
                    packer.add(doc_id, ids[4 * taken :], loss_bearing, taken)
                while not packer.free:
                    out += packer.closed(packer.sequence())
                    packer.release()
                    if len(out) >= 1000:
                        yield batch_of(out)
                        out = []
        while pieces := packer.sequence():
            out += packer.closed(pieces)
            if len(out) >= 1000:
                yield batch_of(out)
                out = []
        if out:
            yield batch_of(out)

    return run


def pack(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Packs examples into sequences under limits on tokens, segments and loss-bearing tokens.

    ``examples`` has ``doc_id``, ``ids`` (little-endian 32-bit token ids) and
    optionally ``loss_tokens``: how many tokens at the end bear loss, all of
    them if the column is missing or null.  Returns one row per piece: where
    it begins in its example, its length and ids, the example's length, its
    sequence and its place there.  An example without ids gives no piece.

    Each task packs what it reads, so nothing is shuffled, and holds a pool of
    examples, not its whole partition.  An example that is longer than a
    sequence first gives full ones; the rest and others are cut only to fill a
    gap that none fits.  A sequence that can't be filled, by the limit on
    segments or at the end of a task, is cut into lengths that are powers of
    two, which need no padding.
    """
    loss = F.col("loss_tokens").cast("long") if "loss_tokens" in examples.columns else F.lit(None).cast("long")
    return examples.select(F.col("doc_id").cast("long"), "ids", loss.alias("loss_tokens")).mapInArrow(_packing(limits), SCHEMA)


def pack_texts(docs: DataFrame, limits: Limits = Limits(), tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes the whole texts of ``(doc_id, text)`` and packs them as ``pack`` does.

    Both steps share one Python process for each task, so the ids are never
    sent back to Spark in between.  A null text counts as empty.
    """
    encode, packed = encoding(tokenizer_dir), _packing(limits)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(lambda batches: packed(encode(batches)), SCHEMA)
