"""Passages that repeat across documents, as runs of consecutive sentences."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.llm.storage import likely_members, stored
from casewatch.llm.text_arrays import find_words, mix64, utf8_slices

#: Words in a sentence at most; a longer one counts as several.
MAX_WORDS = 8
#: Words in a run at least.  A passage of 50 words always holds a run: cuts agree
#: from its 8th word to its 43rd, so the first one comes after 14 words at most
#: and the last one after 35 at least.
RUN_WORDS = 21
#: Text handled at once, which bounds the memory of a Python worker.
SLICE_BYTES = 1 << 18

_ENDS = np.zeros(256, dtype=bool)
_ENDS[list(b".!?,;:")] = True
_ODD = mix64(np.arange(1, RUN_WORDS + MAX_WORDS, dtype=np.uint64)) | np.uint64(1)


class Sentences(NamedTuple):
    """Each sentence's row, its first word, and where its bytes begin; and the hashes of all words."""

    rows: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray


def find_sentences(data: np.ndarray, offsets: np.ndarray) -> Sentences:
    """Cuts texts after closing marks, commas and line breaks, and long sentences between words.

    Of any eight words in a row, the one with the least hash begins a
    sentence.  A passage is therefore cut at the same words wherever it
    stands, but for the seven words at each of its ends.
    """
    hashes, rows, starts, ends = find_words(data, offsets)
    if not len(hashes):
        return Sentences(rows, rows, rows, hashes)
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    opens = np.ones(len(hashes), bool)
    opens[1:] = (rows[1:] != rows[:-1]) | _ENDS[data[ends[:-1] - 1]] | (breaks[starts[1:]] > breaks[ends[:-1]])
    if len(hashes) >= MAX_WORDS:
        least = np.lib.stride_tricks.sliding_window_view(hashes, MAX_WORDS).argmin(axis=1)
        in_one_row = np.flatnonzero(rows[: len(least)] == rows[MAX_WORDS - 1 :])
        opens[in_one_row + least[in_one_row]] = True
    first = np.flatnonzero(opens)
    return Sentences(rows[first], first, starts[first], hashes)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for row, data, offsets in utf8_slices(batch.column(1), SLICE_BYTES):
            found = find_sentences(data, offsets)
            counts = np.bincount(found.rows, minlength=len(offsets) - 1)
            last = np.cumsum(counts)[found.rows]
            place = np.arange(len(found.rows)) - (last - counts[found.rows])
            bounds = np.append(found.first, len(found.hashes))
            at = np.flatnonzero(bounds[last] - found.first >= RUN_WORDS)
            end = np.searchsorted(bounds, found.first[at] + RUN_WORDS)
            # The last run of a text takes in what is left of it.
            final = np.append(found.rows[at[1:]] != found.rows[at[:-1]], True)[: len(at)]
            end = np.where(final, last[at], end)
            words = bounds[end] - found.first[at]
            hashes = words.astype(np.uint64)
            for i in range(words.max(initial=0)):
                inside = np.flatnonzero(words > i) if i >= RUN_WORDS else slice(None)
                hashes[inside] += found.hashes[found.first[at[inside]] + i] * _ODD[i]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids[row + found.rows[at]]),
                    pa.array(place[at].astype(np.int32)),
                    pa.array((end - at).astype(np.int32)),
                    pa.array(mix64(hashes).view(np.int64)),
                ],
                names=["doc_id", "place", "covered", "run"],
            )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in utf8_slices(batch.column(1), SLICE_BYTES):
            removed = batch.column(2).slice(row, len(offsets) - 1)
            found = find_sentences(data, offsets)
            counts = np.bincount(found.rows, minlength=len(offsets) - 1)
            first = np.cumsum(counts) - counts
            texts = []
            for i, gone in enumerate(removed.to_pylist()):
                if not gone:
                    texts.append(batch.column(1)[row + i].as_py())
                    continue
                bounds = np.append(found.starts[first[i] : first[i] + counts[i]], offsets[i + 1])
                bounds[0] = offsets[i]
                stay = np.setdiff1d(np.arange(counts[i]), gone)
                texts.append(b"".join(data[bounds[k] : bounds[k + 1]].tobytes() for k in stay).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(counts)), pa.array(texts, pa.string()), pa.array(counts), removed],
                names=["doc_id", "text", "n_sentences", "removed"],
            )


def without_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Removes the sentences of passages that stand elsewhere already.

    From every sentence on, as many as have 21 words together form a run, which
    is hashed without regard to case and white space.  Of equal runs the first
    one stays, by document id and then by place; all sentences that another one
    covers go.  So no passage of 50 words stays twice, wherever it begins, and
    a repeat of less than 21 words never goes on its own.

    Returns ``(doc_id, text, n_sentences, removed)``: the text that is left
    and the numbers of the removed sentences from 0.  A null or blank text has
    no sentences and stays as it is.  Of rows that repeat an id, all lose what
    one of them loses; rows without an id stay whole.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    runs = stored(
        texts.where("doc_id IS NOT NULL").mapInArrow(_runs, "doc_id long, place int, covered int, run long"), "sentence-runs"
    )
    order = F.expr("cast(doc_id as decimal(20, 0)) * 2147483648 + place").cast("decimal(31, 0)")
    counted = runs.groupBy("run").agg(F.count("*").alias("n"), F.min(order).alias("first"))
    repeated = stored(counted.where("n > 1").select("run", "first"), "repeated-runs")
    removed = (
        likely_members(runs, "run", repeated.select("run"))
        .join(repeated, "run")
        .where(order > F.col("first"))
        .select("doc_id", F.explode(F.expr("sequence(place, place + covered - 1)")).alias("sentence"))
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("sentence")).alias("removed"))
    )
    return (
        texts.join(removed, "doc_id", "left")
        .select("doc_id", "text", F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))
        .mapInArrow(_cut, "doc_id long, text string, n_sentences long, removed array<int>")
    )
