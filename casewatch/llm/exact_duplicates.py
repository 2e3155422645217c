"""Exact duplicates by mergeable counting quotient filters and a check of the bytes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.llm.storage import likely_members, stored
from casewatch.llm.text_arrays import whole_groups

#: High bits of a fingerprint that name the part of the filter it falls in.
PART_BITS = 12


def _normalised(with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 1000):
                ids, texts = batch.slice(row, 1000).columns
                texts = pc.ascii_lower(texts.fill_null(""))
                digests = [hashlib.sha256(x).digest() for x in texts.cast(pa.binary()).to_pylist()]
                prints = np.frombuffer(b"".join(digests), ">i8").reshape(-1, 4)[:, 0].astype(np.int64)
                columns = [ids, pa.array(digests, pa.binary()), pa.array(prints)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, texts] if with_text else columns, names=["doc_id", "digest", "print", "text"][: 3 + with_text]
                )

    return run


def _filter_rows(parts: np.ndarray, remainders: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    bounds = np.concatenate([[0], np.flatnonzero(parts[1:] != parts[:-1]) + 1, [len(parts)]])
    spans = list(zip(bounds[:-1], bounds[1:]))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(parts[bounds[:-1]]),
            pa.array([remainders[a:b].tobytes() for a, b in spans], pa.binary()),
            pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary()),
        ],
        names=["part", "remainders", "counts"],
    )


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts the fingerprints of a batch: sorted remainders and their counts for each part."""
    for batch in batches:
        if batch.num_rows:
            prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            values, counts = np.unique(prints, return_counts=True)
            parts = (values >> np.uint64(64 - PART_BITS)).astype(np.int64)
            yield _filter_rows(parts, values & np.uint64((1 << (64 - PART_BITS)) - 1), counts.astype(np.int64))


def _merged_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges the filters of a part and yields the fingerprints that count more than one."""
    for table, bounds in whole_groups(batches, "part"):
        parts = table["part"].to_numpy()
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            remainders, counts = (
                np.frombuffer(b"".join(table[name].slice(lo, hi - lo).to_pylist()), kind)
                for name, kind in (("remainders", np.uint64), ("counts", np.int64))
            )
            order = np.argsort(remainders, kind="stable")
            first = np.flatnonzero(np.concatenate([[True], remainders[order][1:] != remainders[order][:-1]]))
            many = np.add.reduceat(counts[order], first) > 1
            found = remainders[order][first[many]] | (np.uint64(parts[lo]) << np.uint64(64 - PART_BITS))
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["print"])


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups documents whose texts are equal after lower-casing A-Z.

    Every partition counts 64-bit fingerprints in a quotient filter: the high
    bits name a part, and a part lists its remainders in order with their
    counts.  Filters merge without loss by merging those lists.  Documents
    whose fingerprint counts more than one are then grouped by their bytes.

    Returns ``(doc_id, keep_id, group_size, kept, text_sha256)`` for each row;
    of equal texts the row with the largest id stays.  A null text counts as
    empty.  Repeated rows with that largest id all stay; rows without an id
    stay only where no row of the group has one, and then have no keep_id.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    digests = stored(texts.mapInArrow(_normalised(False), "doc_id long, digest binary, print long"), "digests")
    repeats = (
        digests.select("print")
        .mapInArrow(_build, "part long, remainders binary, counts binary")
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(_merged_repeats, "print long")
    )
    repeats = stored(repeats, "repeats")
    keyed = texts.mapInArrow(_normalised(True), "doc_id long, digest binary, print long, text string")
    groups = (
        likely_members(keyed, "print", repeats)
        .join(repeats, "print")
        .groupBy("digest", "text")
        .agg(F.max("doc_id").alias("largest"), F.count("*").alias("size"))
        .select("digest", "largest", "size")
    )
    keep = F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("largest"))
    return (
        digests.join(groups, "digest", "left")
        .withColumn("keep_id", keep)
        .select(
            "doc_id",
            "keep_id",
            F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )
