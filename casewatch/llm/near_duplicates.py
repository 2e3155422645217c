"""Near-duplicate documents by HyperMinHash sketches.

1. Every document's set of word shingles is hashed into 128 buckets.  A
   bucket keeps its smallest hash in compressed form: the count of leading
   zeros and ten mantissa bits, 16 bits in all.
2. Documents with equal sets form a class; one of them stands for the class
   from here on, so thousands of copies cost no more than one.
3. Bands of five registers propose candidates.  All documents that share a
   band value join the group of the smallest id among them, so each true
   pair that any band finds lies in some group, and no pairs are listed.
4. Within a group, the collision-corrected Jaccard estimate of the registers
   keeps the documents that resemble any other one.
5. The shingle sets of those are compared in full.  Large groups are dealt
   out as blocks, so that each pair of blocks meets in one task.
6. Connected components of the confirmed links give the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.llm.components import connected_components
from casewatch.llm.storage import likely_members, split_by_keys, stored
from casewatch.llm.text_arrays import find_words, mix64, utf8_slices, whole_groups

REGISTERS = 128
BANDS, BAND_ROWS = 25, 5
BLOCK_DOCS = 1000

_HASH_BITS, _VALUE_BITS, _MANTISSA_BITS = 52, 45, 10
_LOW = np.uint64((1 << _HASH_BITS) - 1)
#: Chance that two different minima get the same compressed register.
_COLLISION = 2.0**-_MANTISSA_BITS * 0.7
#: For each register, the order in which it looks for a filled one.
_DONORS = np.argsort(mix64(np.arange(1, REGISTERS**2 + 1, dtype=np.uint64)).reshape(REGISTERS, REGISTERS), axis=1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, ordered by row and hash, and the count of each row.

    A row with fewer than ``words`` words has one shingle, its whole
    sequence; one without words has none.
    """
    hashes, rows, _, _ = find_words(data, offsets)
    n_rows = len(offsets) - 1
    n_words = np.bincount(rows, minlength=n_rows)
    odd = [np.uint64(mix64(np.array([i + 1], np.uint64))[0] | np.uint64(1)) for i in range(2 * words)]
    first = np.cumsum(n_words) - n_words
    full = np.flatnonzero(np.arange(len(hashes)) - first[rows] + words <= n_words[rows])
    found, of = [np.zeros(len(full), np.uint64)], [rows[full]]
    for i in range(words):
        found[0] += hashes[full + i] * odd[i]
    for n in range(1, words):
        short = np.flatnonzero(n_words == n)
        found.append(np.full(len(short), odd[words + n], np.uint64))
        for i in range(n):
            found[-1] += hashes[first[short] + i] * odd[i]
        of.append(short)
    keys = (np.concatenate(of).astype(np.uint64) << np.uint64(_HASH_BITS)) | (mix64(np.concatenate(found)) & _LOW)
    keys.sort()
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return keys & _LOW, np.bincount((keys >> np.uint64(_HASH_BITS)).astype(np.int64), minlength=n_rows)


def registers(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The compressed registers of each row's set, 0 where a bucket is empty."""
    rows = np.repeat(np.arange(len(counts)), counts)
    places = rows * REGISTERS + (values >> np.uint64(_VALUE_BITS)).astype(np.int64)
    least = np.concatenate([[True], places[1:] != places[:-1]]) if len(places) else np.zeros(0, bool)
    part, exponent = np.frexp((values[least] & np.uint64((1 << _VALUE_BITS) - 1)).astype(np.float64))
    mantissa = np.maximum((2 * part - 1) * (1 << _MANTISSA_BITS), 0).astype(np.int64)
    out = np.zeros(len(counts) * REGISTERS, np.uint16)
    out[places[least]] = ((_VALUE_BITS - exponent + 1) << _MANTISSA_BITS) | mantissa
    return out.reshape(-1, REGISTERS)


def densified(regs: np.ndarray) -> np.ndarray:
    """Fills each empty register from a filled one, marked by its place.

    Every register looks for a donor in a random order of its own.  Registers
    of a short text therefore agree with those of another one independently,
    and a single differing shingle doesn't change a whole stretch of them.
    """
    out = regs.copy()
    rows, places = np.nonzero((regs == 0) & (regs != 0).any(axis=1)[:, None])
    for turn in range(REGISTERS):
        if not len(rows):
            break
        donors = _DONORS[places, turn]
        lent = regs[rows, donors]
        found = lent != 0
        out[rows[found], places[found]] = lent[found] + (donors[found] * 40503).astype(np.uint16)
        rows, places = rows[~found], places[~found]
    return out


def band_values(regs: np.ndarray) -> np.ndarray:
    """One hash for each row and band; a band takes registers that lie far apart."""
    out = np.empty((len(regs), BANDS), np.uint64)
    for band in range(BANDS):
        x = np.full(len(regs), band + 1, np.uint64)
        for i in range(BAND_ROWS):
            x = mix64(x * np.uint64(0x9E3779B97F4A7C15) + regs[:, band + i * BANDS].astype(np.uint64))
        out[:, band] = x
    return out


def _sketches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for row, data, offsets in utf8_slices(batch.column(1)):
                values, counts = shingle_sets(data, offsets, words)
                ends = np.cumsum(counts)
                sums = []
                for salt in (0x2545F4914F6CDD1D, 0x27220A95FE1DBF9B):
                    total = np.concatenate([[0], np.cumsum(mix64(values ^ np.uint64(salt)))]).astype(np.uint64)
                    sums.append((total[ends] - total[ends - counts]).view(np.int64))
                regs = densified(registers(values, counts))
                bands = pa.array(band_values(regs).view(np.int64).reshape(-1))
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(row, len(counts)),
                        pa.array(counts),
                        pa.array(sums[0]),
                        pa.array(sums[1]),
                        pa.array([x.tobytes() for x in regs], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1, dtype=np.int32) * BANDS), bands),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "sketch", "bands"],
                )

    return run


def _resembling(similarity: float):
    """Keeps the rows of a group whose estimate with any other row may reach ``similarity``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "cell"):
            sizes = table["n_shingles"].to_numpy()
            sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
            # Registers that share a donor count as one, so the estimate varies more than its registers suggest.
            spread = 4 * np.sqrt(2 * similarity * (1 - similarity) / np.minimum(sizes, REGISTERS))
            keep = np.zeros(len(sizes), bool)
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                for i in range(lo, hi - 1):
                    equal = (sketches[i + 1 : hi] == sketches[i]).mean(axis=1)
                    jaccard = (equal - _COLLISION) / (1 - _COLLISION)
                    near = jaccard >= similarity - np.maximum(spread[i], spread[i + 1 : hi])
                    keep[i] |= near.any()
                    keep[i + 1 : hi] |= near
            yield from table.select(["cell", "doc_id"]).filter(pa.array(keep)).to_batches()

    return run


def linked(values: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """Component numbers of rows linked where ``100 * common >= percent * union``."""
    n = len(counts)
    label = np.arange(n)
    ends = np.cumsum(counts)
    _, which, shared = np.unique(values, return_inverse=True, return_counts=True)
    holders = np.repeat(np.arange(n), counts)[np.argsort(which, kind="stable")]
    first = np.cumsum(shared) - shared
    central = np.add.reduceat(shared[which], ends - counts) / counts
    open_rows, row = np.ones(n, bool), int(np.argmax(central))
    while True:
        # Links among the neighbours of one row add nothing; every row that is
        # not yet linked to the central one is compared with all others.
        mine = which[ends[row] - counts[row] : ends[row]]
        each = shared[mine]
        at = np.repeat(first[mine] - (np.cumsum(each) - each), each) + np.arange(each.sum())
        common = np.bincount(holders[at], minlength=n)
        near = 100 * common >= percent * (counts + counts[row] - common)
        if open_rows.all():
            open_rows = ~near
        open_rows[row] = False
        joined = np.unique(label[near])
        label[np.isin(label, joined)] = joined[0]
        if not open_rows.any():
            return label
        row = int(np.argmax(open_rows))


def _confirmed(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "cell"):
            ids = table["doc_id"].to_numpy()
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                if hi - lo < 2:
                    continue
                sets = [shingle_sets(d, o, words) for _, d, o in utf8_slices(table["text"].slice(lo, hi - lo))]
                label = linked(np.concatenate([v for v, _ in sets]), np.concatenate([c for _, c in sets]), percent)
                own = ids[lo:hi]
                order = np.lexsort((own, label))
                starts = np.concatenate([[True], label[order][1:] != label[order][:-1]])
                roots = own[order][np.flatnonzero(starts)[np.cumsum(starts) - 1]]
                far = own[order] != roots
                if far.any():
                    yield pa.RecordBatch.from_arrays([pa.array(own[order][far]), pa.array(roots[far])], names=["a", "b"])

    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups documents whose word shingles overlap.

    Two documents are linked where ``100 * common >= percent * union`` holds
    for their sets of distinct ``words``-word shingles.  Returns
    ``(doc_id, n_shingles, component_id, kept)`` for each row: the size of its
    set, the smallest id that links can reach, and whether that is its own.

    A null or blank text has an empty set and is linked with nothing.  Rows
    that share an id count as one document in links.  A row without an id
    can't be linked; it forms a group of its own with a null component and is
    kept.  Columns other than the two named ones are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = "doc_id long, n_shingles long, set_a long, set_b long, sketch binary, bands array<long>"
    sketches = stored(texts.mapInArrow(_sketches(words), schema), "sketches")
    filled = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(filled.groupBy("n_shingles", "set_a", "set_b").agg(F.min("doc_id").alias("first_id")), "classes")
    firsts = filled.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")

    buckets = firsts.select("doc_id", F.explode("bands").alias("band"))
    hubs = buckets.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    members = stored(buckets.join(hubs, "band").select("hub", "doc_id").distinct(), "members")
    blocks = members.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.expr("if(blocks <= 2, array(-1), filter(sequence(0, blocks - 1), x -> x <> own))"))
    cells = (
        members.join(blocks, "hub")
        .withColumn("own", own)
        .withColumn("other", other)
        .select(F.expr("if(other < 0, hub, xxhash64(hub, least(own, other), greatest(own, other)))").alias("cell"), "doc_id")
    )
    screened = (
        cells.join(firsts.select("doc_id", "n_shingles", "sketch"), "doc_id")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(_resembling(percent / 100), "cell long, doc_id long")
    )
    screened = stored(screened, "screened")
    links = (
        screened.join(likely_members(texts, "doc_id", screened.select("doc_id")), "doc_id")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .select("cell", "doc_id", "text")
        .mapInArrow(_confirmed(words, percent), "a long, b long")
    )
    components = connected_components(links)
    class_components = classes.join(components, F.col("first_id") == F.col("node"), "left").select(
        "n_shingles", "set_a", "set_b", F.coalesce("component", "first_id").alias("of_class")
    )
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("of_class"))
    return (
        sketches.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(class_components, ["n_shingles", "set_a", "set_b"], "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), component))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.expr("doc_id = component_id"), F.lit(True)).alias("kept"))
    )


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: one document of each group stays.

    It takes the columns ``doc_id`` and ``text`` and returns all columns.  Of
    rows that repeat an id, one stays; rows without an id all stay.
    """
    groups = stored(near_duplicates(docs, words, percent).select("doc_id", "kept"), "groups")
    repeated = groups.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").limit(1).count()
    # A mark instead of an anti join, which Spark would move in front of the split, to all rows.
    dropped = groups.where("NOT kept").select(F.col("doc_id").alias("dropped_id"), F.lit(True).alias("dropped")).distinct()
    # Only rows that may have to go are shuffled for the join; the others stay where they are.
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.struct("*").alias("row"))
    doubtful, others = split_by_keys(rows, "id", dropped.select("dropped_id"))
    marked = doubtful.join(dropped, F.col("id") == F.col("dropped_id"), "left")
    kept = marked.where("dropped IS NULL").select("row").unionByName(others.select("row")).select("row.*")
    if not repeated:
        return kept
    return kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id IS NULL"))
