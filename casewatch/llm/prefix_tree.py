"""The tree of beginnings that conversations share, built in ternary search trees over ranges of conversations."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.llm.storage import stored

#: Words are runs of anything but ASCII white space.
WORDS = r"[^\x20\x09-\x0D]+"
#: Conversations whose ids differ in more than so many last bits are listed in another block.
BLOCK_BITS = 13

_NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, words long, node binary, parent binary"
)
_KINDS = [pa.int64()] * 7 + [pa.string(), pa.int64(), pa.binary(), pa.binary()]
_NAMES = [column.split()[0] for column in _NODE.split(", ")]
_NOTHING = hashlib.sha256().hexdigest()
_ROOT = b"root"


class TernaryTree:
    """Sequences of numbers.  Siblings form a search tree of their own, under ``down`` of their parent."""

    def __init__(self) -> None:
        self.turn, self.parent, self.low, self.high, self.down = [-1], [-1], [-1], [-1], [-1]

    def _added(self, turn: int, parent: int) -> int:
        for column, value in ((self.turn, turn), (self.parent, parent), (self.low, -1), (self.high, -1), (self.down, -1)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int]) -> int:
        """Adds a sequence and returns its last node; a parent always has a smaller number than its children."""
        node = 0
        for turn in turns:
            side, at = self.down, node
            while (child := side[at]) >= 0 and self.turn[child] != turn:
                side, at = self.low if turn < self.turn[child] else self.high, child
            if child < 0:
                child = side[at] = self._added(turn, node)
            node = child
        return node


def _medians_first(count: int) -> Iterator[int]:
    """0 to ``count - 1``, each range's middle before its halves, so that search trees come out balanced."""
    ranges = [(0, count)]
    for low, high in ranges:
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def _sequences(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Table, list[tuple[int, int, str]]] | None:
    """The different sequences of a range, and how many conversations each has, the first one, and all as a digest."""
    found, ends, last, digest = [], [], None, None
    for batch in batches:
        fresh = []
        for i, (key, n, least, ids) in enumerate(zip(*(batch[x].to_pylist() for x in ("sequence", "n", "least", "ids")))):
            if key != last:
                if digest:
                    ends[-1][2] = digest.hexdigest()
                fresh.append(i)
                ends.append([0, least, ""])
                last, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
            ends[-1][0] += n
        found.append(batch.select(["turns", "words"]).take(pa.array(fresh, pa.int64())))
    if not ends:
        return None
    ends[-1][2] = digest.hexdigest()
    return pa.Table.from_batches(found).combine_chunks(), ends


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of a range of sequences in order.

    Only beginnings of the first and the last sequence can also stand in other
    ranges.  Those nodes carry a digest as ``node`` and sums without each other.
    """
    if not (read := _sequences(batches)):
        return
    table, ends = read
    turns = table["turns"].combine_chunks()
    ids, offsets = turns.flatten(), turns.offsets.to_numpy()
    offsets = offsets - offsets[0]
    coded = ids.dictionary_encode()
    rank = np.empty(len(coded.dictionary), np.int64)
    rank[pc.sort_indices(coded.dictionary).to_numpy()] = np.arange(len(rank))
    codes = rank[coded.indices.to_numpy()].tolist()
    words_of = dict(zip(codes, table["words"].combine_chunks().flatten().to_pylist()))

    tree, last = TernaryTree(), [0] * len(ends)
    for i in _medians_first(len(ends)):
        last[i] = tree.insert(codes[offsets[i] : offsets[i + 1]])
    count = len(tree.turn)
    convs, least, digests = [0] * count, [None] * count, [_NOTHING] * count
    for node, (n, first, digest) in zip(last, ends):
        convs[node], least[node], digests[node] = n, first, digest
    depth = [0] * count
    for node in range(1, count):
        depth[node] = depth[tree.parent[node]] + 1

    shared = {0: _ROOT}
    for i in (0, len(ends) - 1):
        steps, node = [], last[i]
        while node:
            steps.append(node)
            node = tree.parent[node]
        for node, turn in zip(reversed(steps), ids[int(offsets[i]) : int(offsets[i + 1])].to_pylist()):
            shared[node] = hashlib.md5(shared[tree.parent[node]] + turn).digest()

    words = [0, *(words_of[turn] for turn in tree.turn[1:])]
    children, leaves, saved = [0] * count, [0] * count, [0] * count
    for node in range(count - 1, 0, -1):
        up = tree.parent[node]
        convs[up] += convs[node]
        least[up] = least[node] if least[up] is None else min(least[up], least[node])
        if node not in shared:
            leaves[node] += not children[node]
            saved[node] += (convs[node] - 1) * words[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    above = [None if up in shared or up < 0 else least[up] for up in tree.parent]
    names = [shared.get(node) for node in range(count)]
    columns = [least, depth, above, convs, children, leaves, saved, digests, words, names, [shared.get(up) for up in tree.parent]]
    for row in range(0, count, 10_000):
        part = [pa.array(x[row : row + 10_000], kind) for x, kind in zip(columns, _KINDS)]
        yield pa.RecordBatch.from_arrays(part, names=_NAMES)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the nodes between ranges, deepest first."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    found = {row["node"]: row for row in rows}
    for row in rows:
        row["n_leaves"] += not row["n_children"]
        row["saved_tokens"] += (row["n_convs"] - 1) * row["words"]
        if up := found.get(row["parent"]):
            row["parent_conv_id"] = up["conv_id"]
            up["n_children"] += 1
            up["n_leaves"] += row["n_leaves"]
            up["saved_tokens"] += row["saved_tokens"]
    if rows:
        yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(_NAMES, _KINDS))))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every beginning that conversations have, with what can be saved by computing it once.

    ``turns`` has ``(conv_id, turn, role, text)``.  A conversation's turns are
    ordered by ``turn``, those without a number first; turns with the same
    number stand in an order of hashes.  A missing role or text counts as
    empty.  ``conversations`` may name further ``conv_id`` that have no turns.
    Rows without a ``conv_id`` belong to no conversation.  Other columns are
    not read.

    Each different sequence of first turns is a node; the node without turns is
    above all others.  Returns one row for each node: its smallest member as
    ``conv_id``, ``depth`` in turns, the same of the node above
    (``parent_conv_id``), members, child nodes, and childless nodes below it or
    itself; ``saved_tokens``, the words of all turns from the node on that need
    not be read again for further members; and ``ends_sha256``, a digest of the
    ids, in order and with commas, of members that end here.  Without any
    conversation there is no node.

    Sequences are dealt over tasks by ranges, so a beginning that very many
    conversations share is worked on in many tasks.  Only the nodes on the
    edges of ranges, one sequence for each edge, meet in one task.  A single
    conversation has to fit into a task.
    """
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")) for x in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    said = F.struct(F.col("turn").alias("turn"), key.alias("id"), F.regexp_count(text, F.lit(WORDS)).cast("long").alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), said.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    members = (
        ordered.select("conv_id", F.col("said.id").alias("turns"), F.col("said.words").alias("words"))
        .groupBy("turns", "words", F.shiftright("conv_id", BLOCK_BITS).alias("block"))
        .agg(F.count("*").alias("n"), F.min("conv_id").alias("least"), F.array_sort(F.collect_list("conv_id")).alias("ids"))
        .withColumn("ids", F.array_join(F.col("ids").cast("array<string>"), ","))
        .withColumn("sequence", F.md5(F.array_join(F.transform("turns", F.hex), "")))
    )
    nodes = stored(members.repartitionByRange("turns").sortWithinPartitions("turns", "block").mapInArrow(_trees, _NODE), "tree-nodes")
    same = {"conv_id": F.min, "n_convs": F.sum, "n_children": F.sum, "n_leaves": F.sum, "saved_tokens": F.sum}
    same |= dict.fromkeys(("depth", "parent_conv_id", "words", "parent"), F.first)
    ends = F.coalesce(F.max(F.when(F.col("ends_sha256") != _NOTHING, F.col("ends_sha256"))), F.lit(_NOTHING))
    edges = nodes.where("node IS NOT NULL").groupBy("node").agg(*(f(x).alias(x) for x, f in same.items()), ends.alias("ends_sha256"))
    edges = stored(edges.select(_NAMES).repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(_joined, _NODE), "edge-nodes")
    above = edges.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    inner = nodes.where("node IS NULL").join(F.broadcast(above), "parent", "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return inner.select(_NAMES[:8]).unionByName(edges.select(_NAMES[:8]))
