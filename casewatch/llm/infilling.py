"""Fill-in-the-middle examples: a text cut at two places and put in a new order."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.llm.text_arrays import utf8_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SENTINEL = "<[PSM]>"

_ONES = np.uint64(0x0101010101010101)
_HIGHS = np.uint64(0x8080808080808080)


class CodePoints:
    """Counts and finds the characters of UTF-8 bytes, eight bytes at a time."""

    def __init__(self, data: np.ndarray) -> None:
        # The padding, zeros, begins a character after the last one.
        words = np.zeros(len(data) // 8 + 2, "<u8")
        words.view(np.uint8)[: len(data)] = data
        # Bit 0 of each byte: whether it begins a character, so isn't 10xxxxxx.
        begins = (~(words >> np.uint64(7)) | (words >> np.uint64(6))) & _ONES
        # A byte ends a character if the next byte begins one.
        self.ends = begins[:-1] >> np.uint64(8) | begins[1:] << np.uint64(56)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """How many characters end before each byte position."""
        word, byte = at >> 3, (at & 7).astype(np.uint64)
        below = (np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.ends[word] & below)

    def after(self, count: np.ndarray) -> np.ndarray:
        """The byte position after so many characters, at least one."""
        word = np.searchsorted(self.before, count, "left") - 1
        wanted = (count - self.before[word]).astype(np.uint64)
        # Each byte of the product counts the ends up to it; bytes that count too few keep no high bit.
        reached = ((self.ends[word] * _ONES | _HIGHS) - wanted * _ONES) & _HIGHS
        return word * 8 + 9 - np.bitwise_count(reached)


def _numbers(doc_id: int | None, seed: int) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def _rearranged(seed: int, plain_percent: int, suffix_first_percent: int):
    p, s, m = (x.encode() for x in (PREFIX, SUFFIX, MIDDLE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in utf8_slices(batch.column(1)):
                ids = batch.column(0).slice(row, len(offsets) - 1)
                texts = batch.column(1).slice(row, len(ids)).fill_null("")
                drawn = np.array([_numbers(x, seed) for x in ids.to_pylist()], np.int64).reshape(-1, 4)
                points = CodePoints(data)
                first = points.rank(offsets[:-1])
                n = points.rank(offsets[1:]) - first
                a, b = drawn[:, 0] % (n + 1), drawn[:, 1] % (n + 1)
                cuts = np.stack([np.minimum(a, b), np.maximum(a, b)])
                places = np.where(cuts > 0, points.after(np.maximum(first + cuts, 1)), offsets[:-1])
                marked = pc.match_substring_regex(texts, SENTINEL).to_numpy(zero_copy_only=False)
                plain = (n == 0) | marked | (drawn[:, 2] % 100 >= 100 - plain_percent)
                forms = np.where(plain, "plain", np.where(drawn[:, 3] % 100 < suffix_first_percent, "spm", "psm"))
                whole, outputs = data.tobytes(), []
                for form, lo, x, y, hi in zip(forms, offsets[:-1], *places, offsets[1:]):
                    before, middle, after = whole[lo:x], whole[x:y], whole[y:hi]
                    outputs.append(
                        whole[lo:hi]
                        if form == "plain"
                        else b"".join((p, before, s, after, m, middle) if form == "psm" else (s, after, p, before, m, middle))
                    )
                yield pa.RecordBatch.from_arrays(
                    [
                        ids,
                        pa.array(n),
                        pa.array(forms.tolist(), pa.string()),
                        pa.array(cuts[0], mask=plain),
                        pa.array(cuts[1] - cuts[0], mask=plain),
                        pa.array(outputs, pa.binary()).cast(pa.string()),
                    ],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    return run


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Turns texts into examples that ask for their middle.

    A text is cut after two numbers of characters (code points) that are drawn
    by a hash of ``seed`` and its id, so that every run cuts alike.  The form
    ``psm`` gives prefix, suffix and middle, each after its mark; ``spm``, for
    ``suffix_first_percent`` of the rest, begins with the suffix.  About
    ``plain_percent`` of the texts, empty ones and those that hold a mark
    already stay ``plain``.

    Returns ``(doc_id, n, form, prefix_chars, middle_chars, output)`` for each
    row; ``n`` counts characters, and a plain text has no prefix and middle.  A
    null text counts as empty.  Rows that share an id, or have none, are cut at
    the same draws.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(
        _rearranged(seed, plain_percent, suffix_first_percent),
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string",
    )


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made an output of."""
    parts = F.split(output, SENTINEL, -1)
    psm = F.concat(parts[1], parts[3], parts[2])
    spm = F.concat(parts[2], parts[3], parts[1])
    return F.when(form == "plain", output).when(form == "psm", psm).otherwise(spm)
