"""Repeated byte strings against a search of every string in a set."""

import random

import pytest

from casewatch.llm import repeated_bytes
from casewatch.llm.repeated_bytes import without_repeated_bytes

LENGTH = 50


def expected(rows):
    """Spans and remaining bytes of each row, by trying every string."""
    seen, found = {}, {}
    for doc_id, text in sorted(((i, (t or "").encode()) for i, t, *_ in rows if i is not None)):
        strings = [text[at : at + LENGTH] for at in range(len(text) - LENGTH + 1)]
        gone = bytearray(len(text))
        for at, string in enumerate(strings):
            if seen.setdefault(string, doc_id) < doc_id:
                gone[at : at + LENGTH] = b"\1" * LENGTH
        edges = [at for at in range(len(text) + 1) if (gone[at - 1] if at else 0) != (gone[at] if at < len(text) else 0)]
        found[doc_id] = list(zip(edges[::2], edges[1::2])), bytes(x for x, y in zip(text, gone) if not y)
    return found


def invented_rows():
    pick = random.Random(5)
    prose = lambda n: "".join(pick.choice("abcdefgh é.\n") for _ in range(n))
    passage, long = prose(90), prose(60_000)
    texts = [None, "", "short", "a" * 49, "a" * 50, "a" * 200, "ab" * 100, prose(300)]
    texts += [prose(pick.randint(0, 80)) + passage[pick.randint(0, 20) :] + prose(pick.randint(0, 80)) for _ in range(60)]
    texts += [long, long[500:40_000] + prose(100) + long[:700], "x" + long, passage * 5, passage[:49], passage[:50], long]
    pick.shuffle(texts)
    return [(3 * i - 40, text, "x") for i, text in enumerate(texts)]


@pytest.mark.parametrize("bucket_runs", [repeated_bytes.BUCKET_RUNS, 3])
def test_every_repeated_string_goes_and_nothing_else(spark, monkeypatch, bucket_runs):
    monkeypatch.setattr(repeated_bytes, "BUCKET_RUNS", bucket_runs)
    rows = invented_rows()
    want = expected(rows)
    rows += [rows[10], rows[20], (None, rows[10][1], "x")]
    got = without_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string, kept string")).collect()
    assert len(got) == len(rows)
    for row in got:
        spans = [(x["start"], x["end"]) for x in row.removed]
        if row.doc_id is None:
            assert (spans, bytes(row.kept)) == ([], rows[10][1].encode())
        else:
            assert (spans, bytes(row.kept)) == want[row.doc_id]


def test_empty_table(spark):
    assert without_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
