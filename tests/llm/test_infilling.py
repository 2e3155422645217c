"""Fill-in-the-middle examples against plain string operations."""

import hashlib

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casewatch.llm.infilling import CodePoints, fill_in_middle, original_text


@given(st.text(max_size=60))
def test_code_points_are_counted_and_found(text):
    data = text.encode("utf-8", "ignore")
    text = data.decode()
    points = CodePoints(np.frombuffer(data, np.uint8))
    assert points.rank(np.array([len(data)]))[0] == len(text)
    for n in range(1, len(text) + 1):
        assert points.after(np.array([n]))[0] == len(text[:n].encode())


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_examples_match_plain_strings_and_can_be_undone(spark):
    # Invented texts: blanks, a null, marks within the text, characters of one to four bytes, a long text.
    odd = [None, "", "x", "a <P> b", "<M>", "<P", "S>", "\n", "é€𝄞" * 50, "naïve 𝄞 text\x00" * 40_000]
    rows = [(i, text, "x") for i, text in enumerate(odd * 30)]
    rows += [(5, "again", "x"), (5, "again", "x"), (None, "no id", "x"), (-7, "below zero", "x")]
    made = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, output string"))
    found = made.withColumn("undone", original_text(F.col("output"), F.col("form"))).collect()
    assert sorted((str(r[0]), *map(str, r[1:6])) for r in found) == sorted((str(r[0]), *map(str, expected(*r[:2]))) for r in rows)
    assert sorted(r.undone for r in found) == sorted(r[1] or "" for r in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
