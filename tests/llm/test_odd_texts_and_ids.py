"""Packing and fingerprints where texts or ids are unusual."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from casewatch.llm import packing, spot_signatures


def test_long_white_space_is_encoded_like_any_text(spark):
    texts = [" " * 1_000_000, "a" + "\n" * 1_000_000 + " b", "x" * 5_000 + "\n\n y"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {i: [] for i in range(len(texts))}
    for piece in packing.pack_texts(docs).orderBy("doc_id", "start").collect():
        assert piece.start == len(found[piece.doc_id])
        found[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert found == {i: tokenizer.encode(x, add_special_tokens=False).ids + [1] for i, x in enumerate(texts)}


def test_tiny_texts_need_hardly_any_padding(spark):
    rows = [(i, "w " * (i % 4)) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    sizes = {r[0]: r[1] for r in packing.pack_texts(docs).groupBy("sequence_id").sum("length").collect()}
    padded = sum(size if size & (size - 1) == 0 else 2048 for size in sizes.values())
    assert padded == sum(sizes.values()) and max(sizes.values()) <= 2048


@pytest.mark.parametrize("spread", ["hashes", "one far off"])
def test_next_document_is_found_whatever_the_ids_are(spark, monkeypatch, spread):
    monkeypatch.setattr(spot_signatures, "IDS_PER_RUN", 2)
    pick = random.Random(4)
    ids = sorted({pick.randrange(-(2**63), 2**63) for _ in range(900)} | {-(2**63), 2**63 - 1}) if spread == "hashes" else [*range(900), 2**62]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    found = {r.doc_id: (r.next_doc_id, r.next_text) for r in spot_signatures.with_following(docs).collect()}
    assert found == {i: (ids[k - 1], f"text {ids[k - 1]}") for k, i in enumerate(ids)}
    runs = docs.select(spot_signatures._run_of(docs).alias("run")).groupBy("run").count().agg({"count": "max"}).first()[0]
    assert runs < 60


def test_likeness_is_the_share_of_common_signatures(spark):
    pick = random.Random(6)
    sets = [(sorted(pick.sample(range(40), pick.randint(0, 20))), sorted(pick.sample(range(40), pick.randint(0, 3)))) for _ in range(80)]
    table = spark.createDataFrame(sets, "a array<int>, b array<int>")
    found = table.select("a", "b", spot_signatures.likeness(table.a, table.b).alias("x")).collect()
    for a, b, x in found:
        assert x == (len({*a} & {*b}) / len({*a} | {*b}) if a or b else 1.0)
