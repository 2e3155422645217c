"""The corpus operators on small tables: odd rows, and results worked out by plainer means."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random

import numpy as np
import pytest

from casewatch.llm import (
    exact_duplicates,
    language,
    licences,
    lines,
    mixing,
    near_duplicates,
    packing,
    repeated_spans,
    spot_signatures,
    token_counts,
    tokens,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, _source int"


def words_of(seed: int, count: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abdeiklmnorstu") for _ in range(pick.randint(2, 7))) for _ in range(count)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented documents: copies, near copies, blanks, nulls, a long text, and clashing extra columns."""
    base = words_of(1, 120)
    near = base.copy()
    near[60] = "changed"
    texts = [
        " ".join(base),
        " ".join(base).upper(),
        " ".join(near),
        None,
        "",
        " \n\t ",
        "one",
        "one",
        "The First. the Second! A Third\nAll rights reserved.\n",
        " ".join(words_of(2, 30_000)),
        "é" * 50 + " <|endoftext|>  two  spaces \n\n it's 12,5",
        *(" ".join(words_of(seed, 40)) for seed in range(3, 20)),
    ]
    return [(i, t, None if i % 7 == 3 else "en", None if i % 5 == 4 else f"s{i % 3}", None, "x", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None, n: int) -> set[tuple]:
    words = (text or "").lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_near_duplicates_match_all_pairs(docs, rows, empty):
    sets = {row[0]: shingles(row[1], 3) for row in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, 3, 85).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(s), root[i], root[i] == i) for i, s in sets.items()
    }
    assert near_duplicates.near_duplicates(empty).count() == 0
    kept = near_duplicates.without_near_duplicates(docs, 3, 85)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in root if root[i] == i)


def test_short_near_duplicates_are_found(spark):
    """Pairs of short texts whose last words differ, just above the limit and just below it."""
    rows, want = [], {}
    for common, differ in ((6, 1), (12, 2), (17, 3), (34, 6), (5, 1), (11, 2)):
        for _ in range(150):
            first = len(rows)
            words = [f"w{first}x{i}" for i in range(common + 2)]
            rows += [(first, " ".join(words)), (first + 1, " ".join(words + [f"v{first}x{i}" for i in range(differ)]))]
            want[first] = first
            want[first + 1] = first if 100 * common >= 85 * (common + differ) else first + 1
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85)
    assert {r.doc_id: r.component_id for r in found.collect()} == want


def test_linked_finds_chains_that_miss_the_central_row():
    sets = [np.arange(i, i + 20, dtype=np.uint64) for i in (0, 1, 2, 3, 50, 51)]
    label = near_duplicates.linked(np.concatenate(sets), np.full(6, 20), 85)
    assert len(set(label[:4])) == 1 and len(set(label[4:])) == 1 and label[0] != label[4]


def test_exact_duplicates(docs, rows, empty):
    groups: dict[str, list[int]] = {}
    for row in rows:
        groups.setdefault((row[1] or "").lower(), []).append(row[0])
    want = {
        i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    found = exact_duplicates.exact_duplicates(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == want
    assert exact_duplicates.exact_duplicates(empty).count() == 0


def test_packed_pieces_hold_every_token_once(docs, rows, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {row[0]: tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [1] for row in rows}
    pieces = sorted(packing.pack(tokens.with_token_ids(docs)).collect(), key=lambda p: (p.doc_id, p.start))
    got: dict[int, list[int]] = {}
    for piece in pieces:
        assert piece.start == len(got.setdefault(piece.doc_id, []))
        got[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert got == want
    for _, own in itertools.groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), key=lambda p: p.sequence_id):
        filled = 0
        for piece in own:
            assert piece.offset == filled
            filled += piece.length
        assert filled == 2048 or filled & (filled - 1) == 0
    assert sorted(packing.pack_texts(docs).collect(), key=lambda p: (p.doc_id, p.start)) == pieces
    assert packing.pack_texts(empty).count() == packing.pack(tokens.with_token_ids(empty)).count() == 0


def test_packing_keeps_all_limits(spark):
    pick = random.Random(5)
    rows = [(i, bytes(4 * pick.randint(1, 90)), pick.randint(0, 60)) for i in range(3000)]
    limits = packing.Limits(tokens=128, segments=4, loss_tokens=64)
    examples = {i: (len(ids) // 4, min(loss, len(ids) // 4)) for i, ids, loss in rows}
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, ids binary, loss_tokens long").coalesce(1), limits).collect()
    totals: dict[int, list[int]] = {}
    for p in pieces:
        size, loss = examples[p.doc_id]
        total = totals.setdefault(p.sequence_id, [0, 0, 0])
        for i, x in enumerate((p.length, 1, max(0, p.start + p.length - max(p.start, size - loss)))):
            total[i] += x
    assert all(a <= b for total in totals.values() for a, b in zip(total, limits))
    assert sum(t[0] for t in totals.values()) == sum(size for size, _ in examples.values())


def test_language_is_learned_and_doubt_is_rejected(spark, empty):
    pick = random.Random(3)
    syllables = {"xx": ["ka", "to", "mi"], "yy": ["sch", "ung", "ber"], "zz": ["é", "ou", "ç"]}
    make = lambda lang, n: " ".join("".join(pick.choice(syllables[lang]) for _ in range(3)) for _ in range(n))
    rows = [(i, make(lang, 3 + i % 40), lang) for i in range(600) for lang in [["xx", "yy", "zz"][i % 3]]]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(labelled.where("doc_id % 5 > 0"))
    found = {r.doc_id: r for r in language.identify(labelled.where("doc_id % 5 = 0"), model).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows if i % 5 == 0]) > 0.98
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {(r.lang_pred, r.score, r.accepted) for r in language.identify(odd, model).collect()} == {("und", 0.0, False)}
    assert language.only_identified(odd, model).count() == 0
    assert language.identify(labelled, language.train(empty)).where("lang_pred <> 'und'").count() == 0


def test_mix_reaches_weights_and_loses_nothing(spark, docs, empty):
    sizes = {"a": 900, "b": 300, "c": 100}
    rows = [(i, "w " * 9, name) for i, name in enumerate(n for n, k in sizes.items() for _ in range(k))]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(table, max_repeats=3.0, block_tokens=1000)
    shown = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    exponent = 1 - math.log(3) / math.log(9)
    for name, size in sizes.items():
        assert shown[name] == pytest.approx(size * (900 / size) ** (1 - exponent), abs=2)
    assert mixed.select("doc_id").distinct().count() == len(rows)
    per_block = mixed.where("source = 'a'").groupBy("mix_block").count().collect()
    assert max(r["count"] for r in per_block) - min(r["count"] for r in per_block) <= 2
    laid_out = mixing.mix_sources(docs, laid_out=True)
    assert laid_out.columns == docs.columns and laid_out.select("doc_id").distinct().count() == docs.count()
    assert mixing.mix_sources(empty).count() == 0


def test_site_lines(spark, empty):
    rows = [(i, "x" if i < 20 else None, f"own {i}\n Menu \nMenu\n\nend {i % 2}") for i in range(24)] + [(99, "x", None)]
    table = spark.createDataFrame(rows, "page_id long, site string, text string")
    found = {r.page_id: r for r in lines.without_site_lines(table, "site", "text").collect()}
    assert found[3].text == "own 3\n" and found[3].dropped_lines == 3
    assert found[22].text == rows[22][2] and found[99].text is None
    assert lines.without_site_lines(empty, "source", "text").count() == 0


def test_boilerplate_goes_from_every_site(spark):
    """A line on about a tenth of the pages goes from each site; sentences on a few in a hundred stay."""
    rows = []
    for site in range(20):
        pick = random.Random(site)
        menu, often = set(pick.sample(range(500), 43 + site)), set(pick.sample(range(500), 5 + site // 2))
        rows += [(len(rows) + i, f"s{site}", f"own {i}" + "\nMenu" * (i in menu) + "\nYes." * (i in often)) for i in range(500)]
    table = spark.createDataFrame(rows, "page_id long, site string, text string")
    found = {r.page_id: r.text for r in lines.without_site_lines(table, "site", "text").collect()}
    assert found == {i: text.replace("\nMenu", "") for i, _, text in rows}


def test_repeated_passages_go_once(spark, docs, rows, empty):
    passage = "It begins here. " + ". ".join(" ".join(words_of(100 + i, 9)) for i in range(7)) + ". "
    table = spark.createDataFrame(
        [(i, f"{' '.join(words_of(i, 25))} {passage}{' '.join(words_of(50 + i, 25))}") for i in range(4)], "doc_id long, text string"
    )
    found = {r.doc_id: r.text for r in repeated_spans.without_repeated_spans(table).collect()}
    assert passage in found[0] and not any(passage[40:90] in found[i] for i in (1, 2, 3))
    assert all(" ".join(words_of(i, 25))[:100] in found[i] for i in range(4))
    whole = {r.doc_id: r.text for r in repeated_spans.without_repeated_spans(docs.where("doc_id > 2")).collect()}
    assert whole == {row[0]: row[1] for row in rows if row[0] > 2}
    assert repeated_spans.without_repeated_spans(empty).count() == 0


def test_passages_without_marks_go_and_common_sentences_stay(spark):
    """Fifty words without any mark go wherever they begin; a sentence that many texts share stays."""
    notice = "This work is licensed under the GNU General Public License, version 3."
    rows = []
    for group in range(40):
        passage = words_of(1000 + group, 50)
        for i in range(4):
            own = words_of(5000 + 4 * group + i, 60)
            rows.append((len(rows), " ".join([*own[: 20 + i], *passage, *own[20 + i :]]) + f"\n{notice}\n{own[0]} {own[1]}"))
    found = repeated_spans.without_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    seen = set()
    for r in sorted(found, key=lambda r: r.doc_id):
        words = r.text.split()
        windows = {tuple(words[i : i + 50]) for i in range(len(words) - 49)}
        assert notice in r.text and not windows & seen and bool(r.removed) == (r.doc_id % 4 > 0)
        seen |= windows


def test_token_counts_match_a_unigram_tokenizer(docs, rows, empty):
    from tokenizers import Tokenizer, models

    pieces = token_counts.vocabulary()
    unigram = Tokenizer(models.Unigram([("<unk>", -100.0), *pieces.items()], 0, False))
    want = {row[0]: sum(len(unigram.encode("▁" + w).tokens) for w in (row[1] or "").split()) for row in rows if row[0] != 10}
    found = {r.doc_id: r for r in token_counts.token_counts(docs, pieces).collect()}
    assert {i: found[i].n_tokens for i in want} == want and found[3].n_words == 0
    assert token_counts.token_counts(empty, pieces).count() == 0


def test_licences(spark, docs, empty):
    known = licences.licence_digests(spark)
    mit = "Copyright (c) 2020 Someone\n" + licences.KNOWN["MIT"][-1].upper().replace("\n        ", "\n")
    table = spark.createDataFrame(
        [(1, mit), (2, "text\nreleased under the MIT Licence\nmore"), (3, None), (4, "under no licence")], "doc_id long, text string"
    )
    found = {r.doc_id: (r.licence, r.notices) for r in licences.scan(table, known).collect()}
    assert found == {1: ("MIT", []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, [])}
    assert {r.doc_id for r in licences.scan(docs, known).where("size(notices) > 0").collect()} == {8}
    assert licences.scan(empty, known).count() == 0


def test_whole_licences_and_notices_of_every_kind(spark):
    folder = os.path.join(os.path.dirname(licences.__file__), "licence_texts")
    texts = {name: open(os.path.join(folder, name), encoding="utf-8").read() for name in sorted(os.listdir(folder))}
    rows = [(name.removesuffix(".txt").split("__")[0], text) for name, text in texts.items()]
    rows.append(("MIT", "The MIT License (MIT)\n\nCopyright (c) 2020 Someone\n\n" + texts["MIT.txt"]))
    lines_ = {
        "Licensed under the ISC License.": "ISC",
        "Released under CC0 1.0.": "CC0-1.0",
        "Released under the GNU General Public License, version 3.": "GPL-3.0-only",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "This program is distributed under the terms of the GNU GPL v2 or later": "GPL-2.0-or-later",
    }
    table = [(i, text) for i, (_, text) in enumerate(rows)] + [(100 + i, f"a text\n{line}\n") for i, line in enumerate(lines_)]
    found = licences.scan(spark.createDataFrame(table, "doc_id long, text string"), licences.licence_digests(spark)).collect()
    assert {r.doc_id: r.licence for r in found if r.doc_id < 100} == {i: licence for i, (licence, _) in enumerate(rows)}
    assert {r.doc_id: r.notices for r in found if r.doc_id >= 100} == {100 + i: [x] for i, x in enumerate(lines_.values())}


def test_fingerprints_cover_texts_without_frequent_words(spark):
    """Texts of rare words that begin alike differ in their fingerprints, and so does an edited last third."""
    rows = [(i, " ".join(["same", "beginning", *(f"w{i}x{k}" for k in range(60))])) for i in range(200)]
    found = spot_signatures.fingerprints_and_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len({r.fingerprint for r in found}) == len(rows)
    assert all(r.near_next < 0.5 and r.near_edited < 1 for r in found)


def test_fingerprints_and_edits(docs, rows, empty):
    found = {r.doc_id: r for r in spot_signatures.fingerprints_and_edits(docs).collect()}
    texts = [row[1] or "" for row in rows]
    for i, text in enumerate(texts):
        third = len(text) // 3
        edited = text[: len(text) - third] + texts[i - 1][:third]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert found[6].fingerprint == found[7].fingerprint and found[7].near_next == 1.0
    assert spot_signatures.fingerprints_and_edits(empty).count() == 0
