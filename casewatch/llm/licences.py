"""Licence texts and notices found by the digest of their canonical form."""

from __future__ import annotations

import re
import textwrap
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What licences are called in notices, besides their identifiers.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License", "Apache 2.0", "Apache Software License 2.0"],
    "MIT": ["MIT License", "MIT/Expat License", "Expat License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0", "CC0 1.0 Universal", "CC0 1.0 Universal Public Domain Dedication", "Creative Commons Zero 1.0"],
}
for _id, _full, _versions in (
    ("GPL", "GNU General Public License", ("1.0", "2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("LGPL", "GNU Library General Public License", ("2.0",)),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
):
    for _version in _versions:
        _called = [
            f"{name}{version}"
            for name in (_full, _full.removeprefix("GNU "), _id, f"GNU {_id}")
            for version in {f" version {_version}", f" version {_version.removesuffix('.0')}", f" v{_version.removesuffix('.0')}"}
        ]
        _called += [f"{_id}v{_version.removesuffix('.0')}", f"{_id}-{_version}"]
        NAMES[f"{_id}-{_version}-only"] = [x + only for x in _called for only in ("", " only")]
        NAMES[f"{_id}-{_version}-or-later"] = [
            x + later for x in _called for later in (" or later", " or any later version", " or (at your option) any later version")
        ]
for _id, _full in {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _version in ("3.0", "4.0"):
        _called = [f"CC {_id} {_version}", f"Creative Commons {_full} {_version}"]
        _called += [f"{x} {kind}" for x in _called for kind in ("International", "Unported")]
        NAMES[f"CC-{_id}-{_version}"] = [x + end for x in _called for end in ("", " License")]

#: How notices begin in their canonical form: what is licensed, how, and on which terms.
OPENING = (
    "^(?:this (?:work|software|program|project|code|file|document|package|library|article|text|content|page|site) is )?"
    "(?:licensed|released|distributed|published|available|made available|provided) under (?:the terms of )?(?:the |a )?"
)
#: Headings that short licences have or lack.
HEADINGS = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License"],
}
_LAST_TERM = "END OF TERMS AND CONDITIONS"


def notices() -> dict[str, list[str]]:
    """A notice for every name of a licence; ``key`` knows its other openings."""
    found = {
        licence: [f"SPDX-License-Identifier: {licence}", *(f"Licensed under {name}" for name in [licence, *names])]
        for licence, names in NAMES.items()
    }
    return found | {"all-rights-reserved": ["All rights reserved."]}


def full_texts() -> dict[str, list[str]]:
    """Whole licences from ``licence_texts``, with and without headings and appendices.

    A file is called by the licence's identifier; what follows two underscores
    tells apart several wordings of one licence.
    """
    found: dict[str, list[str]] = {}
    for file in sorted(files(__package__).joinpath("licence_texts").iterdir(), key=lambda file: file.name):
        licence, text = file.name.removesuffix(".txt").split("__")[0], file.read_text(encoding="utf-8")
        own = found.setdefault(licence, [])
        terms, last, _ = text.partition(_LAST_TERM)
        if last:
            own += [terms, terms + last]
        for heading in ["", *HEADINGS.get(licence, [])]:
            own += [f"{heading}\n{reserved}\n{text}" for reserved in ("All rights reserved.", "") if heading or reserved]
        own.append(text)
    return found


#: Notices and whole licences by their usual identifiers.
KNOWN = notices()
for _licence, _texts in full_texts().items():
    KNOWN[_licence] = KNOWN.get(_licence, []) + _texts

#: Spellings that count as equal, in lower case and without punctuation, and their common form.
SPELLINGS = {
    "licenc": "licens",
    "sub licens": "sublicens",
    "non infring": "noninfring",
    "creative commons attribution": "cc by",
    " version ": " ",
    " v2": " 2",
    " v3": " 3",
    " v4": " 4",
    " and or ": " and ",
}
#: A notice has a sign or a year behind the word; a sentence may have the word alone at the beginning of a line.
COPYRIGHT_LINE = (
    r"(?mi)^[ \t]*(?:copyright[ \t]*(?:\(c\)|©|[<\[{]?(?:year|yyyy|[12][0-9]{3}\b))|\(c\)[ \t]*(?:copyright|[<\[{]?(?:year|yyyy|[12][0-9]{3}\b))|©)[^\n]*$"
)


def _in_one_spelling(text: Column, kept: str) -> Column:
    text = F.lower(F.regexp_replace(F.regexp_replace(text, COPYRIGHT_LINE, ""), rf"[^\p{{L}}\p{{N}}{kept}]+", " "))
    for spelling, common in SPELLINGS.items():
        text = F.replace(text, F.lit(spelling), F.lit(common))
    return text


def canonical_text(text: Column) -> Column:
    """A text in lower case, without copyright lines, punctuation and line breaks, in one spelling."""
    return F.trim(_in_one_spelling(text, ""))


def canonical_lines(text: Column) -> Column:
    """The same for each line of a text on its own."""
    lines = F.split(_in_one_spelling(text, "\n"), "\n")
    return F.filter(F.transform(lines, lambda line: F.trim(line)), lambda line: line != "")


def wrappings(text: str) -> set[str]:
    """A licence's words for every width of its lines.

    What stands beside a copyright notice in one line is left out with it, and
    that depends on where the paragraph is wrapped.
    """
    found = {text}
    parts = re.split(r"\n[ \t]*\n", text)
    if re.search(COPYRIGHT_LINE, text):
        for width in (*range(50, 121), len(text) + 1):
            lines = (textwrap.fill(" ".join(x.split()), width) if re.search(COPYRIGHT_LINE, x) else x for x in parts)
            found.add(" ".join(re.sub(COPYRIGHT_LINE, "", "\n".join(lines)).split()))
    return found


def key(canonical: Column) -> Column:
    """What a canonical line or text is looked up by; all openings of a notice count as one."""
    return F.sha2(F.regexp_replace(canonical, OPENING, "licensed under "), 256)


def licence_digests(spark, known: dict[str, list[str]] = KNOWN) -> DataFrame:
    """The catalogue as ``(licence, key)``."""
    rows = [(licence, words) for licence, texts in known.items() for text in texts for words in sorted(wrappings(text))]
    found = spark.createDataFrame(rows, "licence string, text string")
    return found.select("licence", key(canonical_text(F.col("text"))).alias("key")).dropDuplicates(["key"])


def scan(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Looks up every whole text and every line of it among known licences.

    ``known`` has ``licence`` and ``key``.  A text's digest is taken of its
    canonical form, so case, punctuation, copyright lines and equivalent
    spellings don't matter.  Lines are looked up as well, since notices stand
    in longer texts as a line of their own.

    Returns ``(doc_id, digest, licence, notices)`` for each row: the digest of
    the whole text, the licence that the whole text is (or null), and the
    ordered licences of its lines.  A null text has a null digest and no
    notices; a blank one has the digest of the empty text.  Rows that repeat an
    id share their notices, and a row without an id has none.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    keys = F.transform(canonical_lines(F.col("text")), key)
    notices = (
        texts.select("doc_id", F.explode(keys).alias("key"))
        .join(known, "key")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("licence")).alias("notices"))
    )
    return (
        texts.select("doc_id", canonical_text(F.col("text")).alias("canonical"))
        .select("doc_id", F.sha2("canonical", 256).alias("digest"), key(F.col("canonical")).alias("key"))
        .join(known, "key", "left")
        .join(notices, "doc_id", "left")
        .select("doc_id", "digest", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
    )
