"""Whole licences are found whatever the width of their lines."""

import re
import textwrap
from importlib.resources import files

from casewatch.llm import licences


def wrapped(text: str, width: int | None) -> str:
    """Each paragraph in lines of at most ``width`` characters, or in one line."""
    paragraphs = [" ".join(x.split()) for x in re.split(r"\n[ \t]*\n", text)]
    return "\n\n".join(textwrap.fill(x, width) if width else x for x in paragraphs)


def test_every_whole_licence_at_several_widths(spark):
    folder = files("casewatch.llm").joinpath("licence_texts")
    texts = {(file.name, width): wrapped(file.read_text(encoding="utf-8"), width) for file in folder.iterdir() for width in (None, 60, 76, 100)}
    names = list(texts)
    docs = spark.createDataFrame([(i, texts[name]) for i, name in enumerate(names)], "doc_id long, text string")
    found = {names[r.doc_id]: r.licence for r in licences.scan(docs, licences.licence_digests(spark)).collect()}
    wrong = {name: licence for name, licence in found.items() if licence != name[0].removesuffix(".txt").split("__")[0]}
    assert not wrong
