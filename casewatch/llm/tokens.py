"""Token ids of whole texts with a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property

import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.tiktoken"
#: The same vocabulary with the tokens that were added to it, such as the end of a text.
DEFINITION = "byte_bpe_50k.json"
#: How the vocabulary's byte-level BPE splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_MAX_CACHED = 400_000
#: The fast encoder gives up within white space of about a million characters.
_LONG_SPACE = re.compile(r"\s{100000}")
_ODD_SPACES = re.compile(r" (?:\s|\Z)")


class _Encoder(dict):
    """Maps the text after a single space to the ids of both, as little-endian uint32.

    A space before a visible character always begins a new piece of the split
    pattern, so a text can be encoded word by word and common words only once.
    An added token that stands in a text gets its one id, and what is before
    and after it is encoded on its own.
    """

    def __init__(self, ranks: bytes, definition: str):
        self.definition = definition
        added = {token["content"]: token["id"] for token in json.loads(definition)["added_tokens"]}
        self.added = {token: array("I", [id_]).tobytes() for token, id_ in added.items()}
        longest_first = sorted(map(re.escape, added), key=len, reverse=True)
        self.split = re.compile(f"({'|'.join(longest_first)})").split if added else lambda text: [text]
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.bpe = tiktoken.Encoding(
            "bytes", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={}
        )

    @cached_property
    def patient(self) -> tokenizers.Tokenizer:
        """A slower encoder with the same vocabulary that takes any text."""
        return tokenizers.Tokenizer.from_str(self.definition)

    def raw(self, text: str) -> bytes:
        if len(text) > 100_000 and _LONG_SPACE.search(text):
            return array("I", self.patient.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", self.bpe.encode_ordinary(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.raw(" " + word)
        if len(word) < 40:
            if len(self) >= _MAX_CACHED:
                self.clear()
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        parts = self.split(text)
        if len(parts) == 1:
            return self.plain_ids(text)
        return b"".join(self.added[part] if i % 2 else self.plain_ids(part) for i, part in enumerate(parts))

    def plain_ids(self, text: str) -> bytes:
        if _ODD_SPACES.search(text):
            return self.raw(text)
        first, *rest = text.split(" ")
        return self.raw(first) + b"".join(map(self.__getitem__, rest))


def encoding(tokenizer_dir: str | None = None, end_id: int = 1) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for tasks that turns batches of ``(doc_id, text)`` into ``(doc_id, ids)``.

    ``tokenizer_dir`` is the folder of the vocabulary; it defaults to the
    environment variable ``TOKENIZER_DIR``.  The files are read here, not on
    the executors.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, VOCABULARY), "rb") as file:
        ranks = file.read()
    with open(os.path.join(folder, DEFINITION), encoding="utf-8") as file:
        definition = file.read()
    end = array("I", [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(ranks, definition)
        for batch in batches:
            for row in range(0, batch.num_rows, 500):
                part = batch.slice(row, 500)
                ids = [encoder.ids(text or "") + end for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.large_binary())], names=["doc_id", "ids"])

    return run


def with_token_ids(texts: DataFrame, tokenizer_dir: str | None = None, end_id: int = 1) -> DataFrame:
    """Encodes ``(doc_id, text)`` as ``(doc_id, ids)``.

    ``ids`` holds the ids of the whole text and then ``end_id`` as
    little-endian 32-bit numbers.  A null text counts as empty.
    """
    texts = texts.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(encoding(tokenizer_dir, end_id), "doc_id long, ids binary")
