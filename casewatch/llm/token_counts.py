"""Token counts under a unigram vocabulary, computed once for each distinct word."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"
#: Prefixes and words kept at a time, which bound a task's memory.
MAX_NODES, MAX_WORDS = 400_000, 1_000_000


def vocabulary(tokenizer_dir: str | None = None) -> dict[str, float]:
    """The pieces of a public vocabulary with log probabilities.

    The file orders pieces by how early they were merged.  That rank stands
    for their frequency rank, whose probability falls as one over the rank.
    Pieces for control and for single bytes are left out.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    )
    plain = [
        i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    total = math.log(sum(1 / rank for rank in range(1, len(plain) + 1)))
    return {model.id_to_piece(i): -math.log(rank) - total for rank, i in enumerate(plain, 1)}


class WordTrie:
    """Counts the tokens of words; words with a common prefix share its scores.

    A node stands for a prefix and keeps the best log probability of any
    segmentation of it and that segmentation's count of tokens.  A character
    outside the vocabulary costs more than any piece and counts as its UTF-8
    bytes.  The count of a whole word is kept with the word.
    """

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        #: The lengths of pieces, longest first, by their last three letters (or all of fewer).
        self.lengths: dict[str, list[int]] = {}
        for length in sorted(set(map(len, pieces)), reverse=True):
            for ending in {piece[-3:] for piece in pieces if len(piece) == length}:
                self.lengths.setdefault(ending, []).append(length)
        self.unknown = min(pieces.values(), default=0.0) - 10
        self.counts: dict[str, int] = {}
        self._clear()

    def _clear(self) -> None:
        #: From a node's number and the next letter's code point, as one number, to the next node.
        self.edges: dict[int, int] = {}
        self.scores, self.tokens = [0.0], [0]

    def insert(self, word: str) -> int:
        pieces, lengths, scores, tokens, edges = self.pieces, self.lengths, self.scores, self.tokens, self.edges
        path, node = [0], 0
        for end, letter in enumerate(word, 1):
            edge = node << 21 | ord(letter)
            following = edges.get(edge)
            if following is None:
                best, count = scores[node] + self.unknown, tokens[node] + len(letter.encode())
                for size in range(min(end, 3), 0, -1):
                    for length in lengths.get(word[end - size : end], ()):
                        if length <= end:
                            piece = pieces.get(word[end - length : end])
                            if piece is not None and scores[path[end - length]] + piece > best:
                                best, count = scores[path[end - length]] + piece, tokens[path[end - length]] + 1
                following = len(scores)
                edges[edge] = following
                scores.append(best)
                tokens.append(count)
            node = following
            path.append(node)
        return tokens[node]

    def count(self, words: list[str]) -> int:
        """The tokens of all ``words``, each with a mark for its beginning."""
        counts = self.counts
        if len(self.scores) > MAX_NODES:
            self._clear()
        if len(counts) > MAX_WORDS:
            counts.clear()
        for word in sorted(set(words).difference(counts)):
            counts[word] = self.insert(WORD_START + word)
        return sum(map(counts.__getitem__, words))


def token_counts(docs: DataFrame, pieces: dict[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts the words and unigram tokens of every whole text.

    Words are what white space parts.  Returns ``(doc_id, n_words, n_tokens)``
    for each row; a null or blank text has none of either.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = WordTrie(pieces)
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1):
                found = (text.as_py() or "").split()
                words.append(len(found))
                tokens.append(sum(trie.count(found[i : i + 100_000]) for i in range(0, len(found), 100_000)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], names=["doc_id", "n_words", "n_tokens"]
            )

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_words long, n_tokens long")
