"""Language identification: averaged hashed subword embeddings with a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.llm.text_arrays import utf8_slices

BUCKET_BITS, DIMENSIONS, ORDERS = 14, 16, (1, 2, 3, 4)
UNDETERMINED = "und"

#: Bytes as letters: lower-cased A-Z and all bytes of longer UTF-8 sequences; 0 for the rest.
_LETTER = np.zeros(256, np.uint32)
_LETTER[97:123] = _LETTER[65:91] = np.arange(1, 27)
_LETTER[128:] = np.arange(27, 155)


def subwords(data: np.ndarray, order: int) -> np.ndarray:
    """The bucket of the subword of ``order`` bytes that begins at each byte.

    A subword begins with a letter and may run over the end of its word.
    Places without one get the bucket ``1 << BUCKET_BITS``.
    """
    letters = _LETTER[data]
    n = max(0, len(data) - order + 1)
    hashed = np.full(n, order, np.uint32)
    for i in range(order):
        hashed = (hashed * np.uint32(0x01000193)) ^ letters[i : i + n]
    hashed *= np.uint32(0x9E3779B1)
    return np.where(letters[:n] > 0, hashed >> np.uint32(32 - BUCKET_BITS), np.uint32(1 << BUCKET_BITS))


@dataclass
class LanguageModel:
    """A trained model as one table: what each subword adds to each language."""

    languages: list[str]
    weights: np.ndarray  # a row for each bucket, one of zeros at the end; the last column counts subwords
    bias: np.ndarray
    sharpness: float = 1.0

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Calibrated probabilities for each row of ``offsets`` and language."""
        totals = np.zeros((len(offsets) - 1, len(self.languages) + 1))
        block = 1 << 18
        for order in ORDERS:
            n = max(0, len(data) - order + 1)
            begins, ends = np.minimum(offsets[:-1], n), np.minimum(np.maximum(offsets[1:] - order + 1, offsets[:-1]), n)
            for lo in range(0, n, block):
                hi = min(lo + block, n)
                sums = np.zeros((hi - lo + 1, totals.shape[1]))
                np.cumsum(self.weights[subwords(data[lo : hi + order - 1], order)], axis=0, out=sums[1:])
                totals += sums[np.clip(ends, lo, hi) - lo] - sums[np.clip(begins, lo, hi) - lo]
        return self._softmax(totals[:, :-1] / np.maximum(totals[:, -1:], 1) + self.bias)

    def _softmax(self, scores: np.ndarray) -> np.ndarray:
        powers = np.exp(self.sharpness * (scores - scores.max(axis=1, keepdims=True)))
        return powers / powers.sum(axis=1, keepdims=True)


def _features(text: str) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(text.encode(), np.uint8)
    found = np.concatenate([subwords(data, order) for order in ORDERS])
    buckets, counts = np.unique(found[found < (1 << BUCKET_BITS)], return_counts=True)
    return buckets, (counts / max(counts.sum(), 1)).astype(np.float32)


def fit(texts: list[str], labels: list[str], epochs: int = 8, rate: float = 40.0) -> LanguageModel:
    """Trains by stochastic gradient descent and calibrates on a fifth of the rows.

    The sharpness of the softmax is the one that minimises the log loss of
    those rows, so that a probability says how often a prediction is right.
    """
    languages = sorted(set(labels))
    target = np.eye(len(languages), dtype=np.float32)[[languages.index(x) for x in labels]]
    random = np.random.default_rng(7)
    rows = [_features(text) for text in texts]
    order = random.permutation(len(rows))
    held, train = order[: len(rows) // 5], order[len(rows) // 5 :]
    embed = random.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    linear = random.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    steps = epochs * -(-len(train) // 32)
    for step in range(steps):
        if step % (steps // epochs) == 0:
            train = random.permutation(train)
        batch = train[np.arange(step * 32, step * 32 + 32) % len(train)]
        dense = np.zeros((len(batch), 1 << BUCKET_BITS), np.float32)
        for i, row in enumerate(batch):
            dense[i, rows[row][0]] = rows[row][1]
        hidden = dense @ embed
        scores = hidden @ linear + bias
        powers = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = (powers / powers.sum(axis=1, keepdims=True) - target[batch]) / len(batch)
        now = rate * (1 - step / steps)
        back = error @ linear.T
        linear -= now / 10 * (hidden.T @ error)
        bias -= now / 100 * error.sum(axis=0)
        embed -= now * (dense.T @ back)
    table = np.zeros(((1 << BUCKET_BITS) + 1, len(languages) + 1), np.float32)
    table[:-1, :-1], table[:-1, -1] = embed @ linear, 1
    model = LanguageModel(languages, table, bias)
    if len(held):
        scores = np.array([rows[i][1] @ table[rows[i][0], :-1] + bias for i in held])
        truth = target[held].argmax(axis=1)
        losses = {}
        for sharpness in np.geomspace(0.25, 32, 29):
            model.sharpness = float(sharpness)
            losses[model.sharpness] = -np.log(model._softmax(scores)[np.arange(len(held)), truth] + 1e-12).mean()
        model.sharpness = min(losses, key=losses.get)
    return model


def train(labelled: DataFrame, per_language: int = 1000, max_chars: int = 20_000) -> LanguageModel:
    """Fits a model on a bounded sample of rows ``(doc_id, text, lang)``.

    About ``per_language`` rows of each language are drawn by a hash of their
    id, from texts of at most ``max_chars`` characters.  Rows without a text
    or language are passed over; without any row left the model knows no
    language.
    """
    rows = labelled.where(f"lang IS NOT NULL AND length(text) BETWEEN 1 AND {max_chars}")
    shares = {x["lang"]: min(1.0, per_language / x["count"]) for x in rows.groupBy("lang").count().collect()}
    if not shares:
        return LanguageModel([], np.zeros(((1 << BUCKET_BITS) + 1, 1), np.float32), np.zeros(0, np.float32))
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")]
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1_000_000)) < share * 1_000_000
    sample = sorted(map(tuple, rows.where(drawn).select("doc_id", "text", "lang").collect()), key=str)
    return fit([x[1] for x in sample], [x[2] for x in sample])


def _with_letters(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("_lettered")


def identify(docs: DataFrame, model: LanguageModel, min_probability: float = 0.5) -> DataFrame:
    """Predicts the language of every whole text of ``(doc_id, text)``.

    Returns ``(doc_id, lang_pred, score, accepted)``.  ``score`` is the
    calibrated probability of the language; below ``min_probability`` the
    prediction stands but isn't accepted: it is more likely wrong than right.
    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model knows no language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(model.languages, pa.string())
        for batch in batches:
            for row, data, offsets in utf8_slices(batch.column(1)):
                part = batch.slice(row, len(offsets) - 1)
                found = model.probabilities(data, offsets)
                languages = names.take(pa.array(found.argmax(axis=1)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), languages, pa.array(found.max(axis=1)), part.column(2)],
                    names=["doc_id", "lang_pred", "score", "_lettered"],
                )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    if not model.languages:
        nothing = (F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
        return texts.select("doc_id", *nothing)
    found = texts.select("doc_id", "text", _with_letters("text")).mapInArrow(
        run, "doc_id long, lang_pred string, score double, _lettered boolean"
    )
    return found.select(
        "doc_id",
        F.when(F.col("_lettered"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("_lettered"), F.col("score")).otherwise(0.0).alias("score"),
        (F.col("_lettered") & (F.col("score") >= min_probability)).alias("accepted"),
    )


def only_identified(docs: DataFrame, model: LanguageModel, min_probability: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose language ``identify`` would accept."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in utf8_slices(batch.column(at)):
                sure = model.probabilities(data, offsets).max(axis=1) >= min_probability
                yield batch.slice(row, len(sure)).filter(pa.array(sure))

    return docs.where(_with_letters("text")).mapInArrow(run, docs.schema) if model.languages else docs.limit(0)
