"""The operators over a folder of tables, with production parameters.

Every function takes the session and the folder that holds
``documents.parquet`` (and ``pages.parquet``) and covers the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.llm import (
    exact_duplicates,
    infilling,
    language,
    licences,
    lines,
    mixing,
    near_duplicates,
    packing,
    repeated_bytes,
    repeated_spans,
    spot_signatures,
    token_counts,
)
from casewatch.llm.storage import stored


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labels.

    ``held_out`` marks the fifth whose labels no training step has seen.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _documents(spark, tables_dir)
    model = language.train(docs.where(~held_out).select("doc_id", "text", "lang"))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose three-word shingles agree to 85 % or more, by group."""
    return near_duplicates.near_duplicates(_documents(spark, tables_dir), words=3, percent=85)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 2,048 tokens."""
    pieces = packing.pack_texts(_documents(spark, tables_dir))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with equal texts but for the case of A-Z, by group."""
    return exact_duplicates.exact_duplicates(_documents(spark, tables_dir))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every showing of a document in a mix where no source repeats more than twice."""
    docs = _documents(spark, tables_dir).select("doc_id", "source", "text")
    return mixing.mix_sources(docs).drop("text")


def licence_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licences and licence notices in every document."""
    return licences.scan(_documents(spark, tables_dir), licences.licence_digests(spark))


def pages_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text of every web page without the lines that over a twentieth of its host's pages carry."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    texts = pages.select("page_id", host.alias("host"), lines.visible_text(F.col("html")).alias("text"))
    return lines.without_site_lines(stored(texts, "page-texts"), "host", "text")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return spot_signatures.fingerprints_and_edits(_documents(spark, tables_dir))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return repeated_spans.without_repeated_spans(_documents(spark, tables_dir))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts.token_counts(_documents(spark, tables_dir), token_counts.vocabulary())


def infilling_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut for a fill-in-the-middle example, with digests of the example and of the text behind it."""
    made = infilling.fill_in_middle(_documents(spark, tables_dir))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without the 50-byte strings that an earlier one has."""
    left = repeated_bytes.without_repeated_bytes(_documents(spark, tables_dir))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return left.select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
