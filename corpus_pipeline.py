"""From raw documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a table; ``run``
writes it to shared storage and hands it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.llm import language, lines, mixing, near_duplicates, packing
from casewatch.llm.storage import stored


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without letters or whose language can't be told."""
    return language.only_identified(docs, language.train(docs.select("doc_id", "text", "lang")))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the lines that over a twentieth of a source's documents carry; ``n_chars`` follows."""
    cleaned = lines.without_site_lines(docs, "source", "text", counted=False)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group whose five-word shingles agree to 80 % or more."""
    return near_duplicates.without_near_duplicates(docs, words=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats documents of small sources up to twice, in blocks of even weights."""
    return mixing.mix_sources(docs, laid_out=True)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents' token ids into sequences."""
    return packing.pack_texts(docs)


STAGES = [
    ("language", identify_language),
    ("boilerplate", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents.parquet`` in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
