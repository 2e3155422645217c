"""Dimension joins: census populations and region catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def join_population(cases: DataFrame, population: DataFrame, key: str) -> DataFrame:
    """Inner equi-join of case rows to a population dimension on ``key``.
    Rows without a match vanish, as in the feed's own merge."""
    return cases.join(population, on=key, how="inner")


def lookup_region(
    df: DataFrame,
    code_col: str,
    catalogue: DataFrame,
    catalogue_code: str,
    catalogue_name: str,
    out: str,
) -> DataFrame:
    """Name of a region code from a catalogue; an unknown code fails the job."""
    cat = catalogue.select(
        F.col(catalogue_code).cast("long").alias("_code"), F.col(catalogue_name).alias("_name")
    )
    joined = df.join(cat, F.col(code_col) == F.col("_code"), "left")
    named = F.coalesce(
        F.col("_name"),
        F.raise_error(F.concat(F.lit("unknown region code "), F.col(code_col).cast("string"))),
    )
    return joined.withColumn(out, named).drop("_code", "_name")
