"""Census county populations, delivered with every value as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.functions.expressions import composite_key, whole_number


def keyed_census(census: DataFrame) -> DataFrame:
    """``fips`` as the integer of ``state || county`` (zero-padded codes,
    leading zeros dropped) and ``population`` as an integer.  Text that is not
    a whole number fails the job; rows are not deduplicated."""
    return census.select(
        composite_key("state", "county", what="census county code").alias("fips"),
        F.col("name"),
        whole_number("pop", "census population").alias("population"),
    )
