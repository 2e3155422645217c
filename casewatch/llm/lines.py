"""Boilerplate lines by how many pages of their site carry them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.llm.storage import stored


def visible_text(html: Column) -> Column:
    """The text of a page, one line for each block element; a null page stays null."""
    html = F.regexp_replace(html, r"(?is)<(script|style|head)\b.*?</\1\s*>|<!--.*?-->", " ")
    html = F.regexp_replace(html, r"(?i)<(?:/?(?:p|div|li|ul|ol|nav|h[1-6]|tr|table|section|article|header|footer|pre)\b|br\b)[^>]*>", "\n")
    html = F.regexp_replace(html, r"<[^>]*>", "")
    return F.trim(F.regexp_replace(html, r"[ \t]*\n\s*", "\n"))


def without_site_lines(pages: DataFrame, site: str, text: str, max_ratio: float = 0.05, min_pages: int = 5, counted: bool = True) -> DataFrame:
    """Drops the lines that more than ``max_ratio`` of a site's pages carry.

    Returns the rows of ``pages`` with ``text`` cleaned and ``dropped_lines``
    added if ``counted``.  A line counts once for each page, without the white space around
    it.  Lines on fewer than ``min_pages`` pages stay, and so do blank ones.  A
    null text stays null; pages without a site form one site.

    Boilerplate usually stands on a tenth of a site's pages or more.  The ratio
    is half of that, so that chance doesn't decide on which sites it goes.

    The lines to drop are few: a site whose pages have ``n`` lines on average
    has at most ``n / max_ratio`` of them.  They therefore travel as one array
    for each site, and only they are compared with the pages' lines.
    """
    lines = F.split(F.col("_text"), "\n")
    keyed = pages.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("_site"),
        F.col(text).cast("string").alias("_text"),
    )
    hashes = F.array_distinct(F.transform(F.filter(lines, lambda x: F.trim(x) != ""), lambda x: F.xxhash64(F.trim(x))))
    counts = (
        keyed.select("_site", F.explode(hashes).alias("line"))
        .groupBy("_site", "line")
        .agg(F.count("*").alias("with_line"))
        .where(F.col("with_line") >= min_pages)
    )
    totals = keyed.groupBy("_site").agg(F.count("*").alias("in_site"))
    common = (
        counts.join(totals, "_site")
        .where(F.col("with_line") > max_ratio * F.col("in_site"))
        .groupBy("_site")
        .agg(F.collect_list("line").alias("_common"))
    )
    kept = F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains("_common", F.xxhash64(F.trim(x))))
    cleaned = F.when(F.col("_common").isNull(), F.col("_text")).otherwise(F.array_join(kept, "\n"))
    joined = keyed.join(stored(common, "site-lines"), "_site", "left")
    dropped = F.when(F.col("_common").isNull() | F.col("_text").isNull(), 0).otherwise(F.size(lines) - F.size(kept))
    columns = [cleaned.alias(c) if c == text else F.col("row")[c].alias(c) for c in pages.columns]
    return joined.select(*columns, *([dropped.alias("dropped_lines")] if counted else []))
