"""Document fingerprints from the words that follow common ones, in DataFrame operations only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewatch.llm.storage import likely_members, stored

#: How many of the most frequent words open chains.
ANCHORS = 80
#: One word in so many opens a chain by its hash, in texts of any language.
HASHED_ONE_IN = 8
IDS_PER_RUN = 2000
#: Parts of equal size that ids are cut into before runs are.
QUANTILES = 200
_SEPARATORS = r"[^\p{L}\p{N}]+"


def frequent_words(docs: DataFrame, count: int = ANCHORS) -> list[str]:
    """The words that ``(text, ...)`` holds most often, by falling count and then in their order."""
    words = docs.select(F.explode(F.split(F.lower("text"), _SEPARATORS)).alias("word")).where("word <> ''")
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(count)
    return [row.word for row in top.collect()]


def with_signatures(docs: DataFrame, text: str, name: str, anchors: list[str]) -> DataFrame:
    """Adds the ordered set of a text's signatures, as 32-bit hashes, under ``name``.

    Each run of anchor words, and the beginning of the text, opens a chain of
    the next two words that aren't anchors; near the end it may be one.  So
    that every part of a text counts even where anchors are rare, words chosen
    by their hash open chains of three words, and so do the last two words.
    """
    plain = F.trim(F.regexp_replace(F.lower(text), _SEPARATORS, " "))
    spaced = F.concat(F.lit("\u0001 "), F.replace(F.col("_plain"), F.lit(" "), F.lit("  ")), F.lit(" "))
    marked = F.regexp_replace(spaced, " (?:" + "|".join(anchors) + ") ", "\u0001") if anchors else spaced
    tight = F.regexp_replace(marked, "[ \u0001]*\u0001[ \u0001]*", " \u0001")
    chains = F.regexp_extract_all(tight, F.lit("\u0001(?=([^ \u0001]+(?: +\u0001?[^ \u0001]+)?))"), F.lit(1))
    opened = F.transform(chains, lambda x: F.hash(F.regexp_replace(x, "[ \u0001]+", " ")))
    words = F.when(F.col("_plain") == "", F.array().cast("array<string>")).otherwise(F.split("_plain", " "))
    chosen = F.expr(
        f"filter(transform(_words, (x, i) -> if(pmod(xxhash64(x), {HASHED_ONE_IN}) = 0 OR i >= size(_words) - 2, "
        "hash(concat_ws(' ', slice(_words, i + 1, 3))), NULL)), x -> x IS NOT NULL)"
    )
    split = docs.withColumn("_plain", plain).withColumn("_words", words)
    return split.withColumn(name, F.array_sort(F.array_distinct(F.concat(opened, chosen)))).drop("_plain", "_words")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sets of signatures; two empty sets are alike."""
    common = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - common
    return F.when(union == 0, 1.0).otherwise(common / union)


def _run_of(docs: DataFrame) -> Column:
    """Numbers runs of about ``IDS_PER_RUN`` rows by rising ``doc_id``; rows without an id form run -1.

    Quantiles part the ids, whatever their range, and each part is cut evenly.
    """
    count = docs.count()
    edges = docs.approxQuantile("doc_id", [i / QUANTILES for i in range(QUANTILES)], 1 / (4 * QUANTILES))
    edges = sorted(set(edges)) or [0.0]
    cuts = max(1, count // (QUANTILES * IDS_PER_RUN))
    widths = [(b - a) / cuts for a, b in zip(edges, edges[1:])] + [float("inf")]
    at = F.greatest(F.size(F.filter(F.lit(edges), lambda edge: edge <= F.col("doc_id").cast("double"))), F.lit(1))
    within = (F.col("doc_id").cast("double") - F.element_at(F.lit(edges), at)) / F.element_at(F.lit(widths), at)
    cut = F.least(F.greatest(F.floor(within), F.lit(0)), F.lit(cuts - 1))
    return F.coalesce(at.cast("long") * cuts + cut, F.lit(-1))


def with_following(docs: DataFrame, derive: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Adds to each row of ``(doc_id, text, ...)`` what the row with the next smaller id holds.

    The last row is followed by the first.  Ids are cut into runs that are
    sorted on their own; a run also gets a copy of the row that follows its
    last one, so rows are shuffled once and never meet in one task.
    ``derive`` may add columns to the rows; it comes after the few copies are
    found, so that its work is done once.
    """
    keyed = docs.withColumns({"_run": _run_of(docs), "_copy": F.lit(0)})
    tops = stored(keyed.groupBy("_run").agg(F.max("doc_id").alias("top")), "run-tops")
    falling = Window.orderBy(F.desc("_run"))
    follows = tops.select(
        F.coalesce(F.lead("_run").over(falling), F.first("_run").over(falling)).alias("_from"), F.col("_run").alias("_into")
    )
    firsts = likely_members(keyed, "doc_id", tops.select("top")).join(tops.select("top"), F.col("doc_id") == F.col("top"))
    copies = firsts.dropDuplicates(["doc_id"]).join(follows, F.col("_run") == F.col("_from"))
    copies = copies.select(*(firsts[c] for c in docs.columns), F.col("_into").alias("_run"), F.lit(1).alias("_copy"))
    order = Window.partitionBy("_run").orderBy("_copy", F.desc("doc_id"))
    rows = derive(keyed.unionByName(copies))
    added = [c for c in rows.columns if c not in ("_run", "_copy")]
    return rows.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in added)).where("_copy = 0").drop("_run", "_copy")


def fingerprints_and_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints every text of ``(doc_id, text)`` and an edited copy of it.

    In the edited copy the last third of the characters gives way to as many
    from the beginning of the next document (by falling id, then the first
    again), or to all of it.  Returns ``(doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next)``, where the last
    two tell how like the fingerprint is to that of the edited copy and to that
    of the next document.

    A null text counts as empty; its fingerprint is the empty text.  Rows
    without an id come after all others.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    anchors = frequent_words(texts)
    rows = with_following(texts, lambda rows: with_signatures(rows, "text", "marks", anchors))
    third = F.expr("length(text) div 3").cast("int")
    edited = F.concat(
        F.expr("left(text, cast(length(text) - length(text) div 3 as int))"),
        F.coalesce(F.substring("next_text", F.lit(1), third), F.lit("")),
    )
    rows = with_signatures(rows.withColumn("edited", edited), "edited", "edited_marks", anchors)
    text_of = lambda marks: F.array_join(F.col(marks).cast("array<string>"), " ")
    return rows.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        text_of("marks").alias("fingerprint"),
        text_of("edited_marks").alias("edited_fingerprint"),
        likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        F.coalesce(likeness(F.col("marks"), F.col("next_marks")), F.lit(0.0)).alias("near_next"),
    )
