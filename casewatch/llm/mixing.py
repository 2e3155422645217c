"""Mixing sources by temperature, in DataFrame operations only."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewatch.llm.storage import stored

#: A document's tokens: its words and one mark for its end.
TOKENS = "coalesce(regexp_count(text, '[^ \\\\t\\\\n\\\\r]+'), 0) + 1"
#: Parts of a source, by the first bits of a hash, whose tokens are added up.
RUN_BITS = 12
#: Rows of such sums that are broadcast at most, at about 40 bytes each.
BROADCAST_RUNS = 1_000_000


def _exponent(shares: DataFrame, max_repeats: float, max_entropy: float) -> float:
    """The least exponent that keeps both limits, by bisection.

    ``shares`` has each source's share of tokens in ``p``.  An exponent of 1
    keeps the shares as they are, 0 makes them equal.  One pass over the
    sources halves the bracket five times: it weighs all 31 exponents that
    those halvings can meet, so the sources never leave the executors.
    """
    low, high = 0.0, 1.0
    for _ in range(5):
        grid = [low + (high - low) * i / 32 for i in range(32)]
        sums = [F.expr(f"sum(power(p, {a!r}))") for a in grid] + [F.expr(f"sum(power(p, {a!r}) * ln(p))") for a in grid]
        found = shares.agg(F.min("p"), F.max("p"), *sums).first()
        least, most, sums = found[0], found[1], found[2:]

        def kept(i: int) -> bool:
            repeats = (most / least) ** (1 - grid[i])
            entropy = math.log(sums[i]) - grid[i] * sums[32 + i] / sums[i]
            return repeats <= max_repeats and entropy <= max_entropy

        begin, end = 0, 32
        if low == 0.0 and kept(0):
            return 0.0
        while end - begin > 1:
            middle = (begin + end) // 2
            begin, end = (begin, middle) if kept(middle) else (middle, end)
        low, high = low + (high - low) * begin / 32, low + (high - low) * end / 32
    return high


def mix_sources(
    docs: DataFrame,
    max_repeats: float = 2.0,
    max_entropy: float = math.inf,
    block_tokens: int = 1_000_000,
    seed: int = 0,
    laid_out: bool = False,
) -> DataFrame:
    """Repeats documents so that sources reach tempered weights.

    A source's weight is its share of tokens to the power of the least
    exponent at which no source is shown more than ``max_repeats`` times and
    the entropy of the weights is at most ``max_entropy``.  The token budget
    is the smallest that shows every document once, so the largest source is
    shown once and no document is lost.

    Each source's documents stand in an order of hashes and are passed through
    again and again up to its budget.  A document's place is known from the
    tokens of whole parts of its source and, within its part, from its hash, so
    rows only move when the blocks are laid out.  That stream is dealt over blocks of
    about ``block_tokens``, each with the same weights, and the blocks are
    permuted.  Returns the columns of ``docs`` and ``mix_pass`` (0 for the
    first showing), ``mix_block`` and ``mix_order`` within the block; or, if
    ``laid_out``, only the columns of ``docs``, with the rows of a block
    together and in order.

    It reads ``doc_id``, ``text`` and ``source``.  A null text has one token,
    its end.  Documents without a source form one source.  Repeated rows count
    as often as they stand there; an empty table gives an empty result.
    """
    keyed = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("_source"),
        F.expr(TOKENS).cast("long").alias("_tokens"),
        F.xxhash64("doc_id", F.lit(seed)).alias("_at"),
    ).withColumn("_run", F.shiftrightunsigned("_at", 64 - RUN_BITS))
    sizes = stored(keyed.groupBy("_source", "_run").agg(F.sum("_tokens").alias("run_tokens")), "mix-runs")
    tokens, runs = sizes.agg(F.sum("run_tokens"), F.count("*")).first()
    if not runs:
        placed = [F.lit(0).cast(kind).alias(name) for name, kind in (("mix_pass", "int"), ("mix_block", "long"), ("mix_order", "long"))]
        return docs.select("*", *([] if laid_out else placed))
    sources = stored(
        sizes.groupBy("_source").agg(F.sum("run_tokens").alias("own")).withColumn("p", F.col("own") / tokens), "mix-sources"
    )
    exponent = _exponent(sources, max_repeats, max_entropy)
    largest, budget = sources.agg(F.max("p"), F.sum(F.expr(f"power(p, {exponent!r})"))).first()
    blocks = max(1, round(tokens * budget * largest ** (1 - exponent) / block_tokens))
    earlier = Window.partitionBy("_source").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs_of = (
        sizes.withColumn("before", F.coalesce(F.sum("run_tokens").over(earlier), F.lit(0)))
        .join(sources, "_source")
        .select("_source", "_run", "run_tokens", "before", "own", F.expr(f"power({largest!r} / p, 1 - {exponent!r})").alias("shown"))
    )
    within = F.col("_at").bitwiseAND(F.lit((1 << 64 - RUN_BITS) - 1)) / F.lit(2.0 ** (64 - RUN_BITS))
    place = (F.col("before") + within * F.col("run_tokens")) / F.col("own")
    mixed = (
        keyed.join(F.broadcast(runs_of) if runs <= BROADCAST_RUNS else runs_of, ["_source", "_run"])
        .withColumn("_place", place)
        .withColumn("_pass", F.explode(F.expr("sequence(0, greatest(0, cast(ceil(shown - _place) as int) - 1))")))
        .withColumn("_block", F.expr(f"least(cast((_pass + _place) / shown * {blocks} as long), {blocks - 1}L)"))
        .withColumns({"_block": F.xxhash64("_block", F.lit(seed)), "_order": F.xxhash64("_at", "_pass")})
    )
    if laid_out:
        return mixed.repartition("_block").sortWithinPartitions("_block", "_order").select("row.*")
    return mixed.select("row.*", F.col("_pass").alias("mix_pass"), F.col("_block").alias("mix_block"), F.col("_order").alias("mix_order"))
