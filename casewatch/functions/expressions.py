"""Scalar column expressions.  All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN read from a feed means a blank cell; make it NULL so that counts
    of present values and null checks see it as missing."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def rescale_rate(rate: str | Column, per: float, multiply_first: bool = True) -> Column:
    """A published rate per ``per`` inhabitants, as a rate per 1,000.

    The two feeds state the conversion in different operation orders
    (``x*1000/per`` and ``x/per*1000``); in floating point they are not the
    same function, so the order is a parameter.
    """
    rate = _col(rate)
    if multiply_first:
        return rate * 1000 / float(per)
    return rate / float(per) * 1000


def per_capita_rate(
    cases: str | Column, population: str | Column, multiply_first: bool = True
) -> Column:
    """Cases per 1,000 inhabitants; NULL when the population is NULL or 0.

    ``multiply_first`` computes ``cases*1000/pop``, otherwise ``cases/pop*1000``.
    """
    cases, population = _col(cases), _col(population)
    valid = population.isNotNull() & (population != 0)
    if multiply_first:
        value = (cases * 1000) / population.cast("double")
    else:
        value = cases / population.cast("double") * 1000
    return F.when(valid, value)


def round_half_even(x: str | Column, digits: int = 4) -> Column:
    """Scale, round half to even, unscale: ``rint(x * 10^d) / 10^d``.

    Neither ``round`` (half up on the decimal value) nor ``bround`` (half even
    on the decimal value) gives the same doubles as this scaled rounding.
    """
    scale = float(10**digits)
    return F.rint(_col(x) * scale) / scale


def location_label(*parts: str | Column) -> Column:
    """Concatenate label parts; NULL if any part is NULL (unlike concat_ws)."""
    return F.concat(*[p if isinstance(p, Column) else F.lit(p) for p in parts])


def parent_code(code: str | Column, base: int = 1000) -> Column:
    """The parent region's code: ``code // base`` (floor division)."""
    return F.floor(_col(code) / F.lit(base)).cast("long")


def whole_number(text: str | Column, what: str) -> Column:
    """Text holding a whole number, as a bigint; other text fails the job."""
    text = _col(text)
    value = F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"), text.try_cast("long"))
    return F.when(text.isNull(), F.lit(None).cast("long")).otherwise(
        F.coalesce(
            value,
            F.raise_error(F.concat(F.lit(f"{what} is not a whole number: "), text)),
        ).cast("long")
    )


def number(text: str | Column, kind: str, what: str) -> Column:
    """Text as a number of the type ``kind``.  Blank text, ``NA`` and ``NaN``
    are missing; any other text that is no number fails the job, and so does a
    fraction where ``kind`` is whole."""
    text = _col(text)
    value = F.when(text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), text.try_cast("double"))
    if kind != "double":
        value = F.coalesce(text.try_cast(kind), F.when(value == F.floor(value), value.try_cast(kind)))
    bad = F.raise_error(F.concat(F.lit(f"{what} is not a number: "), text)).cast(kind)
    return F.when(~F.trim(text).isin("", "NA", "NaN"), F.coalesce(value, bad))


def composite_key(*parts: str | Column, what: str = "key") -> Column:
    """Zero-padded code parts concatenated and read as one integer, so that
    ``'01'`` and ``'0000040'`` give ``10000040``."""
    return whole_number(F.concat(*[_col(p) for p in parts]), what)


def sql_literal(value) -> str:
    """A Python constant as Spark SQL literal text.  Long constant lists
    go to Spark as one expression string instead of one column object per
    element."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, (int, float)):
        return repr(value)
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def quoted_name(name: str) -> str:
    """A column name as a backquoted identifier (dots stay literal)."""
    return "`" + name.replace("`", "``") + "`"


def string_array(values) -> Column:
    """A constant array of strings, passed to Spark as one JSON literal."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def is_in(c: str, values) -> Column:
    """``c IN (values)`` as one expression; pushed to the scan like
    ``Column.isin``."""
    listed = ", ".join(sql_literal(v) for v in values)
    return F.expr(f"{quoted_name(c)} IN ({listed})")
