"""Feeds delivered as files: CSV with a header, one CSV per day, and JSON
arrays of rows with the column names first.

Columns are found by the exact text of a file's own header, whatever their
order and however many others there are.  Cells arrive as text and only become
numbers by a rule that fails on text that is none.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewatch.functions.expressions import nan_to_null, number
from casewatch.operators.checks import FeedError

#: A file's date in its name, or in the name of the folder that holds its parts.
DATED_FILE = r"([0-9]{2}-[0-9]{2}-[0-9]{4})\.csv(?:/[^/]*)?$"


#: What stands for a quoted empty cell while Spark reads it; it would be NULL otherwise.
QUOTED_EMPTY = "\x01"


def typed_cell(text: Column, kind: T.DataType, name: str) -> Column:
    """A cell read as text, in its column's type; text that is no number fails where one belongs."""
    text = F.when(text == QUOTED_EMPTY, "").otherwise(text)
    if isinstance(kind, T.NumericType):
        return number(text, kind.simpleString(), name)
    return text if isinstance(kind, T.StringType) else text.cast(kind)


def file_headers(spark: SparkSession, paths: str | Sequence[str]) -> dict[str, list[str]]:
    """The column names in the first line of each file, by file.

    One small row per file reaches the driver.
    """
    lines = spark.read.text(paths).where("_metadata.file_block_start = 0")
    lines = lines.select(F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("at"))
    first = lines.groupBy("file").agg(F.min_by("value", "at").alias("line"))
    return {unquote(r["file"]): next(csv.reader([r["line"].lstrip("\ufeff")])) for r in first.collect()}


def text_records(spark: SparkSession, files: Sequence[str], width: int) -> DataFrame:
    """The records of files that share a header of ``width`` names, as text in ``_c0``, ``_c1``, ...

    A record may span lines within quotes.  A blank cell is NULL, a quoted
    empty one is empty text; nothing is trimmed.
    """
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    reader = spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True)
    records = reader.option("emptyValue", QUOTED_EMPTY).csv(list(files))
    return records.selectExpr(*(f"if(_c{i} = '{QUOTED_EMPTY}', '', _c{i}) AS _c{i}" for i in range(width)))


def scan_csv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | None = None) -> DataFrame:
    """A UTF-8 CSV with a header.  With a schema, its columns are found by
    name in each file and others are left out; without one, types are
    inferred.  Blank, ``NA`` and ``NaN`` numeric cells read as NULL."""
    if schema is not None:
        return _by_header(spark, file_headers(spark, path), {f.name: f.dataType for f in schema.fields})
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True).option("inferSchema", True)
    df = reader.option("nullValue", "").option("nanValue", "NaN").csv(path)
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    return df.withColumns({c: nan_to_null(F.col(f"`{c}`")) for c in doubles}) if doubles else df


def _by_header(
    spark: SparkSession, headers: Mapping[str, list[str]], columns: Mapping[str, T.DataType], *more: Column
) -> DataFrame:
    """One scan for each different header, and their union."""
    layouts = defaultdict(list)
    for file, names in headers.items():
        layouts[tuple(names)].append(file)
    out = None
    for names, files in layouts.items():
        if missing := [c for c in columns if c not in names]:
            raise FeedError(f"column {missing[0]} missing in {files[0]}")
        cells = [typed_cell(F.col(f"_c{names.index(c)}"), kind, c).alias(c) for c, kind in columns.items()]
        part = text_records(spark, files, len(names)).select(*more, *cells)
        out = part if out is None else out.union(part)
    if out is None:
        raise FeedError("no file to read")
    return out


def scan_daily_files(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Mapping[str, T.DataType],
    header_marker: str,
    date_pattern: str = DATED_FILE,
    date_format: str = "MM-dd-yyyy",
) -> DataFrame:
    """Many daily CSV files whose columns may be reordered or extended from
    day to day, stamped with the ``date`` in each file's name.

    A file whose header lacks ``header_marker`` or a wanted column fails the
    job, and so does a missing file or a cell of a number column with other
    text than a number.
    """
    headers = file_headers(spark, list(paths))
    for file, names in headers.items():
        if header_marker not in names:
            raise FeedError(f"no header with {header_marker} in {file}")
    day = F.to_date(F.regexp_extract(F.col("_metadata.file_path"), date_pattern, 1), date_format)
    return _by_header(spark, headers, columns, day.alias("date"))


def scan_wide_csv(spark: SparkSession, path: str | Sequence[str], id_column: str, name: str, value: str, what: str) -> DataFrame:
    """A CSV with one column per place or day, as rows ``(id_column, name, value)`` with numbers.

    Every column but ``id_column`` gives a row for each record, blank or not.
    Headers that differ only in case stay apart.
    """
    out = None
    for file, names in file_headers(spark, path).items():
        at = names.index(id_column)
        others = [i for i in range(len(names)) if i != at]
        cells = F.expr(f"posexplode(array({', '.join(f'_c{i}' for i in others)})) AS (_at, _cell)")
        rows = text_records(spark, [file], len(names)).select(F.col(f"_c{at}").alias(id_column), cells)
        label = F.element_at(F.lit([names[i] for i in others]), F.col("_at") + 1)
        part = rows.select(id_column, label.alias(name), number("_cell", "double", what).alias(value))
        out = part if out is None else out.union(part)
    if out is None:
        raise FeedError(f"{path} holds no file")
    return out


def dated_files(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The daily files in a folder by the date text in their names; only names are read."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("path")
    named = listed.select("path", F.regexp_extract("path", DATED_FILE, 1).alias("day")).where("day <> ''")
    found = defaultdict(list)
    for row in named.collect():
        found[row["day"]].append(row["path"])
    return dict(found)


def scan_json_rows(spark: SparkSession, path: str) -> DataFrame:
    """A JSON array of arrays whose first element holds the column names;
    every value is text.  Each file is one document, parsed in one task."""
    doc = spark.read.text(path, wholetext=True).select(
        F.from_json("value", "array<array<string>>").alias("rows")
    )
    header = F.element_at("rows", 1)
    body = F.slice("rows", 2, F.greatest(F.size("rows") - 1, F.lit(0)))
    records = doc.select(F.explode(F.transform(body, lambda r: F.map_from_arrays(header, r))).alias("m"))
    names = [r[0] for r in doc.select(F.explode(header)).collect()]
    return records.select(*[F.col("m")[n].alias(n) for n in names])
