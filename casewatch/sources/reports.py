"""Publishing reports and reading published reports back.

A report is computed long.  The wide CSV (a date column, then one column per
location, blanks for missing cells) is built as text lines: each date's
cells are gathered into a map keyed by location and laid out in the fixed
header order.  This keeps any label valid as a header (dots, quotes, case
variants) and never needs thousands of DataFrame columns.  A report is written
as one ordered file, or as several in a row if it is too large for one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewatch.functions.expressions import quoted_name
from casewatch.config import fresh_dir


# Cells of a wide CSV that one file holds, about 80 MB of text.
CELLS_PER_FILE = 4_000_000


def csv_field(c: Column) -> Column:
    """CSV text of a value: quoted when it holds a comma, quote or line
    break; blank when NULL."""
    text = c.cast("string")
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[",\r\n]'), quoted).otherwise(text), F.lit(""))


def label_positions(spark: SparkSession, labels: DataFrame | Sequence[str]) -> DataFrame:
    """Report columns as ``(_label, _pos)``, stored and numbered from 1.

    A table of labels (its first column) is numbered in their order; a
    sequence keeps its own.  A NULL label fails, and so does a repeated one in
    a sequence.
    """
    if isinstance(labels, DataFrame):
        found = labels.select(F.col(quoted_name(labels.columns[0])).cast("string").alias("_label")).distinct()
        numbered = found.withColumn("_pos", F.row_number().over(Window.orderBy("_label")))
    else:
        if len(set(labels)) != len(labels):
            raise ValueError("report column labels must be distinct")
        numbered = spark.createDataFrame([(x, i) for i, x in enumerate(labels, 1)], "_label string, _pos int")
    path = fresh_dir(spark, "report-labels")
    numbered.write.parquet(path)
    positions = spark.read.schema(numbered.schema).parquet(path)
    if positions.where(F.col("_label").isNull()).count():
        raise ValueError("a NULL label cannot head a report column")
    return positions


def wide_csv_lines(
    report: DataFrame,
    labels: DataFrame | Sequence[str] | None = None,
    row: str = "date",
    column: str = "location",
    value: str = "incidence",
    row_header: str = "date",
) -> DataFrame:
    """The lines of a wide CSV, in order: ``(_part, _order, value)``.

    ``labels`` fixes the columns (for example the locations seen before a
    date trim, which then stay as blank columns); by default they are the
    report's distinct locations, sorted.  Each cell is joined to its column
    position, which Spark keeps as a table of any length, a line's cells are
    sorted by position, and each cell is written after as many commas as
    columns since the previous present cell, so a line costs time linear in
    its cells.  A cell that is present but has no value is written as ``""``,
    an absent one as nothing.  A repeated row/label cell, or a label outside ``labels``,
    fails the job.
    """
    positions = label_positions(report.sparkSession, report.select(column) if labels is None else labels)
    n = positions.count()
    placed = report.join(positions, F.col(column) == F.col("_label"), "left")
    pos = F.coalesce(
        F.col("_pos"), F.raise_error(F.concat(F.lit("report label outside the columns: "), F.col(column).cast("string")))
    )
    cells = placed.groupBy(row).agg(
        F.sort_array(F.collect_list(F.struct(pos.alias("p"), F.when(F.col(value).isNull(), '""').otherwise(csv_field(F.col(value))).alias("t")))).alias("_c")
    )

    def piece(cell: Column, i: Column) -> Column:
        before = F.when(i == 0, F.lit(0)).otherwise(F.col("_c")[i - 1]["p"])
        gap = cell["p"] - before
        text = F.concat(F.repeat(F.lit(","), gap), cell["t"])
        repeated = F.raise_error(F.concat(F.lit("repeated report cell for label position "), cell["p"].cast("string")))
        return F.when(gap > 0, text).otherwise(repeated)

    last = F.element_at(F.col("_c"), -1)["p"]
    row_text = csv_field(F.date_format(row, "yyyy-MM-dd") if row == "date" else F.col(row))
    line = F.concat(row_text, F.array_join(F.transform("_c", piece), ""), F.repeat(F.lit(","), F.lit(n) - last))
    body = cells.select(
        F.lit(1).alias("_part"),
        F.col(row).cast("string").alias("_order"),
        line.alias("value"),
    )
    heads = F.sort_array(F.collect_list(F.struct("_pos", csv_field(F.col("_label")).alias("t"))))
    header = positions.agg(heads.alias("_h")).select(
        F.lit(0).alias("_part"),
        F.lit(None).cast("string").alias("_order"),
        F.array_join(F.concat(F.array(csv_field(F.lit(row_header))), F.col("_h.t")), ",").alias("value"),
    )
    return header.unionByName(body)


def publish_wide_csv(
    report: DataFrame,
    path: str,
    labels: DataFrame | Sequence[str] | None = None,
    row: str = "date",
    column: str = "location",
    value: str = "incidence",
    row_header: str = "date",
    cells_per_file: int = CELLS_PER_FILE,
) -> None:
    """Overwrite ``path`` with the report as CSV, rows in date order.

    It is one file unless it has more than ``cells_per_file`` cells.  Then whole
    rows fill one file after the other, in the order of the files' names, and
    each file starts with the header.
    """
    lines = wide_csv_lines(report, labels, row, column, value, row_header)
    sizes = report.groupBy(F.col(row).cast("string").alias("_row")).count()
    before = F.sum("count").over(Window.orderBy("_row")) - F.col("count")
    places = sizes.select("_row", F.floor(before / cells_per_file).cast("int").alias("_file"))
    files = sorted(r[0] for r in places.select("_file").distinct().collect())
    if len(files) > 1:
        own = (F.col("_part") == 1) & F.col("_order").eqNullSafe(F.col("_row"))
        every = F.array(*map(F.lit, files))
        placed = lines.join(places, own, "left").withColumn("_file", F.explode(F.when(F.col("_part") == 0, every).otherwise(F.array("_file"))))
        lines = placed.repartitionById(files[-1] + 1, "_file")
    else:
        lines = lines.repartition(1)
    lines.sortWithinPartitions("_part", "_order").select("value").write.mode("overwrite").text(path)


def publish_csv(df: DataFrame, path: str, order: Sequence[str]) -> None:
    """Overwrite ``path`` with a small table as one CSV file, in order."""
    (
        df.repartition(1)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_wide_report(
    spark: SparkSession,
    path: str,
    row_header: str = "date",
    column: str = "location",
    value: str = "incidence",
    ignore: Sequence[str] = ("id",),
) -> DataFrame:
    """A published wide report as long rows ``(location, date, value)``.

    Labels come from the file's own header, so those that differ only in case,
    or hold dots, quotes and line breaks, stay distinct.  Lines are split by
    position and matched to the labels as rows, whatever their number.  A cell
    written as ``""`` comes back as a NULL row, an absent one as no row, and
    text that is no number fails.  An ``id`` column, if present, is ignored.
    Several files under ``path`` must share one header.
    """
    day = r"(?:^|,)([0-9]{4}-[0-9]{2}-[0-9]{2})(?:,|$)"
    lines = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select("value", F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_line"))
    )
    # A label may hold line breaks: a header is all that is no line of a day.
    parts = F.sort_array(F.collect_list(F.struct("_line", "value")))
    heads = lines.where(~F.col("value").rlike(day)).groupBy("_file").agg(F.array_join(parts["value"], "\n").alias("_head"))
    heads = heads.select("_head").distinct()
    found = heads.count()
    if found != 1:
        raise ValueError(f"{path}: expected one shared header line, found {found}")
    fields = F.regexp_extract_all(F.concat(F.lit(","), "_head"), F.lit(r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'), 1)
    label = F.regexp_replace(F.regexp_replace("_field", r'(?s)^"(.*)"$', "$1"), '""', '"')
    labels = heads.select(F.posexplode(fields).alias("_at", "_field")).select("_at", label.alias(column))
    labels = labels.where(~F.col(column).isin("", row_header, *ignore))
    cells = lines.where(F.col("value").rlike(day)).select(
        F.to_date(F.regexp_extract("value", day, 1), "yyyy-MM-dd").alias("date"),
        F.posexplode(F.split("value", ",")).alias("_at", "_text"),
    )
    number = F.when(F.col("_text") != '""', F.col("_text")).cast("double")
    return cells.where(F.col("_text") != "").join(labels, "_at").select(column, "date", number.alias(value))
