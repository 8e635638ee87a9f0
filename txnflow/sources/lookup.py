"""The merchant-division status CSV, read from its raw lines.

Each line is split into fields by commas. A field that starts with a double
quote runs to the matching closing quote and may hold commas; a doubled
quote inside stands for one quote, and the enclosing quotes are removed.
All other text, spaces included, is kept, and an empty field is empty text.
Line 1 of each file is the header. Empty lines give no row; lines with a
field count other than three are set aside with ``bad_field_count``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.sources.topic import read_table

LOOKUP_COLUMNS = ["Id", "Status", "Description"]
BAD_FIELD_COUNT = "bad_field_count"

# A comma and the CSV field behind it: a quoted field (doubled quotes inside)
# or any run of non-comma characters.
CSV_FIELD = r',("(?:[^"]|"")*+"|[^,]*+)'


def unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_csv_line(text: Column) -> Column:
    """The fields of one CSV line, quotes resolved."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(CSV_FIELD), 1), unquote)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their fields; the header and empty lines are dropped.

    Adds ``fields`` (array of text) and ``reason`` (NULL for three fields).
    """
    data = lines.filter((F.col("line_no") != 1) & (F.col("text") != ""))
    with_fields = data.withColumn("fields", split_csv_line(F.col("text")))
    return with_fields.withColumn(
        "reason", F.when(F.size("fields") != 3, F.lit(BAD_FIELD_COUNT))
    )


def judged_rows(lines: DataFrame) -> DataFrame:
    """Rows ``file_path, line_no, Id, Status, Description``, all text, with the
    line and the ``reason`` why it is none."""
    fields = [F.get("fields", F.lit(i)).alias(name) for i, name in enumerate(LOOKUP_COLUMNS)]
    return parse_lines(lines).select("file_path", "line_no", *fields, "text", "reason")


def lookup_rows(lines: DataFrame) -> DataFrame:
    """The lines that are lookup rows."""
    return judged_rows(lines).filter(F.col("reason").isNull()).drop("text", "reason")


def read_lookup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lines; copies of one (file_path, line_no) count once."""
    return read_table(spark, tables_dir, "lookup_lines").dropDuplicates(["file_path", "line_no"])
