"""Read and write typed tables as Parquet, JSON or CSV directories, with the format selected by name."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from flowtable.functions.text import is_blank
from flowtable.plans.storage import Location
from flowtable.sources.text import escape_leading_bom, read_lines

FORMATS = ("parquet", "json", "csv")
WRITE_MODES = ("errorifexists", "append", "ignore")

# RFC 4180 quoting. Spark's defaults trim values and treat backslashes as escapes.
_CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+")?+[^,]*+'


def write_table(
    df: DataFrame, path: str, file_format: str, mode: str = "errorifexists"
) -> None:
    """Write a table directory whose values round-trip through :func:`read_table`. CSV files have no header.

    If the directory exists, ``mode`` decides whether to fail, 'append' or 'ignore' the write. Existing data is never
    overwritten. CSV cannot represent null rows in a single-column table because they would be blank lines.
    """
    _check_format(file_format)
    if mode not in WRITE_MODES:
        raise ValueError(
            f"the mode must be one of {', '.join(WRITE_MODES)}, not {mode!r}"
        )
    if mode == "errorifexists":
        Location(df.sparkSession, path).require_absent()
    options = {}
    if file_format == "csv":
        options = {**_CSV_DIALECT, "lineSep": "\n"}
        first_field = df.schema[0]
        if isinstance(first_field.dataType, StringType):
            df = df.withColumn(first_field.name, escape_leading_bom(df[0]))
    df.write.format(file_format).options(**options).mode(mode).save(path)


def read_table(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read a table directory, preserving whitespace, quotes, line breaks and the null/empty string distinction.

    Without ``schema``, Parquet uses its embedded schema, JSON is scanned to infer one, and CSV columns are strings.
    ``line_breaks`` enables multiline CSV, which reads each file in a single task, so disable it for very large files.
    """
    _check_format(file_format)
    options = {}
    if file_format == "csv":
        # Use a null sentinel that appears in no file, so only unquoted empty fields are read as null.
        options = {**_CSV_DIALECT, "nullValue": uuid.uuid4().hex}
        if line_breaks:
            options |= {"multiLine": "true", "lineSep": "\n"}
    return spark.read.load(path, file_format, schema, **options)


def read_untyped_csv(spark: SparkSession, path: str, num_columns: int) -> DataFrame:
    """Read headerless CSV with one record per line into string columns ``c0``, ``c1`` and so on.

    Empty and missing fields are null, fields beyond ``num_columns`` are dropped, and blank lines are skipped.
    """
    schema = ", ".join(f"c{index} string" for index in range(num_columns))
    # Drop extra fields before parsing, because the parser fails on lines with too many fields.
    truncated_line = F.regexp_extract(
        "line", rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD}){{0,{num_columns - 1}}}+", 0
    )
    lines_df = read_lines(spark, path).filter(~is_blank("line"))
    return lines_df.select(
        F.inline(F.array(F.from_csv(truncated_line, schema, _CSV_DIALECT)))
    )


def _check_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(
            f"the format must be one of {', '.join(FORMATS)}, not {file_format!r}"
        )
