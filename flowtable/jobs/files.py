"""Jobs that copy and profile directories of files. The output directory must not already exist."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable.plans.settings import overridden
from flowtable.plans.workspace import materialize, temporary_folder
from flowtable.sources.files import read_untyped_csv, write_table
from flowtable.sources.json_lines import filter_json_objects
from flowtable.sources.text import read_lines, write_lines


def copy_text(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Copy the lines of text files unchanged to a new directory, preserving duplicates."""
    write_lines(read_lines(spark, input_path), output_path)


def copy_csv(
    spark: SparkSession, input_path: str, output_path: str, num_columns: int
) -> None:
    """Copy the first ``num_columns`` fields of headerless CSV files to a new directory, without type conversion."""
    write_table(read_untyped_csv(spark, input_path, num_columns), output_path, "csv")


def describe_json_columns(spark: SparkSession, path: str) -> DataFrame:
    """Infer the schema of JSON files and list each ``column_name``, ``data_type`` and non-null count ``n_filled``.

    Only lines holding a single JSON object are included. The types, including nested ones, are those Spark infers
    for these lines. If the keys are dynamic and too numerous to become columns, use ``infer_member_types``.
    """
    # JSON keys are case-sensitive, but by default Spark rejects a schema with both 'name' and 'Name'.
    with temporary_folder(spark, "objects") as tmp_dir, overridden(
        spark, {"spark.sql.caseSensitive": "true"}
    ):
        write_lines(filter_json_objects(read_lines(spark, path)), tmp_dir)
        return materialize(
            _describe_columns(spark.read.json(tmp_dir, mode="DROPMALFORMED"))
        )


def _describe_columns(df: DataFrame) -> DataFrame:
    # Column names may contain dots and backticks, so reference the columns by position.
    positional_df = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    column_stats = [
        F.struct(F.lit(name), F.lit(data_type), F.count(alias))
        for (name, data_type), alias in zip(df.dtypes, positional_df.columns)
    ]
    stats_array = F.array(*column_stats).cast(
        "array<struct<column_name:string,data_type:string,n_filled:bigint>>"
    )
    return positional_df.select(stats_array.alias("columns")).select(
        F.inline("columns")
    )
