"""Helpers for building test inputs and reading results, plus pure-Python reference implementations of text splitting."""

import io
import math
import re
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable.sources.generated import create_arrow_dataframe


def make_df(schema: str, rows, partitions: int = 3) -> DataFrame:
    """Create a DataFrame from ``rows`` and repartition it. Row order is not preserved."""
    return create_arrow_dataframe(SparkSession.active(), rows, schema).repartition(
        partitions
    )


def make_lines_df(lines) -> DataFrame:
    """Create a DataFrame with a zero-based ``line_id`` and a ``line`` column."""
    return make_df("line_id bigint, line string", enumerate(lines))


def read_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of an input table as row tuples, without using Spark."""
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def evaluate(data_type: str, values, expression: Column) -> list:
    """Evaluate an expression with ``values`` as column ``x`` and return the results in input order."""
    rows = (
        make_df(f"position int, x {data_type}", enumerate(values))
        .select("position", expression)
        .collect()
    )
    return [result for _, result in sorted(rows, key=lambda row: row[0])]


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset of tuples for order-insensitive comparison."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def _to_hashable(value):
    if isinstance(value, dict):
        return _to_hashable(list(value.values()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, with a tolerance for top-level floating-point columns."""

    def sort_rows(rows):
        def sort_key(row):
            floats = [value for value in row if isinstance(value, float)]
            return (
                repr([value for value in row if not isinstance(value, float)]),
                floats,
            )

        return sorted(to_multiset(rows).elements(), key=sort_key)

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def write_text_folder(folder: Path, *files: list[str]) -> str:
    """Write each list of lines to a new text file in ``folder``."""
    folder.mkdir(exist_ok=True)
    for lines in files:
        name = f"file-{len(list(folder.iterdir())):03}.txt"
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def read_part_files(folder: Path) -> dict[int, list[str]]:
    """Read the lines of each part file in a committed output folder, keyed by part number."""
    assert (folder / "_SUCCESS").exists()
    return {
        int(file.name.split("-")[1]): file.read_text(encoding="utf-8").split("\n")[:-1]
        for file in sorted(folder.glob("part-*"))
    }


def read_output_lines(folder: Path) -> list[str]:
    return [line for lines in read_part_files(folder).values() for line in lines]


def max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def reference_fields(text: str, delimiter: str) -> list[str]:
    fields = text.split(delimiter)
    while text and fields and not fields[-1]:
        fields.pop()
    return fields


def reference_words(text: str | None) -> list[str]:
    return [] if text is None else reference_fields(text, " ")


def reference_tokens(text: str) -> list[str]:
    return reference_words(re.sub("[\t-\r]", " ", text.lower()))


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate losing all executors by dropping every cached block and all shuffle output."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    shuffle_statuses = spark_env.mapOutputTracker().shuffleStatuses().valuesIterator()
    while shuffle_statuses.hasNext():
        shuffle_statuses.next().removeOutputsOnExecutor(spark_env.executorId())
