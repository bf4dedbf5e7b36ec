"""Payment files with the lines ``order,user,payment,product``."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable.functions.numbers import exact_sum
from flowtable.operators.ordering import add_row_numbers, get_top_n
from flowtable.plans.storage import Location
from flowtable.sources.records import RecordLayout
from flowtable.sources.text import read_lines, write_lines

PAYMENT_LAYOUT = RecordLayout(
    "order_id bigint, user_id bigint, payment bigint, product_id bigint",
    extra_fields=False,
)

_AMOUNT_ONLY_LAYOUT = RecordLayout(
    "order_id string, user_id string, payment bigint, product_id string",
    extra_fields=False,
)
_SORT_KEYS_LAYOUT = RecordLayout("first_key bigint, second_key bigint")


class PaymentLoadResult(NamedTuple):
    """The tables written by a load: typed ``payments``, and a ``quarantine`` of invalid lines with their status."""

    payments: DataFrame
    quarantine: DataFrame


def get_top_payments(spark: SparkSession, path: str, places: int) -> DataFrame:
    """Return the largest payments and their rank as ``place``. Lines need four fields and a numeric payment."""
    payments = _AMOUNT_ONLY_LAYOUT.parse(read_lines(spark, path)).select("payment")
    return get_top_n(payments, places, F.desc("payment"))


def secondary_sort(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write lines starting with two integers to a new directory, descending by both; return them with row numbers."""
    Location(spark, output_path).require_absent()
    parsed = _SORT_KEYS_LAYOUT.parse(read_lines(spark, input_path), keep_line=True)
    numbered = add_row_numbers(
        parsed.select("first_key", "second_key", "line"),
        F.desc("first_key"),
        F.desc("second_key"),
        "line",
    )
    write_lines(numbered, output_path)
    return numbered


def sort_payments(lines: DataFrame, sort_col: str, ascending: bool) -> DataFrame:
    """Add row numbers ordered by ``sort_col``, breaking ties by the other columns, ascending and in schema order."""
    payments = PAYMENT_LAYOUT.parse(lines.select("line"))
    if sort_col not in payments.columns:
        raise ValueError(
            f"the field must be one of {', '.join(payments.columns)}, not {sort_col!r}"
        )
    tiebreakers = [column for column in payments.columns if column != sort_col]
    return add_row_numbers(
        payments, F.asc(sort_col) if ascending else F.desc(sort_col), *tiebreakers
    )


def validate_and_load(lines: DataFrame, output_path: str) -> PaymentLoadResult:
    """Write valid lines as typed rows to ``output_path/table=payments``, the rest to ``output_path/table=quarantine``.

    A single job writes both partitions, so each line is parsed once and written to exactly one of them.
    """
    spark = lines.sparkSession
    Location(spark, output_path).require_absent()
    is_valid = F.col("status") == "ok"
    routed = PAYMENT_LAYOUT.check(lines).withColumns(
        {
            "line": F.when(~is_valid, F.col("line")),
            "table": F.when(is_valid, "payments").otherwise("quarantine"),
        }
    )
    routed.write.partitionBy("table").parquet(output_path)
    output_df = spark.read.schema(routed.schema).parquet(output_path)
    return PaymentLoadResult(
        payments=output_df.filter(F.col("table") == "payments").drop(
            "line", "status", "table"
        ),
        quarantine=output_df.filter(F.col("table") == "quarantine").select(
            *lines.columns, "status"
        ),
    )


def summarise_payments(lines: DataFrame) -> DataFrame:
    """Compute the count, exact total, minimum and maximum in three reports: per 'user', per 'product' and 'all'.

    Grouping sets compute all three with one scan and one shuffle, so there is no cached input to unpersist later.
    """
    payments = PAYMENT_LAYOUT.parse(lines.select("line"))
    report = (
        F.when(F.grouping("user_id") == 0, "user")
        .when(F.grouping("product_id") == 0, "product")
        .otherwise("all")
    )
    totals = payments.groupingSets(
        [["user_id"], ["product_id"], []], "user_id", "product_id"
    ).agg(
        report.alias("report"),
        F.count("*").alias("n"),
        exact_sum("payment").alias("total"),
        F.min("payment").alias("min_payment"),
        F.max("payment").alias("max_payment"),
    )
    group_key = F.coalesce("user_id", "product_id").alias("id")
    return totals.select(
        "report", group_key, "n", "total", "min_payment", "max_payment"
    )
