"""Ranking, sorting, validating and aggregating payment lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable.jobs import payments
from flowtable.operators.pairs import key_by
from flowtable.plans.workspace import new_scratch_path
from flowtable.queries import sql_fragments as sql
from flowtable.queries.tables import export_text_files, load


def top_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five largest payments in the files."""
    return payments.get_top_payments(
        spark, export_text_files(load(spark, sf_dir, "payment_lines")), places=5
    )


TOP_PAYMENTS_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY payment DESC) AS INT) AS place, payment
    FROM {sql.PAYMENT_FIELDS} WHERE width = 4 AND payment IS NOT NULL QUALIFY place <= 5
"""


def secondary_sort_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sort the lines descending by their first two integer fields, and write them to a text folder."""
    input_path = export_text_files(load(spark, sf_dir, "payment_lines"))
    return payments.secondary_sort(spark, input_path, new_scratch_path(spark, "sorted"))


SECONDARY_SORT_LINES_SQL = f"""
    SELECT row_number() OVER (ORDER BY order_id DESC, user_id DESC, line) AS row_no,
           order_id AS first_key, user_id AS second_key, line
    FROM {sql.PAYMENT_FIELDS} WHERE order_id IS NOT NULL AND user_id IS NOT NULL
"""


def sort_by_fourth_field(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sort the payments by product ID descending and assign row numbers."""
    return payments.sort_payments(
        load(spark, sf_dir, "payment_lines"), "product_id", ascending=False
    )


SORT_BY_FOURTH_FIELD_SQL = f"""
    SELECT row_number() OVER (ORDER BY product_id DESC, order_id, user_id, payment) AS row_no, * FROM {sql.PAYMENTS}
"""


def key_payments_by_user(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert payments to pairs with the user ID as the key and the whole record as the value."""
    return key_by(
        payments.PAYMENT_LAYOUT.parse(load(spark, sf_dir, "payment_lines", "line")),
        "user_id",
    )


KEY_PAYMENTS_BY_USER_SQL = f"""
    SELECT user_id AS key, struct_pack(order_id, user_id, payment, product_id) AS value FROM {sql.PAYMENTS}
"""


def payments_validate_and_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load valid lines into a typed table, quarantine invalid ones, and report each line's validation status."""
    lines = load(spark, sf_dir, "payment_lines", "line_id", "line")
    load_result = payments.validate_and_load(lines, new_scratch_path(spark, "payments"))
    valid_df = load_result.payments.withColumn("status", F.lit("ok"))
    return load_result.quarantine.select("line_id", "status").unionByName(
        valid_df, allowMissingColumns=True
    )


PAYMENTS_VALIDATE_AND_LOAD_SQL = f"""
    SELECT line_id,
           CASE WHEN {sql.trim("line")} = '' THEN 'blank' WHEN width <> 4 THEN 'field_count'
                WHEN NOT all_numeric THEN 'bad_number' ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN order_id END AS order_id,
           CASE WHEN status = 'ok' THEN user_id END AS user_id,
           CASE WHEN status = 'ok' THEN payment END AS payment,
           CASE WHEN status = 'ok' THEN product_id END AS product_id
    FROM {sql.PAYMENT_FIELDS}
"""


def payment_reports_shared_input(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate payments per user, per product and overall in a single pass over the lines."""
    return payments.summarise_payments(load(spark, sf_dir, "payment_lines"))


PAYMENT_REPORTS_SHARED_INPUT_SQL = f"""
    WITH payments AS {sql.PAYMENTS}
    SELECT report, id, count(*) AS n, sum(payment)::DECIMAL(38, 0) AS total,
           min(payment) AS min_payment, max(payment) AS max_payment
    FROM (
        SELECT 'user' AS report, user_id AS id, payment FROM payments
        UNION ALL SELECT 'product', product_id, payment FROM payments
        UNION ALL SELECT 'all', NULL, payment FROM payments
    )
    GROUP BY report, id
"""
