"""DuckDB SQL fragments shared by the queries' reference SQL statements."""

INTEGER_PATTERN = "[+-]?[0-9]{1,18}"
DECIMAL_PATTERN = r"[+-]?[0-9]{1,9}(\.[0-9]{1,9})?"


def fields(text: str, delimiter: str) -> str:
    """Return SQL that splits ``text`` on ``delimiter`` and drops trailing empty fields."""
    parts = f"string_split({text}, '{delimiter}')"
    last_non_empty = f"list_max(list_transform({parts}, lambda part, i: CASE WHEN part <> '' THEN i ELSE 0 END))"
    return f"CASE WHEN {text} = '' THEN [''] ELSE {parts}[1:{last_non_empty}] END"


def words(text: str) -> str:
    """Return SQL that splits ``text`` on single spaces."""
    return fields(text, " ")


def trim(text: str) -> str:
    """Return SQL that strips leading and trailing spaces and control characters from ``text``."""
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def number(text: str, sql_type: str = "BIGINT", pattern: str = INTEGER_PATTERN) -> str:
    """Return SQL that parses ``text`` as a number, yielding null for invalid input."""
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS {sql_type}) END"


def upper(text: str) -> str:
    """Return SQL that uppercases ``text``, expanding sharp s to 'SS' because DuckDB maps characters one-to-one."""
    return f"upper(replace({text}, 'ß', 'SS'))"


def interval_start(time_col: str, seconds: int) -> str:
    """Return SQL for the start of the epoch-aligned interval containing ``time_col``."""
    return f"time_bucket(INTERVAL {seconds} SECOND, {time_col}, TIMESTAMP '1970-01-01')"


def assign_windows(table: str, time_col: str, length: int, slide: int) -> str:
    """Return SQL that emits each row once per sliding window containing it; ``length`` and ``slide`` are in seconds."""
    return f"""(
        SELECT *, {interval_start(time_col, slide)} - to_seconds(back) AS window_start,
               window_start + to_seconds({length}) AS window_end
        FROM (SELECT *, unnest(range(0, {length}, {slide})) AS back FROM {table} WHERE {time_col} IS NOT NULL)
    )"""


def assign_micro_batches(table: str, num_batches: int) -> str:
    """Return SQL that adds each row's micro-batch index, ``delivery``, for a replay ordered by arrival time."""
    return f"""(
        SELECT *, epoch_us(arrival_time) - min(epoch_us(arrival_time)) OVER () AS elapsed,
               max(epoch_us(arrival_time)) OVER () - min(epoch_us(arrival_time)) OVER () + 1 AS span,
               elapsed * {num_batches} // span AS delivery
        FROM {table}
    )"""


MESSAGE_WORDS = f"(SELECT *, unnest({words('body')}) AS word FROM topic_messages)"

PAYMENT_FIELDS = f"""(
    SELECT line_id, line, len(f) AS width, {number("f[1]")} AS order_id, {number("f[2]")} AS user_id,
           {number("f[3]")} AS payment, {number("f[4]")} AS product_id,
           list_count([order_id, user_id, payment, product_id]) = 4 AS all_numeric
    FROM (SELECT *, {fields("line", ",")} AS f FROM payment_lines)
)"""

PAYMENTS = f"(SELECT order_id, user_id, payment, product_id FROM {PAYMENT_FIELDS} WHERE width = 4 AND all_numeric)"
