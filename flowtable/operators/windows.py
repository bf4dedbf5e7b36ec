"""Epoch-aligned sliding windows using pane-based aggregation.

The pane length is the greatest common divisor of the window length and slide, so each window consists of whole panes.
Pre-aggregating by pane and then assigning the partial results to windows processes each row only once, regardless of
how many windows contain it.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtable.functions.clock import to_interval, to_interval_string, to_micros


def interval_start(time_col: str, length: timedelta) -> Column:
    """Return the start of a timestamp's epoch-aligned tumbling window. Selecting it drops null-timestamp rows."""
    return F.window(time_col, to_interval_string(length))["start"]


def get_pane_length(length: timedelta, slide: timedelta) -> timedelta:
    """Return the pane length: the greatest common divisor of ``length`` and ``slide``."""
    if not timedelta(0) < slide <= length:
        raise ValueError("need 0 < slide <= length")
    return timedelta(microseconds=math.gcd(to_micros(length), to_micros(slide)))


def assign_windows(
    df: DataFrame, time_col: str, length: timedelta, slide: timedelta
) -> DataFrame:
    """Emit one row per window containing the timestamp, replacing ``time_col`` with ``window_start``/``window_end``.

    Unlike a sliding ``window``, this preserves the input partitioning, so grouping by window needs no extra shuffle.
    """
    other_cols = [column for column in df.columns if column != time_col]
    earliest_start = F.col(time_col) - to_interval(length - timedelta(microseconds=1))
    window_starts = F.explode(
        F.sequence("_latest", earliest_start, -to_interval(slide))
    )
    windowed_df = df.withColumn("_latest", interval_start(time_col, slide)).withColumn(
        "window_start", window_starts
    )
    return windowed_df.select(
        "window_start",
        (F.col("window_start") + to_interval(length)).alias("window_end"),
        *other_cols
    )
