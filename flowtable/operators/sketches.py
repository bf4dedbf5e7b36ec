"""Single-pass approximate aggregations with bounded memory.

Each task summarises its rows in a fixed-size sketch. Sketches are merged in two stages, first in groups and then
globally, so no single task has to read a sketch from every input partition.
"""

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

_SKETCHES_PER_MERGE = 256
# A KLL sketch of this size has a normalised rank error of about 0.04%.
_QUANTILE_SKETCH_SIZE = 8_192
# Caps the sketch size so that low frequency thresholds do not exhaust task memory.
_MAX_TRACKED_VALUES = 1_000_000


def estimate_quantiles(df: DataFrame, column: str, pieces: int) -> DataFrame:
    """Estimate the quantiles (``cut_no``, ``boundary``) that split an integer column into ``pieces`` equal-count bins.

    Each boundary is an actual value from the column. ``percentile_approx`` cannot guarantee this, as it rounds
    integers with more than 15 digits. Returns no rows if there are no non-null values.
    """
    if pieces < 2:
        raise ValueError("cutting takes at least two pieces")
    partial_df = _group_for_sketch_merge(df, F.col(column).cast("long")).agg(
        F.kll_sketch_agg_bigint("value", _QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    merged_df = partial_df.agg(
        F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    ranks = F.lit([index / pieces for index in range(1, pieces)])
    boundaries = F.when(
        F.kll_sketch_get_n_bigint("sketch") > 0,
        F.kll_sketch_get_quantile_bigint("sketch", ranks),
    )
    quantiles_df = merged_df.select(F.posexplode(boundaries).alias("index", "boundary"))
    return quantiles_df.select((F.col("index") + 1).alias("cut_no"), "boundary")


def find_frequent_values(
    df: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Return the values with a relative frequency of at least ``share``, each with an ``estimate`` of its count.

    No value below ``share - error`` is reported, and estimates are accurate to within ``error`` times the row count.
    Both bounds are guaranteed: a Misra-Gries sketch with k counters has an error below 3.5 / k. Nulls are ignored.
    """
    if not 0 < error < share <= 1:
        raise ValueError("need 0 < error < share <= 1")
    num_counters = math.ceil(10 / error)
    if num_counters > _MAX_TRACKED_VALUES:
        raise ValueError("this error is too small for a sketch; count exactly instead")
    partial_df = _group_for_sketch_merge(df, F.col(column)).agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("value"), F.lit(num_counters)
        ).alias("sketch"),
        F.count("*").alias("n"),
    )
    # Group by a constant so that empty tasks emit nothing; approx_top_k_combine fails on empty input.
    merged_df = partial_df.groupBy(F.lit("all")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
        ).alias("sketch"),
        F.sum("n").alias("n"),
    )
    max_candidates = min(num_counters, math.ceil(1 / (share - error)))
    candidates_df = merged_df.select(
        "n",
        F.inline(
            F.call_function(
                "approx_top_k_estimate", F.col("sketch"), F.lit(max_candidates)
            )
        ),
    )
    frequent_df = candidates_df.filter(
        F.col("count") >= F.col("n") * (share - error / 2)
    )
    return frequent_df.select(
        F.col("item").alias(column), F.col("count").alias("estimate")
    )


def _group_for_sketch_merge(df: DataFrame, value: Column) -> GroupedData:
    group_id = F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE)
    return (
        df.filter(value.isNotNull())
        .select(group_id.alias("group"), value.alias("value"))
        .groupBy("group")
    )
