"""Skew-resistant equi-joins.

If the right side is within the session's broadcast threshold, Spark broadcasts it and skew does not matter. Otherwise
a sampling job detects hot keys. Their rows are salted across many tasks, and the matching rows from the other side are
replicated for each salt. Adaptive query execution (AQE) also handles skewed joins, but not next to an aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtable.plans.sizing import fits_broadcast
from flowtable.plans.skew import HotKeys


def join_by_key(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys``, supporting many-to-many matches and hot keys on either side."""
    if fits_broadcast(right) or fits_broadcast(left):
        return left.join(right, list(keys))
    casts = _get_join_key_casts(left, right, keys)
    left = left.withColumns(casts)
    right = right.withColumns(casts)
    left_hot_keys = HotKeys.find(left, keys, "_left_salt")
    right_hot_keys = HotKeys.find(right, keys, "_right_salt")
    left = right_hot_keys.replicate(left_hot_keys.scatter(left))
    right = left_hot_keys.replicate(right_hot_keys.scatter(right))
    salt_cols = [*left_hot_keys.salt_columns, *right_hot_keys.salt_columns]
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Enrich ``df`` from ``lookup_df``, which must have one row per key. ``how='inner'`` drops unmatched rows.

    If ``df`` is expensive to compute, pass a cheaper DataFrame with the same keys as ``keys_from`` to sample instead.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, list(keys), how)
    casts = _get_join_key_casts(df, lookup_df, keys)
    hot_keys = HotKeys.find((keys_from or df).withColumns(casts), keys)
    df = hot_keys.scatter(df.withColumns(casts))
    lookup_df = hot_keys.replicate(lookup_df.withColumns(casts))
    return df.join(lookup_df, [*keys, *hot_keys.salt_columns], how).drop(
        *hot_keys.salt_columns
    )


def _get_join_key_casts(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> dict[str, Column]:
    """Return expressions that cast each join key to the common type of both sides.

    Hot keys are identified by hash, and equal numbers of different types hash differently.
    """
    common_schema = left.select(*keys).union(right.select(*keys)).schema
    return {
        field.name: F.col(field.name).cast(field.dataType) for field in common_schema
    }
