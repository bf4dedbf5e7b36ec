"""Deterministic, hash-based dataset splits."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtable.functions.columns import case_when

TRAIN_TEST_WEIGHTS = {"train": 0.7, "test": 0.3}


def assign_splits(
    df: DataFrame, id_col: str, weights: Mapping[str, float], seed: int
) -> DataFrame:
    """Add a ``subset`` column assigning rows to the splits named in ``weights``, in proportion to their weights.

    Assignment uses a hash of the seed and the row id. ``randomSplit`` depends on partitioning, so a change in file
    layout or a recomputation can make it place the same row in more than one split.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("give at least one share, and only positive ones")
    scaled_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 11)
        / 2.0**53
        * sum(weights.values())
    )
    *split_names, last_split = weights
    conditions = {
        name: scaled_hash < bound
        for name, bound in zip(split_names, accumulate(weights.values()))
    }
    return df.withColumn("subset", case_when(conditions, default=last_split))
