"""Tests for splitting, indexing, classification and evaluation on the flower dataset."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from flowtable.ml.split import assign_splits
from tests.helpers import to_multiset


def ranked_features(flowers: pd.DataFrame) -> np.ndarray:
    features = np.array(flowers["features"].tolist())
    for column in features.T:
        distinct_values = sorted(set(column), key=lambda value: (value != 0, value))
        if len(distinct_values) <= 20:
            column[:] = [distinct_values.index(value) for value in column]
    return features


def accuracy(predictions: pd.DataFrame) -> float:
    return (predictions["label"] == predictions["predicted"]).mean()


def test_split_proportions_hold_across_table_slices(spark):
    weights = {"train": 7, "tune": 1, "test": 2}
    split_pdf = assign_splits(spark.range(30_000), "id", weights, seed=1).toPandas()
    for slice_pdf in (
        split_pdf,
        split_pdf[split_pdf["id"] % 10 == 0],
        split_pdf[split_pdf["id"] < 1_000],
    ):
        for name, count in slice_pdf["subset"].value_counts().items():
            assert abs(count - len(slice_pdf) * weights[name] / 10) <= 2 * math.sqrt(
                len(slice_pdf)
            )


def test_split_depends_on_seed_not_row_order_or_partitioning(spark):
    def collect_splits(df, seed: int) -> Counter:
        return to_multiset(assign_splits(df, "id", {"train": 0.7, "test": 0.3}, seed))

    df = spark.range(500)
    assert (
        collect_splits(df, 1)
        == collect_splits(df.orderBy(F.desc("id")).repartition(3), 1)
        != collect_splits(df, 2)
    )
