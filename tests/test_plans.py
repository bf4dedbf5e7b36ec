"""Tests for scratch storage, result reuse and recovery from executor loss."""

from pathlib import Path

import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F

from flowtable.operators.ordering import add_row_numbers
from flowtable.plans import workspace
from flowtable.plans.reuse import cached, compute_once
from flowtable.plans.settings import overridden, get_unset_defaults
from flowtable.plans.sizing import fits_broadcast, repartition_small_input, task_count
from flowtable.plans.skew import HotKeys
from tests.helpers import (
    to_multiset,
    max_partition_fraction,
    simulate_executor_loss,
    get_query_plan,
)


def test_workspace_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in workspace.materialize(spark.range(3)).inputFiles()
    )
    workspace.checkpoint(spark.range(3))
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_temporary_folder_is_removed_on_error_without_affecting_siblings(spark):
    retained_df = workspace.materialize(spark.range(3))
    with pytest.raises(ZeroDivisionError), workspace.temporary_folder(
        spark, "test"
    ) as temp_dir:
        workspace.materialize(spark.range(3), temp_dir)
        raise ZeroDivisionError
    assert not Path(temp_dir).exists() and retained_df.count() == 3


def test_cached_unpersists_on_exit_unless_already_cached(spark):
    df = spark.range(7)
    with cached(df, StorageLevel.DISK_ONLY):
        with cached(df):
            pass
        assert df.storageLevel == StorageLevel.DISK_ONLY
    assert df.storageLevel == StorageLevel.NONE


def test_compute_once_prevents_inlining_into_filters(spark):
    df = compute_once(
        spark.range(4),
        digest=F.when(F.col("id") > 0, F.md5(F.col("id").cast("string"))),
    )
    assert df.filter("digest is null").count() == 1
    assert get_query_plan(df.filter("digest > '1' and digest < 'f'")).count("md5(") == 1


def test_input_size_determines_broadcast_and_task_count(spark, setting):
    setting("spark.sql.shuffle.partitions", "1000")
    small_df = spark.range(100)
    large_df = spark.range(2**27)
    assert fits_broadcast(small_df) and not fits_broadcast(large_df)
    assert task_count(small_df) == spark.sparkContext.defaultParallelism
    assert [task_count(large_df, growth_factor) for growth_factor in (1, 12, 100)] == [
        32,
        384,
        1000,
    ]


def test_only_small_input_is_repartitioned_to_default_parallelism(spark):
    tiny_df, small_df, large_df = (
        spark.range(num_rows, numPartitions=1) for num_rows in (100, 2**18, 2**27)
    )
    assert (
        repartition_small_input(tiny_df) is tiny_df
        and repartition_small_input(large_df) is large_df
    )
    assert (
        max_partition_fraction(repartition_small_input(small_df))
        == 1 / spark.sparkContext.defaultParallelism
    )


def test_overridden_config_is_restored_on_error(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    assert get_unset_defaults(spark, overrides) == {
        "spark.sql.adaptive.enabled": "false"
    }
    with pytest.raises(ZeroDivisionError), overridden(spark, overrides):
        assert {name: spark.conf.get(name) for name in overrides} == overrides
        raise ZeroDivisionError
    assert [spark.conf.get(name, None) for name in overrides] == ["8", None]


def test_uniformly_distributed_keys_are_not_salted(spark):
    df = spark.range(100_000)
    hot_keys = HotKeys.find(df, ["id"])
    assert hot_keys.scatter(df) is df and hot_keys.replicate(df) is df


def test_row_numbers_for_ties_are_stable_after_executor_loss(spark):
    numbered_df = add_row_numbers(
        spark.range(5_000).repartition(7).withColumn("tied", F.col("id") % 2), "tied"
    )
    rows_before_loss = to_multiset(numbered_df)
    simulate_executor_loss(spark)
    assert to_multiset(numbered_df.select("*")) == rows_before_loss
