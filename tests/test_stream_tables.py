"""Tests for the sink tables that streaming jobs write to."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from flowtable.functions.clock import from_epoch_micros
from flowtable.streaming.sinks import SnapshotTable, UpsertTable
from flowtable.streaming.timelines import TieredTimeTable
from tests.helpers import to_multiset, make_df, get_query_plan


def list_stored_micro_batches(table_dir) -> list[int]:
    return sorted(
        int(batch_dir.name.partition("=")[2])
        for batch_dir in table_dir.glob("*/_delivery=*")
    )


def make_timestamped_df(spark, timestamps: range):
    return spark.range(timestamps.start, timestamps.stop, numPartitions=1).withColumn(
        "at", from_epoch_micros(F.col("id"))
    )


def test_snapshot_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(LookupError):
        table.read()
    table.replace(spark.range(1), 0)
    with pytest.raises(SparkRuntimeException):
        table.replace(spark.range(4).filter(F.assert_true(F.col("id") < 3).isNull()), 1)
    assert table.read().count() == 1
    table.replace(spark.range(2), 1)
    SnapshotTable(spark, str(tmp_path)).replace(spark.range(3), 1)
    assert (table.read().count(), table.read(before=1).count()) == (2, 1)


def test_old_snapshots_are_deleted_across_restarts(spark, tmp_path):
    for batch_id in range(6):
        SnapshotTable(spark, str(tmp_path), grace=1).replace(
            spark.range(batch_id), batch_id
        )
    assert list_stored_micro_batches(tmp_path) == [4, 5]
    assert SnapshotTable(spark, str(tmp_path)).read().count() == 5


def test_snapshots_from_another_process_are_never_deleted(
    spark, tmp_path, monkeypatch, caplog
):
    SnapshotTable(spark, str(tmp_path)).replace(spark.range(1), 0)
    monkeypatch.setattr("flowtable.streaming.deliveries._made_here", set())
    table = SnapshotTable(spark, str(tmp_path), grace=1)
    with caplog.at_level("INFO", "flowtable"):
        for batch_id in range(1, 5):
            table.replace(spark.range(batch_id), batch_id)
    assert (
        list_stored_micro_batches(tmp_path) == [0, 3, 4]
        and caplog.text.count("superseded") == 1
    )
    assert table.read().count() == 4


def test_key_lookup_filters_rows_before_shuffle(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    table.upsert(make_df("key string, value int", [("a", 1), ("b", 1), (None, 1)]), 0)
    table.upsert(make_df("key string, value int", [("b", 2), (None, 2)]), 1)
    matched_df = table.read(keys=make_df("key string", zip([None, "a", "new"])))
    plan = get_query_plan(matched_df)
    assert plan.rindex("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
    assert to_multiset(matched_df) == to_multiset([("a", 1), (None, 2)])


def test_upserts_and_deletes_persist_across_snapshots(spark, tmp_path):
    table, expected = UpsertTable(spark, str(tmp_path), ["key"], snapshot_every=2), {}
    micro_batches = [
        {"a": 1, None: 1},
        {"b": None},
        {"a": -1},
        {None: 2, "c": -1},
        {"a": 3},
        {},
        {"b": -1},
    ]
    for batch_id, changes in enumerate(micro_batches):
        table.upsert(
            make_df("key string, value int", changes.items()),
            batch_id,
            remove_if=F.col("value") < 0,
        )
        expected = {
            key: value for key, value in (expected | changes).items() if value != -1
        }
        assert to_multiset(table.read()) == to_multiset(expected.items())
    assert list_stored_micro_batches(tmp_path) == [4, 5, 6]


def test_tiered_table_compaction_does_not_lose_or_duplicate_rows(spark, tmp_path):
    micro_batches = [
        range(0, 6),
        range(5, 7),
        range(0),
        range(0),
        range(7, 9),
        range(1, 2),
        range(9, 10),
        range(4, 5),
    ]
    for batch_id, timestamps in enumerate(micro_batches):
        # Replay each micro-batch after a restart to simulate failure recovery.
        for _ in range(2):
            table = TieredTimeTable(spark, str(tmp_path), "at", merge_every=2)
            assert table.add(make_timestamped_df(spark, timestamps), batch_id) == (
                (timestamps[0], timestamps[-1]) if timestamps else None
            )
        expected = [
            (timestamp,)
            for batch in micro_batches[: batch_id + 1]
            for timestamp in batch
            if timestamp >= 4
        ]
        assert to_multiset(
            table.read(since=4, before=batch_id + 1).select("id")
        ) == to_multiset(expected)
    assert (
        list_stored_micro_batches(tmp_path / "merged"),
        list_stored_micro_batches(tmp_path),
    ) == ([3, 5], [6, 7])
    assert not any(
        "/merged/" in path for path in table.read(since=9, before=8).inputFiles()
    )


def test_micro_batches_from_another_process_are_compacted_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    for batch_id in range(5):
        monkeypatch.setattr("flowtable.streaming.deliveries._made_here", set())
        table = TieredTimeTable(spark, str(tmp_path), "at", merge_every=2)
        table.add(make_timestamped_df(spark, range(batch_id, batch_id + 1)), batch_id)
    assert list_stored_micro_batches(tmp_path) == [0, 1, 2, 3, 4]
    assert to_multiset(table.read(since=0, before=5).select("id")) == to_multiset(
        zip(range(5))
    )
