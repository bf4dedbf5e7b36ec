"""Test the built-in queries against their reference SQL and check their query plans."""

import re
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pytest

from flowtable.queries.catalogue import get_all_queries, get_reference_sql
from tests.helpers import (
    assert_same_rows,
    to_multiset,
    reference_words,
    get_query_plan,
    read_rows,
)

QUERIES = get_all_queries()


@pytest.fixture(scope="session")
def database(tables):
    with duckdb.connect() as connection:
        for file in Path(tables).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        yield connection


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_reference_sql(query)]
)
def test_query_matches_reference_sql(spark, tables, database, name):
    result_df = QUERIES[name](spark, tables)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(result_df)
    )
    actual = database.from_arrow(result_df.toArrow())
    expected = database.sql(get_reference_sql(QUERIES[name]))
    assert list(zip(actual.columns, actual.types)) == list(
        zip(expected.columns, expected.types)
    )
    rows = actual.fetchall()
    assert rows
    assert_same_rows(rows, expected.fetchall())
    assert not spark.streams.active


def test_frequent_words_are_within_error_bounds(spark, tables):
    counts = Counter(
        word
        for body, in read_rows(tables, "topic_messages", "body")
        for word in reference_words(body)
    )
    estimates = dict(QUERIES["approx_frequent_words"](spark, tables).collect())
    total = counts.total()
    assert {
        word for word, n in counts.items() if n >= 0.005 * total
    } <= estimates.keys()
    assert all(
        counts[word] >= 0.004 * total and abs(n - counts[word]) <= 0.001 * total
        for word, n in estimates.items()
    )


def test_late_window_counts_are_bounded_and_independent_of_parallelism(
    spark, sample, setting, monkeypatch
):
    setting("spark.flowtable.replay.deliveries", "4")
    results = []
    for num_partitions in (1, 3):
        monkeypatch.setattr(
            "flowtable.streaming.control._LEAST_INPUT_BYTES_PER_PARTITION", 1
        )
        monkeypatch.setattr(
            "flowtable.streaming.control.task_count",
            lambda _, count=num_partitions: count,
        )
        rows = QUERIES["stream_update_late_windows"](spark, sample).collect()
        results.append(
            Counter({(row.window_start, row.sender_id): row.n for row in rows})
        )

    messages = [
        row
        for row in read_rows(
            sample, "topic_messages", "arrival_time", "event_time", "sender_id"
        )
        if row[1]
    ]
    on_time_counts = Counter()
    total_counts = Counter()
    slide = timedelta(minutes=5)
    for arrival, event, sender in messages:
        window_start = event - (event - datetime(1970, 1, 1)) % slide
        windows = [(window_start, sender), (window_start - slide, sender)]
        total_counts.update(windows)
        if (
            max(
                other_event
                for other_arrival, other_event, _ in messages
                if other_arrival <= arrival
            )
            - event
            < 2 * slide
        ):
            on_time_counts.update(windows)
    assert (
        on_time_counts <= results[0] <= total_counts
        and results[0] == results[1] != total_counts
    )


def test_inferred_column_non_null_counts_do_not_exceed_profile_count(spark, tables):
    non_null_counts = {
        row.column_name: row.n_filled
        for row in QUERIES["profiles_inferred_columns"](spark, tables).collect()
    }
    schema_rows = QUERIES["profiles_infer_schema"](spark, tables).collect()
    assert non_null_counts.keys() <= {row[0] for row in schema_rows}
    assert (
        0
        < max(non_null_counts.values())
        <= QUERIES["profiles_next_age"](spark, tables).count()
    )


def test_reducers_with_native_aggregates_run_in_jvm(spark, sample):
    assert "MapInArrow" not in get_query_plan(QUERIES["reduce_by_key"](spark, sample))
    assert "MapInArrow" in get_query_plan(
        QUERIES["ordered_reduce_by_rule"](spark, sample)
    )


def test_split_points_are_within_error_bounds(spark, tables, database):
    numbers = [
        number
        for _, number in database.sql(
            get_reference_sql(QUERIES["merge_sort_numbered"])
        ).fetchall()
    ]
    split_points = dict(QUERIES["approx_sort_split_points"](spark, tables).collect())
    assert sorted(split_points) == [1, 2, 3, 4] and set(split_points.values()) <= set(
        numbers
    )
    for cut_no, boundary in split_points.items():
        assert sum(number < boundary for number in numbers) <= (
            cut_no / 5 + 0.01
        ) * len(numbers)
        assert sum(number <= boundary for number in numbers) >= (
            cut_no / 5 - 0.01
        ) * len(numbers)


def test_hash_repartition_colocates_rows_by_sender(spark, tables):
    sender_counts = Counter(
        sender for sender, in read_rows(tables, "topic_messages", "sender_id")
    )
    distribution_df = QUERIES["hash_repartition"](spark, tables).filter(
        "partition_no between 0 and 7"
    )
    assert to_multiset(distribution_df.drop("partition_no")) == to_multiset(
        sender_counts.items()
    )


def test_rebalanced_partitions_are_evenly_sized(spark, tables):
    sizes = dict(QUERIES["rebalance_partition_profile"](spark, tables).collect())
    assert (
        sorted(sizes) == list(range(10))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert sum(sizes.values()) == len(read_rows(tables, "rating_lines", "line"))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("word_list_edits", 0),
        ("device_map_update", 0),
        ("json_line_classify", 0),
        ("tfidf_hashed", 0),
        ("word_count", 1),
        ("reduce_by_key", 1),
        ("cogroup_user_activity", 1),
        ("payment_reports_shared_input", 1),
    ],
)
def test_query_has_expected_shuffle_count(spark, sample, name, shuffles):
    assert (
        len(re.findall(r"\bExchange ", get_query_plan(QUERIES[name](spark, sample))))
        == shuffles
    )


@pytest.mark.parametrize(
    ("name", "pushed", "columns"),
    [
        (
            "filter_lines_containing",
            "StringContains(body,Spark)",
            "message_id:bigint,body:string",
        ),
        (
            "profiles_count_by_age",
            "EqualTo(folder,profiles)",
            "folder:string,line:string",
        ),
        (
            "mean_by_key_truncated",
            "IsNotNull(pair_value)",
            "pair_key:string,pair_value:int",
        ),
        ("payment_reports_shared_input", "", "line:string"),
    ],
)
def test_query_scans_once_with_predicate_pushdown_and_column_pruning(
    spark, sample, name, pushed, columns
):
    plan = get_query_plan(QUERIES[name](spark, sample), "formatted")
    assert pushed in plan and re.findall("ReadSchema: struct<(.*)>", plan) == [columns]


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
