"""Tests for streaming jobs, covering micro-batch boundaries, out-of-order data, restarts and replays.

All messages are synthetic, and some lines are deliberately malformed.
"""

import os
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial
from itertools import chain
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable.functions.text import words
from flowtable.jobs import messages, movies, numbers, profiles
from flowtable.ml.text_classifier import TextClassifier
from flowtable.operators import pairs
from flowtable.operators.folding import Fold
from flowtable.operators.partitioning import repartition_round_robin
from flowtable.queries.tables import SCHEMAS
from flowtable.streaming import sources
from flowtable.streaming.batches import Measure, reduce_batches, reduce_windows
from flowtable.streaming.control import Run, StartJob, StreamingJob
from flowtable.streaming.event_time import separate_late_rows
from flowtable.streaming.joins import interval_join
from flowtable.streaming.queue import DatasetQueue, replay
from flowtable.streaming.sinks import SnapshotTable, append_rows
from flowtable.streaming.state import (
    read_current_counts,
    fold_state_by_key,
    update_state_by_key,
)
from tests.helpers import to_multiset, make_df, reference_words, write_text_folder
from tests.odd_tables import START

TEN_SECONDS = timedelta(seconds=10)
FIVE_MINUTES = timedelta(minutes=5)
TEN_MINUTES = timedelta(minutes=10)


def timestamp_at(seconds: float | None) -> datetime | None:
    return None if seconds is None else START + timedelta(seconds=seconds)


def message(
    arrival: float,
    body: str | None = "a",
    *,
    id=0,
    topic="requests",
    thread=1,
    sender=1,
    event=None,
) -> tuple:
    return id, topic, thread, sender, timestamp_at(event), timestamp_at(arrival), body


class RestartingJobRunner:
    """Test harness that restarts a streaming job before every micro-batch."""

    def __init__(
        self, folder: Path, start: StartJob, schema: str = SCHEMAS["topic_messages"]
    ):
        self.run = Run(str(folder / "run"))
        self.job: StreamingJob | None = None
        self._queue = DatasetQueue(SparkSession.active(), str(folder / "queue"), schema)
        self._start, self._schema = start, schema

    def deliver(self, *micro_batches: list[tuple]) -> DataFrame:
        for rows in micro_batches:
            self._queue.put(make_df(self._schema, rows, partitions=1))
            self.resume()
        return self.job.result()

    def resume(self) -> None:
        with self._start(self._queue.stream(), self.run) as self.job:
            self.job.wait()

    def replay_last_delivery(self) -> None:
        """Replay the last micro-batch, simulating a failure between the output write and the checkpoint commit."""
        commits_dir = Path(self.run.path("checkpoint/commits"))
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()
        self.resume()


@pytest.fixture(autouse=True)
def few_state_partitions(setting):
    setting("spark.sql.shuffle.partitions", "2")


# The second micro-batch continues a batch interval, the third is empty, and the fourth has late rows for the earliest intervals.
OUT_OF_ORDER_BATCHES = [
    [
        message(0, "a b"),
        message(9.999999, "b  b "),
        message(10, "a"),
        message(31, "c a"),
    ],
    [message(35, "c c"), message(39, None), message(70, "")],
    [],
    [message(-1, "z"), message(5, "a a a")],
]


def send_out_of_order_batches(runner: RestartingJobRunner) -> DataFrame:
    runner.deliver(*OUT_OF_ORDER_BATCHES[:2])
    runner.replay_last_delivery()
    return runner.deliver(*OUT_OF_ORDER_BATCHES[2:])


def count_words_between(start: int, end: int) -> Counter:
    bodies = [
        body
        for *_, arrival, body in chain(*OUT_OF_ORDER_BATCHES)
        if timestamp_at(start) <= arrival < timestamp_at(end)
    ]
    return Counter(word for body in bodies for word in reference_words(body))


def test_batch_interval_counts_are_independent_of_micro_batch_boundaries(tmp_path):
    counts_df = send_out_of_order_batches(
        RestartingJobRunner(
            tmp_path, partial(messages.count_words_per_batch, length=TEN_SECONDS)
        )
    )
    assert to_multiset(counts_df) == to_multiset(
        (timestamp_at(start), *count)
        for start in range(-10, 80, 10)
        for count in count_words_between(start, start + 10).items()
    )


def test_ranking_uses_all_rows_in_each_batch_interval(tmp_path):
    ranked_df = send_out_of_order_batches(
        RestartingJobRunner(
            tmp_path,
            partial(messages.rank_words_per_batch, length=TEN_SECONDS, places=1),
        )
    )
    top_words = {-10: ("z", 1), 0: ("a", 4), 10: ("a", 1), 30: ("c", 3), 70: ("", 1)}
    assert to_multiset(ranked_df) == to_multiset(
        (timestamp_at(start), 1, *top_word) for start, top_word in top_words.items()
    )


def test_windows_are_complete_when_length_is_not_a_multiple_of_slide(tmp_path):
    length, slide = timedelta(seconds=25), TEN_SECONDS
    runner = RestartingJobRunner(
        tmp_path,
        partial(
            messages.count_words_per_window,
            topics="requests",
            length=length,
            slide=slide,
        ),
    )
    assert to_multiset(send_out_of_order_batches(runner)) == to_multiset(
        (timestamp_at(start), timestamp_at(start + 25), *count)
        for start in range(-30, 80, 10)
        for count in count_words_between(start, start + 25).items()
    )


def test_aggregate_type_is_preserved_across_micro_batches(tmp_path):
    start_job = partial(
        reduce_batches,
        length=TEN_SECONDS,
        keys=[],
        measures={"total": Measure(F.sum, "price")},
    )
    runner = RestartingJobRunner(
        tmp_path, start_job, "arrival_time timestamp_ntz, price decimal(4,2)"
    )
    initial_dtypes = runner.deliver(
        [(timestamp_at(0), Decimal("0.10")), (timestamp_at(10), Decimal("0.20"))]
    ).dtypes
    totals_df = runner.deliver([(timestamp_at(11), Decimal("99.99"))])
    assert totals_df.dtypes == initial_dtypes
    assert to_multiset(totals_df) == to_multiset(
        [(timestamp_at(0), Decimal("0.10")), (timestamp_at(10), Decimal("100.19"))]
    )


def test_job_handles_empty_first_micro_batch(tmp_path):
    start_job = partial(
        reduce_windows,
        length=TEN_SECONDS,
        slide=TEN_SECONDS,
        keys=[],
        measures={"n": Measure.row_count()},
    )
    runner = RestartingJobRunner(tmp_path, start_job)
    assert runner.deliver([]).collect() == []
    assert to_multiset(runner.deliver([message(3)])) == to_multiset(
        [(timestamp_at(0), timestamp_at(10), 1)]
    )


def test_batch_interval_rows_are_joined_and_grouped_across_micro_batches(tmp_path):
    first_batch = [message(1, id=1, topic="replies"), message(2, id=2, thread=None)]
    second_batch = [message(9, id=3), message(9, id=3), message(10, id=4)]
    join_runner = RestartingJobRunner(
        tmp_path / "join", partial(messages.pair_replies_per_batch, length=TEN_SECONDS)
    )
    list_runner = RestartingJobRunner(
        tmp_path / "list", partial(messages.list_threads_per_batch, length=TEN_SECONDS)
    )
    assert to_multiset(join_runner.deliver(first_batch, second_batch)) == to_multiset(
        [(timestamp_at(0), 1, 3, 1)] * 2
    )
    assert to_multiset(list_runner.deliver(first_batch, second_batch)) == to_multiset(
        [(timestamp_at(0), 1, [3, 3], [1]), (timestamp_at(10), 1, [4], [])]
    )


def test_interval_join_has_inclusive_bounds_and_evicts_expired_state(spark, tmp_path):
    reply = partial(message, topic="replies")
    runner = RestartingJobRunner(
        tmp_path,
        partial(messages.match_replies, within=TEN_MINUTES, disorder=timedelta(0)),
    )
    runner.deliver(
        [], [reply(99, id=1), reply(100, id=2)], [message(100, id=3), reply(700, id=4)]
    )
    runner.replay_last_delivery()
    joined_df = runner.deliver([reply(700, id=5), reply(700.000001, id=6)])
    assert to_multiset(joined_df) == to_multiset(
        [(1, 3, 2, 0), (1, 3, 4, 600_000_000), (1, 3, 5, 600_000_000)]
    )
    assert SnapshotTable(spark, runner.run.path("waiting")).read().count() == 1


@pytest.mark.parametrize("ahead", ["requests", "replies"])
def test_no_reply_is_lost_when_one_topic_lags(spark, tmp_path, ahead):
    messages_by_topic = {
        "requests": [
            message(1_000 * thread, id=thread, thread=thread) for thread in range(8)
        ],
        "replies": [
            message(1_000 * thread + 5, id=-thread, thread=thread, topic="replies")
            for thread in range(8)
        ],
    }
    runner = RestartingJobRunner(
        tmp_path, partial(messages.match_replies, within=TEN_MINUTES)
    )
    joined_df = runner.deliver(
        messages_by_topic.pop(ahead), *messages_by_topic.values()
    )
    assert to_multiset(joined_df) == to_multiset(
        (thread, thread, -thread, 5_000_000) for thread in range(8)
    )
    assert to_multiset(
        SnapshotTable(spark, runner.run.path("waiting")).read().select("thread_id")
    ) == to_multiset([(7,), (7,)])


def test_hot_key_pagination_preserves_all_message_ids(tmp_path):
    runner = RestartingJobRunner(
        tmp_path,
        partial(
            messages.page_messages_per_batch,
            length=TEN_SECONDS,
            key="thread_id",
            page_size=40,
        ),
    )
    first_batch, second_batch = (
        [message(1, id=id) for id in range(start, 100, 2)] for start in (0, 1)
    )
    pages = (
        runner.deliver(first_batch, [*second_batch, message(2, id=7, topic="replies")])
        .orderBy("page_no")
        .collect()
    )
    assert [(len(page.request_ids), page.reply_ids) for page in pages] == [
        (40, [7]),
        (40, []),
        (20, []),
    ]
    assert list(chain(*(page.request_ids for page in pages))) == list(range(100))


def test_interval_join_tolerates_lag_in_either_stream(spark, tmp_path):
    def start_job(stream_df: DataFrame, run: Run) -> StreamingJob:
        left_df, right_df = (
            stream_df.select("arrival_time", "key", value_col).dropna()
            for value_col in ("asked", "answered")
        )
        return interval_join(left_df, right_df, run, "key", TEN_SECONDS)

    runner = RestartingJobRunner(
        tmp_path,
        start_job,
        "arrival_time timestamp_ntz, key int, asked int, answered int",
    )
    left_rows = [(timestamp_at(0), 1, 1, None), (timestamp_at(5_000), 1, 2, None)]
    right_rows = [(timestamp_at(1), 1, None, 3), (timestamp_at(9_001), 1, None, 4)]
    joined_df = runner.deliver(
        left_rows,
        right_rows,
        [(timestamp_at(9_000), 1, 5, None), (timestamp_at(9_999), 1, 6, None)],
    )
    assert to_multiset(joined_df) == to_multiset(
        [(1, 1, 3, 1_000_000), (1, 5, 4, 1_000_000)]
    )
    assert to_multiset(
        SnapshotTable(spark, runner.run.path("waiting")).read().select("left.asked")
    ) == to_multiset([(5,), (6,)])


def test_row_operators_and_repartitioning_work_on_streams(tmp_path):
    def start_job(stream_df: DataFrame, run: Run) -> StreamingJob:
        uppercased_df = pairs.map_values(
            pairs.filter_contains(repartition_round_robin(stream_df, 3), "body", "a"),
            "body",
            F.upper,
        )
        return append_rows(pairs.flat_map(uppercased_df, "body", words, "word"), run)

    output_df = RestartingJobRunner(tmp_path, start_job, "body string").deliver(
        [("a b",), ("c",), (None,), ("a",)]
    )
    assert to_multiset(output_df) == to_multiset(zip("AAB"))


def test_running_totals_persist_across_restarts_and_never_decrease(spark, tmp_path):
    runner = RestartingJobRunner(
        tmp_path, partial(messages.count_words_across_batches, length=TEN_SECONDS)
    )
    history_df = send_out_of_order_batches(runner).where(F.col("word").isin("a", "c"))
    assert to_multiset(history_df) == to_multiset(
        [
            (timestamp_at(0), "a", 1),
            (timestamp_at(10), "a", 2),
            (timestamp_at(30), "a", 6),
            (timestamp_at(30), "c", 3),
        ]
    )
    totals_df = read_current_counts(spark, runner.run, "word").select(
        "word", "running_total"
    )
    assert dict(totals_df.collect()) == count_words_between(-10, 80)


def test_batch_interval_spanning_micro_batches_has_one_running_total(tmp_path):
    runner = RestartingJobRunner(
        tmp_path, partial(messages.count_words_across_batches, length=TEN_SECONDS)
    )
    history_df = runner.deliver(
        [message(0), message(20)],
        [message(1), message(11), message(21), message(30), message(40)],
    )
    assert to_multiset(history_df.drop("word")) == to_multiset(
        [
            (timestamp_at(0), 1),
            (timestamp_at(20), 5),
            (timestamp_at(30), 6),
            (timestamp_at(40), 7),
        ]
    )


def test_complete_counts_are_written_after_each_micro_batch(tmp_path):
    runner = RestartingJobRunner(tmp_path, messages.count_all_words)
    assert dict(runner.deliver([message(0, "a b a")]).collect()) == {"a": 2, "b": 1}
    runner.replay_last_delivery()
    assert dict(runner.deliver([message(1, "a c")]).collect()) == {
        "a": 3,
        "b": 1,
        "c": 1,
    }


def test_custom_update_function_updates_and_expires_state(tmp_path):
    def update_peak_and_idle_count(values, previous_state):
        idle_count = F.when(F.count(values) > 0, 0).otherwise(
            previous_state["idle"] + 1
        )
        return {
            "peak": F.greatest(previous_state["peak"], F.max(values)),
            "idle": idle_count,
        }

    initial_state = {"peak": F.lit(0), "idle": F.lit(0)}
    start_job = partial(
        update_state_by_key,
        key="key",
        value="value",
        rule=update_peak_and_idle_count,
        initial=initial_state,
        keep_if=F.col("idle") < 2,
    )
    runner = RestartingJobRunner(
        tmp_path, partial(start_job, visit_idle_keys=True), "key string, value int"
    )
    runner.deliver([("a", 5), ("a", 7), (None, -3)], [(None, 2)])
    runner.replay_last_delivery()
    assert to_multiset(runner.job.result()) == to_multiset([("a", 7, 1), (None, 2, 0)])
    assert to_multiset(runner.deliver([(None, 1)])) == to_multiset([(None, 2, 0)])


def test_micro_batch_writes_state_only_for_updated_keys(spark, tmp_path):
    def update_total(values, previous_state):
        return {"total": previous_state["total"] + F.sum(values)}

    start_job = partial(
        update_state_by_key,
        key="key",
        value="value",
        rule=update_total,
        initial={"total": F.lit(0)},
    )
    runner = RestartingJobRunner(tmp_path, start_job, "key int, value int")
    state_df = runner.deliver([(key, 1) for key in range(100)], [(7, 2)])
    assert dict(state_df.collect()) == dict.fromkeys(range(100), 1) | {7: 3}
    (second_batch_dir,) = Path(runner.run.path("output")).glob("*/_delivery=1")
    assert to_multiset(
        spark.read.parquet(str(second_batch_dir)).select("key", "total")
    ) == to_multiset([(7, 3)])


def test_values_are_folded_into_state_in_order_across_restarts(tmp_path):
    concat_fold = Fold(">", lambda acc, letter: acc + letter, "string")
    start_job = partial(
        fold_state_by_key, key="key", value="letter", order=["place"], fold=concat_fold
    )
    runner = RestartingJobRunner(
        tmp_path, start_job, "place int, key string, letter string"
    )
    first_state_df = runner.deliver([(2, None, "b"), (1, None, "a"), (3, "idle", None)])
    assert to_multiset(first_state_df) == to_multiset(
        [(None, ">ab", 2), ("idle", ">", 0)]
    )
    runner.deliver([], [(5, None, "d"), (4, None, "c"), (6, "new", "e")])
    runner.replay_last_delivery()
    assert to_multiset(runner.job.result()) == to_multiset(
        [(None, ">abcd", 4), ("idle", ">", 0), ("new", ">e", 1)]
    )


def test_messages_are_scored_exactly_once_across_restarts(tmp_path):
    labeled_df = make_df("text string, label double", [("good", 1.0), ("bad", 0.0)])
    TextClassifier.fit(labeled_df, "text", "label").save(str(tmp_path / "model"))
    runner = RestartingJobRunner(
        tmp_path, partial(messages.score_messages, model_path=str(tmp_path / "model"))
    )
    runner.deliver([message(0, "good", id=1), message(0, "good", id=1)])
    runner.replay_last_delivery()
    scored_df = runner.deliver([message(1, "BAD", id=2), message(2, None, id=3)])
    assert to_multiset(scored_df.select("message_id", "prediction")) == to_multiset(
        [(1, 1.0), (1, 1.0), (2, 0.0)]
    )


def test_state_update_supports_pandas_udf_on_aggregated_values(tmp_path):
    @F.pandas_udf("string")
    def append_total(history: pd.Series, total: pd.Series) -> pd.Series:
        return history + total.map("{:+}".format)

    def update_history(values, previous_state):
        return {"history": append_total(previous_state["history"], F.sum(values))}

    start_job = partial(
        update_state_by_key,
        key="key",
        value="value",
        rule=update_history,
        initial={"history": F.lit("0")},
    )
    state_df = RestartingJobRunner(
        tmp_path, start_job, "key string, value int"
    ).deliver([("a", 1), ("a", 2)], [("a", -5), ("b", 4)])
    assert to_multiset(state_df) == to_multiset([("a", "0+3-5"), ("b", "0+4")])


def test_rows_are_appended_exactly_once(tmp_path):
    runner = RestartingJobRunner(
        tmp_path, partial(messages.archive_matching, text="Spark"), "body string"
    )
    runner.deliver([("Spark 🌿",), ("Spark 🌿",), ("spark",), (None,)])
    part_files = sorted(Path(runner.run.path("output")).glob("part-*"))
    runner.replay_last_delivery()
    runner.resume()
    assert sorted(Path(runner.run.path("output")).glob("part-*")) == part_files
    assert to_multiset(runner.deliver([("Sparks",)])) == to_multiset(
        [("Spark 🌿", 7), ("Spark 🌿", 7), ("Sparks", 6)]
    )


# Event time reaches 1,200 seconds, so the watermark closes windows ending by 600. The second micro-batch arrives after that.
LATE_EVENT_BATCHES = [
    [
        message(0, event=0),
        message(1, None, sender=2, event=1_200),
        message(2, event=None),
    ],
    [message(3, event=1), message(4, event=400)],
]


def test_all_late_rows_are_counted_without_watermark(tmp_path):
    runner = RestartingJobRunner(
        tmp_path,
        partial(
            messages.count_words_by_event_time, length=TEN_MINUTES, slide=FIVE_MINUTES
        ),
    )
    assert dict(
        runner.deliver(*LATE_EVENT_BATCHES).select("window_start", "n").collect()
    ) == {timestamp_at(-300): 2, timestamp_at(0): 3, timestamp_at(300): 1}


def test_closed_window_is_appended_once_and_evicted_from_state(tmp_path):
    start_job = partial(
        messages.count_words_by_event_time,
        length=TEN_MINUTES,
        slide=FIVE_MINUTES,
        lateness=TEN_MINUTES,
    )
    runner = RestartingJobRunner(tmp_path, start_job)
    assert to_multiset(
        runner.deliver(LATE_EVENT_BATCHES[0]).select("window_start", "n")
    ) == to_multiset([(timestamp_at(-300), 1), (timestamp_at(0), 1)])
    closed_windows_df = runner.deliver(
        [*LATE_EVENT_BATCHES[1], message(5, None, event=9_000)]
    )
    assert to_multiset(closed_windows_df.select("window_start", "n")) == to_multiset(
        [(timestamp_at(-300), 1), (timestamp_at(0), 1), (timestamp_at(300), 1)]
    )
    assert runner.job.query.lastProgress.stateOperators[0].numRowsTotal == 0


def test_late_rows_update_only_open_windows(tmp_path):
    start_job = partial(
        messages.upsert_sender_counts,
        length=TEN_MINUTES,
        slide=FIVE_MINUTES,
        lateness=TEN_MINUTES,
    )
    runner = RestartingJobRunner(tmp_path, start_job)
    runner.deliver(
        [*LATE_EVENT_BATCHES[0], message(2, event=700)], LATE_EVENT_BATCHES[1]
    )
    runner.replay_last_delivery()
    counts_df = runner.job.result().where("sender_id = 1").select("window_start", "n")
    assert to_multiset(counts_df) == to_multiset(
        [
            (timestamp_at(-300), 1),
            (timestamp_at(0), 1),
            (timestamp_at(300), 2),
            (timestamp_at(600), 1),
        ]
    )


def test_watermark_advances_only_between_periods_and_persists_across_restarts(tmp_path):
    runner = RestartingJobRunner(
        tmp_path, partial(separate_late_rows, lateness=TEN_SECONDS, period=FIVE_MINUTES)
    )
    runner.deliver(
        [message(0, id=1, event=100)],
        [message(299, id=2, event=0), message(300, id=3, event=90)],
    )
    runner.replay_last_delivery()
    classified_df = runner.deliver(
        [message(301, id=4, event=91), message(900, id=5, event=None)]
    )
    assert to_multiset(
        classified_df.select("message_id", "cutoff", "status")
    ) == to_multiset(
        [
            (1, None, "kept"),
            (2, None, "kept"),
            (3, timestamp_at(90), "dropped"),
            (4, timestamp_at(90), "kept"),
            (5, timestamp_at(90), "no_time"),
        ]
    )


def test_movie_is_removed_from_top_rated_when_mean_rating_drops(tmp_path):
    titles_df = make_df("movie_id bigint, title string", [(1, "Falls"), (2, "")])
    runner = RestartingJobRunner(
        tmp_path, partial(movies.track_top_rated, titles=titles_df), "line string"
    )
    assert to_multiset(
        runner.deliver([("7::1::5",), ("7::2::4",), ("7::3::5",)])
    ) == to_multiset([(1, "Falls", 5.0, 1)])
    runner.deliver([("8::1::3",), ("8::2::5",)])
    runner.replay_last_delivery()
    assert to_multiset(runner.job.result()) == to_multiset([(2, "", 4.5, 2)])


def test_datasets_can_be_queued_while_the_job_runs(spark, tmp_path):
    schema = "file_name string, line string"
    queue = DatasetQueue(spark, str(tmp_path / "queue"), schema)
    with numbers.count_remainders(
        queue, Run(str(tmp_path / "run"), timedelta(milliseconds=50)), 10
    ) as job:
        queue.put(make_df(schema, [("first", str(number)) for number in range(1, 101)]))
        assert to_multiset(job.drain().result()) == to_multiset(
            ("first", remainder, 10) for remainder in range(10)
        )
        queue.put(make_df(schema, [("second", "-13"), ("second", "x")]))
        assert to_multiset(job.drain().result().where("n <> 10")) == to_multiset(
            [("second", -3, 1)]
        )
    assert not job.query.isActive


def test_replay_splits_input_into_requested_ranges_and_restarts_once(spark):
    micro_batches, start_offsets = [], []

    def start_job(stream_df: DataFrame, run: Run) -> StreamingJob:
        start_offsets.append(len(micro_batches))
        return run.for_each_delivery(
            stream_df,
            lambda batch_df, _: micro_batches.append(to_multiset(batch_df)),
            lambda: spark.range(0),
        )

    replay(
        make_df("id int", zip([9_999, -1, 1_050, 250, 0, 250, 6_000])),
        "id",
        start_job,
        deliveries=100,
    )
    ids_per_batch = [sorted(id for id, in rows.elements()) for rows in micro_batches]
    assert ids_per_batch == [
        [-1, 0],
        [250, 250],
        [1_050],
        [6_000],
        [9_999],
    ] and start_offsets == [0, 4]
    assert not spark.streams.active


def test_size_limited_micro_batches_read_all_files_and_preserve_counts(spark, tmp_path):
    folder = write_text_folder(tmp_path / "in", ["a b"] * 10, ["b c"] * 10, ["a"] * 20)
    lines_df = sources.open_line_stream(spark, folder=folder, delivery_bytes=50)
    with messages.count_all_words(lines_df, Run(str(tmp_path / "run"))) as job:
        assert dict(job.wait().result().collect()) == {"a": 30, "b": 20, "c": 10}
        assert (
            sum(progress.numInputRows > 0 for progress in job.query.recentProgress) == 3
        )


def test_parquet_stream_processes_each_file_once(spark, tmp_path):
    table_path = str(tmp_path / "messages")
    run = Run(str(tmp_path / "run"))
    for num_files in (1, 2):
        make_df(SCHEMAS["topic_messages"], [message(3)]).write.mode("append").parquet(
            table_path
        )
        counts_df = messages.count_words_per_batch(
            sources.parquet_stream(spark, table_path), run, TEN_SECONDS
        ).finish()
        assert to_multiset(counts_df) == to_multiset(
            [(timestamp_at(0), "a", num_files)]
        )


def test_folder_stream_processes_each_file_once(spark, tmp_path):
    for num_files in (1, 2):
        folder = write_text_folder(
            tmp_path / "in",
            ['{"age":24,"hobby":"chess"}', '{"age":25,"hobby":"chess"}', "{broken"],
        )
        with profiles.count_hobbies(
            spark, folder, Run(str(tmp_path / "run")), younger_than=25
        ) as job:
            assert to_multiset(job.wait().result()) == to_multiset(
                [("chess", num_files)]
            )


def test_text_stream_uses_file_modification_time_as_arrival_time(spark, tmp_path):
    folder = write_text_folder(tmp_path / "in", ["a"])
    os.utime(next(Path(folder).iterdir()), (1_000_000_007, 1_000_000_007))
    lines_df = sources.open_line_stream(spark, folder=folder)
    with messages.count_words_per_batch(
        lines_df, Run(str(tmp_path / "run")), TEN_SECONDS
    ) as job:
        assert to_multiset(job.wait().result()) == to_multiset(
            [(datetime(2001, 9, 9, 1, 46, 40), "a", 1)]
        )


def test_socket_and_folder_sources_have_same_schema(spark, tmp_path):
    # The host is a placeholder; the stream is never started.
    socket_df = sources.open_line_stream(spark, host="feed.invalid", port=9_999)
    assert (
        socket_df.isStreaming
        and socket_df.dtypes
        == sources.open_line_stream(spark, folder=str(tmp_path)).dtypes
    )
    with pytest.raises(ValueError, match="host and a port"):
        sources.open_line_stream(spark, host="feed.invalid")


def test_kafka_records_are_decoded_and_filtered_by_topic():
    records_df = make_df(
        "topic string, value binary", [("a", b"x\xff"), ("b", None), ("c", b"")]
    )
    decoded_df = sources.decode_kafka_records(
        records_df.withColumn("timestamp", F.timestamp_seconds(F.lit(0)))
    )
    epoch = datetime(1970, 1, 1)
    assert to_multiset(sources.filter_by_topics(decoded_df, "a, b,")) == to_multiset(
        [("a", "x�", epoch), ("b", None, epoch)]
    )
