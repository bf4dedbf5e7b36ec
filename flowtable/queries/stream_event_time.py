"""Streaming queries over event-time windows, covering each late-data policy."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flowtable.jobs import messages
from flowtable.queries import sql_fragments as sql
from flowtable.queries.tables import (
    REPLAY_MICRO_BATCHES,
    load,
    replay_stream,
    run_stream,
)
from flowtable.streaming.control import StartJob
from flowtable.streaming.event_time import separate_late_rows

_LENGTH = timedelta(minutes=10)
_SLIDE = timedelta(minutes=5)
_LATENESS = timedelta(minutes=10)

# One row per message and window still open at the start of its micro-batch. Assumes the default micro-batch count.
_IN_OPEN_WINDOWS = f"""(
    WITH delivered AS {sql.assign_micro_batches("topic_messages", REPLAY_MICRO_BATCHES)}
    SELECT * FROM {sql.assign_windows("delivered", "event_time", 600, 300)} AS message
    WHERE window_end + INTERVAL 10 MINUTE > (
        SELECT coalesce(max(event_time), '-infinity') FROM delivered WHERE delivery < message.delivery
    )
)"""


def stream_event_window_word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count words over ten-minute windows sliding every five minutes, including all late rows."""
    job = partial(messages.count_words_by_event_time, length=_LENGTH, slide=_SLIDE)
    return run_stream(spark, sf_dir, "topic_messages", job)


STREAM_EVENT_WINDOW_WORD_COUNT_SQL = f"""
    SELECT window_start, window_end, word, count(*) AS n
    FROM {sql.assign_windows(sql.MESSAGE_WORDS, "event_time", 600, 300)} GROUP BY ALL
"""


def stream_append_closed_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append each window's word counts once, when the ten-minute watermark reaches the window end."""
    job = partial(
        messages.count_words_by_event_time,
        length=_LENGTH,
        slide=_SLIDE,
        lateness=_LATENESS,
    )
    return _replay(spark, sf_dir, "body", job)


STREAM_APPEND_CLOSED_WINDOWS_SQL = f"""
    SELECT window_start, window_end, word, count(*) AS n
    FROM (SELECT *, unnest({sql.words("body")}) AS word FROM {_IN_OPEN_WINDOWS})
    WHERE window_end + INTERVAL 10 MINUTE <= (SELECT max(event_time) FROM topic_messages)
    GROUP BY ALL
"""


def stream_update_late_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert message counts per window and sender as they change, so that late rows correct earlier results."""
    job = partial(
        messages.upsert_sender_counts, length=_LENGTH, slide=_SLIDE, lateness=_LATENESS
    )
    return _replay(spark, sf_dir, "sender_id", job)


STREAM_UPDATE_LATE_WINDOWS_SQL = f"""
    SELECT window_start, window_end, sender_id, count(*) AS n FROM {_IN_OPEN_WINDOWS} GROUP BY ALL
"""


def stream_drop_late_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag late messages using a watermark that advances every 30 minutes."""
    job = partial(separate_late_rows, lateness=_LATENESS, period=timedelta(minutes=30))
    return _replay(spark, sf_dir, "message_id", job).select(
        "message_id", "cutoff", "status"
    )


STREAM_DROP_LATE_ROWS_SQL = f"""
    SELECT message_id, max(event_time) OVER earlier_periods - INTERVAL 10 MINUTE AS cutoff,
           CASE WHEN event_time IS NULL THEN 'no_time' WHEN event_time <= cutoff THEN 'dropped'
                ELSE 'kept' END AS status
    FROM topic_messages
    WINDOW earlier_periods AS (
        ORDER BY {sql.interval_start("arrival_time", 1800)} GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
"""


def _replay(spark: SparkSession, sf_dir: str, column: str, job: StartJob) -> DataFrame:
    source_df = load(
        spark, sf_dir, "topic_messages", "arrival_time", "event_time", column
    )
    return replay_stream(source_df, "arrival_time", job)
