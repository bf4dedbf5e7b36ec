"""Streaming queries over batch intervals and sliding windows based on arrival time."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable.jobs import messages
from flowtable.operators.reducing import farther_from_zero
from flowtable.queries import sql_fragments as sql
from flowtable.queries.tables import delivery_bytes, load, run_stream, get_table_path
from flowtable.streaming.batches import (
    Measure,
    reduce_batches,
    reduce_windows,
    reduce_windows_with_reducer,
)
from flowtable.streaming.control import Run, StreamingJob
from flowtable.streaming.sources import open_line_stream

_BATCH = timedelta(seconds=10)
_WINDOW = timedelta(minutes=2)
_LONG_WINDOW = timedelta(minutes=10)
_LONG_SLIDE = timedelta(minutes=5)
_BATCH_START = f"{sql.interval_start('arrival_time', 10)} AS batch_start"


def stream_folder_word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the message files and count words per ten-second batch."""
    return run_stream(
        spark,
        sf_dir,
        "topic_messages",
        partial(messages.count_words_per_batch, length=_BATCH),
    )


STREAM_FOLDER_WORD_COUNT_SQL = (
    f"SELECT {_BATCH_START}, word, count(*) AS n FROM {sql.MESSAGE_WORDS} GROUP BY ALL"
)


def stream_socket_word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count words per two-second batch of a line stream, using the recorded messages in place of a socket."""
    input_path = get_table_path(sf_dir, "topic_messages")
    stream_df = open_line_stream(
        spark,
        folder=input_path,
        file_format="parquet",
        delivery_bytes=delivery_bytes(spark),
    )
    run = Run.over(load(spark, sf_dir, "topic_messages"))
    return messages.count_words_per_batch(stream_df, run, timedelta(seconds=2)).finish()


STREAM_SOCKET_WORD_COUNT_SQL = f"""
    SELECT {sql.interval_start("arrival_time", 2)} AS batch_start, word, count(*) AS n
    FROM {sql.MESSAGE_WORDS} GROUP BY ALL
"""


def stream_transform_top_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the five most frequent words in each ten-second batch."""
    job = partial(messages.rank_words_per_batch, length=_BATCH, places=5)
    return run_stream(spark, sf_dir, "topic_messages", job)


STREAM_TRANSFORM_TOP_WORDS_SQL = f"""
    SELECT batch_start, (row_number() OVER (PARTITION BY batch_start ORDER BY n DESC, word))::INT AS place, word, n
    FROM ({STREAM_FOLDER_WORD_COUNT_SQL}) QUALIFY place <= 5
"""


def stream_count_by_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count messages by sender in each ten-second batch."""
    job = partial(
        reduce_batches,
        length=_BATCH,
        keys=["sender_id"],
        measures={"n": Measure.row_count()},
    )
    return run_stream(spark, sf_dir, "topic_messages", job)


STREAM_COUNT_BY_VALUE_SQL = (
    f"SELECT {_BATCH_START}, sender_id, count(*) AS n FROM topic_messages GROUP BY ALL"
)


def stream_batch_count_reduce(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the row count, sum and maximum value for each ten-second batch."""
    measures = {
        "n": Measure.row_count(),
        "total": Measure(F.sum, "pair_value"),
        "max_value": Measure(F.max, "pair_value"),
    }
    job = partial(reduce_batches, length=_BATCH, keys=[], measures=measures)
    return run_stream(spark, sf_dir, "keyed_values", job)


STREAM_BATCH_COUNT_REDUCE_SQL = f"""
    SELECT {_BATCH_START}, count(*) AS n, sum(pair_value)::BIGINT AS total, max(pair_value) AS max_value
    FROM keyed_values GROUP BY ALL
"""


def stream_join_per_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join requests to replies on thread ID within each ten-second batch."""
    return run_stream(
        spark,
        sf_dir,
        "topic_messages",
        partial(messages.pair_replies_per_batch, length=_BATCH),
    )


STREAM_JOIN_PER_BATCH_SQL = f"""
    SELECT batch_start, thread_id, request_id, reply_id
    FROM (SELECT {_BATCH_START}, thread_id, message_id AS request_id FROM topic_messages WHERE topic = 'requests')
    JOIN (SELECT {_BATCH_START}, thread_id, message_id AS reply_id FROM topic_messages WHERE topic = 'replies')
    USING (batch_start, thread_id)
"""


def stream_cogroup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cogroup requests and replies by thread within each ten-second batch."""
    return run_stream(
        spark,
        sf_dir,
        "topic_messages",
        partial(messages.list_threads_per_batch, length=_BATCH),
    )


STREAM_COGROUP_SQL = f"""
    SELECT {_BATCH_START}, thread_id,
           coalesce(list(message_id ORDER BY message_id) FILTER (topic = 'requests'), []) AS request_ids,
           coalesce(list(message_id ORDER BY message_id) FILTER (topic = 'replies'), []) AS reply_ids
    FROM topic_messages WHERE thread_id IS NOT NULL AND topic IN ('requests', 'replies') GROUP BY ALL
"""


def stream_cogroup_in_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cogroup requests and replies by sender within each ten-minute batch, in pages of 20."""
    job = partial(
        messages.page_messages_per_batch,
        length=_LONG_WINDOW,
        key="sender_id",
        page_size=20,
    )
    return run_stream(spark, sf_dir, "topic_messages", job)


STREAM_COGROUP_IN_PAGES_SQL = f"""
    SELECT batch_start, sender_id, page_no,
           coalesce(list(message_id ORDER BY message_id) FILTER (topic = 'requests'), []) AS request_ids,
           coalesce(list(message_id ORDER BY message_id) FILTER (topic = 'replies'), []) AS reply_ids
    FROM (
        SELECT *, {sql.interval_start("arrival_time", 600)} AS batch_start,
               (row_number() OVER (PARTITION BY batch_start, sender_id, topic ORDER BY message_id) - 1) // 20 AS page_no
        FROM topic_messages WHERE sender_id IS NOT NULL AND topic IN ('requests', 'replies')
    )
    GROUP BY ALL
"""


def stream_topic_window_word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count words in requests and replies over two-minute windows sliding every ten seconds."""
    job = partial(
        messages.count_words_per_window,
        topics="requests,replies",
        length=_WINDOW,
        slide=_BATCH,
    )
    return run_stream(spark, sf_dir, "topic_messages", job)


STREAM_TOPIC_WINDOW_WORD_COUNT_SQL = f"""
    SELECT window_start, window_end, word, count(*) AS n
    FROM {sql.assign_windows(sql.MESSAGE_WORDS, "arrival_time", 120, 10)}
    WHERE topic IN ('requests', 'replies') GROUP BY ALL
"""


def stream_window_top_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the five most frequent words over ten-minute windows sliding every five minutes."""
    job = partial(
        messages.rank_words_per_window, length=_LONG_WINDOW, slide=_LONG_SLIDE, places=5
    )
    return run_stream(spark, sf_dir, "topic_messages", job)


STREAM_WINDOW_TOP_WORDS_SQL = f"""
    SELECT window_start, window_end,
           (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, word))::INT AS place,
           word, count(*) AS n
    FROM {sql.assign_windows(sql.MESSAGE_WORDS, "arrival_time", 600, 300)}
    GROUP BY window_start, window_end, word QUALIFY place <= 5
"""


def stream_window_count_reduce(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the row count, sum, minimum and maximum over two-minute windows sliding every ten seconds."""
    measures = {
        "n": Measure.row_count(),
        "total": Measure(F.sum, "pair_value"),
        "min_value": Measure(F.min, "pair_value"),
        "max_value": Measure(F.max, "pair_value"),
    }
    job = partial(
        reduce_windows, length=_WINDOW, slide=_BATCH, keys=[], measures=measures
    )
    return run_stream(spark, sf_dir, "keyed_values", job)


STREAM_WINDOW_COUNT_REDUCE_SQL = f"""
    SELECT window_start, window_end, count(*) AS n, sum(pair_value)::BIGINT AS total,
           min(pair_value) AS min_value, max(pair_value) AS max_value
    FROM {sql.assign_windows("keyed_values", "arrival_time", 120, 10)} GROUP BY ALL
"""


def stream_keyed_window_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum values by key over ten-minute windows sliding every five minutes."""

    def start_job(pairs_df: DataFrame, run: Run) -> StreamingJob:
        non_null_df = pairs_df.dropna(subset="pair_value")
        measures = {"total": Measure(F.sum, "pair_value")}
        return reduce_windows(
            non_null_df, run, _LONG_WINDOW, _LONG_SLIDE, ["pair_key"], measures
        )

    return run_stream(spark, sf_dir, "keyed_values", start_job)


STREAM_KEYED_WINDOW_SUM_SQL = f"""
    SELECT window_start, window_end, pair_key, sum(pair_value)::BIGINT AS total
    FROM {sql.assign_windows("keyed_values", "arrival_time", 600, 300)} WHERE pair_value IS NOT NULL GROUP BY ALL
"""


def stream_keyed_window_extreme(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the largest-magnitude value per key over ten-minute windows sliding every five minutes."""

    def start_job(pairs_df: DataFrame, run: Run) -> StreamingJob:
        cast_df = pairs_df.withColumn("extreme", F.col("pair_value").cast("long"))
        return reduce_windows_with_reducer(
            cast_df,
            run,
            _LONG_WINDOW,
            _LONG_SLIDE,
            ["pair_key"],
            "extreme",
            farther_from_zero,
        )

    return run_stream(spark, sf_dir, "keyed_values", start_job)


STREAM_KEYED_WINDOW_EXTREME_SQL = f"""
    SELECT window_start, window_end, pair_key,
           first(pair_value::BIGINT ORDER BY abs(pair_value::BIGINT) DESC, pair_value DESC) AS extreme
    FROM {sql.assign_windows("keyed_values", "arrival_time", 600, 300)} WHERE pair_value IS NOT NULL GROUP BY ALL
"""
