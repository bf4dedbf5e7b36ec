"""Streaming queries whose state or output persists across micro-batches and restarts."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable.jobs import messages
from flowtable.operators.folding import NON_NEGATIVE_BALANCE
from flowtable.queries import sql_fragments as sql
from flowtable.queries.tables import load, replay_stream, run_stream, read_table_stream
from flowtable.streaming.control import Run
from flowtable.streaming.sinks import append_rows
from flowtable.streaming.sources import filter_by_topics
from flowtable.streaming.state import State, fold_state_by_key, update_state_by_key


def stream_running_word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a running word count over the entire message stream."""
    return run_stream(spark, sf_dir, "topic_messages", messages.count_all_words)


STREAM_RUNNING_WORD_COUNT_SQL = (
    f"SELECT word, count(*) AS n FROM {sql.MESSAGE_WORDS} GROUP BY word"
)


def stream_stateful_word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Record each word's running total across five-second batches, with a mid-stream restart."""
    job = partial(messages.count_words_across_batches, length=timedelta(seconds=5))
    return replay_stream(
        load(spark, sf_dir, "topic_messages", "arrival_time", "body"),
        "arrival_time",
        job,
    )


STREAM_STATEFUL_WORD_COUNT_SQL = f"""
    SELECT batch_start, word, (sum(n) OVER (PARTITION BY word ORDER BY batch_start))::BIGINT AS running_total
    FROM (
        SELECT {sql.interval_start("arrival_time", 5)} AS batch_start, word, count(*) AS n
        FROM {sql.MESSAGE_WORDS} GROUP BY ALL
    )
"""


def stream_keyed_state_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the sum and count of each key's values as state, with a mid-stream restart."""

    def update_state(values: Column, state: State) -> State:
        return {
            "total": state["total"] + F.coalesce(F.sum(values), F.lit(0)),
            "n": state["n"] + F.count(values),
        }

    initial_state = {"total": F.lit(0), "n": F.lit(0)}
    job = partial(
        update_state_by_key,
        key="pair_key",
        value="pair_value",
        rule=update_state,
        initial=initial_state,
    )
    source_df = load(
        spark, sf_dir, "keyed_values", "arrival_time", "pair_key", "pair_value"
    )
    return replay_stream(source_df, "arrival_time", job)


STREAM_KEYED_STATE_RESUME_SQL = """
    SELECT pair_key, coalesce(sum(pair_value), 0)::BIGINT AS total, count(pair_value) AS n
    FROM keyed_values GROUP BY pair_key
"""


def stream_keyed_state_fold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fold each key's values, in order, into a balance clamped at zero, with a mid-stream restart."""
    order_cols = ["arrival_time", "pair_id"]
    job = partial(
        fold_state_by_key,
        key="pair_key",
        value="change",
        order=order_cols,
        fold=NON_NEGATIVE_BALANCE,
    )
    change = F.col("pair_value").cast("long").alias("change")
    source_df = load(spark, sf_dir, "keyed_values").select(
        *order_cols, "pair_key", change
    )
    return replay_stream(source_df, "arrival_time", job).withColumnRenamed(
        "state", "balance"
    )


STREAM_KEYED_STATE_FOLD_SQL = """
    SELECT pair_key,
           list_reduce(
               list(coalesce(pair_value, 0)::BIGINT ORDER BY arrival_time, pair_id),
               lambda balance, change: greatest(0, balance + change), 0::BIGINT
           ) AS balance,
           count(pair_value) AS n
    FROM keyed_values GROUP BY pair_key
"""


def stream_exactly_once_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append each message containing 'Spark' to a file sink exactly once, with a mid-stream restart."""
    source_df = load(
        spark, sf_dir, "topic_messages", "arrival_time", "message_id", "body"
    )
    job = partial(messages.archive_matching, text="Spark")
    return replay_stream(source_df, "arrival_time", job).drop("arrival_time")


STREAM_EXACTLY_ONCE_FILTER_SQL = """
    SELECT message_id, body, length(body)::INT AS n_chars FROM topic_messages WHERE contains(body, 'Spark')
"""


def stream_union_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the alerts and audit streams, keeping duplicates."""
    alerts_df, audit_df = (
        filter_by_topics(read_table_stream(spark, sf_dir, "topic_messages"), topic)
        for topic in ("alerts", "audit")
    )
    union_df = alerts_df.unionByName(audit_df).select(
        "message_id", "topic", "arrival_time", "body"
    )
    return append_rows(
        union_df, Run.over(load(spark, sf_dir, "topic_messages"))
    ).finish()


STREAM_UNION_TOPICS_SQL = """
    SELECT message_id, topic, arrival_time, body FROM topic_messages WHERE topic IN ('alerts', 'audit')
"""


def stream_join_time_bound(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each request to replies in the same thread that arrive within ten minutes, across micro-batches."""
    source_df = load(
        spark,
        sf_dir,
        "topic_messages",
        "arrival_time",
        "topic",
        "thread_id",
        "message_id",
    )
    return replay_stream(
        source_df,
        "arrival_time",
        partial(messages.match_replies, within=timedelta(minutes=10)),
    )


STREAM_JOIN_TIME_BOUND_SQL = """
    SELECT thread_id, request.message_id AS request_id, reply.message_id AS reply_id,
           epoch_us(reply.arrival_time) - epoch_us(request.arrival_time) AS wait_micros
    FROM topic_messages AS request JOIN topic_messages AS reply USING (thread_id)
    WHERE request.topic = 'requests' AND reply.topic = 'replies' AND wait_micros BETWEEN 0 AND 600000000
"""
