"""Streaming jobs on messages. Each takes a stream with ``body`` and ``arrival_time`` columns from any source."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtable.jobs.words import count_words, split_into_words
from flowtable.ml.text_classifier import TextClassifier
from flowtable.operators.grouping import count_by
from flowtable.operators.ordering import get_top_n_per_group
from flowtable.operators.pairs import filter_contains
from flowtable.streaming.batches import (
    Measure,
    cogroup_batches,
    join_batches,
    reduce_batches,
    reduce_windows,
    transform_batches,
    transform_windows,
)
from flowtable.streaming.control import Run, StreamingJob
from flowtable.streaming.event_time import (
    count_in_windows,
    publish_window_counts,
    with_event_watermark,
)
from flowtable.streaming.joins import interval_join
from flowtable.streaming.sinks import append_rows, publish_snapshot, upsert_changes
from flowtable.streaming.sources import filter_by_topics
from flowtable.streaming.state import count_across_batches


def count_words_per_batch(
    messages: DataFrame, run: Run, length: timedelta
) -> StreamingJob:
    """Count the words in each batch independently."""
    return reduce_batches(
        _extract_message_words(messages),
        run,
        length,
        ["word"],
        {"n": Measure.row_count()},
    )


def rank_words_per_batch(
    messages: DataFrame, run: Run, length: timedelta, places: int
) -> StreamingJob:
    """Emit the most frequent words of each batch with their rank as ``place``, breaking ties by code point."""
    rank = partial(_rank_words, keys=["batch_start"], places=places)
    return transform_batches(
        _extract_message_words(messages), run, length, rank, summarise=_count_per_batch
    )


def rank_words_per_window(
    messages: DataFrame, run: Run, length: timedelta, slide: timedelta, places: int
) -> StreamingJob:
    """Rank words like :func:`rank_words_per_batch`, but over a sliding arrival-time window."""
    rank = partial(_rank_words, keys=["window_start", "window_end"], places=places)
    return transform_windows(
        _extract_message_words(messages),
        run,
        length,
        slide,
        rank,
        summarise=_count_per_batch,
    )


def count_words_per_window(
    messages: DataFrame, run: Run, topics: str, length: timedelta, slide: timedelta
) -> StreamingJob:
    """Count words across a comma-separated list of topics, over a sliding arrival-time window."""
    words = _extract_message_words(filter_by_topics(messages, topics))
    return reduce_windows(
        words, run, length, slide, ["word"], {"n": Measure.row_count()}
    )


def count_words_across_batches(
    messages: DataFrame, run: Run, length: timedelta
) -> StreamingJob:
    """Record each word's running total across batches."""
    return count_across_batches(_extract_message_words(messages), run, length, "word")


def count_all_words(messages: DataFrame, run: Run) -> StreamingJob:
    """Publish a snapshot of the word counts for the whole stream after each micro-batch."""
    return publish_snapshot(count_words(messages, "body"), run)


def count_words_by_event_time(
    messages: DataFrame,
    run: Run,
    length: timedelta,
    slide: timedelta,
    lateness: timedelta | None = None,
) -> StreamingJob:
    """Count words in sliding ``event_time`` windows.

    Without ``lateness``, late rows are never dropped and all windows are published after each micro-batch. With
    it, each window is appended once, when the watermark passes its end, and its state is then evicted.
    """
    events = messages.select("event_time", "body")
    if lateness is None:
        return publish_window_counts(
            split_into_words(events, "body"), run, length, slide, ["word"]
        )
    words = split_into_words(with_event_watermark(events, lateness), "body")
    return append_rows(count_in_windows(words, length, slide, ["word"]), run)


def upsert_sender_counts(
    messages: DataFrame,
    run: Run,
    length: timedelta,
    slide: timedelta,
    lateness: timedelta,
) -> StreamingJob:
    """Upsert message counts per ``event_time`` window and ``sender_id``, updating them as late rows arrive."""
    counts = count_in_windows(
        with_event_watermark(messages, lateness), length, slide, ["sender_id"]
    )
    return upsert_changes(counts, run, ["window_start", "sender_id"])


def archive_matching(messages: DataFrame, run: Run, text: str) -> StreamingJob:
    """Append messages containing ``text``, with exactly-once semantics, adding their character count as ``n_chars``."""
    return append_rows(
        filter_contains(messages, "body", text).withColumn("n_chars", F.length("body")),
        run,
    )


def match_replies(
    messages: DataFrame, run: Run, within: timedelta, disorder: timedelta | None = None
) -> StreamingJob:
    """Join each request to the replies in its thread that arrive up to ``within`` later, and append the pairs.

    By default each topic must arrive in order, but either may lag the other by any amount. Set ``disorder`` if
    messages are instead out of order by at most that much across both topics; an idle topic then delays no rows.
    """
    return interval_join(
        *_split_requests_and_replies(messages), run, "thread_id", within, disorder
    )


def pair_replies_per_batch(
    messages: DataFrame, run: Run, length: timedelta
) -> StreamingJob:
    """Join requests and replies by thread within each batch, regardless of arrival order."""
    return join_batches(
        *_split_requests_and_replies(messages), run, length, "thread_id"
    )


def list_threads_per_batch(
    messages: DataFrame, run: Run, length: timedelta
) -> StreamingJob:
    """Collect the sorted ``request_ids`` and ``reply_ids`` per batch and thread."""
    requests, replies = _split_requests_and_replies(messages)
    return cogroup_batches(
        {"request_ids": requests, "reply_ids": replies}, run, length, "thread_id"
    )


def page_messages_per_batch(
    messages: DataFrame, run: Run, length: timedelta, key: str, page_size: int
) -> StreamingJob:
    """Collect sorted ``request_ids`` and ``reply_ids`` per batch and non-null ``key``, in pages of ``page_size``."""
    requests, replies = _split_requests_and_replies(messages, key)
    return cogroup_batches(
        {"request_ids": requests, "reply_ids": replies}, run, length, key, page_size
    )


def score_messages(messages: DataFrame, run: Run, model_path: str) -> StreamingJob:
    """Load a saved text classifier and append the ``probability`` and ``prediction`` of every ``message_id``."""
    scored = TextClassifier.load(model_path).score(
        messages.select("message_id", "body"), "body"
    )
    return append_rows(scored.drop("body"), run)


def _split_requests_and_replies(
    messages: DataFrame, key: str = "thread_id"
) -> tuple[DataFrame, DataFrame]:
    def select_topic(topic: str, id_alias: str) -> DataFrame:
        topic_messages = filter_by_topics(messages, topic).filter(
            F.col(key).isNotNull()
        )
        return topic_messages.select(
            "arrival_time", key, F.col("message_id").alias(id_alias)
        )

    return select_topic("requests", "request_id"), select_topic("replies", "reply_id")


def _extract_message_words(messages: DataFrame) -> DataFrame:
    return split_into_words(messages.select("arrival_time", "body"), "body")


def _count_per_batch(words: DataFrame) -> DataFrame:
    return count_by(words, "batch_start", "word")


def _rank_words(counts: DataFrame, keys: list[str], places: int) -> DataFrame:
    totals = counts.groupBy(*keys, "word").agg(F.sum("n").alias("n"))
    return get_top_n_per_group(totals, keys, places, F.desc("n"), "word")
