"""Subcommands for the streaming jobs."""

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from flowtable.cli.commands import CommandRegistry, argument
from flowtable.jobs import messages, movies, profiles
from flowtable.sources.text import read_ordered_lines
from flowtable.streaming.control import Run, StreamingJob
from flowtable.streaming.sources import (
    read_kafka_messages,
    open_line_stream,
    parquet_stream,
    text_folder_lines,
)

COMMANDS = CommandRegistry()


def _parse_duration(seconds: str) -> timedelta:
    return timedelta(seconds=float(seconds))


_RUN_ARGS = (
    argument(
        "run",
        "shared folder for checkpoint, state and output; give the same one to resume",
    ),
    argument(
        "--seconds",
        "length of a batch, and how often to look for input",
        type=_parse_duration,
        default="10",
    ),
    argument("--once", "process the input there is and end", action="store_true"),
)
_MESSAGE_FOLDER_ARG = argument(
    "folder", "folder to watch for Parquet files of messages"
)
# Only for jobs whose result does not depend on row order.
_DELIVERY_BYTES_ARG = argument(
    "--delivery-bytes",
    "take at most this many bytes of waiting files at a time",
    type=int,
)


def _check_line_source(options: Namespace) -> str | None:
    provided = (bool(options.folder), bool(options.host), bool(options.port))
    return (
        None
        if provided in ((True, False, False), (False, True, True))
        else "give --host and --port, or --folder"
    )


def _check_message_source(options: Namespace) -> str | None:
    return (
        None
        if bool(options.folder) != bool(options.kafka)
        else "give --kafka or --folder"
    )


@COMMANDS.add(
    *_RUN_ARGS,
    argument("--host", "host of a line feed"),
    argument("--port", "port of a line feed", type=int),
    argument("--folder", "folder to watch for text files"),
    argument(
        "--mode",
        "count each batch on its own, keep one running count, or record the running count's history",
        choices=("batch", "running", "history"),
        default="batch",
    ),
    _DELIVERY_BYTES_ARG,
    check=_check_line_source,
)
def stream_words(spark: SparkSession, options: Namespace) -> None:
    """Count words in lines from a socket or a watched folder."""
    lines = open_line_stream(
        spark,
        host=options.host,
        port=options.port,
        folder=options.folder,
        delivery_bytes=options.delivery_bytes,
    )
    if options.mode == "running":
        _monitor_job(messages.count_all_words(lines, _build_run_config(options)))
    else:
        count_words = (
            messages.count_words_per_batch
            if options.mode == "batch"
            else messages.count_words_across_batches
        )
        _monitor_job(count_words(lines, _build_run_config(options), options.seconds))


@COMMANDS.add(
    *_RUN_ARGS,
    argument("topics", "comma-separated topics"),
    argument("--kafka", "bootstrap servers"),
    argument("--folder", "folder to watch for Parquet files of messages"),
    argument(
        "--window",
        "length of the window in seconds",
        type=_parse_duration,
        default="120",
    ),
    _DELIVERY_BYTES_ARG,
    check=_check_message_source,
)
def stream_topics(spark: SparkSession, options: Namespace) -> None:
    """Count words in messages from the given topics over a sliding window."""
    if options.kafka:
        stream = read_kafka_messages(spark, options.kafka, options.topics)
    else:
        stream = _read_rate_limited_messages(spark, options)
    _monitor_job(
        messages.count_words_per_window(
            stream,
            _build_run_config(options),
            options.topics,
            options.window,
            options.seconds,
        )
    )


@COMMANDS.add(
    *_RUN_ARGS,
    argument("folder", "folder to watch for JSON profiles"),
    argument("--under", "age limit", type=int, default=25),
    _DELIVERY_BYTES_ARG,
)
def stream_hobbies(spark: SparkSession, options: Namespace) -> None:
    """Maintain a running count per hobby for people under the age limit."""
    _monitor_job(
        profiles.count_hobbies(
            spark,
            options.folder,
            _build_run_config(options),
            options.under,
            options.delivery_bytes,
        )
    )


@COMMANDS.add(
    *_RUN_ARGS,
    _MESSAGE_FOLDER_ARG,
    argument("model", "folder of a saved text classifier"),
    _DELIVERY_BYTES_ARG,
)
def stream_scores(spark: SparkSession, options: Namespace) -> None:
    """Score every message with a saved text classifier."""
    _monitor_job(
        messages.score_messages(
            _read_rate_limited_messages(spark, options),
            _build_run_config(options),
            options.model,
        )
    )


@COMMANDS.add(
    *_RUN_ARGS,
    _MESSAGE_FOLDER_ARG,
    argument(
        "--window", "length of a window in seconds", type=_parse_duration, default="600"
    ),
    argument(
        "--slide",
        "seconds from one window to the next",
        type=_parse_duration,
        default="300",
    ),
    argument(
        "--lateness",
        "close a window this many seconds after its end, instead of never",
        type=_parse_duration,
    ),
)
def stream_event_words(spark: SparkSession, options: Namespace) -> None:
    """Count words in messages over sliding event-time windows."""
    stream = parquet_stream(spark, options.folder)
    _monitor_job(
        messages.count_words_by_event_time(
            stream,
            _build_run_config(options),
            options.window,
            options.slide,
            options.lateness,
        )
    )


@COMMANDS.add(
    *_RUN_ARGS,
    _MESSAGE_FOLDER_ARG,
    argument(
        "--within", "seconds that a reply may take", type=_parse_duration, default="600"
    ),
    argument(
        "--disorder",
        "promise that no message lags the newest of either topic by more seconds",
        type=_parse_duration,
    ),
)
def stream_replies(spark: SparkSession, options: Namespace) -> None:
    """Join requests to replies in the same thread."""
    stream = parquet_stream(spark, options.folder)
    _monitor_job(
        messages.match_replies(
            stream, _build_run_config(options), options.within, options.disorder
        )
    )


@COMMANDS.add(
    *_RUN_ARGS,
    _MESSAGE_FOLDER_ARG,
    argument("text", "what a message must contain"),
    _DELIVERY_BYTES_ARG,
)
def stream_archive(spark: SparkSession, options: Namespace) -> None:
    """Archive messages containing the given text, with exactly-once semantics."""
    _monitor_job(
        messages.archive_matching(
            _read_rate_limited_messages(spark, options),
            _build_run_config(options),
            options.text,
        )
    )


@COMMANDS.add(
    *_RUN_ARGS,
    argument("ratings", "folder to watch for files of user::movie::stars lines"),
    argument("movies", "files of movie::title lines"),
)
def stream_top_movies(spark: SparkSession, options: Namespace) -> None:
    """Maintain an up-to-date table of movies rated above four stars."""
    ratings = text_folder_lines(spark, options.ratings).withColumnRenamed(
        "body", "line"
    )
    titles = movies.materialize_titles(read_ordered_lines(spark, options.movies))
    _monitor_job(movies.track_top_rated(ratings, _build_run_config(options), titles))


def _read_rate_limited_messages(spark: SparkSession, options: Namespace) -> DataFrame:
    return parquet_stream(spark, options.folder, delivery_bytes=options.delivery_bytes)


def _build_run_config(options: Namespace) -> Run:
    return Run(options.run, None if options.once else options.seconds)


def _monitor_job(job: StreamingJob) -> None:
    """Show the first result rows as non-empty micro-batches complete, until the job ends or is interrupted."""
    last_shown_batch_id, terminated = None, False
    with job:
        while not terminated:
            terminated = job.query.awaitTermination(timeout=1)
            latest_batch_id = max(
                (
                    progress.batchId
                    for progress in job.query.recentProgress
                    if progress.numInputRows
                ),
                default=last_shown_batch_id,
            )
            if latest_batch_id != last_shown_batch_id:
                job.result().show(truncate=False)
                last_shown_batch_id = latest_batch_id
