"""Stream-stream joins across batches."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtable.functions.clock import epoch_micros, to_micros
from flowtable.functions.columns import ColumnOrName
from flowtable.operators.joins import join_by_key
from flowtable.plans.workspace import materialize, temporary_folder
from flowtable.streaming.control import Run, StreamingJob
from flowtable.streaming.deliveries import MICRO_BATCH_COLUMN, MicroBatchStore
from flowtable.streaming.sinks import SnapshotTable


def interval_join(
    left: DataFrame,
    right: DataFrame,
    run: Run,
    key: str,
    within: timedelta,
    disorder: timedelta | None = None,
) -> StreamingJob:
    """Join each left row on ``key`` to the right rows arriving up to ``within`` after it, and append the matches.

    The result has the join key, the other columns of both streams except ``arrival_time``, and ``wait_micros``. Only
    rows that can still match are kept in state between micro-batches; all others are evicted.

    By default each stream must be in order, and either may run ahead by any amount: a row is buffered until the other
    stream has passed its join interval. With ``disorder``, rows may lag that far behind the latest arrival time of
    both streams and are evicted by that shared watermark, so an idle stream does not block eviction.

    Each micro-batch is joined as a static DataFrame. Spark's native stream-stream join sends all rows for a key to one
    task and does several state lookups per row, whereas this approach distributes hot keys and processes rows in bulk.
    """
    if within <= timedelta(0):
        raise ValueError("the time bound must be positive")
    spark = left.sparkSession
    state = SnapshotTable(spark, run.path("waiting"))
    output = MicroBatchStore(spark, run.path("output"))

    def process_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
        df = df.withColumn("is_new", F.lit(True))
        if micro_batch_id > 0:
            df = df.unionByName(
                state.read(before=micro_batch_id).withColumn("is_new", F.lit(False))
            )
        with temporary_folder(spark, "join") as temp_dir:
            candidates = materialize(df, temp_dir)
            output.write(
                _join_new_rows(candidates, key, to_micros(within)), micro_batch_id
            )
            state.replace(
                _evict_expired_rows(candidates, within, disorder).drop("is_new"),
                micro_batch_id,
            )

    unioned = (
        union_join_sides(left, right, key)
        .withColumn("at", epoch_micros("arrival_time"))
        .drop("arrival_time")
    )
    return run.for_each_delivery(
        unioned,
        process_micro_batch,
        lambda: output.read(output.finished()).drop(MICRO_BATCH_COLUMN),
    )


def union_join_sides(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Union both streams as ``arrival_time``, the key and a ``left`` or ``right`` payload struct. Drops null keys."""

    def pack_side(stream: DataFrame, side: str) -> DataFrame:
        payload = [
            column for column in stream.columns if column not in ("arrival_time", key)
        ]
        return stream.filter(F.col(key).isNotNull()).select(
            "arrival_time", key, F.struct(*payload).alias(side)
        )

    return pack_side(left, "left").unionByName(
        pack_side(right, "right"), allowMissingColumns=True
    )


def unpack_side(unioned: DataFrame, side: str, *columns: ColumnOrName) -> DataFrame:
    """Select one side of a :func:`union_join_sides` result: the given columns, followed by its payload columns."""
    return unioned.filter(F.col(side).isNotNull()).select(*columns, f"{side}.*")


def _evict_expired_rows(
    df: DataFrame, within: timedelta, disorder: timedelta | None
) -> DataFrame:
    is_left = F.col("left").isNotNull()
    arrival = F.col("at")
    if disorder is None:
        max_left_time, max_right_time = df.agg(
            F.max(F.when(is_left, arrival)), F.max(F.when(~is_left, arrival))
        ).first()
        watermark = F.when(is_left, max_right_time).otherwise(max_left_time)
    else:
        watermark = F.lit(df.agg(F.max(arrival) - to_micros(disorder)).first()[0])
    latest_match_time = F.when(is_left, arrival + to_micros(within)).otherwise(arrival)
    return df.filter(watermark.isNull() | (watermark <= latest_match_time))


def _join_new_rows(df: DataFrame, key: str, within: int) -> DataFrame:
    """Join on time buckets of width ``within``, so a left row is compared only with its own bucket and the next."""

    def select_side(side: str, bucket) -> DataFrame:
        prefixed_columns = [
            F.col(column).alias(f"{side}_{column}") for column in ("at", "is_new")
        ]
        return unpack_side(df, side, key, bucket.alias("slot"), *prefixed_columns)

    bucket = F.col("at") - F.pmod("at", F.lit(within))
    wait_micros = F.col("right_at") - F.col("left_at")
    pairs = join_by_key(
        select_side("left", F.explode(F.array(bucket, bucket + within))),
        select_side("right", bucket),
        [key, "slot"],
    )
    pairs = pairs.filter(
        wait_micros.between(0, within) & (F.col("left_is_new") | F.col("right_is_new"))
    )
    return pairs.withColumn("wait_micros", wait_micros).drop(
        "slot", "left_at", "right_at", "left_is_new", "right_is_new"
    )
