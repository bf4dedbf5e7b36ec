"""Exact top-k search by inner product over an impact-ordered index.

The index is a table with one row per bounded-size shard. Queries are grouped into bounded-size blocks, and each
(shard, block) pair is searched independently, emitting only the top k results per query. Neither side is
broadcast, so both can be arbitrarily large.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtable.llm.arrays import to_list_array
from flowtable.llm.columns import named
from flowtable.llm.impact_index import ImpactIndex
from flowtable.operators.ordering import get_top_n_per_group
from flowtable.plans.sizing import get_shuffle_partitions
from flowtable.plans.workspace import materialize, temporary_folder

_QUERY_BATCH_SIZE = 256
# Below this squared norm, the inner product of any two vectors fits in 64 bits.
_MAX_SQUARED_NORM = 2.0**62


def quantize(vector: Column | str, scale: int) -> Column:
    """Apply ``floor(scale * x)`` element-wise. Return null if the vector is null or contains null, NaN or infinity."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(scale * x.cast("double")))
    )


def build_index(
    vectors: DataFrame,
    shard_rows: int = 8192,
    levels: int = 64,
    vec_id: str = "vec_id",
    vector: str = "vector",
) -> DataFrame:
    """Index integer vectors using ``levels`` quantisation levels per sign. The result can be saved and reused.

    Rows are dropped if the ID, the vector or any component is null, or if the norm is at least 2 ** 31, where scores
    could overflow 64 bits. Vectors with fewer dimensions are zero-padded. Duplicate rows are preserved. Neither
    ``shard_rows`` nor ``levels`` affects search results.
    """

    def index_shard(table: pa.Table) -> pa.Table:
        index = ImpactIndex.build(
            table["id"].to_numpy(), _to_matrix(table["vector"].combine_chunks()), levels
        )
        columns = {
            name: to_list_array(values.ravel(), [0, values.size])
            for name, values in index._asdict().items()
        }
        return pa.table({"shard": table["part"][:1], **columns})

    schema = "shard long, " + ", ".join(
        f"{name} array<long>" for name in ImpactIndex._fields
    )
    with temporary_folder(vectors.sparkSession, "vectors") as temp_dir:
        shards_df, _ = _assign_shards(
            materialize(_filter_valid_vectors(vectors, vec_id, vector), temp_dir),
            shard_rows,
        )
        return materialize(shards_df.groupBy("part").applyInArrow(index_shard, schema))


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_rows: int = 1024,
    vec_id: str = "vec_id",
    vector: str = "vector",
) -> DataFrame:
    """Return up to k indexed rows with the highest inner product for each query, excluding the query's own ID.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties are broken by ascending ID.
    Queries are validated like indexed rows, and duplicate queries each get their own results. The result is empty if
    either input is empty. Columns other than the ID and the vector are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    sharded_df, block_count = _assign_shards(
        materialize(_filter_valid_vectors(queries, vec_id, vector)), block_rows
    )
    blocks_df = sharded_df.groupBy("part").agg(
        F.collect_list(F.struct("row", "id", "vector")).alias("queries")
    )
    shard_count = index.agg(F.zeroifnull(F.max("shard")) + 1).first()[0]

    join_keys = ["shard", "part"]
    partition_count = _task_count(index, shard_count * block_count)
    shards_df = index.withColumn("part", _explode_range(block_count)).repartition(
        partition_count, *join_keys
    )
    blocks_df = blocks_df.withColumn("shard", _explode_range(shard_count)).repartition(
        partition_count, *join_keys
    )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                yield from _search_tile(
                    {name: batch[name][row_idx].values for name in batch.column_names},
                    k,
                )

    tiles_df = shards_df.join(blocks_df.hint("shuffle_hash"), join_keys).drop(
        *join_keys
    )
    candidates_df = tiles_df.mapInArrow(
        search_tiles, "row long, query_id long, vec_id long, score long"
    )
    top_k_df = get_top_n_per_group(
        candidates_df, ["row"], k, F.desc("score"), "vec_id", name="rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _search_tile(tile: dict[str, pa.Array], k: int) -> Iterator[pa.RecordBatch]:
    index = ImpactIndex(*(tile[name].to_numpy() for name in ImpactIndex._fields))
    width = len(index.vectors) // len(index.ids)
    index = index._replace(vectors=index.vectors.reshape(len(index.ids), width))
    for start in range(0, len(tile["queries"]), _QUERY_BATCH_SIZE):
        rows, ids, vectors = tile["queries"][
            start : start + _QUERY_BATCH_SIZE
        ].flatten()
        query_idx, vec_ids, scores = index.search(
            ids.to_numpy(), _to_matrix(vectors, width)[:, :width], k
        )
        yield pa.record_batch(
            {
                "row": rows.take(query_idx),
                "query_id": ids.take(query_idx),
                "vec_id": vec_ids,
                "score": scores,
            }
        )


def _filter_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    df = df.select(
        named(vec_id).cast("long").alias("id"),
        named(vector).cast("array<long>").alias("vector"),
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df = df.filter(F.col("id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))
    return valid_df.withColumn("row", F.monotonically_increasing_id())


def _assign_shards(df: DataFrame, rows_per_shard: int) -> tuple[DataFrame, int]:
    """Hash-partition rows evenly regardless of their IDs and vectors. Return the DataFrame and the shard count."""
    shard_count = df.count() // rows_per_shard + 1
    sharded_df = df.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(shard_count)))
    return sharded_df.repartition(_task_count(df, shard_count), "part"), shard_count


def _task_count(df: DataFrame, work_units: int) -> int:
    """Choose an explicit partition count, since AQE sizes partitions by bytes and these rows are compute-heavy."""
    spark = df.sparkSession
    return min(
        2 * work_units - 1,
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _to_matrix(vectors: pa.ListArray, min_width: int = 0) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
