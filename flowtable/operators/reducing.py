"""Custom reductions, ordered reductions and overflow-safe product aggregates."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtable.functions.columns import ColumnOrName, as_column
from flowtable.operators.ordering import add_row_numbers, sort_rows

ArrayReducer = Callable[[np.ndarray, np.ndarray], np.ndarray | tuple[np.ndarray, ...]]
"""Combines two NumPy arrays element-wise. Structs are passed as record arrays and returned as a tuple of fields."""

_CHUNK_BYTES = 32 << 20


@dataclass(frozen=True)
class NativeReducer:
    """A reducer paired with an equivalent Spark aggregate, so the reduction can run entirely in the JVM."""

    combine: ArrayReducer
    aggregate: Callable[[Column], Column]

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.combine(left, right)


def reduce_by_key(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    reducers: Mapping[str, ArrayReducer],
) -> DataFrame:
    """Reduce each key's non-null values with binary reducers, producing one column per reducer.

    Reducers must be associative, commutative and type-preserving, like ``operator.add`` or ``np.gcd``.
    Values are combined map-side, so each task shuffles at most one row per key for each 32 MB chunk. If every
    reducer is a :class:`NativeReducer`, the reduction runs entirely in the JVM.
    """
    keys, value, reducers = list(keys), as_column(value), dict(reducers)
    values_df = df.filter(value.isNotNull()).select(
        *keys, *(value.alias(name) for name in reducers)
    )
    if all(isinstance(reducer, NativeReducer) for reducer in reducers.values()):
        agg_exprs = {
            name: reducer.aggregate(F.col(name)).cast(values_df.schema[name].dataType)
            for name, reducer in reducers.items()
        }
        return values_df.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
    return _reduce_two_phase(values_df, keys, [], reducers)


def reduce_in_order(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    order: str,
    reducers: Mapping[str, ArrayReducer],
) -> DataFrame:
    """Like :func:`reduce_by_key`, but by ascending ``order``, for associative, non-commutative reducers.

    A skew-resistant sort range-partitions the rows. Each task reduces its range and the partial results are merged
    in order, so no task needs an entire group. With no keys, returns a single row, or none if there are no values.
    """
    keys, value = ["_all", *keys], as_column(value)
    non_null_df = df.filter(value.isNotNull()).select(
        *keys[1:], F.col(order).alias("_order"), value.alias("_value")
    )
    sorted_df = sort_rows(non_null_df, *keys[1:], "_order").withColumn("_all", F.lit(0))
    values_df = sorted_df.select(
        *keys, "_order", *(F.col("_value").alias(name) for name in reducers)
    )
    return _reduce_two_phase(values_df, keys, ["_order"], dict(reducers)).drop(
        "_all", "_order"
    )


def _reduce_two_phase(
    df: DataFrame, keys: list[str], order: list[str], reducers: dict[str, ArrayReducer]
) -> DataFrame:
    """Reduce within each partition, then shuffle and merge the partial results by key."""

    def reduce_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, buffered_bytes = [], 0
        for batch in batches:
            chunk.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _CHUNK_BYTES:
                yield _reduce(chunk, keys, reducers)
                chunk, buffered_bytes = [], 0
        if chunk:
            yield _reduce(chunk, keys, reducers)

    def reduce_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_group = []
        for batch in batches:
            reduced = _reduce([*pending_group, batch], keys, reducers)
            yield reduced[:-1]
            pending_group = [reduced[-1:]]
        yield from pending_group

    partial_df = df.mapInArrow(reduce_chunks, df.schema)
    return (
        partial_df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(reduce_sorted, df.schema)
    )


def _reduce(
    batches: list[pa.RecordBatch], keys: list[str], reducers: Mapping[str, ArrayReducer]
) -> pa.RecordBatch:
    """Reduce each key's values in input order, taking the remaining columns from its first row.

    Uses pairwise reduction: each pass halves every group by combining adjacent values, with one call per reducer.
    """
    batch = pa.concat_batches(batches)
    group_ids = _factorize_keys(batch, keys)
    sort_indices = np.argsort(group_ids, kind="stable")
    group_ids = group_ids[sort_indices]
    columns = [_to_numpy(batch[name])[sort_indices] for name in reducers]
    first_row_indices = sort_indices[_find_run_starts(group_ids)]
    while len(group_ids) > len(first_row_indices):
        is_left = (
            np.arange(len(group_ids)) - _find_run_starts(group_ids)[group_ids]
        ) % 2 == 0
        right_indices = np.flatnonzero(~is_left)
        for values, reducer in zip(columns, reducers.values()):
            combined = reducer(values[right_indices - 1], values[right_indices])
            values[right_indices - 1] = (
                np.rec.fromarrays(combined) if isinstance(combined, tuple) else combined
            )
        group_ids, columns = group_ids[is_left], [values[is_left] for values in columns]
    first_row_cols = batch.drop_columns(list(reducers)).take(first_row_indices).columns
    return pa.record_batch(
        [*first_row_cols, *map(_to_arrow, columns)], schema=batch.schema
    )


def _to_numpy(values: pa.Array) -> np.ndarray:
    if isinstance(values, pa.StructArray):
        return np.rec.fromarrays(
            list(map(_to_numpy, values.flatten())), names=values.type.names
        )
    return values.to_numpy(zero_copy_only=False)


def _to_arrow(values: np.ndarray) -> pa.Array | np.ndarray:
    names = values.dtype.names
    return (
        pa.StructArray.from_arrays([_to_arrow(values[name]) for name in names], names)
        if names
        else values
    )


def _factorize_keys(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Return a zero-based group ID for each row, numbering distinct keys in order of first appearance."""
    group_ids = np.zeros(len(batch), np.int64)
    for key in keys:
        codes = batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
        group_ids = (
            pa.array(group_ids * len(batch) + codes)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    return group_ids


def _find_run_starts(sorted_ids: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_ids, prepend=-1))


def reduce_all(
    df: DataFrame, value: ColumnOrName, reducers: Mapping[str, ArrayReducer]
) -> DataFrame:
    """Like :func:`reduce_by_key`, but over an entire column. Returns one row, or none if there are no values."""
    keyed_df = df.select(F.lit(0).alias("_all"), as_column(value).alias("_value"))
    return reduce_by_key(keyed_df, ["_all"], "_value", reducers).drop("_all")


def add_checked(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add element-wise, raising on overflow instead of wrapping around as NumPy does."""
    return pc.add_checked(left, right).to_numpy()


def farther_from_zero(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Select the value with the larger magnitude element-wise, preferring the positive one on ties."""
    high = np.maximum(left, right)
    low = np.minimum(left, right)
    return np.where(low >= -high, high, low)


def _max_by_abs(values: Column) -> Column:
    low, high = F.min(values), F.max(values)
    # The sum can only overflow when both operands have the same sign, so fall back to the sign of either one.
    return F.when(F.coalesce(F.try_add(low, high), low) >= 0, high).otherwise(low)


ADD = NativeReducer(add_checked, F.sum)
MAX_BY_ABS = NativeReducer(farther_from_zero, _max_by_abs)


def subtract_in_order(df: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """Reduce each key's non-null integers by subtraction, sorted by ascending ``order``.

    ``from_left`` is ``(v1 - v2) - v3 ...`` and ``from_right`` is ``v1 - (v2 - (v3 ...))``. Subtraction is not
    associative, but both results can be rewritten as sums in which each value's sign depends on its position,
    so no task needs an entire group.
    """
    non_null_df = df.filter(F.col(value).isNotNull()).select(
        key, order, F.col(value).cast("long").alias(value)
    )
    first_value = F.min_by(value, "row_no")
    alternating_sum = F.sum(F.col(value) * _sign_by_parity(F.col("row_no")))
    return (
        add_row_numbers(non_null_df, key, order)
        .groupBy(key)
        .agg(
            (first_value - (F.sum(value) - first_value)).alias("from_left"),
            (alternating_sum * _sign_by_parity(F.min("row_no"))).alias("from_right"),
        )
    )


def product_sign(value: ColumnOrName) -> Column:
    """Return an aggregate expression for the sign (1 or -1) of the product of the non-zero values."""
    return _sign_by_parity(F.count_if(as_column(value) < 0))


def product_log10(value: ColumnOrName) -> Column:
    """Return an aggregate expression for the base-10 logarithm of the absolute product of the non-zero values."""
    magnitude = F.abs(as_column(value).cast("double"))
    return F.coalesce(F.sum(F.when(magnitude > 0, F.log10(magnitude))), F.lit(0.0))


def _sign_by_parity(number: Column) -> Column:
    return F.when(number % 2 == 0, 1).otherwise(-1)
