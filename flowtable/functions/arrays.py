"""Array column helpers: head and tail, folds, ranges and value counts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowtable.functions.columns import ColumnOrName, let

BinaryOperator = Callable[[Column, Column], Column]


def head(values: ColumnOrName) -> Column:
    """Return the first element, or null for an empty array."""
    return F.get(values, 0)


def tail(values: ColumnOrName) -> Column:
    """Return all elements after the first. An empty array stays empty."""
    return F.slice(values, 2, F.size(values))


def fold_left(values: ColumnOrName, initial: Column, rule: BinaryOperator) -> Column:
    """Fold left: ``rule(rule(initial, v1), v2)`` and so on. ``rule`` must return the type of ``initial``."""
    return F.aggregate(values, initial, lambda acc, value: rule(acc, value))


def fold_right(values: ColumnOrName, initial: Column, rule: BinaryOperator) -> Column:
    """Fold right: ``rule(v1, rule(v2, ... rule(vn, initial)))``. ``rule`` must return the type of ``initial``."""
    return F.aggregate(F.reverse(values), initial, lambda acc, value: rule(value, acc))


def reduce_left(values: ColumnOrName, rule: BinaryOperator) -> Column:
    """Fold from the left, starting with the first element. Return null for an empty array."""
    return fold_left(tail(values), head(values), rule)


def reduce_right(values: ColumnOrName, rule: BinaryOperator) -> Column:
    """Fold from the right, starting with the last element. Return null for an empty array."""
    return reduce_left(F.reverse(values), lambda acc, value: rule(value, acc))


def format_reduce_left(operands: ColumnOrName, name: str) -> Column:
    """Format a left reduction of a non-empty array as ``name(name(x, y), z)``.

    Builds the string in one pass, because reducing by concatenation would copy the accumulator for every element.
    """
    suffix = F.array_join(
        F.transform(tail(operands), lambda x: F.concat(F.lit(", "), x, F.lit(")"))), ""
    )
    return F.concat(
        F.repeat(F.lit(f"{name}("), F.size(operands) - 1), head(operands), suffix
    )


def format_reduce_right(operands: ColumnOrName, name: str) -> Column:
    """Format a right reduction of a non-empty array as ``name(x, name(y, z))``, in one pass."""
    depth = F.size(operands) - 1
    prefixes = F.transform(
        F.slice(operands, 1, depth),
        lambda x: F.concat(F.lit(f"{name}("), x, F.lit(", ")),
    )
    return F.concat(
        F.array_join(prefixes, ""), F.get(operands, depth), F.repeat(F.lit(")"), depth)
    )


def range_to(start: Column | int, end: Column | int, step: int = 1) -> Column:
    """Return the inclusive range from ``start`` to ``end`` by ``step``; empty if ``start`` is already past ``end``."""
    if step == 0:
        raise ValueError("the step must not be zero")
    start, end = F.lit(start), F.lit(end)
    is_empty = start > end if step > 0 else start < end
    return F.when(is_empty, F.array()).otherwise(F.sequence(start, end, F.lit(step)))


def range_until(start: Column | int, end: Column | int, step: int = 1) -> Column:
    """Like :func:`range_to`, but ``end`` is exclusive."""
    return range_to(start, F.lit(end) - (1 if step > 0 else -1), step)


def sum_over_range(
    start: Column | int, end: Column | int, rule: Callable[[Column], Column]
) -> Column:
    """Return the 64-bit sum of ``rule(k)`` for k from ``start`` to ``end`` inclusive, or 0 for an empty range."""
    return fold_left(
        range_to(start, end),
        F.lit(0).cast("long"),
        lambda acc, k: acc + rule(k.cast("long")),
    )


def value_counts(values: ColumnOrName) -> Column:
    """Count each distinct element, returning an array of ``struct<value, n>`` in ascending order of value."""

    def run_length_encode(sorted_values: Column) -> Column:
        def is_run_end(end: Column) -> Column:
            return (end == F.size(sorted_values)) | ~F.get(
                sorted_values, end - 1
            ).eqNullSafe(F.get(sorted_values, end))

        def encode_runs(run_ends: Column) -> Column:
            def encode_run(end: Column, index: Column) -> Column:
                start = F.coalesce(F.get(run_ends, index - 1), F.lit(0))
                return F.struct(
                    F.get(sorted_values, start).alias("value"),
                    (end - start).cast("long").alias("n"),
                )

            return F.transform(run_ends, encode_run)

        return let(
            F.filter(range_to(1, F.size(sorted_values)), is_run_end), encode_runs
        )

    return let(F.sort_array(values), run_length_encode)
