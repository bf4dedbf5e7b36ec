"""Per-key counts, means and array aggregations. Null keys form their own group."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtable.functions.numbers import exact_sum, truncated_divide
from flowtable.operators.joins import lookup_join
from flowtable.operators.ordering import add_row_numbers
from flowtable.plans.workspace import materialize


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Return the row count ``n`` for each distinct combination of keys."""
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def truncated_mean_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return the ``mean`` of each key's non-null integers, computed exactly and truncated toward zero."""
    non_null_df = df.filter(F.col(value).isNotNull())
    return non_null_df.groupBy(key).agg(
        truncated_divide(exact_sum(value), F.count("*")).alias("mean")
    )


def group_values(
    df: DataFrame, keys: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Collect each key's values into an ascending array, keeping duplicates.

    Each output row must fit in one task's memory. For larger groups, use :func:`group_in_pages`.
    """
    return cogroup(keys, {output_col: df.select(*keys, value)})


def cogroup(keys: Sequence[str], sides: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per key found on any side, with an ascending array per side (possibly empty, never null).

    Each side must contain the keys and one value column; its name in ``sides`` becomes the output column name.
    The sides are unioned rather than joined, and values are aggregated map-side before a single shuffle.
    If a key may have too many values for one row, use :func:`cogroup_in_pages`.
    """
    return collect_sides(union_tagged_sides(keys, sides), keys, list(sides))


def union_tagged_sides(
    keys: Sequence[str], sides: Mapping[str, DataFrame]
) -> DataFrame:
    """Tag each side with its index and union them. This first step of :func:`cogroup` also supports streaming."""
    tagged_dfs = []
    for side_index, (name, side_df) in enumerate(sides.items()):
        value_cols = [column for column in side_df.columns if column not in keys]
        if len(value_cols) != 1:
            raise ValueError(
                f"side {name!r} needs exactly one column besides the keys, not {value_cols}"
            )
        tagged_dfs.append(
            side_df.select(
                *keys,
                F.lit(side_index).alias("_side"),
                F.col(value_cols[0]).alias(name),
            )
        )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def collect_sides(
    tagged_df: DataFrame, keys: Sequence[str], side_names: Sequence[str]
) -> DataFrame:
    """Collect each side's values into a sorted array per key. This is the second step of :func:`cogroup`."""

    def collect_side(side_index: int, name: str) -> Column:
        # collect_list drops nulls, so count them separately and prepend them.
        null_count = F.count_if(
            (F.col("_side") == side_index) & F.col(name).isNull()
        ).cast("int")
        return F.concat(
            F.array_repeat(F.lit(None), null_count), F.sort_array(F.collect_list(name))
        ).alias(name)

    return tagged_df.groupBy(*keys).agg(
        *(collect_side(side_index, name) for side_index, name in enumerate(side_names))
    )


def group_in_pages(
    df: DataFrame, key: str, value: str, output_col: str, page_size: int
) -> DataFrame:
    """Paginate each key's ascending values into rows of up to ``page_size`` values, with a zero-based ``page_no``.

    All values are kept, and no single task or row has to hold an entire group, however large.
    """
    return cogroup_in_pages([key], {output_col: df.select(key, value)}, page_size)


def cogroup_in_pages(
    keys: Sequence[str], sides: Mapping[str, DataFrame], page_size: int
) -> DataFrame:
    """Like :func:`cogroup`, but paginated as in :func:`group_in_pages`. Shorter sides are padded with empty pages.

    One skew-resistant sort numbers all values. Each value's page is derived from its offset within its key and side.
    """
    return paginate_sides(union_tagged_sides(keys, sides), keys, list(sides), page_size)


def paginate_sides(
    tagged_df: DataFrame,
    keys: Sequence[str],
    side_names: Sequence[str],
    page_size: int,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Collect each side's values into pages per key. This is the second step of :func:`cogroup_in_pages`.

    ``store`` materializes the small lookup table of start offsets for groups that span multiple pages.
    """
    if page_size < 1:
        raise ValueError("a page must hold at least one value")
    numbered_df = add_row_numbers(tagged_df, *keys, "_side", *side_names)
    # Wrap the join keys in a struct to make the join null-safe.
    keyed_df = numbered_df.select(
        F.struct(*keys, "_side").alias("_list"), "row_no", *side_names
    )
    offsets_df = keyed_df.groupBy("_list").agg(
        F.min("row_no").alias("_first"), F.count("*").alias("_length")
    )
    multi_page_df = store(offsets_df.filter(F.col("_length") > page_size))
    page_no = F.coalesce(
        truncated_divide(F.col("row_no") - F.col("_first"), F.lit(page_size)), F.lit(0)
    )
    paged_df = lookup_join(keyed_df, multi_page_df, ["_list"]).select(
        "_list.*", page_no.alias("page_no"), *side_names
    )
    return collect_sides(paged_df, [*keys, "page_no"], side_names)
