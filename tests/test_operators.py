"""Test operators against brute-force references on edge cases and skewed data (one key in a third of the rows)."""

import math
import operator
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from flowtable.operators import (
    grouping,
    joins,
    ordering,
    pairs,
    partitioning,
    reducing,
    sketches,
)
from flowtable.operators.folding import NON_NEGATIVE_BALANCE, fold_in_order
from flowtable.operators.sql import query_view
from tests.helpers import to_multiset, make_df, max_partition_fraction, get_query_plan


@pytest.fixture(scope="module")
def odd_pairs() -> list[tuple]:
    rng = random.Random(1)
    keys = ["hot"] * 4 + [None, "", " a", "a", "A", "🌿"]
    values = [None, 0, 1, -1, 6, 7, -12, 2**31 - 1, -(2**31)]
    rows = [
        (3 * index - 100, rng.choice(keys), rng.choice(values)) for index in range(400)
    ]
    return [*rows, (5_000, "valueless", None), (5_001, "single", 4)]


@pytest.fixture(scope="module")
def pair_table(odd_pairs):
    return make_df("id bigint, key string, value bigint", odd_pairs, partitions=5)


def collect_values_by_key(rows, keep_nulls: bool = False) -> dict:
    values_by_key = defaultdict(list)
    for _, key, value in rows:
        if keep_nulls or value is not None:
            values_by_key[key].append(value)
    return values_by_key


def sort_nulls_first(values: list) -> list:
    return sorted(values, key=lambda value: (value is not None, value))


def make_skewed_df(spark, num_rows: int = 60_000):
    """Build a skewed DataFrame in which a third of the rows are duplicates with key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(num_rows, numPartitions=16).select(key.alias("key"))


def test_truncated_mean_rounds_toward_zero():
    df = make_df(
        "key string, value int",
        [("up", 6), ("up", 7), (None, -6), (None, -7), ("none", None)],
    )
    assert to_multiset(
        grouping.truncated_mean_by_key(df, "key", "value")
    ) == to_multiset([("up", 6), (None, -6)])


def test_group_values_preserves_nulls_and_duplicates(pair_table, odd_pairs):
    expected = [
        (key, sort_nulls_first(values))
        for key, values in collect_values_by_key(odd_pairs, keep_nulls=True).items()
    ]
    assert to_multiset(
        grouping.group_values(pair_table, ["key"], "value", "values")
    ) == to_multiset(expected)


def test_cogroup_shuffles_once_and_returns_empty_arrays_for_missing_side():
    left_df = make_df("key int, number int", [(1, 5), (1, 5), (None, 2)])
    right_df = make_df("key int, text string", [(1, "b"), (1, None), (3, "")])
    cogrouped_df = grouping.cogroup(["key"], {"numbers": left_df, "texts": right_df})
    assert get_query_plan(cogrouped_df).count("Exchange hashpartitioning") == 1
    assert to_multiset(cogrouped_df) == to_multiset(
        [(1, [5, 5], [None, "b"]), (None, [2], []), (3, [], [""])]
    )


def test_group_in_pages_preserves_all_values(pair_table, odd_pairs):
    expected = [
        (key, start // 7, sort_nulls_first(values)[start : start + 7])
        for key, values in collect_values_by_key(odd_pairs, keep_nulls=True).items()
        for start in range(0, len(values), 7)
    ]
    assert to_multiset(
        grouping.group_in_pages(pair_table, "key", "value", "values", page_size=7)
    ) == to_multiset(expected)


def test_cogroup_in_pages_pads_shorter_side_with_empty_pages():
    left_df = make_df(
        "key int, number int",
        [(None, 5), (None, None), (None, 5), (None, 1), (None, 9), (1, 2)],
    )
    right_df = make_df(
        "key int, text string", [(None, "b"), (None, "a"), (None, "c"), (3, None)]
    )
    assert to_multiset(
        grouping.cogroup_in_pages(
            ["key"], {"numbers": left_df, "texts": right_df}, page_size=2
        )
    ) == to_multiset(
        [
            (None, 0, [None, 1], ["a", "b"]),
            (None, 1, [5, 5], ["c"]),
            (None, 2, [9], []),
            (1, 0, [2], []),
            (3, 0, [], [None]),
        ]
    )


def test_group_in_pages_distributes_hot_key_across_partitions(spark, no_broadcast):
    hot_key_df = spark.range(60_000, numPartitions=16).select(
        F.lit(0).alias("key"), "id"
    )
    pages_df = grouping.group_in_pages(hot_key_df, "key", "id", "ids", page_size=100)
    assert max_partition_fraction(pages_df) < 0.25
    assert to_multiset(pages_df) == to_multiset(
        (0, page, list(range(100 * page, 100 * page + 100))) for page in range(600)
    )


@pytest.mark.parametrize("rows_per_batch", ["3", "10000"])
def test_reduce_by_key_applies_custom_reducers(
    pair_table, odd_pairs, setting, rows_per_batch
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    reduced_df = reducing.reduce_by_key(
        pair_table, ["key"], "value", {"total": operator.add, "divisor": np.gcd}
    )
    expected = [
        (key, sum(values), math.gcd(*values))
        for key, values in collect_values_by_key(odd_pairs).items()
    ]
    assert to_multiset(reduced_df) == to_multiset(expected)


def test_reduce_by_key_supports_composite_keys(pair_table, odd_pairs, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = pair_table.withColumn("third", F.nullif(F.pmod("id", F.lit(9)), F.lit(2)))
    reduced_df = reducing.reduce_by_key(
        df, ["third", "key"], "value", {"extreme": reducing.farther_from_zero}
    )
    groups = collect_values_by_key(
        (id, (None if id % 9 == 2 else id % 9, key), value)
        for id, key, value in odd_pairs
    )
    assert to_multiset(reduced_df) == to_multiset(
        (*key, max(values, key=lambda v: (abs(v), v))) for key, values in groups.items()
    )


def test_builtin_reducers_do_not_overflow_silently():
    int64_max = np.array([2**63 - 1])
    int64_min = np.array([-(2**63)])
    assert reducing.farther_from_zero(int64_max, int64_max - 1) == int64_max
    assert (
        reducing.farther_from_zero(int64_max, int64_min)
        == int64_min
        == reducing.farther_from_zero(int64_min + 1, int64_min)
    )
    with pytest.raises(ValueError, match="overflow"):
        reducing.add_checked(int64_max, int64_max)


def test_native_and_python_reducers_match_at_int64_limits():
    int64_max = 2**63 - 1
    groups = {
        "high": [int64_max, 1, -int64_max],
        "low": [-int64_max - 1, -1],
        "mixed": [-int64_max - 1, int64_max],
        "tie": [-3, 3],
    }
    df = make_df(
        "key string, value bigint",
        [(key, value) for key, values in groups.items() for value in values],
    )
    expected = to_multiset(
        (key, max(values, key=lambda v: (abs(v), v))) for key, values in groups.items()
    )
    for reducer in (reducing.MAX_BY_ABS, reducing.farther_from_zero):
        assert (
            to_multiset(
                reducing.reduce_by_key(df, ["key"], "value", {"extreme": reducer})
            )
            == expected
        )


def test_reduce_in_order_preserves_order_across_tasks_and_batches(
    pair_table, odd_pairs, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    value_col = F.concat("value", F.lit(";"))
    reducers = {"joined": operator.add}
    expected_by_key = {
        key: "".join(f"{value};" for value in values)
        for key, values in collect_values_by_key(odd_pairs).items()
    }
    assert (
        dict(
            reducing.reduce_in_order(
                pair_table, ["key"], value_col, "id", reducers
            ).collect()
        )
        == expected_by_key
    )
    expected_global = "".join(
        f"{value};" for *_, value in odd_pairs if value is not None
    )
    assert to_multiset(
        reducing.reduce_in_order(pair_table, [], value_col, "id", reducers)
    ) == to_multiset([(expected_global,)])


@pytest.mark.parametrize(
    "fold", [NON_NEGATIVE_BALANCE, NON_NEGATIVE_BALANCE._replace(shorten=None)]
)
def test_fold_in_order_resumes_from_previous_state(
    pair_table, odd_pairs, setting, fold
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    previous_state_df = fold_in_order(
        pair_table.where("id < 500"), "key", "value", ["id"], fold
    )
    folded_df = fold_in_order(
        pair_table.where("id >= 500"), "key", "value", ["id"], fold, previous_state_df
    )
    expected = [
        (key, reduce(fold.rule, values, 0), len(values))
        for key, values in collect_values_by_key(odd_pairs).items()
    ]
    assert to_multiset(folded_df) == to_multiset([*expected, ("valueless", 0, 0)])


def test_reduce_by_key_supports_strings():
    df = make_df(
        "key int, value string", [(1, "b"), (1, "é"), (1, ""), (2, "a"), (2, None)]
    )
    assert to_multiset(
        reducing.reduce_by_key(df, ["key"], "value", {"last": np.maximum})
    ) == to_multiset([(1, "é"), (2, "a")])


def test_reduce_all_returns_one_row_unless_input_is_empty(spark):
    factors_df = spark.range(1, 11, numPartitions=4)
    assert to_multiset(
        reducing.reduce_all(factors_df, "id", {"product": operator.mul})
    ) == to_multiset([(math.factorial(10),)])
    assert (
        reducing.reduce_all(
            factors_df.where("id < 0"), "id", {"product": operator.mul}
        ).collect()
        == []
    )


def test_subtraction_follows_the_given_order(pair_table, odd_pairs):
    assert to_multiset(
        reducing.subtract_in_order(pair_table, "key", "value", "id")
    ) == to_multiset(
        (
            key,
            reduce(operator.sub, values),
            reduce(lambda acc, value: value - acc, reversed(values)),
        )
        for key, values in collect_values_by_key(odd_pairs).items()
    )


def test_product_sign_and_log10_handle_large_products(pair_table, odd_pairs):
    exact_product = math.prod(value for _, _, value in odd_pairs if value)
    sign, magnitude = pair_table.agg(
        reducing.product_sign("value"), reducing.product_log10("value")
    ).first()
    assert (sign, magnitude) == (
        1 if exact_product > 0 else -1,
        pytest.approx(math.log10(abs(exact_product))),
    )


def test_add_row_numbers_numbers_and_returns_rows_in_sort_order(pair_table, odd_pairs):
    expected = sorted(
        odd_pairs, key=lambda row: (row[2] is None, -(row[2] or 0), row[0])
    )
    numbered_df = ordering.add_row_numbers(pair_table, F.desc_nulls_last("value"), "id")
    assert list(map(tuple, numbered_df.collect())) == [
        (row_no, *row) for row_no, row in enumerate(expected, start=1)
    ]


def test_add_row_numbers_distributes_duplicates_across_partitions(spark):
    numbered_df = ordering.add_row_numbers(make_skewed_df(spark), "key")
    result_pdf = numbered_df.toPandas()
    assert (
        result_pdf["row_no"].tolist() == list(range(1, 60_001))
        and result_pdf["key"].is_monotonic_increasing
    )
    assert max_partition_fraction(numbered_df) < 0.25


def test_add_row_numbers_handles_empty_input(pair_table):
    assert (
        ordering.add_row_numbers(pair_table.where("id is null"), "id").collect() == []
    )


def test_top_n_avoids_full_sort(pair_table):
    top_df = ordering.get_top_n(pair_table.select("value"), 3, F.desc("value"))
    assert "TakeOrderedAndProject" in get_query_plan(top_df)
    assert to_multiset(top_df) == to_multiset((rank, 2**31 - 1) for rank in (1, 2, 3))


def test_top_n_per_group_applies_limit_before_shuffle(pair_table, odd_pairs):
    top_df = ordering.get_top_n_per_group(
        pair_table.dropna(subset="value").drop("id"), ["key"], 2, "value"
    )
    assert "row_number(), 2, Partial" in get_query_plan(top_df)
    assert to_multiset(top_df) == to_multiset(
        (key, rank, value)
        for key, values in collect_values_by_key(odd_pairs).items()
        for rank, value in enumerate(sorted(values)[:2], start=1)
    )


def test_lookup_join_distributes_hot_key_and_preserves_all_rows(spark, no_broadcast):
    lookup_df = spark.range(0, 60_000, 2).select(
        F.col("id").cast("int").alias("key"), (F.col("id") + 1).alias("found")
    )
    joined_df = joins.lookup_join(make_skewed_df(spark), lookup_df, ["key"])
    assert max_partition_fraction(joined_df) < 0.25
    keys = [key if key % 3 else 0 for key in range(60_000)]
    assert to_multiset(joined_df) == to_multiset(
        (key, None if key % 2 else key + 1) for key in keys
    )


def test_join_by_key_handles_different_hot_key_on_each_side(spark, no_broadcast):
    left_df = (
        make_skewed_df(spark)
        .union(spark.range(1, 2))
        .withColumn("left", F.col("key") * 2)
    )
    right_df = (
        make_skewed_df(spark)
        .select((F.col("key") + 1).alias("key"))
        .union(spark.range(2))
    )
    right_df = right_df.withColumn("right", -F.col("key"))
    joined_df = joins.join_by_key(left_df, right_df, ["key"])
    assert max_partition_fraction(joined_df) < 0.25
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key"))


def test_join_by_key_handles_same_hot_key_on_both_sides(spark, no_broadcast):
    def make_hot_key_df(value_col: str):
        return spark.range(8_000, numPartitions=4).select(
            F.lit(0).alias("key"), F.col("id").alias(value_col)
        )

    joined_df = joins.join_by_key(
        make_hot_key_df("left"), make_hot_key_df("right"), ["key"]
    )
    assert "_left_salt" in get_query_plan(
        joined_df
    ) and "_right_salt" in get_query_plan(joined_df)
    count, checksum = joined_df.agg(
        F.count("*"), F.sum(F.col("left") * F.col("right"))
    ).first()
    assert (count, checksum) == (8_000**2, sum(range(8_000)) ** 2)


def test_lookup_join_broadcasts_small_table_and_never_matches_null_keys():
    df = make_df("key int", [(1,), (None,)])
    lookup_df = make_df("key int, found string", [(1, "one"), (None, "null")])
    joined_df = joins.lookup_join(df, lookup_df, ["key"], "inner")
    assert "BroadcastHashJoin" in get_query_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset([(1, "one")])


def test_map_values_and_flat_map_accept_pandas_udfs():
    @F.pandas_udf("string")
    def to_title_case(texts: pd.Series) -> pd.Series:
        return texts.str.title()

    @F.pandas_udf("array<string>")
    def split_on_hyphen(texts: pd.Series) -> pd.Series:
        return texts.str.split("-")

    df = make_df("key int, value string", [(1, "a-b"), (2, None)])
    exploded_df = pairs.flat_map(
        pairs.map_values(df, "value", to_title_case),
        "value",
        split_on_hyphen,
        "piece",
        position="at",
    )
    assert to_multiset(exploded_df) == to_multiset([(1, 0, "A"), (1, 1, "B")])


def test_filter_contains_matches_literal_substring():
    df = make_df("text string", [("50% a.b",), ("500 axb",), (None,)])
    assert to_multiset(pairs.filter_contains(df, "text", "% a.")) == to_multiset(
        [("50% a.b",)]
    )


def test_modulo_partitioning_handles_negative_keys(spark):
    partitioned_df = partitioning.partition_by_key(
        spark.range(-20, 30), "id", 10, partitioning.by_remainder
    )
    assert to_multiset(
        partitioning.get_key_distribution(partitioned_df, "id")
    ) == to_multiset((key, key % 10, 1) for key in range(-20, 30))


def test_hash_partitioning_depends_only_on_key(pair_table, odd_pairs):
    partitioned_df = partitioning.partition_by_key(pair_table, "key", 8)
    distribution = to_multiset(partitioning.get_key_distribution(partitioned_df, "key"))
    assert to_multiset(partitioned_df) == to_multiset(odd_pairs)
    assert to_multiset((key, n) for key, _, n in distribution) == to_multiset(
        Counter(key for _, key, _ in odd_pairs).items()
    )
    shuffled_df = partitioning.partition_by_key(pair_table.repartition(2), "key", 8)
    assert (
        to_multiset(partitioning.get_key_distribution(shuffled_df, "key"))
        == distribution
    )


def test_out_of_range_partition_id_fails_job(spark):
    with pytest.raises(SparkRuntimeException, match="placement rule"):
        partitioning.partition_by_key(
            spark.range(5), "id", 3, lambda key, _: key
        ).collect()


def test_round_robin_repartition_balances_duplicate_rows(spark):
    skewed_df = make_skewed_df(spark, 3_000).repartition(4, "key")
    balanced_df = partitioning.repartition_round_robin(skewed_df, 10)
    sizes = dict(partitioning.get_partition_sizes(balanced_df, 10).collect())
    assert sorted(sizes) == list(range(10)) and all(
        abs(size - 300) <= 4 for size in sizes.values()
    )
    assert to_multiset(balanced_df) == to_multiset(skewed_df)


def test_partition_sizes_include_empty_partitions(spark):
    sizes_df = partitioning.get_partition_sizes(
        partitioning.repartition_round_robin(spark.range(1), 3), 3
    )
    assert sorted(row.n for row in sizes_df.collect()) == [0, 0, 1]


def test_estimate_quantiles_returns_input_values_within_rank_error(spark):
    offset = 10**17 + 1
    df = make_skewed_df(spark, 300_000).select(
        (F.col("key") * 3 + offset).alias("number")
    )
    values = sorted(df.toPandas()["number"].tolist())
    quantiles = sorted(sketches.estimate_quantiles(df, "number", pieces=5).collect())
    assert [quantile.cut_no for quantile in quantiles] == [1, 2, 3, 4]
    for cut_no, boundary in quantiles:
        lower_rank = bisect_left(values, boundary)
        upper_rank = bisect_right(values, boundary)
        assert lower_rank < upper_rank
        assert (
            lower_rank / len(values) - 0.01
            <= cut_no / 5
            <= upper_rank / len(values) + 0.01
        )


def test_frequent_values_are_within_error_bounds_at_high_cardinality(spark):
    counts = {"": 100_000, "just frequent": 1_500, "just rare": 1_199, "🌿": 4_000}
    rare_df = spark.range(300_000 - sum(counts.values())).select(
        F.col("id").cast("string").alias("word")
    )
    df = reduce(
        lambda acc, word: acc.union(spark.range(counts[word]).select(F.lit(word))),
        counts,
        rare_df,
    )
    estimates = dict(
        sketches.find_frequent_values(
            df.repartition(3), "word", share=0.005, error=0.001
        ).collect()
    )
    assert estimates.keys() == {"", "just frequent", "🌿"}
    assert all(
        abs(estimate - counts[word]) <= 300 for word, estimate in estimates.items()
    )


def test_sketches_return_no_rows_for_all_null_input():
    df = make_df("number bigint, word string", [(None, None)])
    assert sketches.estimate_quantiles(df, "number", 5).collect() == []
    assert sketches.find_frequent_values(df, "word", 0.5, 0.1).collect() == []


def test_query_parameters_prevent_sql_injection():
    # The SQL injection payload is synthetic test data.
    df = make_df("name string", [("a",), ("' OR ''='",)])
    result_df = query_view(
        df, "names", "SELECT * FROM names WHERE name = :wanted", wanted="' OR ''='"
    )
    assert to_multiset(result_df) == to_multiset([("' OR ''='",)])
