"""Mapping, grouping and reducing (key, value) pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable.functions.columns import match
from flowtable.functions.text import composed
from flowtable.operators import grouping, pairs, reducing
from flowtable.queries.tables import load

_RULES = {"total": reducing.ADD, "extreme": reducing.MAX_BY_ABS}
_CHECKSUM_MODULUS = 1_000_000_007
_CHECKSUM_BASE = 31


def map_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add 10 to every value and keep the keys."""
    pairs_df = load(spark, sf_dir, "keyed_values", "pair_id", "pair_key", "pair_value")
    return pairs.map_values(
        pairs_df, "pair_value", lambda value: value.cast("long") + 10, "mapped_value"
    )


MAP_VALUES_SQL = "SELECT pair_id, pair_key, pair_value::BIGINT + 10 AS mapped_value FROM keyed_values"


def count_by_normalized_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the pairs per key after Unicode NFC normalization.

    Normalization runs in Python, so the counts are pre-aggregated to normalize each distinct key only once.
    """
    raw_key_counts = grouping.count_by(load(spark, sf_dir, "keyed_values"), "pair_key")
    return (
        pairs.map_values(raw_key_counts, "pair_key", composed)
        .groupBy("pair_key")
        .agg(F.sum("n").alias("n"))
    )


COUNT_BY_NORMALIZED_KEY_SQL = "SELECT nfc_normalize(pair_key) AS pair_key, count(*) AS n FROM keyed_values GROUP BY 1"


def keys_and_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unpivot each pair into a key row and a value row."""
    return pairs.unpivot_keys_and_values(
        load(spark, sf_dir, "keyed_values"), "pair_key", "pair_value"
    )


KEYS_AND_VALUES_SQL = """
    SELECT 'key' AS side, pair_key AS element FROM keyed_values
    UNION ALL SELECT 'value', pair_value::VARCHAR FROM keyed_values
"""


def pair_match_branches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify every pair by the parity of its value, and grade it 1 to 9 if its key starts with A to I."""
    parity = match(F.col("pair_value") % 2, {"even": [0], "odd": [1, -1]})
    letters_by_grade = {
        grade: [letter, letter.lower()]
        for grade, letter in enumerate("ABCDEFGHI", start=1)
    }
    grade = match(F.substring("pair_key", 1, 1), letters_by_grade, default=0)
    return load(spark, sf_dir, "keyed_values").select(
        "pair_id", parity.alias("parity"), grade.alias("grade")
    )


PAIR_MATCH_BRANCHES_SQL = """
    SELECT pair_id, ['even', 'odd'][abs(pair_value % 2) + 1] AS parity,
           CASE WHEN regexp_matches(pair_key, '^[A-Ia-i]') THEN unicode(pair_key) % 32 ELSE 0 END AS grade
    FROM keyed_values
"""


def mean_by_key_truncated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean of each key's values, truncated to an integer."""
    return grouping.truncated_mean_by_key(
        load(spark, sf_dir, "keyed_values"), "pair_key", "pair_value"
    )


MEAN_BY_KEY_TRUNCATED_SQL = """
    SELECT pair_key, (sum(pair_value) // count(*))::BIGINT AS mean
    FROM keyed_values WHERE pair_value IS NOT NULL GROUP BY pair_key
"""


def reduce_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reduce each key's values to their sum and the value with the largest magnitude."""
    value = F.col("pair_value").cast("long")
    reduced_df = reducing.reduce_by_key(
        load(spark, sf_dir, "keyed_values"), ["pair_key"], value, _RULES
    )
    return reduced_df.withColumn("extreme", F.col("extreme").cast("int"))


REDUCE_BY_KEY_SQL = """
    SELECT pair_key, sum(pair_value)::BIGINT AS total,
           first(pair_value ORDER BY abs(pair_value::BIGINT) DESC, pair_value DESC) AS extreme
    FROM keyed_values WHERE pair_value IS NOT NULL GROUP BY pair_key
"""


def ordered_reduce_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reduce each key's values left and right by subtraction, ordered by pair ID."""
    return reducing.subtract_in_order(
        load(spark, sf_dir, "keyed_values"), "pair_key", "pair_value", "pair_id"
    )


ORDERED_REDUCE_BY_KEY_SQL = """
    SELECT pair_key,
           list_reduce(list(pair_value::BIGINT ORDER BY pair_id), lambda done, v: done - v) AS from_left,
           list_reduce(list(pair_value::BIGINT ORDER BY pair_id DESC), lambda done, v: v - done) AS from_right
    FROM keyed_values WHERE pair_value IS NOT NULL GROUP BY pair_key
"""


def ordered_reduce_by_rule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute polynomial checksums of the values per key and overall, in forward and reverse order."""

    def combine(left, right):
        digest = left["digest"] * right["shift"] + right["digest"]
        return (
            digest % _CHECKSUM_MODULUS,
            left["shift"] * right["shift"] % _CHECKSUM_MODULUS,
        )

    reducers = {
        "checksum": combine,
        "swapped": lambda left, right: combine(right, left),
    }
    digest = F.pmod(F.col("pair_value").cast("long"), F.lit(_CHECKSUM_MODULUS))
    value = F.struct(
        digest.alias("digest"), F.lit(_CHECKSUM_BASE).cast("long").alias("shift")
    )
    non_null_df = load(spark, sf_dir, "keyed_values").dropna(subset="pair_value")
    by_key = reducing.reduce_in_order(
        non_null_df, ["pair_key"], value, "pair_id", reducers
    ).withColumn("scope", F.lit("key"))
    overall = reducing.reduce_in_order(
        non_null_df, [], value, "pair_id", reducers
    ).withColumn("scope", F.lit("all"))
    checksums = by_key.unionByName(overall, allowMissingColumns=True)
    return checksums.select(
        "scope", "pair_key", *(F.col(name)["digest"].alias(name) for name in reducers)
    )


_APPEND_SQL = f"lambda done, v: (done * {_CHECKSUM_BASE} + v) % {_CHECKSUM_MODULUS}"

ORDERED_REDUCE_BY_RULE_SQL = f"""
    SELECT if(grouping(pair_key) = 0, 'key', 'all') AS scope, pair_key,
           list_reduce(list(digest ORDER BY pair_id), {_APPEND_SQL}) AS checksum,
           list_reduce(list(digest ORDER BY pair_id DESC), {_APPEND_SQL}) AS swapped
    FROM (
        SELECT *, (pair_value::BIGINT % {_CHECKSUM_MODULUS} + {_CHECKSUM_MODULUS}) % {_CHECKSUM_MODULUS} AS digest
        FROM keyed_values WHERE pair_value IS NOT NULL
    )
    GROUP BY ROLLUP (pair_key) HAVING count(*) > 0
"""


def global_reduce(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count all pairs and reduce their values to a sum and to a product, given as sign and logarithm."""
    return load(spark, sf_dir, "keyed_values").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("pair_value") == 0).alias("n_zeros"),
        F.sum("pair_value").alias("total"),
        reducing.product_sign("pair_value").alias("product_sign"),
        reducing.product_log10("pair_value").alias("product_log10"),
    )


GLOBAL_REDUCE_SQL = """
    SELECT count(*) AS n_rows, count(*) FILTER (pair_value = 0) AS n_zeros, sum(pair_value)::BIGINT AS total,
           coalesce(product(sign(nullif(pair_value, 0))), 1)::INT AS product_sign,
           coalesce(fsum(log10(abs(nullif(pair_value, 0)::DOUBLE))), 0) AS product_log10
    FROM keyed_values
"""


def global_reduce_by_rule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reduce all values to their sum and the value with the largest magnitude."""
    return reducing.reduce_all(
        load(spark, sf_dir, "keyed_values"), F.col("pair_value").cast("long"), _RULES
    )


GLOBAL_REDUCE_BY_RULE_SQL = """
    SELECT sum(value)::BIGINT AS total, first(value ORDER BY abs(value) DESC, value DESC) AS extreme
    FROM (SELECT pair_value::BIGINT AS value FROM keyed_values WHERE pair_value IS NOT NULL) HAVING count(*) > 0
"""


def group_values_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a sorted adjacency list for each source vertex."""
    return grouping.group_values(
        load(spark, sf_dir, "graph_edges"), ["src_id"], "dst_id", "dst_ids"
    )


GROUP_VALUES_BY_KEY_SQL = "SELECT src_id, list(dst_id ORDER BY dst_id) AS dst_ids FROM graph_edges GROUP BY src_id"


def group_values_in_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each vertex's sorted in-neighbors in pages of 1,000, as a high-degree vertex has too many for one row."""
    return grouping.group_in_pages(
        load(spark, sf_dir, "graph_edges"), "dst_id", "src_id", "src_ids", 1_000
    )


GROUP_VALUES_IN_PAGES_SQL = """
    SELECT dst_id, page_no, list(src_id ORDER BY src_id) AS src_ids
    FROM (SELECT *, (row_number() OVER (PARTITION BY dst_id ORDER BY src_id) - 1) // 1000 AS page_no FROM graph_edges)
    GROUP BY dst_id, page_no
"""
