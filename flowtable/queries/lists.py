"""Row-level operations on array and map columns. None of these queries requires a shuffle."""

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable.functions import arrays, maps
from flowtable.functions.text import split_fields, upper_case, words
from flowtable.operators.pairs import flat_map
from flowtable.plans.reuse import compute_once
from flowtable.queries import sql_fragments as sql
from flowtable.queries.tables import load

# 2 + 4 + ... + 2^62 is the largest such sum that fits in a signed 64-bit integer.
_HIGHEST_POWER = 62

_WORD_LISTS = f"(SELECT text_id, {sql.words('text_body')} AS words FROM labeled_texts WHERE text_body IS NOT NULL)"

_FINAL_DEVICES = """(
    SELECT vertex_id, entry.device AS device, last(entry.chip ORDER BY position) AS chip
    FROM (SELECT vertex_id, unnest(devices) AS entry, generate_subscripts(devices, 1) AS position FROM graph_vertices)
    WHERE entry.device IS NOT NULL GROUP BY ALL
)"""


def split_fields_flatten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each movie line on '::' and explode it into one row per field."""
    lines = load(spark, sf_dir, "movie_lines", "line_id", "line")
    return flat_map(
        lines,
        "line",
        lambda line: split_fields(line, "::"),
        "field_text",
        position="field_no",
    )


SPLIT_FIELDS_FLATTEN_SQL = f"""
    SELECT line_id, (generate_subscripts(f, 1) - 1)::INT AS field_no, unnest(f) AS field_text
    FROM (SELECT line_id, {sql.fields("line", "::")} AS f FROM movie_lines)
"""


def word_list_edits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Slice, prepend to and transform each text's array of words."""
    return _load_word_lists(spark, sf_dir).select(
        "text_id",
        arrays.head("words").alias("head"),
        F.get("words", 2).alias("third"),
        arrays.tail("words").alias("tail"),
        F.array_prepend("words", "a").alias("prepended"),
        F.transform("words", upper_case).alias("upper_words"),
        F.transform("words", lambda word: F.length(word)).alias("lengths"),
    )


WORD_LIST_EDITS_SQL = f"""
    SELECT text_id, words[1] AS head, words[3] AS third, words[2:] AS tail, ['a'] || words AS prepended,
           list_transform(words, lambda word: {sql.upper("word")}) AS upper_words,
           list_transform(words, lambda word: length(word)::INT) AS lengths
    FROM {_WORD_LISTS}
"""


def word_list_reduce(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Concatenate each text's words, and format their left and right reductions as nested expressions."""
    texts = _load_word_lists(spark, sf_dir).filter(F.size("words") > 0)
    return texts.select(
        "text_id",
        F.array_join("words", "").alias("joined"),
        arrays.format_reduce_left("words", "L").alias("from_left"),
        arrays.format_reduce_right("words", "R").alias("from_right"),
    )


WORD_LIST_REDUCE_SQL = f"""
    SELECT text_id, list_reduce(words, lambda done, word: done || word) AS joined,
           list_reduce(words, lambda done, word: 'L(' || done || ', ' || word || ')') AS from_left,
           list_reduce(list_reverse(words), lambda done, word: 'R(' || word || ', ' || done || ')') AS from_right
    FROM {_WORD_LISTS} WHERE len(words) > 0
"""


def list_map_and_fold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scale and extend each vertex's scores, and fold them left and right by subtraction with initial value 10."""
    non_null_scores = F.array_compact("scores")
    initial_value = F.lit(10).cast("long")
    return load(spark, sf_dir, "graph_vertices").select(
        "vertex_id",
        F.transform("scores", lambda score: score.cast("long") * 10).alias("times_ten"),
        F.array_append(F.array_prepend("scores", 1), 4).alias("extended"),
        arrays.fold_left(non_null_scores, initial_value, operator.sub).alias(
            "fold_left"
        ),
        arrays.fold_right(non_null_scores, initial_value, operator.sub).alias(
            "fold_right"
        ),
    )


LIST_MAP_AND_FOLD_SQL = """
    SELECT vertex_id, list_transform(scores, lambda s: s::BIGINT * 10) AS times_ten, [1] || scores || [4] AS extended,
           list_reduce([10] || present, lambda done, s: done - s) AS fold_left,
           list_reduce([10] || list_reverse(present), lambda done, s: s - done) AS fold_right
    FROM (SELECT *, list_filter(scores, lambda s: s IS NOT NULL)::BIGINT[] AS present FROM graph_vertices)
"""


def list_reduce_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reduce each vertex's non-null scores left and right by subtraction, with no initial value; null if empty."""
    non_null_scores = F.array_compact("scores").cast("array<bigint>")
    return compute_once(
        load(spark, sf_dir, "graph_vertices"), present=non_null_scores
    ).select(
        "vertex_id",
        arrays.reduce_left("present", operator.sub).alias("from_left"),
        arrays.reduce_right("present", operator.sub).alias("from_right"),
    )


LIST_REDUCE_SCORES_SQL = """
    SELECT vertex_id, list_reduce(present, lambda done, s: done - s) AS from_left,
           list_reduce(list_reverse(present), lambda done, s: s - done) AS from_right
    FROM (SELECT *, nullif(list_filter(scores, lambda s: s IS NOT NULL), [])::BIGINT[] AS present FROM graph_vertices)
"""


def range_sequences_and_sums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each vertex with n scores, list the odd numbers up to n and sum k*k and 2^k for k from 1 to n."""
    n = F.coalesce(F.array_size("scores"), F.lit(0))
    power_sum = arrays.sum_over_range(1, n, lambda k: F.pow(2, k).cast("long"))
    return load(spark, sf_dir, "graph_vertices").select(
        "vertex_id",
        arrays.range_until(1, n, 2).alias("odd_until"),
        arrays.range_to(1, n, 2).alias("odd_to"),
        arrays.sum_over_range(1, n, lambda k: k * k).alias("square_sum"),
        F.when(n <= _HIGHEST_POWER, power_sum).alias("power_sum"),
    )


RANGE_SEQUENCES_AND_SUMS_SQL = """
    SELECT vertex_id, range(1, n, 2)::INT[] AS odd_until, generate_series(1, n, 2)::INT[] AS odd_to,
           n * (n + 1) * (2 * n + 1) // 6 AS square_sum,
           CASE WHEN n <= 62 THEN ((2::HUGEINT << n) - 2)::BIGINT END AS power_sum
    FROM (SELECT vertex_id, coalesce(len(scores), 0) AS n FROM graph_vertices)
"""


def device_map_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply each vertex's writes to its device-to-chip map and list the final entries."""
    return _load_device_maps(spark, sf_dir).select(
        "vertex_id", F.explode("chips").alias("device", "chip")
    )


DEVICE_MAP_UPDATE_SQL = f"SELECT * FROM {_FINAL_DEVICES}"


def device_map_put(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert a VelmoPad with a Quorvex T1 chip into each vertex's device map, and list the entries."""
    updated_chips = maps.put_all(
        "chips", F.create_map(F.lit("VelmoPad"), F.lit("Quorvex T1"))
    )
    return _load_device_maps(spark, sf_dir).select(
        "vertex_id", F.explode(updated_chips).alias("device", "chip")
    )


DEVICE_MAP_PUT_SQL = f"""
    SELECT * FROM {_FINAL_DEVICES} WHERE device <> 'VelmoPad'
    UNION ALL SELECT vertex_id, 'VelmoPad', 'Quorvex T1' FROM graph_vertices
"""


def device_map_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each vertex's devices with a Quorvex chip, and flag whether it has a VelmoPad."""
    quorvex_devices = maps.filter_values("chips", lambda chip: chip.contains("Quorvex"))
    return _load_device_maps(spark, sf_dir).select(
        "vertex_id",
        F.sort_array(F.map_keys(quorvex_devices)).alias("matching"),
        F.map_contains_key("chips", "VelmoPad").alias("has_device"),
    )


DEVICE_MAP_FILTER_SQL = f"""
    SELECT vertex_id, coalesce(list(device ORDER BY device) FILTER (contains(chip, 'Quorvex')), []) AS matching,
           count(*) FILTER (device = 'VelmoPad') > 0 AS has_device
    FROM graph_vertices LEFT JOIN {_FINAL_DEVICES} USING (vertex_id) GROUP BY vertex_id
"""


def _load_word_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    texts = load(spark, sf_dir, "labeled_texts").filter(F.col("text_body").isNotNull())
    return compute_once(texts, words=words("text_body"))


def _load_device_maps(spark: SparkSession, sf_dir: str) -> DataFrame:
    chips = maps.map_from_writes(F.coalesce("devices", F.array()), "device", "chip")
    return compute_once(load(spark, sf_dir, "graph_vertices"), chips=chips)
