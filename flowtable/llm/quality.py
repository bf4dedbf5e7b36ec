"""Document quality filtering using two fixed rules and robust outlier detection per language and source.

Each text is reduced to a feature vector. A document is rejected if its vector has a large Mahalanobis distance from
its group's minimum covariance determinant (MCD) estimate, which is robust to low-quality documents in the group.
Everything runs as Spark SQL. Evaluation reads the texts once and shuffles only their statistics.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtable.functions.columns import let
from flowtable.llm.columns import PassthroughColumns, named, row_key, sanitize_text
from flowtable.llm.robust_covariance import RobustDistances
from flowtable.operators.joins import lookup_join
from flowtable.plans.reuse import compute_once
from flowtable.plans.sizing import repartition_small_input
from flowtable.plans.workspace import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
# Lowercase and caseless letters, combining marks and whitespace, which make up nearly all of a typical text.
_ORDINARY = r"[a-z\s\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_WINDOW_WORDS = 5
# Word count at which sampling noise accounts for half of the squared distance.
_NOISY_WORDS = 30

_BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and outlier detection settings for quality filtering.

    ``least_words`` and ``most_repeat_percent`` define the fixed rules. Texts that pass are grouped by the
    ``group_by`` columns, and each group's estimate is fitted to its most concentrated ``support`` fraction in
    ``steps`` iterations. Texts further than ``most_distance`` from the estimate are rejected. A group with fewer
    than ``least_group_rows`` distinct texts falls back to the parent group defined by its leading columns; if the
    whole table is that small, only the fixed rules apply.
    """

    least_words: int = 10
    most_repeat_percent: int = 20
    most_distance: float = 6.0
    group_by: Sequence[str] = ("lang", "source")
    support: float = 0.6
    steps: int = 5
    least_group_rows: int = 50


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per input row with statistics for its full text and a ``kept`` flag.

    Words are delimited by ASCII whitespace. The statistics are ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in a repeated
    5-gram). ``base_failed`` flags rows that fail the fixed rules. ``distance`` is the Mahalanobis distance, scaled
    down for short texts; it is null when only the fixed rules apply. Null text has no words and fails.
    A null language or source forms its own group, and duplicate rows each get the same result. Empty input
    returns no rows, and columns not in ``keep`` are ignored regardless of their names.
    """
    passthrough = PassthroughColumns(keep)
    group_keys = {
        f"key{index}": named(name) for index, name in enumerate(rules.group_by)
    }
    df = repartition_small_input(
        passthrough.select(docs, text=sanitize_text(text), **group_keys)
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.most_repeat_percent * F.col(
        "n_words"
    )
    fails_fixed_rules = (F.col("n_words") < max(rules.least_words, 1)) | is_repetitive
    statistics = materialize(_compute_text_statistics(df)).withColumn(
        "base_failed", fails_fixed_rules
    )

    estimator = RobustDistances(
        _features(),
        list(group_keys),
        rules.support,
        rules.steps,
        rules.least_group_rows,
    )
    scored = estimator.measure(
        statistics, estimator.fit(statistics.filter("NOT base_failed")), "squared"
    )
    distance = F.sqrt(
        F.col("squared") * F.col("n_words") / (F.col("n_words") + _NOISY_WORDS)
    )
    scored = scored.withColumn("distance", F.when(~F.col("base_failed"), distance))
    evaluated = scored.withColumn(
        "kept",
        ~F.col("base_failed") & (F.zeroifnull("distance") <= rules.most_distance),
    )
    return passthrough.restore(evaluated, *_BASE, "base_failed", "kept", "distance")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps, unchanged, without materializing a copy of the texts."""
    join_key = row_key(text, *rules.group_by)
    passthrough = PassthroughColumns(docs.columns)
    inputs = docs.select(
        named(text), *map(named, rules.group_by), join_key.alias("_key")
    )
    results = materialize(
        evaluate_quality(inputs, rules, text, keep=["_key"]).select("_key", "kept")
    )
    rejected = results.filter("NOT kept").distinct().hint("shuffle_hash")
    flagged = lookup_join(
        passthrough.select(docs, _key=join_key), rejected, ["_key"], keys_from=results
    )
    return passthrough.restore(flagged.filter(F.col("kept").isNull()))


def _compute_text_statistics(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with its word, line and character counts."""
    parsed = compute_once(
        df,
        words=F.regexp_extract_all("text", F.lit(_WORD), 0),
        lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD)),
        unusual=F.regexp_replace("text", _ORDINARY, ""),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": _count_characters("unusual", _SYMBOL),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_capitals": _count_characters("unusual", r"[\p{Lu}\p{Lt}]"),
        "n_digits": _count_characters("unusual", r"\p{N}"),
        "n_unusual": F.length("unusual"),
    }
    other_cols = [name for name in df.columns if name != "text"]
    return parsed.select(
        *other_cols, *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _features() -> list[Column]:
    """Return the feature expressions, each divided by the smallest difference that is meaningful for quality."""

    def arcsine_transform(numerator: str, denominator: str = "word_chars") -> Column:
        """Apply the variance-stabilizing arcsine square root transform to a proportion."""
        return F.expr(f"asin(sqrt(({numerator}) / greatest({denominator}, 1)))")

    return [
        F.expr("ln((word_chars + 1) / (n_words + 1))") / 0.08,
        F.expr("ln(n_distinct_words + 2) / ln(n_words + 2)") / 0.03,
        arcsine_transform("n_symbols") / 0.03,
        arcsine_transform("n_capitals") / 0.07,
        arcsine_transform("n_digits") / 0.1,
        arcsine_transform("n_unusual - n_symbols - n_capitals - n_digits") / 0.05,
        arcsine_transform("n_repeat_words", "n_words") / 0.15,
    ]


def _count_characters(text: str, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"{pattern}+", ""))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. The n-gram strings are built only if two hashes match."""
    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_ngrams, i - 1)["window"],
                F.get(sorted_ngrams, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(sorted_starts: Column) -> Column:
        increments = F.transform(
            sorted_starts,
            lambda start, i: F.least(
                start - F.get(sorted_starts, i - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        ),
    )
    return (
        F.when(F.size(words) <= _WINDOW_WORDS, 0)
        .when(F.size(F.array_distinct(hashes)) > F.size(words) - _WINDOW_WORDS, 0)
        .otherwise(
            let(let(F.sort_array(ngrams), find_repeated_starts), count_covered_words)
        )
    )
