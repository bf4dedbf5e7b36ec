"""Language identification using one character n-gram model per language.

Each text is assigned the language with the lowest cross-entropy (bits per character). It is rejected if that
cross-entropy is far higher than expected for the language and text length, as happens with gibberish and with
languages missing from the training data. Prediction runs in a single pass without a shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtable.functions.columns import typed_lit
from flowtable.llm.arrays import (
    to_binary_array,
    slice_by_bytes,
    flatten_bytes,
    to_struct_array,
)
from flowtable.llm.columns import PassthroughColumns, map_texts, named, sanitize_text
from flowtable.llm.kneser_ney import CharacterModel, iter_char_ngrams
from flowtable.plans.reuse import cached

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred string, score double, cross_entropy double, n_scored long, rejected boolean"
# The rest of each language's labelled text is always held out for calibration.
_MAX_TRAIN_FRACTION = 0.8
# Below this many characters, sampling noise affects cross-entropy more than the topic does.
_SHORT_TEXT_LENGTH = 100
# Lower bound on the rejection threshold, so a small calibration set does not cause ordinary texts to be rejected.
_MIN_EXCESS_BITS = 0.5


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and median cross-entropies, with a rejection threshold on the excess over the median."""

    order: int
    models: dict[str, CharacterModel]
    typical_bits: dict[str, float] = field(default_factory=dict)
    excess_limit: float = math.inf

    def predict(self, text: Column | str) -> Column:
        """Return a struct with the result columns of ``identify_languages``."""
        return map_texts(text, self._predict, _PREDICTION_SCHEMA)

    def _predict(self, texts: pa.Array) -> pa.Array:
        bits = np.zeros((len(texts), max(len(self.models), 1)))
        lengths = np.zeros(len(texts), np.int64)
        for block in iter_char_ngrams(texts, self.order):
            lengths += np.bincount(block.text_at, minlength=len(texts))
            for model_index, model in enumerate(self.models.values()):
                bits[:, model_index] += np.bincount(
                    block.text_at, model.bits(block.grams)[block.gram_at], len(texts)
                )
        safe_lengths = np.maximum(lengths, 1)
        entropies = bits / safe_lengths[:, None]
        min_entropy = entropies.min(axis=1)
        is_determined = (lengths > 0) & bool(self.models)
        languages = np.array([*self.models, UNDETERMINED], object)[
            np.where(is_determined, entropies.argmin(axis=1), -1)
        ]
        # Characters in a text are strongly correlated, so scale the log-odds by sqrt(length) rather than length.
        odds = np.exp2(
            (min_entropy[:, None] - entropies) * np.sqrt(safe_lengths)[:, None]
        )
        median_bits = np.array(
            [self.typical_bits.get(language, math.inf) for language in languages]
        )
        return to_struct_array(
            lang_pred=pa.array(languages, pa.string()),
            score=np.where(is_determined, 1 / odds.sum(axis=1), 0.0),
            cross_entropy=pa.array(min_entropy, mask=~is_determined),
            n_scored=lengths,
            rejected=(lengths == 0)
            | (
                _excess_cross_entropy(min_entropy, median_bits, safe_lengths)
                > self.excess_limit
            ),
        )


def fit_language_identifier(
    labelled_df: DataFrame,
    order: int = 5,
    sample_bytes: int = 8_000_000,
    false_rejection_rate: float = 0.001,
    text: str = "text",
    lang: str = "lang",
) -> LanguageIdentifier:
    """Fit a language identifier on labelled texts, ignoring rows with no label or no letters.

    The models are fitted on a sample of whole, deduplicated texts. ``sample_bytes`` caps the sample size, and so the
    model size: the budget is split evenly across languages, and each may exceed it by one text. The rejection
    threshold is calibrated on the held-out rows so that at most ``false_rejection_rate`` of the correctly identified
    ones exceed it. A language with no calibration data rejects nothing.
    """
    df = labelled_df.select(
        named(lang).cast("string").alias("lang"), sanitize_text(text).alias("text")
    )
    df = df.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    df = df.withColumns(
        {"bytes": F.octet_length("text"), "draw": F.xxhash64("text") / 2.0**64 + 0.5}
    )
    with cached(_sample_per_language(df, sample_bytes)) as sample_df:
        identifier = LanguageIdentifier(order, _fit_character_models(sample_df, order))
        train_cutoffs = dict(sample_df.groupBy("lang").agg(F.max("draw")).collect())
    return _calibrate(
        identifier,
        df.where(F.col("draw") > _lookup_by_language(train_cutoffs)),
        false_rejection_rate,
    )


def identify_languages(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Predict the language of each document from its full text, returning one row per input row.

    The columns are ``lang_pred``, ``score`` (probability relative to the other languages), ``cross_entropy`` (bits
    per character), ``n_scored`` (characters scored) and ``rejected``. Ties go to the language that sorts first.
    Null texts and texts without letters are labelled 'und' with score 0 and rejected. If the identifier has no
    models, all other texts are also 'und' but not rejected. Duplicate rows are preserved, empty input gives empty
    output, and columns outside ``keep`` are ignored regardless of name.
    """
    passthrough = PassthroughColumns(keep)
    return passthrough.restore(
        passthrough.select(docs, prediction=identifier.predict(sanitize_text(text))),
        "prediction.*",
    )


def drop_unidentified(
    docs: DataFrame, identifier: LanguageIdentifier, text: str = "text"
) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects, leaving the rest unchanged."""
    return docs.where(~identifier.predict(sanitize_text(text))["rejected"])


def _sample_per_language(df: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample deduplicated texts in ascending ``draw`` order until each language's byte budget is reached."""
    stats = df.groupBy("lang").agg(F.sum("bytes"), F.min("draw")).collect()
    budgets = {
        language: min(sample_bytes / len(stats), _MAX_TRAIN_FRACTION * size)
        for language, size, _ in stats
    }
    # Pre-filter so that only about twice each language's budget is shuffled, regardless of input size.
    cutoffs = {
        language: max(2 * budgets[language] / size, min_draw)
        for language, size, min_draw in stats
    }
    candidates_df = df.where(
        F.col("draw") <= _lookup_by_language(cutoffs)
    ).dropDuplicates(["lang", "draw"])
    preceding_bytes = F.sum("bytes").over(
        Window.partitionBy("lang").orderBy("draw")
    ) - F.col("bytes")
    return candidates_df.withColumn("before", preceding_bytes).where(
        F.col("before") < _lookup_by_language(budgets)
    )


def _fit_character_models(
    sample_df: DataFrame, order: int
) -> dict[str, CharacterModel]:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for block in (
                    block
                    for row_slice in slice_by_bytes(texts)
                    for block in iter_char_ngrams(texts[row_slice], order)
                ):
                    ngrams = to_binary_array(
                        block.grams.ravel(), np.arange(len(block.grams) + 1) * order
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(ngrams)),
                            "gram": ngrams,
                            "n": np.bincount(block.gram_at),
                        }
                    )

    partial_counts_df = sample_df.select("lang", "text").mapInArrow(
        count_ngrams, "lang string, gram binary, n long"
    )
    counts = (
        partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    )
    models = {}
    for language in sorted(counts["lang"].unique().to_pylist()):
        language_counts = counts.filter(pc.equal(counts["lang"], language))
        ngrams = (
            flatten_bytes(language_counts["gram"].combine_chunks())[0]
            .view(np.uint32)
            .reshape(-1, order)
        )
        models[language] = CharacterModel.estimate(
            ngrams, language_counts["n"].to_numpy()
        )
    return models


def _calibrate(
    identifier: LanguageIdentifier, holdout_df: DataFrame, false_rejection_rate: float
) -> LanguageIdentifier:
    """Estimate the medians and rejection threshold from a cross-entropy histogram by language and length."""
    scored_df = holdout_df.select(
        "lang", identifier.predict("text").alias("prediction")
    ).select("lang", "prediction.*")
    histogram = scored_df.groupBy(
        "lang",
        (F.ceil(F.col("cross_entropy") * 50) / 50).alias("bits"),
        F.pow(2, F.ceil(2 * F.log2("n_scored")) / 2).alias("length"),
    )
    histogram = (
        histogram.agg(F.count_if(F.col("lang") == F.col("lang_pred")).alias("n"))
        .toPandas()
        .dropna()
        .query("n > 0")
    )
    if histogram.empty:
        return identifier
    median_bits = {
        language: _weighted_quantile(group["bits"], group["n"], 0.5)
        for language, group in histogram.groupby("lang")
    }
    excess = _excess_cross_entropy(
        histogram["bits"], histogram["lang"].map(median_bits), histogram["length"]
    )
    threshold = max(
        _weighted_quantile(excess, histogram["n"], 1 - false_rejection_rate),
        _MIN_EXCESS_BITS,
    )
    return replace(identifier, typical_bits=median_bits, excess_limit=threshold)


def _excess_cross_entropy(bits, median_bits, length):
    return (bits - median_bits) / np.sqrt(1 + _SHORT_TEXT_LENGTH / length)


def _weighted_quantile(values, weights, quantile: float) -> float:
    return float(
        np.quantile(
            values.to_numpy(),
            quantile,
            weights=weights.to_numpy(),
            method="inverted_cdf",
        )
    )


def _lookup_by_language(values: dict[str, float]) -> Column:
    return typed_lit(values, "map<string,double>")[F.col("lang")]
