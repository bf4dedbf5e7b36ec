"""Word embeddings learned from co-occurrence, and document embeddings computed by mean pooling.

The word vectors are the leading factors of the frequency-normalised co-occurrence matrix, the kind of matrix that
Word2Vec factorises implicitly. They are computed by subspace iteration: each word's vector is replaced with the sum
of its context vectors, and then all vectors are centred and decorrelated.
The vectors stay distributed. Only their means and small covariance matrix are collected to the driver.
"""

from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtable.functions.text import words
from flowtable.operators.grouping import count_by
from flowtable.operators.joins import lookup_join
from flowtable.plans.sizing import repartition_small_input
from flowtable.plans.workspace import materialize, temporary_folder

# Oversampling by a few factors speeds up convergence of the leading ones.
_EXTRA_FACTORS = 3
# Additive smoothing for word counts, so rare words that only co-occur with each other do not dominate a factor.
_PRIOR_COUNT = 5


class Embeddings(NamedTuple):
    """Learned embeddings: ``words`` has ``word`` and ``vector``; ``texts`` has the ID column and ``vector``."""

    words: DataFrame
    texts: DataFrame


def learn_embeddings(
    docs_df: DataFrame,
    id_column: str,
    text: str,
    size: int,
    context_size: int = 16,
    num_iterations: int = 4,
    seed: int = 0,
) -> Embeddings:
    """Learn ``size``-dimensional embeddings from non-null documents. A document with no words gets a zero vector.

    Documents are split into passages of ``context_size`` words. A word's context is the rest of its passage.
    """
    corpus_df = repartition_small_input(docs_df.dropna(subset=text)).withColumn(
        "_text", F.monotonically_increasing_id()
    )
    tokens_df = materialize(
        corpus_df.select(
            id_column, "_text", F.posexplode_outer(words(text)).alias("_place", "word")
        )
    )
    occurrences_df = tokens_df.dropna(subset="word").select(
        "_text", F.expr(f"_place div {context_size} AS _passage"), "word"
    )
    factor_cols = [f"factor{index}" for index in range(size + _EXTRA_FACTORS)]

    with temporary_folder(docs_df.sparkSession, "word-vectors") as temp_dir:
        random_values = {
            name: F.xxhash64("word", F.lit(name), F.lit(seed)) / 2.0**63
            for name in factor_cols
        }
        initial_factors = {
            name: value / F.sqrt(F.col("n") + _PRIOR_COUNT)
            for name, value in random_values.items()
        }
        vectors_df = _project_onto_principal_axes(
            materialize(
                count_by(occurrences_df, "word").withColumns(initial_factors),
                f"{temp_dir}/0",
            ),
            factor_cols,
        )
        for iteration in range(1, num_iterations + 1):
            context_sums_df = materialize(
                _sum_context_vectors(occurrences_df, vectors_df, factor_cols),
                f"{temp_dir}/{iteration}",
            )
            vectors_df = _project_onto_principal_axes(
                context_sums_df, factor_cols, equalize=iteration < num_iterations
            )
        vectors_df = materialize(
            vectors_df.select("word", F.array(*factor_cols[:size]).alias("vector"))
        )

    mean_vector = F.array(
        *(F.zeroifnull(F.avg(F.col("vector")[index])) for index in range(size))
    )
    doc_vectors_df = (
        lookup_join(tokens_df, vectors_df, ["word"])
        .groupBy("_text", id_column)
        .agg(mean_vector.alias("vector"))
    )
    return Embeddings(vectors_df, doc_vectors_df.drop("_text"))


def _sum_context_vectors(
    occurrences_df: DataFrame, vectors_df: DataFrame, factor_cols: list[str]
) -> DataFrame:
    """Sum each word's context vectors and normalise by its smoothed count.

    Subtracting the word's own vector from the passage total avoids enumerating word pairs.
    """
    passage_window = Window.partitionBy("_text", "_passage")
    joined_df = lookup_join(occurrences_df, vectors_df.drop("n"), ["word"], "inner")
    context_df = joined_df.select(
        "word",
        *(
            (F.sum(name).over(passage_window) - F.col(name)).alias(name)
            for name in factor_cols
        ),
    )
    count = F.count("*")
    return context_df.groupBy("word").agg(
        count.alias("n"),
        *((F.sum(name) / (count + _PRIOR_COUNT)).alias(name) for name in factor_cols),
    )


def _project_onto_principal_axes(
    vectors_df: DataFrame, factor_cols: list[str], equalize: bool = True
) -> DataFrame:
    """Centre the vectors and project them onto their principal axes, in order of decreasing variance.

    If ``equalize`` is true, whiten the components to unit variance.
    """
    factor_pairs = list(combinations_with_replacement(factor_cols, 2))
    terms = [*factor_cols, *(f"{a} * {b}" for a, b in factor_pairs)]
    weight = f"(n + {_PRIOR_COUNT})"
    moments = vectors_df.selectExpr(
        *(f"zeroifnull(sum({weight} * {term}) / sum({weight}))" for term in terms)
    ).first()
    means = np.array(moments[: len(factor_cols)])
    second_moments = np.zeros((len(factor_cols), len(factor_cols)))
    second_moments[np.triu_indices(len(factor_cols))] = moments[len(factor_cols) :]
    variances, axes = np.linalg.eigh(second_moments - np.outer(means, means), UPLO="U")
    if equalize:
        # A tiny vocabulary gives a rank-deficient covariance matrix; keep the degenerate components at zero.
        axes = axes / np.sqrt(
            np.where(variances > 1e-12 * second_moments.trace(), variances, np.inf)
        )

    def build_projection_expr(axis: np.ndarray) -> str:
        return " + ".join(
            f"({name} - {mean:.17e}) * {coef:.17e}"
            for name, mean, coef in zip(factor_cols, means, axis)
        )

    return vectors_df.selectExpr(
        "word",
        "n",
        *(
            f"{build_projection_expr(axis)} AS {name}"
            for name, axis in zip(factor_cols, axes.T[::-1])
        ),
    )
