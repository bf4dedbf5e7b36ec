"""Test robust Mahalanobis distances against NumPy, and quality filtering on labelled and synthetic documents."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowtable.llm import quality
from flowtable.llm.quality import QualityRules, drop_low_quality, evaluate_quality
from flowtable.llm.queries import quality_verdicts
from flowtable.llm.robust_covariance import RobustDistances
from tests.helpers import to_multiset, make_df, get_query_plan, read_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text


def test_estimate_is_robust_when_one_third_of_points_are_outliers():
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal([0, 50], [[400, 380], [380, 400]], 1_000)
    # These are multivariate outliers: each coordinate on its own is within the normal range.
    outliers = rng.normal([35, 15], 3, (500, 2))
    points = [(None, *point) for point in np.vstack([inliers, outliers]).tolist()]
    points_df = make_df(
        "key string, a double, b double",
        [*points, ("small", 0.0, 50.0), ("small", 35.0, 15.0)],
    )
    estimator = RobustDistances(
        [F.col("a"), F.col("b")], ["key"], support=0.6, steps=8, least_rows=10
    )
    distances_pdf = estimator.measure(
        points_df, estimator.fit(points_df), "squared"
    ).toPandas()

    deviations = distances_pdf[["a", "b"]].to_numpy() - inliers.mean(axis=0)
    expected = np.einsum(
        "ij,jk,ik->i",
        deviations,
        np.linalg.inv(np.cov(inliers.T) + np.eye(2)),
        deviations,
    )
    assert np.sqrt(distances_pdf["squared"].to_numpy()) == pytest.approx(
        np.sqrt(expected), rel=0.08, abs=0.08
    )


def test_drops_labelled_low_quality_documents_and_keeps_clean_ones(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    is_good = dict(read_rows(dataset_dir, "labels", "doc_id", "quality"))
    rows = [
        row
        for row in quality_verdicts(spark, dataset_dir).collect()
        if row.doc_id in is_good and not row.base_failed
    ]
    assert np.mean([row.kept for row in rows if is_good[row.doc_id]]) >= 0.99
    assert np.mean([row.kept for row in rows if not is_good[row.doc_id]]) <= 0.05


def test_outlier_detection_is_per_source_and_unaffected_by_duplicates():
    def make_table_text(seed: int) -> str:
        return generate_text(seed, 60 + seed).replace(" ", " | ")

    inliers = [
        (seed, generate_text(seed, 60 + seed), "north", "books", "x")
        for seed in range(60)
    ]
    inliers += [(None, make_table_text(seed), "north", None, "x") for seed in range(60)]
    outliers = [(-1, make_table_text(99), "north", "books", "x")] * 200 + [
        (-2, generate_text(99), "north", None, "x")
    ]
    assert to_multiset(
        drop_low_quality(make_df(f"{DOCUMENT_SCHEMA}, kept string", inliers + outliers))
    ) == to_multiset(inliers)


def test_small_table_uses_only_fixed_rules_and_no_python_udfs(monkeypatch):
    plans = []
    original_materialize = quality.materialize
    monkeypatch.setattr(
        quality,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or original_materialize(df),
    )
    repeated_phrase = "a b c d e " * 2
    texts = [
        None,
        generate_text(1, 9),
        generate_text(1, 10),
        repeated_phrase + generate_text(2, 40),
        repeated_phrase + generate_text(2, 39),
        "# " * 5,
    ]
    docs_df = make_df(
        DOCUMENT_SCHEMA,
        [(doc_id, text, None, None) for doc_id, text in enumerate(texts)],
    )
    quality_df = evaluate_quality(docs_df, QualityRules(steps=1))
    rows = sorted(quality_df.collect())
    assert [row.kept for row in rows] == [False, False, True, True, False, False]
    assert {row.distance for row in rows} == {None}
    assert not any(
        keyword in plan
        for plan in (*plans, get_query_plan(quality_df))
        for keyword in ("Python", "Pandas", "Arrow")
    )


def test_repeated_word_count_is_exact_for_overlapping_and_distant_ngrams():
    def count_repeated_words(words: list[str]) -> int:
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        counts = Counter(ngrams)
        return len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for offset in range(5)
            }
        )

    rng = random.Random(0)
    texts = [rng.choices("abc"[: 1 + length % 3], k=length) for length in range(40)]
    texts.append([*map(str, range(300_000)), *"01234"])
    docs_df = make_df(
        DOCUMENT_SCHEMA,
        [(doc_id, " ".join(words), None, None) for doc_id, words in enumerate(texts)],
    )
    counts_df = evaluate_quality(docs_df, QualityRules(steps=1)).select(
        "doc_id", "n_repeat_words"
    )
    assert to_multiset(counts_df) == to_multiset(
        enumerate(map(count_repeated_words, texts))
    )
