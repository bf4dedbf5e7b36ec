"""Tests for text features, word embeddings and the text classifier."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from flowtable.functions.text import tokenize, upper_case
from flowtable.ml.split import TRAIN_TEST_WEIGHTS, assign_splits
from flowtable.ml.text_classifier import TextClassifier
from flowtable.ml.text_features import (
    compute_count_vectors,
    fit_vocabulary,
    compute_hashed_tfidf,
)
from flowtable.ml.word_vectors import learn_embeddings
from flowtable.queries import texts as text_queries
from tests.exact_models import LogisticProblem, hashed_counts
from tests.helpers import (
    assert_same_rows,
    to_multiset,
    make_df,
    reference_words,
    read_rows,
)
from tests.odd_tables import TEXTS


def read_non_null_texts(tables_dir: str) -> list[tuple]:
    rows = read_rows(tables_dir, "labeled_texts", "text_id", "text_body", "text_label")
    return sorted(row for row in rows if row[1] is not None)


def reference_probabilities(tables_dir: str, texts: list[str]) -> np.ndarray:
    _, bodies, labels = zip(
        *(row for row in read_non_null_texts(tables_dir) if row[2] is not None)
    )
    problem = LogisticProblem(
        hashed_counts(bodies, 1_000), np.array(labels), l1=0, l2=0.005
    )
    return problem.probabilities(hashed_counts(texts, 1_000))


def assert_text_vectors_are_mean_pooled(
    texts: dict, word_vectors: dict, text_vectors: dict
) -> None:
    assert word_vectors.keys() == {
        word for text in texts.values() for word in reference_words(text)
    }
    assert text_vectors.keys() == texts.keys()
    assert np.isfinite(list(word_vectors.values())).all()
    for text_id, text in texts.items():
        vectors = [word_vectors[word] for word in reference_words(text)] or [[0.0] * 5]
        assert text_vectors[text_id] == pytest.approx(
            np.mean(vectors, axis=0), abs=1e-6
        )


def test_hashed_tfidf_matches_brute_force(spark, tables):
    ids, bodies, _ = zip(*read_non_null_texts(tables))
    counts = hashed_counts(bodies, 2_000)
    weights = counts * np.log((len(ids) + 1) / (np.count_nonzero(counts, axis=0) + 1))
    expected = [
        (ids[row], int(bucket), int(counts[row, bucket]), float(weights[row, bucket]))
        for row, bucket in np.argwhere(counts)
    ]
    assert_same_rows(text_queries.tfidf_hashed(spark, tables), expected)


def test_vocabulary_applies_min_document_frequency_and_breaks_ties_by_code_point():
    texts_df = make_df(
        "text string",
        zip(["once once once once once", "b b 🌿 ｖ a", "b ｖ 🌿 a", None]),
    )
    assert fit_vocabulary(texts_df, "text", size=3, min_texts=2) == ["b", "a", "ｖ"]
    assert fit_vocabulary(texts_df, "text", size=3, min_texts=3) == []


def test_count_vectors_follow_vocabulary_order():
    texts_df = make_df("id int, text string", enumerate(["b a  b", None]))
    assert to_multiset(
        compute_count_vectors(texts_df, "text", ["b", "", "z"])
    ) == to_multiset([(0, [2, 1, 0]), (1, [0, 0, 0])])
    assert to_multiset(compute_count_vectors(texts_df, "text", [])) == to_multiset(
        [(0, []), (1, [])]
    )


def test_classifier_probabilities_are_close_to_reference_model(spark, tables):
    scored_rows = sorted(text_queries.text_classifier_predict(spark, tables).collect())
    assert [row[:3] for row in scored_rows] == read_non_null_texts(tables)
    expected = reference_probabilities(tables, [row.text_body for row in scored_rows])
    errors = np.abs([row.probability for row in scored_rows] - expected)
    assert (
        errors.mean() <= 0.02
        and errors[[row.text_label is None for row in scored_rows]].mean() <= 0.02
    )
    assert all(row.prediction == (row.probability > 0.5) for row in scored_rows)


def test_holdout_accuracy_is_close_to_reference_model(spark, data_dir):
    tables_dir = str(data_dir / "sf0.01")
    labeled_df = make_df(
        "text string, label double",
        (row[1:] for row in read_non_null_texts(tables_dir) if row[2] is not None),
    )
    split_pdf = assign_splits(labeled_df, "text", TRAIN_TEST_WEIGHTS, seed=0).toPandas()
    train_pdf, test_pdf = (
        split_pdf[split_pdf["subset"] == name] for name in TRAIN_TEST_WEIGHTS
    )
    assert not set(train_pdf["text"]) & set(test_pdf["text"])
    problem = LogisticProblem(
        hashed_counts(train_pdf["text"], 1_000),
        train_pdf["label"].to_numpy(),
        l1=0,
        l2=0.005,
    )
    expected_accuracy = (
        (problem.probabilities(hashed_counts(test_pdf["text"], 1_000)) > 0.5)
        == test_pdf["label"]
    ).mean()
    report = text_queries.text_classifier_evaluation(spark, tables_dir).collect()
    assert len(report) == 4 and sum(row.n for row in report) == len(test_pdf)
    assert report[0].accuracy == pytest.approx(expected_accuracy, abs=0.02)


def test_reloaded_classifier_scores_stream(spark, tables):
    messages = sorted(
        row
        for row in read_rows(tables, "topic_messages", "message_id", "body")
        if row[1] is not None
    )
    ids, probabilities, _ = zip(
        *sorted(text_queries.stream_text_scoring(spark, tables).collect())
    )
    assert list(ids) == [message_id for message_id, _ in messages]
    assert (
        np.abs(
            probabilities
            - reference_probabilities(tables, [body for _, body in messages])
        ).mean()
        <= 0.02
    )


@pytest.mark.parametrize("label", [0.0, 1.0])
def test_classifier_trained_on_single_class_predicts_that_class(label):
    texts_df = make_df(
        "text string, label double",
        [("a", label), ("b", label), ("c", 2.0), ("d", None)],
    )
    scored_df = TextClassifier.fit(texts_df, "text", "label").score(texts_df, "text")
    assert to_multiset(scored_df.select("probability", "prediction")) == to_multiset(
        [(label, label)] * 4
    )


def test_classifier_scores_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    texts_df = make_df("text string, label double", [("good", 1.0), ("bad", 0.0)])
    scored_df = TextClassifier.fit(texts_df, "text", "label").score(texts_df, "text")
    assert to_multiset(scored_df.select("text", "prediction")) == to_multiset(texts_df)


def test_tokenization_and_saved_models_are_locale_independent(spark, tmp_path):
    texts_df = make_df(
        "text string, label double", [("index é", 1.0), ("other é", 0.0)]
    )
    TextClassifier.fit(texts_df, "text", "label").save(str(tmp_path / "model"))
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr-TR"))
    try:
        case_variants_df = make_df("text string", zip(["index é", "INDEX É"]))
        assert to_multiset(
            case_variants_df.select(tokenize("text"), upper_case("text"))
        ) == to_multiset([(["index", "é"], "INDEX É")] * 2)
        assert set(
            to_multiset(compute_hashed_tfidf(case_variants_df, "text", 2_000)).values()
        ) == {2}
        scored_df = TextClassifier.load(str(tmp_path / "model")).score(
            case_variants_df, "text"
        )
        assert len({row.probability for row in scored_df.collect()}) == 1
    finally:
        locale_class.setDefault(original_locale)


def test_words_with_same_context_get_similar_embeddings_regardless_of_frequency():
    sentences = ["cat purrs softly", "car drives fast"] * 20 + [
        "kitten purrs softly",
        "lorry drives fast",
    ]
    texts_df = make_df("id int, text string", enumerate(sentences))
    vectors = dict(learn_embeddings(texts_df, "id", "text", 1).words.collect())
    signs = {word: np.sign(vector[0]) for word, vector in vectors.items()}
    assert signs["kitten"] == signs["cat"] == -signs["car"] == -signs["lorry"] != 0


def test_every_word_is_embedded_and_text_vectors_are_mean_pooled():
    texts = dict(enumerate([*TEXTS, "w1 rare w2 rare"]))
    embeddings = learn_embeddings(
        make_df("id int, text string", texts.items()), "id", "text", 5
    )
    word_rows = embeddings.words.collect()
    assert max(Counter(word for word, _ in word_rows).values()) == 1
    del texts[TEXTS.index(None)]
    assert_text_vectors_are_mean_pooled(
        texts, dict(word_rows), dict(embeddings.texts.collect())
    )


def test_unsupervised_embeddings_separate_classes(spark, data_dir):
    tables_dir = str(data_dir / "sf0.1")
    rows = text_queries.word2vec_text_vectors(spark, tables_dir).collect()
    word_vectors, text_vectors = (
        {row.item: row.vector for row in rows if row.kind == kind}
        for kind in ("word", "text")
    )
    assert_text_vectors_are_mean_pooled(
        {str(text_id): body for text_id, body, _ in read_non_null_texts(tables_dir)},
        word_vectors,
        text_vectors,
    )

    labeled_vectors = [
        (text_vectors[str(text_id)], label)
        for text_id, _, label in read_non_null_texts(tables_dir)
        if label is not None
    ]
    vectors, labels = map(np.array, zip(*labeled_vectors))
    centroid_distances = [
        np.linalg.norm(vectors - vectors[labels == label].mean(axis=0), axis=1)
        for label in (0, 1)
    ]
    assert np.mean(np.argmin(centroid_distances, axis=0) == labels) >= 0.75
