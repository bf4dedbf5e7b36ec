"""Feature extraction, embedding and classification queries over the labeled texts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable.functions.columns import typed_lit
from flowtable.functions.text import tokenize
from flowtable.jobs.messages import score_messages
from flowtable.ml.text_classifier import TextClassifier, evaluate_on_held_out
from flowtable.ml.text_features import (
    compute_count_vectors,
    fit_vocabulary,
    compute_hashed_tfidf,
    compute_tfidf,
)
from flowtable.ml.word_vectors import learn_embeddings
from flowtable.plans.workspace import temporary_folder
from flowtable.queries import sql_fragments as sql
from flowtable.queries.tables import load, run_stream

_SPACED_LOWER_CASE = r"regexp_replace(lower(text_body), '[\t-\r]', ' ', 'g')"


def text_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each non-null text into the lowercase tokens used by the classifier and TF-IDF."""
    texts_df = _load_texts(spark, sf_dir).filter(F.col("text_body").isNotNull())
    return texts_df.select("text_id", tokenize("text_body").alias("tokens"))


TEXT_TOKENS_SQL = f"""
    SELECT text_id, {sql.words(_SPACED_LOWER_CASE)} AS tokens FROM labeled_texts WHERE text_body IS NOT NULL
"""


def tfidf_by_term(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each term in each text."""
    return compute_tfidf(_load_texts(spark, sf_dir), "text_body")


TFIDF_BY_TERM_SQL = f"""
    SELECT text_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
           tf * ln(((SELECT count(text_body) FROM labeled_texts) + 1) / (df + 1)) AS weight
    FROM (SELECT text_id, unnest(tokens) AS term FROM ({TEXT_TOKENS_SQL}))
    GROUP BY text_id, term
"""


def tfidf_hashed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute TF-IDF weights for each text, with terms hashed into 2,000 buckets."""
    return compute_hashed_tfidf(_load_texts(spark, sf_dir), "text_body", buckets=2_000)


def count_vectors_fitted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a vocabulary of the five most frequent terms found in at least two texts, and count them in each text."""
    texts_df = _load_texts(spark, sf_dir)
    vocabulary = fit_vocabulary(texts_df, "text_body", size=5, min_texts=2)
    counts_df = compute_count_vectors(texts_df, "text_body", vocabulary)
    term = F.get(typed_lit(vocabulary, "array<string>"), "term_index").alias("term")
    exploded_df = counts_df.select(
        "text_id", F.posexplode("counts").alias("term_index", "n")
    )
    return exploded_df.select("text_id", "term_index", term, "n")


COUNT_VECTORS_FITTED_SQL = f"""
    WITH texts AS (SELECT text_id, coalesce({sql.words("text_body")}, []) AS words FROM labeled_texts),
    vocabulary AS (
        SELECT (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INT AS term_index, term
        FROM (SELECT text_id, unnest(words) AS term FROM texts)
        GROUP BY term HAVING count(DISTINCT text_id) >= 2 QUALIFY term_index < 5
    )
    SELECT text_id, term_index, term, len(list_filter(words, lambda word: word = term)) AS n
    FROM (SELECT *, unnest((SELECT list(vocabulary) FROM vocabulary), recursive := true) FROM texts)
"""


def count_vectors_given_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words 'a', 'd' and 'crop' in each text."""
    return compute_count_vectors(
        _load_texts(spark, sf_dir), "text_body", ["a", "d", "crop"]
    )


COUNT_VECTORS_GIVEN_VOCABULARY_SQL = f"""
    SELECT text_id, [len([1 FOR word IN words IF word = term]) FOR term IN ['a', 'd', 'crop']] AS counts
    FROM (SELECT text_id, coalesce({sql.words("text_body")}, []) AS words FROM labeled_texts)
"""


def word2vec_text_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train five-dimensional word embeddings and represent each text as the mean of its word vectors."""
    words_df, texts_df = learn_embeddings(
        _load_texts(spark, sf_dir), "text_id", "text_body", size=5
    )
    word_vectors_df = words_df.select(
        F.lit("word").alias("kind"), F.col("word").alias("item"), "vector"
    )
    return word_vectors_df.union(
        texts_df.select(F.lit("text"), F.col("text_id").cast("string"), "vector")
    )


def text_classifier_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the text classifier on the texts that have a label, and score all texts."""
    texts_df = load(
        spark, sf_dir, "labeled_texts", "text_id", "text_body", "text_label"
    )
    return TextClassifier.fit(texts_df, "text_body", "text_label").score(
        texts_df, "text_body"
    )


def text_classifier_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the text classifier's confusion matrix counts, accuracy and weighted F1 on a held-out set."""
    return evaluate_on_held_out(
        load(spark, sf_dir, "labeled_texts"), "text_body", "text_label"
    ).report()


def stream_text_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save the text classifier, then score the message stream with the reloaded model."""
    with temporary_folder(spark, "model") as model_path:
        TextClassifier.fit(
            load(spark, sf_dir, "labeled_texts"), "text_body", "text_label"
        ).save(model_path)
        return run_stream(
            spark,
            sf_dir,
            "topic_messages",
            partial(score_messages, model_path=model_path),
        )


def _load_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load(spark, sf_dir, "labeled_texts", "text_id", "text_body")
