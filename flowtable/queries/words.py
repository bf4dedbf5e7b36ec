"""Word count, ranking and search queries over logs and texts."""

from pyspark.sql import DataFrame, SparkSession

from flowtable.jobs.words import (
    count_words_in_files,
    list_distinct_characters,
    rank_words,
    split_into_words,
)
from flowtable.operators.grouping import count_by
from flowtable.operators.pairs import filter_contains
from flowtable.operators.sketches import find_frequent_values
from flowtable.queries import sql_fragments as sql
from flowtable.queries.tables import export_text_files, load


def word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the message log as text files and count the occurrences of each word."""
    return count_words_in_files(
        spark, export_text_files(load(spark, sf_dir, "topic_messages"), "body")
    )


WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM {sql.MESSAGE_WORDS} GROUP BY word"


def word_frequency_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all words in the texts by descending frequency."""
    return rank_words(load(spark, sf_dir, "labeled_texts"), "text_body")


WORD_FREQUENCY_RANKING_SQL = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, word) AS place, word, count(*) AS n
    FROM (SELECT unnest({sql.words("text_body")}) AS word FROM labeled_texts)
    GROUP BY word
"""


def approx_frequent_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate which words have a frequency of at least 0.5% in the message log, using a fixed-size sketch."""
    words_df = split_into_words(load(spark, sf_dir, "topic_messages", "body"), "body")
    return find_frequent_values(words_df, "word", share=0.005, error=0.001)


def distinct_sorted_letters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct uppercased characters in the texts, in sorted order."""
    return list_distinct_characters(load(spark, sf_dir, "labeled_texts"), "text_body")


DISTINCT_SORTED_LETTERS_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY letter) AS INT) AS row_no, letter
    FROM (SELECT DISTINCT unnest(regexp_extract_all({sql.upper("text_body")}, '[^ ]')) AS letter FROM labeled_texts)
"""


def count_by_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count how often each distinct message body occurs."""
    return count_by(load(spark, sf_dir, "topic_messages"), "body")


COUNT_BY_VALUE_SQL = "SELECT body, count(*) AS n FROM topic_messages GROUP BY body"


def filter_lines_containing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the messages whose body contains 'Spark'."""
    return filter_contains(
        load(spark, sf_dir, "topic_messages", "message_id", "body"), "body", "Spark"
    )


FILTER_LINES_CONTAINING_SQL = (
    "SELECT message_id, body FROM topic_messages WHERE contains(body, 'Spark')"
)
