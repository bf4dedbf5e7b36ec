"""Word and character statistics for text logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable.functions.text import code_points, upper_case, words
from flowtable.operators.grouping import count_by
from flowtable.operators.ordering import add_row_numbers
from flowtable.operators.pairs import flat_map
from flowtable.sources.text import read_lines


def split_into_words(df: DataFrame, text: str) -> DataFrame:
    """Explode the ``text`` column into one row per ``word``, dropping the original column."""
    return flat_map(df, text, words, "word")


def count_words(df: DataFrame, text: str) -> DataFrame:
    """Return the count ``n`` of each ``word`` in a batch or streaming DataFrame."""
    return count_by(split_into_words(df.select(text), text), "word")


def count_words_in_files(spark: SparkSession, path: str) -> DataFrame:
    """Count the occurrences of each word in the text files at ``path``."""
    return count_words(read_lines(spark, path), "line")


def rank_words(df: DataFrame, text: str) -> DataFrame:
    """Return every distinct word with its rank as ``place``, ordered by descending count, then by code point."""
    return add_row_numbers(count_words(df, text), F.desc("n"), "word", name="place")


def list_distinct_characters(df: DataFrame, text: str) -> DataFrame:
    """Return the distinct upper-cased characters, excluding spaces, numbered in code point order.

    Words are deduplicated before being exploded into characters, as the vocabulary is far smaller than the texts.
    """
    vocabulary = split_into_words(df.select(text), text).distinct()
    characters = vocabulary.select(
        F.explode(code_points(upper_case("word"))).alias("letter")
    ).distinct()
    return add_row_numbers(characters, "letter").withColumn(
        "row_no", F.col("row_no").cast("int")
    )
