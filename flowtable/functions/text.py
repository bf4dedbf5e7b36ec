"""Helpers for splitting text into fields, words, tokens and characters."""

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from flowtable.functions.columns import ColumnOrName, as_column


def split_fields(text: ColumnOrName, delimiter: str) -> Column:
    """Split on a literal delimiter, scanning from the left, and drop trailing empty fields.

    Leading and interior empty fields are preserved. An empty string yields one empty field, a string of only
    delimiters yields none, and null yields null.
    """
    if not delimiter:
        raise ValueError("the delimiter must not be empty")
    text = as_column(text)
    fields = F.split(text, re.escape(delimiter))
    return F.when(
        text.endswith(delimiter), _drop_trailing_empty_fields(fields)
    ).otherwise(fields)


def _drop_trailing_empty_fields(fields: Column) -> Column:
    # Avoid higher-order functions here, since they would disable whole-stage code generation.
    last_non_empty = F.try_element_at(F.array_remove(fields, ""), F.lit(-1))
    length = (
        F.size(fields)
        + 1
        - F.array_position(F.reverse(fields), last_non_empty).cast("int")
    )
    return F.slice(fields, 1, F.coalesce(length, F.lit(0)))


def words(text: ColumnOrName) -> Column:
    """Split on single spaces without normalizing. Tabs and punctuation remain part of the words."""
    return split_fields(text, " ")


def lower_case(text: ColumnOrName) -> Column:
    """Lowercase text using Unicode rules. The built-in ``lower`` depends on the JVM locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def upper_case(text: ColumnOrName) -> Column:
    """Uppercase text using Unicode rules, regardless of the JVM locale."""
    return F.collate(F.upper(F.collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def tokenize(text: ColumnOrName) -> Column:
    """Lowercase text and split on ASCII whitespace to produce the tokens used by the text models."""
    return words(F.regexp_replace(lower_case(text), r"[\t-\r]", " "))


def code_points(text: ColumnOrName) -> Column:
    """Split text into an array of single-character strings. An empty string yields an empty array."""
    return F.array_remove(F.split(text, ""), "")


def composed(text: ColumnOrName) -> Column:
    """Normalize text to Unicode NFC. Uses a pandas UDF because Spark has no built-in equivalent."""

    @F.pandas_udf("string")
    def normalize(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    return normalize(text)


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text contains only spaces and control characters (up to U+0020)."""
    return ~as_column(text).rlike(r"[^\x00-\x20]")


def format_tuple(*values: ColumnOrName) -> Column:
    """Format values as one ``(a,b,c)`` line."""
    formatted_values = [
        F.coalesce(as_column(value).cast("string"), F.lit("null")) for value in values
    ]
    return F.concat(F.lit("("), F.concat_ws(",", *formatted_values), F.lit(")"))
