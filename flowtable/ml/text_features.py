"""TF-IDF weights and count vectors for text documents."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    IDF,
    CountVectorizerModel,
    HashingTF,
    RegexTokenizer,
    SQLTransformer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtable.functions.arrays import value_counts
from flowtable.functions.text import tokenize, words
from flowtable.operators.grouping import count_by
from flowtable.operators.joins import lookup_join
from flowtable.plans.reuse import compute_once
from flowtable.plans.sizing import repartition_small_input
from flowtable.plans.workspace import materialize


def compute_tfidf(docs_df: DataFrame, text: str) -> DataFrame:
    """Explode ``text`` into one row per distinct token, with columns ``term``, ``tf``, ``df`` and ``weight``.

    Null documents are dropped. The weight is ``tf * ln((N + 1) / (df + 1))`` for N documents. Term frequencies are
    computed once per row, without a shuffle. Most terms occur in a single document, so the document frequency
    lookup table stores only those that occur in more than one.
    """
    docs_df = docs_df.filter(F.col(text).isNotNull())
    other_cols = [column for column in docs_df.columns if column != text]
    tokenized_df = compute_once(
        repartition_small_input(docs_df), _tokens=tokenize(text)
    )
    term_counts_df = materialize(
        tokenized_df.select(
            *other_cols, F.inline(value_counts("_tokens")).alias("term", "tf")
        )
    )
    shared_terms_df = materialize(
        count_by(term_counts_df, "term").filter(F.col("n") > 1)
    )
    doc_freq = F.coalesce("n", F.lit(1))
    weight = F.col("tf") * F.log((docs_df.count() + 1) / (doc_freq + 1))
    joined_df = lookup_join(term_counts_df, shared_terms_df, ["term"])
    return joined_df.select(
        *other_cols, "term", "tf", doc_freq.alias("df"), weight.alias("weight")
    )


def compute_hashed_tfidf(docs_df: DataFrame, text: str, buckets: int) -> DataFrame:
    """Like :func:`compute_tfidf`, but hash tokens into ``buckets`` and return ``bucket_no``, ``tf`` and ``weight``.

    The model stores one value per bucket regardless of vocabulary size, so it needs no join or shuffle.
    """
    other_cols = [column for column in docs_df.columns if column != text]
    pipeline = PipelineModel(build_hashing_stages(text, buckets, "counts"))
    # IDF fit and transform both read the counts, and materializing them is cheaper than hashing twice.
    hashed_df = materialize(
        pipeline.transform(repartition_small_input(docs_df.dropna(subset=text))).select(
            *other_cols, "counts"
        )
    )
    if hashed_df.isEmpty():
        weighted_df = hashed_df.withColumn("weights", F.col("counts"))
    else:
        weighted_df = (
            IDF(inputCol="counts", outputCol="weights")
            .fit(hashed_df)
            .transform(hashed_df)
        )
    # Both sparse vectors have the same indices, so read their fields directly without converting to dense.
    counts = F.unwrap_udt("counts")
    weights = F.unwrap_udt("weights")
    entries = F.arrays_zip(
        counts["indices"], counts["values"].cast("array<bigint>"), weights["values"]
    )
    return weighted_df.select(
        *other_cols, F.inline(entries).alias("bucket_no", "tf", "weight")
    )


def build_hashing_stages(text: str, buckets: int, output_col: str) -> list[Transformer]:
    """Build the pipeline stages that convert non-null text to a hashed term frequency vector.

    Avoids ``Tokenizer``, which lowercases using the JVM locale, so a saved model could score differently elsewhere.
    """
    lowercase_expr = (
        f"CAST(collate(lower(collate(`{text}`, 'UNICODE')), 'UTF8_BINARY') AS STRING)"
    )
    return [
        SQLTransformer(
            statement=f"SELECT *, {lowercase_expr} AS _lowered FROM __THIS__"
        ),
        RegexTokenizer(
            inputCol="_lowered",
            outputCol="tokens",
            pattern=r"\s",
            minTokenLength=0,
            toLowercase=False,
        ),
        HashingTF(inputCol="tokens", outputCol=output_col, numFeatures=buckets),
    ]


def fit_vocabulary(
    docs_df: DataFrame, text: str, size: int, min_texts: int = 1
) -> list[str]:
    """Return the top ``size`` words that occur in at least ``min_texts`` documents, most frequent first.

    Ties are broken by code point. ``CountVectorizer`` breaks them arbitrarily, so its feature indices vary by run.
    """
    tokenized_df = compute_once(docs_df.select(text), words=words(text))
    # Append each document's distinct words so that one scan computes both term and document frequencies.
    exploded_df = tokenized_df.select(
        F.size("words").alias("length"),
        F.posexplode(F.concat("words", F.array_distinct("words"))).alias(
            "position", "word"
        ),
    )
    is_occurrence = F.col("position") < F.col("length")
    counts_df = exploded_df.groupBy("word").agg(
        F.count_if(is_occurrence).alias("n"), F.count_if(~is_occurrence).alias("texts")
    )
    vocabulary_df = (
        counts_df.filter(F.col("texts") >= min_texts)
        .orderBy(F.desc("n"), "word")
        .limit(size)
    )
    return [row["word"] for row in vocabulary_df.collect()]


def compute_count_vectors(
    docs_df: DataFrame, text: str, vocabulary: Sequence[str]
) -> DataFrame:
    """Replace ``text`` with ``counts``, the frequency of each vocabulary word. Null text yields all zeros."""
    if len(set(vocabulary)) != len(vocabulary):
        raise ValueError("the vocabulary must not repeat a word")
    other_cols = [column for column in docs_df.columns if column != text]
    if not vocabulary:
        return docs_df.select(
            *other_cols, F.array().cast("array<bigint>").alias("counts")
        )
    model = CountVectorizerModel.from_vocabulary(
        list(vocabulary), inputCol="words", outputCol="counts"
    )
    vectorized_df = model.transform(
        docs_df.select(*other_cols, F.coalesce(words(text), F.array()).alias("words"))
    )
    return vectorized_df.select(
        *other_cols,
        vector_to_array(F.col("counts")).cast("array<bigint>").alias("counts"),
    )
