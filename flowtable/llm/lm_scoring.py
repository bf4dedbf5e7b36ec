"""Text scoring with a hidden Markov language model trained on the corpus using Baum-Welch.

Texts are tokenized into ASCII-lowercased words followed by an end token. The emission probability factorizes as
``P(word | state) = P(class | state) * P(word | class)``. The class is a hash of the word's first and last three
bytes, so short words get their own class and longer words share one by prefix and suffix. The first factor is a
fixed-size matrix sent to every task. The second is computed from corpus word counts, which stay in a DataFrame:
``(count + 1) / (sum of (count + 1) over the class + 1)``, where the final 1 is reserved for out-of-vocabulary words.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtable.llm.arrays import (
    ByteReader,
    to_binary_array,
    slice_by_bytes,
    flatten_bytes,
    to_list_array,
    mix64,
    lengths_to_offsets,
    to_struct_array,
)
from flowtable.llm.columns import PassthroughColumns, map_texts, sanitize_text
from flowtable.llm.hidden_markov import HiddenMarkovModel
from flowtable.operators.joins import lookup_join
from flowtable.plans.sizing import repartition_small_input
from flowtable.plans.workspace import materialize, temporary_folder

NUM_WORD_CLASSES = 1 << 15

_END_CLASS = 0
_AFFIX_BYTES = 3
_MAX_COMMON_TOKEN_LENGTH = 24
_TEXT_BATCH_BYTES = 8 << 20
_CLASS_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A trained HMM, its vocabulary of (``token``, ``count``) rows, and each word class's normalizing constant."""

    chain: HiddenMarkovModel
    vocabulary: DataFrame
    class_weights: np.ndarray
    train_tokens: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame,
    states: int = 8,
    iterations: int = 8,
    seed: int = 0,
    text: str = "text",
) -> LanguageModel:
    """Train on all tokens in ``docs``. Null texts are treated as empty, and empty input gives an empty vocabulary.

    In each iteration, every task computes partial expected counts for its partition, and Spark aggregates them.
    """
    texts_df = repartition_small_input(docs.select(sanitize_text(text).alias("text")))
    partial_counts_df = texts_df.mapInArrow(
        _count_tokens, "token string, word_class int, count long"
    )
    vocabulary_df = materialize(
        partial_counts_df.groupBy("token", "word_class").agg(
            F.sum("count").alias("count")
        )
    )
    class_counts_df = vocabulary_df.groupBy("word_class").agg(
        F.sum("count"), F.count("*")
    )
    token_counts, distinct_counts = (
        _collect_matrix(class_counts_df, NUM_WORD_CLASSES).astype(np.int64).T
    )

    hmm = HiddenMarkovModel.start(token_counts, states, seed)
    with temporary_folder(docs.sparkSession, "word-classes") as temp_dir:
        sequences_df = materialize(
            texts_df.select(
                map_texts("text", _to_class_sequences, "binary").alias("classes")
            ),
            temp_dir,
        )
        for _ in range(iterations):
            hmm = _baum_welch_step(hmm, sequences_df)

    weights = token_counts + distinct_counts + 1
    weights[_END_CLASS] = token_counts[_END_CLASS] + 1
    return LanguageModel(
        hmm,
        vocabulary_df.select("token", "count"),
        weights,
        int(token_counts.sum()),
        int(distinct_counts.sum()),
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    common_share: float = 5e-7,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per input row with ``score``, the exact log10 probability of its full text under the model.

    The other columns are ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability under an add-one smoothed unigram model) and ``perplexity``. Null or blank texts contain only the end
    token. Duplicate rows are preserved, empty input gives empty output, and columns outside ``keep`` are ignored.

    Short tokens with a relative frequency of at least ``common_share`` (at most ``1 / common_share`` tokens) are sent
    to every task. All others are joined to the vocabulary, so this threshold affects performance but not results.
    """
    passthrough = PassthroughColumns(keep)
    df = repartition_small_input(passthrough.select(docs, text=sanitize_text(text)))
    df = df.select(
        *passthrough.aliases, _score_locally(model, common_share).alias("local")
    )
    df = materialize(
        df.select(
            *passthrough.aliases,
            "local.*",
            F.monotonically_increasing_id().alias("row"),
        )
    )

    rare_df = lookup_join(
        df.select("row", F.explode("rare").alias("token")),
        model.vocabulary,
        ["token"],
        "inner",
    )
    rare_df = rare_df.groupBy("row").agg(
        F.count("*").alias("n_rare"),
        F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
    )
    log_counts = F.col("log_common") + F.zeroifnull("log_rare")
    score = log_counts + F.col("log_classes")
    result_columns = {
        "n_known": F.col("n_common") + F.zeroifnull("n_rare"),
        "train_tokens": F.lit(model.train_tokens).cast("long"),
        "base_score": log_counts
        - F.col("n_tokens")
        * math.log10(model.train_tokens + model.distinct_tokens + 1),
        "score": score,
        "perplexity": F.pow(10, -score / F.col("n_tokens")),
    }
    return passthrough.restore(
        df.join(rare_df, "row", "left").withColumns(result_columns),
        "n_tokens",
        *result_columns,
    )


def assign_word_classes(tokens: pa.Array) -> np.ndarray:
    """Hash each token's prefix and suffix to a word class. The end token (empty string) has a reserved class."""
    data, offsets = flatten_bytes(tokens)
    reader = ByteReader(data)
    widths = np.minimum(np.diff(offsets), _AFFIX_BYTES)
    affixes = reader.read(offsets[:-1], widths) << 32 | reader.read(
        offsets[1:] - widths, widths
    )
    return np.where(
        widths > 0,
        1 + (mix64(affixes) >> 32) * (NUM_WORD_CLASSES - 1) // 2**32,
        _END_CLASS,
    ).astype(np.uint16)


def _tokenize_batch(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and per-text token counts. Appending a space produces the empty end token."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    return token_lists.flatten(), token_lists.value_lengths().to_numpy().astype(
        np.int64
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], 2 * _TEXT_BATCH_BYTES):
            texts = batch["text"][row_slice]
            all_tokens = pa.chunked_array(
                _tokenize_batch(texts[chunk])[0] for chunk in slice_by_bytes(texts)
            )
            tokens, counts = pc.value_counts(all_tokens).flatten()
            classes = assign_word_classes(tokens).astype(np.int32)
            yield pa.record_batch(
                {"token": tokens, "word_class": classes, "count": counts}
            )


def _to_class_sequences(texts: pa.Array) -> pa.Array:
    tokens, lengths = _tokenize_batch(texts)
    return to_binary_array(assign_word_classes(tokens), lengths_to_offsets(lengths))


def _baum_welch_step(
    hmm: HiddenMarkovModel, sequences_df: DataFrame
) -> HiddenMarkovModel:
    state_columns = [f"state{state}" for state in range(len(hmm.initial))]
    row_count = 1 + len(state_columns) + NUM_WORD_CLASSES

    def sum_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((row_count, len(state_columns)))
        for batch in batches:
            for row_slice in slice_by_bytes(batch["classes"], _CLASS_BATCH_BYTES):
                data, offsets = flatten_bytes(batch["classes"][row_slice])
                counts += hmm.expected_counts(
                    data.view(np.uint16), np.diff(offsets) // 2
                )
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            {"row": nonzero_rows, **dict(zip(state_columns, counts[nonzero_rows].T))}
        )

    partial_counts_df = sequences_df.mapInArrow(
        sum_expected_counts,
        "row long, " + ", ".join(f"{name} double" for name in state_columns),
    )
    return HiddenMarkovModel.from_counts(
        _collect_matrix(partial_counts_df.groupBy("row").sum(*state_columns), row_count)
    )


def _collect_matrix(df: DataFrame, row_count: int) -> np.ndarray:
    """Collect a DataFrame into a dense matrix, using its first column as the row index. Missing rows are zero."""
    row_indices, *columns = (column.to_numpy() for column in df.toArrow().columns)
    matrix = np.zeros((row_count, len(columns)))
    matrix[row_indices] = np.column_stack(columns)
    return matrix


def _score_locally(model: LanguageModel, common_share: float) -> Column:
    """Compute the map-side score terms and list the rare tokens that still need a vocabulary join."""
    is_frequent = F.col("count") >= model.train_tokens * common_share
    common_vocab = model.vocabulary.filter(
        is_frequent & (F.octet_length("token") <= _MAX_COMMON_TOKEN_LENGTH)
    ).toArrow()
    common_tokens = common_vocab["token"].combine_chunks()
    log_counts = np.log10(np.append(common_vocab["count"].to_numpy(), 0) + 1)
    weighted_hmm = replace(
        model.chain, emissions=model.chain.emissions / model.class_weights
    )

    def lookup_common_tokens(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        tokens, lengths = _tokenize_batch(texts)
        vocab_indices = pc.index_in(tokens, common_tokens).fill_null(-1).to_numpy()
        starts = lengths_to_offsets(lengths)[:-1]
        n_common = np.add.reduceat(vocab_indices >= 0, starts, dtype=np.int64)
        return assign_word_classes(tokens), to_struct_array(
            n_tokens=lengths,
            n_common=n_common,
            log_common=np.add.reduceat(log_counts[vocab_indices], starts),
            rare=to_list_array(
                tokens.filter(vocab_indices < 0), lengths_to_offsets(lengths - n_common)
            ),
        )

    def score_batch(texts: pa.Array) -> pa.Array:
        """Score a batch, tokenizing in small chunks and gathering only the compact class IDs for the forward pass."""
        classes, token_stats = zip(
            *(
                lookup_common_tokens(texts[row_slice])
                for row_slice in slice_by_bytes(texts)
            )
        )
        token_stats = pa.concat_arrays(token_stats)
        log_classes = weighted_hmm.log10_likelihoods(
            np.concatenate(classes), token_stats.field("n_tokens").to_numpy()
        )
        return to_struct_array(
            **dict(zip(token_stats.type.names, token_stats.flatten())),
            log_classes=log_classes,
        )

    schema = "n_tokens long, n_common long, log_common double, rare array<string>, log_classes double"
    return map_texts("text", score_batch, schema, _TEXT_BATCH_BYTES)
