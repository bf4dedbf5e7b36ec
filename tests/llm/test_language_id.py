"""Test Kneser-Ney models against a reference implementation, and language identification on held-out texts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from flowtable.llm.arrays import NUM_CODE_POINTS
from flowtable.llm.kneser_ney import CharacterModel, iter_char_ngrams
from flowtable.llm.language_id import (
    drop_unidentified,
    fit_language_identifier,
    identify_languages,
)
from flowtable.llm.queries import document_languages
from tests.helpers import to_multiset, make_df, get_query_plan, read_rows
from tests.llm.corpus import make_documents_df, generate_text


def encode_ngrams(ngrams) -> np.ndarray:
    return np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)


def interpolated_probability(ngram: str, counts: Counter) -> float:
    if not ngram:
        return 1 / NUM_CODE_POINTS
    lower_order_prob = interpolated_probability(
        ngram[1:], Counter(observed[1:] for observed in counts)
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = min(max((n1 + 1) / (n1 + 2 * n2 + 2), 0.1), 0.9)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


@pytest.fixture(scope="module")
def identifier():
    labelled_rows = [
        (generate_text(seed, lang=lang), lang)
        for seed in range(150)
        for lang in ("north", "south")
    ]
    return fit_language_identifier(
        make_df(
            "text string, lang string",
            [*labelled_rows, ("123", "digits"), ("abc", None), (None, "no")],
        )
    )


def test_probabilities_match_reference_and_sum_to_one():
    text = "  abracadabra abba cadabra "
    counts = Counter(text[start : start + 3] for start in range(len(text) - 2))
    model = CharacterModel.estimate(
        encode_ngrams(counts), np.array(list(counts.values()))
    )
    for context in ("ab", "ra", "zb", "zz"):
        ngrams = [context + next_char for next_char in "abcdr z"]
        probabilities = np.exp2(-model.bits(encode_ngrams(ngrams)))
        assert probabilities == pytest.approx(
            [interpolated_probability(ngram, counts) for ngram in ngrams], rel=1e-5
        )
        assert probabilities.sum() + (NUM_CODE_POINTS - len(ngrams)) * probabilities[
            -1
        ] == pytest.approx(1)


def test_ngrams_cover_all_letters_across_block_boundaries(monkeypatch):
    monkeypatch.setattr("flowtable.llm.kneser_ney._BLOCK_CHARS", 3)
    actual = [
        (text_idx, "".join(map(chr, block.grams[ngram_idx])))
        for block in iter_char_ngrams(pa.array(["1 Ab,, É", "", "́ 7", "z"]), 3)
        for ngram_idx, text_idx in zip(block.gram_at, block.text_at)
    ]
    assert actual == [
        (0, "  a"),
        (0, " ab"),
        (0, "ab "),
        (0, "b é"),
        (0, " é "),
        (3, "  z"),
        (3, " z "),
    ]


def test_identifies_language_of_held_out_documents(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    true_langs = dict(read_rows(dataset_dir, "documents", "doc_id", "lang"))
    held_out = document_languages(spark, dataset_dir).filter("held_out").collect()
    assert (
        np.mean([row.lang_pred == true_langs[row.doc_id] for row in held_out]) >= 0.97
    )
    assert np.mean([row.rejected for row in held_out]) <= 0.02
    assert all(0.25 <= row.score <= 1 for row in held_out)


def test_rejects_gibberish_and_unseen_languages(identifier):
    # The gibberish is synthetic test data.
    texts = [
        generate_text(900),
        generate_text(901, 5, "south"),
        "qzx wvvp hgfj " * 9,
        "совсем другой язык и другие буквы",
    ]
    rows = sorted(identify_languages(make_documents_df(texts), identifier).collect())
    assert [row.rejected for row in rows] == [False, False, True, True]
    assert (
        [row.lang_pred for row in rows[:2]]
        == list(identifier.models)
        == ["north", "south"]
    )
    assert to_multiset(
        drop_unidentified(make_documents_df(texts), identifier)
    ) == to_multiset(enumerate(texts[:2]))


def test_texts_without_letters_are_undetermined(identifier):
    result_df = identify_languages(
        make_documents_df([None, "", "12 + 3", "🌿"]), identifier
    )
    assert to_multiset(result_df.drop("doc_id")) == to_multiset(
        [("und", 0.0, None, 0, True)] * 4
    )


def test_long_text_is_scored_without_truncation(identifier):
    result_df = identify_languages(
        make_documents_df(
            [f"{generate_text(1, 80_000)} {generate_text(2, 200_000, 'south')}"]
        ),
        identifier,
    )
    assert (
        result_df.first().lang_pred == "south"
        and get_query_plan(result_df).count("ArrowEvalPython") == 1
    )


def test_ties_break_alphabetically_and_empty_identifier_rejects_nothing():
    tied_identifier = fit_language_identifier(
        make_df("text string, lang string", [("same words", "b"), ("same words", "a")])
    )
    assert identify_languages(make_documents_df(["words"]), tied_identifier).first()[
        1:3
    ] == ("a", 0.5)
    assert tied_identifier.excess_limit == math.inf
    empty_identifier = fit_language_identifier(
        make_df("text string, lang string", [("words", None)])
    )
    assert to_multiset(
        identify_languages(make_documents_df(["words"]), empty_identifier)
    ) == to_multiset([(0, "und", 0.0, None, 6, False)])


def test_sampling_bounds_model_size_and_is_independent_of_partitioning():
    labelled_rows = [(generate_text(seed), "north") for seed in range(300)] + [
        (generate_text(0), "north")
    ] * 150
    models = [
        fit_language_identifier(
            make_df("text string, lang string", labelled_rows, num_partitions),
            sample_bytes=1_000,
        ).models["north"]
        for num_partitions in (1, 5)
    ]
    assert np.array_equal(
        models[0].probabilities.hashes, models[1].probabilities.hashes
    )
    assert len(models[0].probabilities.hashes) <= 5 * (
        1_000 + max(len(text) for text, _ in labelled_rows)
    )
