"""Test token IDs, spans and per-section counts against IDs and offsets from the ``tokenizers`` library."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowtable.llm.byte_bpe import ByteBpe, Encoder, resolve_tokenizer_path
from flowtable.llm.queries import tokens_per_line
from flowtable.llm.token_counts import CROSSING_RULES, count_tokens, field_sections
from tests.helpers import assert_same_rows, to_multiset, make_df, read_rows
from tests.llm.corpus import EDGE_CASE_TEXTS

EDGE_CASE_FRAGMENTS = [*"  \n\t\xa0\u3000.,a7éя🌿<", "the", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer(bpe) -> Tokenizer:
    return Tokenizer.from_str(bpe.definition)


@pytest.fixture(scope="module")
def encoder(bpe) -> Encoder:
    return Encoder(bpe)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_and_spans_match_reference_tokenizer(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    spans, char_offset = list(zip(*encoder.spans(pa.array(texts), ids))), 0
    for text, (token_start, token_end) in zip(texts, pairwise(offsets)):
        expected = tokenizer.encode(text, add_special_tokens=False)
        assert ids[token_start:token_end].tolist() == expected.ids
        assert [
            (start - char_offset, end - char_offset)
            for start, end in spans[token_start:token_end]
        ] == expected.offsets
        char_offset += len(text)


def test_token_ids_are_unchanged_when_cache_is_full(bpe, tokenizer, monkeypatch):
    monkeypatch.setattr("flowtable.llm.word_memo._REMEMBERED_BYTES", 12)
    encoder = Encoder(bpe)
    for text in ["one two three four", "four five two", "six four one"]:
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )


@pytest.mark.parametrize("crossing", CROSSING_RULES)
def test_tokens_spanning_section_boundaries_follow_crossing_rule(
    bpe, tokenizer, crossing
):
    rng, rows, expected = random.Random(0), [], []
    for doc_id, text in enumerate(text[:300] for text in EDGE_CASE_TEXTS[1:]):
        section_bounds = list(
            pairwise(sorted([0, len(text), *rng.choices(range(len(text) + 1), k=12)]))
        )
        rows.append(
            (
                doc_id,
                [
                    {"name": "part", "text": text[start:end]}
                    for start, end in section_bounds
                ],
            )
        )
        spans = tokenizer.encode(text).offsets
        anchors = [
            {"first": a, "middle": (a + b - 1) // 2, "last": b - 1}[crossing]
            for a, b in spans
        ]
        for section_idx, (start, end) in enumerate(section_bounds):
            overlap_ratios = [
                max(min(b, end) - max(a, start), 0) / (b - a) for a, b in spans
            ]
            counts = sum(start <= anchor < end for anchor in anchors), sum(
                0 < ratio < 1 for ratio in overlap_ratios
            )
            expected.append(
                (
                    doc_id,
                    section_idx,
                    "part",
                    start,
                    end,
                    *counts,
                    float(sum(overlap_ratios)),
                    len(spans),
                )
            )
    docs_df = make_df(
        "doc_id bigint, parts array<struct<name: string, text: string>>", rows
    )
    assert_same_rows(count_tokens(docs_df, bpe, F.col("parts"), crossing), expected)


def test_fields_are_encoded_as_one_document(bpe):
    docs_df = make_df(
        "title string, body string", [("Hello", "world again"), (None, None)]
    )
    counts_df = count_tokens(
        docs_df, bpe, field_sections(["title", "body"], " "), keep=["title"]
    )
    assert to_multiset(counts_df.select("title", "section", "n_tokens")) == to_multiset(
        [("Hello", "title", 1), ("Hello", "separator", 0), ("Hello", "body", 2)]
        + [(None, "title", 0), (None, "separator", 1), (None, "body", 0)]
    )


def test_preserves_rows_without_sections(bpe):
    docs_df = make_df(
        "doc_id bigint, parts array<struct<name: string, text: string>>",
        [(1, None), (2, [])],
    )
    counts_df = count_tokens(docs_df, bpe, F.col("parts")).select(
        "doc_id", "section", "doc_tokens"
    )
    assert to_multiset(counts_df) == to_multiset([(1, None, 0), (2, None, 0)])


def test_line_token_counts_sum_to_document_total(spark, sample, tokenizer):
    totals_df = (
        tokens_per_line(spark, sample)
        .groupBy("doc_id", "doc_tokens")
        .agg(F.sum("n_tokens"), F.max("char_end"))
    )
    docs = read_rows(sample, "documents", "doc_id", "text")
    assert to_multiset(totals_df) == to_multiset(
        (doc_id, *[len(tokenizer.encode(text))] * 2, len(text)) for doc_id, text in docs
    )


def test_rejects_tokenizer_that_modifies_input():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.load(resolve_tokenizer_path("word_bpe_49k.json"))
