"""Test licence notice detection on synthetic texts."""

import random

import pytest

from flowtable.llm.licence_templates import STANDARD_TEMPLATES, Template
from flowtable.llm.licences import scan_licences
from tests.helpers import to_multiset, get_query_plan
from tests.llm.corpus import make_documents_df, generate_text

MIT = next(
    template.wording
    for template in STANDARD_TEMPLATES
    if template.wording.startswith("Permission is hereby")
)


def scan(texts, **options) -> list:
    return sorted(scan_licences(make_documents_df(texts), **options).collect())


def test_detects_each_template_at_correct_offset_with_no_extra_labels():
    rows = scan(
        f"{generate_text(1, 24)}\n{template.wording.upper()} {generate_text(2)}"
        for template in STANDARD_TEMPLATES
    )
    for template_idx, (row, template) in enumerate(zip(rows, STANDARD_TEMPLATES)):
        assert (24, template.label, template_idx, 1.0) in map(tuple, row.notices)
        assert (row.labels, row.score) == ([template.label], 1.0)


def test_fuzzy_match_requires_key_phrases_and_word_alignment():
    reworded = (
        MIT.replace("any person", "any natural or legal person")
        .replace("merge, ", "")
        .replace("sell", "rent")
    )
    without_key_phrase = MIT.replace("free of charge", "for a charge, not free")
    with_long_insertions = MIT.replace("person", f"person {generate_text(1)}").replace(
        "limitation", f"{generate_text(2)} limitation"
    )
    matched_row, *unmatched_rows = scan(
        [reworded, without_key_phrase, with_long_insertions]
    )
    assert (
        len(matched_row.notices) == 1
        and matched_row.labels == ["mit"]
        and 0.8 < matched_row.score < 1
    )
    assert [row.labels for row in unmatched_rows] == [[], []]


def test_exact_phrase_detection_matches_brute_force_search():
    rng = random.Random(0)
    phrases = ["a", "a a", "a b a", "b c a b", "a b a b a b a b c"]
    texts = [rng.choices("aabbc", k=rng.randrange(40)) for _ in range(200)] + [
        list("ababababababc")
    ]
    rows = scan(
        map(" ".join, texts),
        templates=[Template(phrase, phrase) for phrase in phrases],
        anchors=2,
    )
    for row, words in zip(rows, texts):
        candidates = [
            (start, phrase) for start in range(len(words)) for phrase in phrases
        ]
        expected = [
            (start, phrase)
            for start, phrase in candidates
            if " ".join(words[start:]).startswith(phrase)
        ]
        assert [notice[:2] for notice in row.notices] == sorted(expected)


def test_detects_all_consecutive_notices():
    (row,) = scan(["cc by nc " * 30_000])
    assert [notice.start for notice in row.notices] == list(range(0, 90_000, 3))


def test_texts_without_words_have_no_notices():
    assert to_multiset(row[1:] for row in scan([None, "", "?!"])) == to_multiset(
        [(0, [], 0.0, [])] * 3
    )


def test_scan_plan_has_no_shuffle_or_python_udf(spark, sample):
    plan = get_query_plan(
        scan_licences(spark.read.parquet(f"{sample}/documents.parquet"))
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_rejects_template_missing_its_key_phrases():
    with pytest.raises(ValueError, match="key phrases"):
        scan([], templates=[Template("own", "some words", ("other words",))])
