"""Licence notice detection using a positional index of rare template words.

For each template, the index stores its words and their positions, sorted by descending inverse document frequency
(IDF) across templates. The rarest words that a document shares with a template serve as anchors. Each anchor
occurrence gives a candidate start: its position in the document minus its position in the template. When several
occurrences agree on a start, the passage is checked for the template's key phrases and for minimum word coverage.

The index is a literal in the query plan and the scan is one Spark SQL expression per document, so there is no shuffle.
"""

import math
import re
import string
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtable.functions.columns import typed_lit, let
from flowtable.llm.columns import PassthroughColumns, sanitize_text
from flowtable.llm.licence_templates import STANDARD_TEMPLATES, Template
from flowtable.plans.reuse import compute_once
from flowtable.plans.sizing import repartition_small_input

# Matches runs of digits, a-z and non-ASCII characters. Assumes A-Z has already been lowercased.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Alignment tolerates one inserted or deleted word (e.g. a name) per this many template words.
_WORDS_PER_SHIFT = 8

_INDEX_SCHEMA = (
    "array<struct<number: int, label: string, length: int, slack: int, weight: double, key_words: array<string>, "
    "key_phrases: array<string>, postings: array<struct<word: string, idf: double, places: array<int>>>>>"
)


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    anchors: int = 4,
    min_coverage: float = 0.7,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Find all licence notices in each document's full text, returning one row per input row.

    ``notices`` lists (start, label, template, coverage) sorted by start, where start is the 0-based word offset,
    template is the index into ``templates``, and coverage is the IDF-weighted fraction of template words matched.
    ``labels`` holds the sorted distinct labels, ``score`` is the highest coverage, and ``n_words`` is the word count.
    Notices may overlap. Null or empty texts have no words, no notices and score 0. Duplicate rows are preserved,
    empty input gives empty output, and columns outside ``keep`` are ignored regardless of name.
    """
    entries = _build_index(templates)
    vocabulary = sorted(
        {posting["word"] for entry in entries for posting in entry["postings"]}
    )
    passthrough = PassthroughColumns(keep)
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.col("words")
    present_words = F.col("present")
    candidate_entries = F.filter(
        typed_lit(entries, _INDEX_SCHEMA),
        lambda entry: F.forall(
            entry["key_words"], lambda w: F.array_contains(present_words, w)
        ),
    )
    matches = F.flatten(
        F.transform(
            candidate_entries,
            lambda entry: _match_template(words, present_words, entry, anchors),
        )
    )
    scanned_df = compute_once(
        repartition_small_input(passthrough.select(docs, text=sanitize_text(text))),
        words=F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0),
        present=F.array_intersect(words, typed_lit(vocabulary, "array<string>")),
        notices=F.sort_array(
            F.filter(matches, lambda notice: notice["coverage"] >= min_coverage)
        ),
    )
    result_columns = {
        "n_words": F.size(words).cast("long"),
        "labels": F.sort_array(F.array_distinct("notices.label")),
        "score": F.zeroifnull(F.array_max("notices.coverage")),
    }
    return passthrough.restore(
        scanned_df.withColumns(result_columns), *result_columns, "notices"
    )


def _build_index(templates: Sequence[Template]) -> list[dict]:
    tokenized_templates = [_words(template.wording) for template in templates]
    doc_frequency = Counter(
        word for words in tokenized_templates for word in set(words)
    )
    entries = []
    for template_index, (template, words) in enumerate(
        zip(templates, tokenized_templates)
    ):
        phrases = [_words(phrase) for phrase in template.key_phrases] or [words]
        if not all(
            phrase and _join_and_pad(phrase) in _join_and_pad(words)
            for phrase in phrases
        ):
            raise ValueError(
                f"the template for {template.label!r} must have words and contain its key phrases"
            )
        words_by_idf = sorted(
            set(words), key=lambda word: (doc_frequency[word], -len(word), word)
        )
        postings = [
            {
                "word": word,
                "idf": math.log(1 + len(templates) / doc_frequency[word]),
                "places": [
                    position for position, token in enumerate(words) if token == word
                ],
            }
            for word in words_by_idf
        ]
        entries.append(
            {
                "number": template_index,
                "label": template.label,
                "length": len(words),
                "slack": len(words) // _WORDS_PER_SHIFT if template.key_phrases else 0,
                "weight": sum(posting["idf"] for posting in postings),
                "key_words": [
                    word
                    for word in words_by_idf
                    if any(word in phrase for phrase in phrases)
                ],
                "key_phrases": [_join_and_pad(phrase) for phrase in phrases],
                "postings": postings,
            }
        )
    return entries


def _match_template(
    words: Column, present_words: Column, entry: Column, anchor_count: int
) -> Column:
    """Return a notice struct for each passage that aligns with the template and contains its key phrases."""

    def slice_passage(start: Column) -> Column:
        slice_start = F.greatest(start - entry["slack"], F.lit(0))
        return F.slice(
            words,
            slice_start + 1,
            start + entry["length"] + 2 * entry["slack"] - slice_start,
        )

    def has_key_phrases(start: Column) -> Column:
        padded_text = F.concat(
            F.lit(" "), F.array_join(slice_passage(start), " "), F.lit(" ")
        )
        return F.forall(
            entry["key_phrases"], lambda phrase: F.contains(padded_text, phrase)
        )

    def compute_coverage(passage: Column) -> Column:
        matched = F.filter(
            entry["postings"],
            lambda posting: F.array_contains(passage, posting["word"]),
        )
        return F.round(
            F.aggregate(matched["idf"], F.lit(0.0), lambda acc, idf: acc + idf)
            / entry["weight"],
            6,
        )

    def build_notice(start: Column) -> Column:
        return F.struct(
            F.greatest(start, F.lit(0)).cast("long").alias("start"),
            entry["label"].alias("label"),
            entry["number"].alias("template"),
            let(slice_passage(start), compute_coverage).alias("coverage"),
        )

    present_postings = F.filter(
        entry["postings"],
        lambda posting: F.array_contains(present_words, posting["word"]),
    )
    starts = let(
        F.slice(present_postings, 1, anchor_count),
        lambda anchors: _find_candidate_starts(words, anchors, entry["slack"]),
    )
    return F.transform(
        _deduplicate_starts(F.filter(starts, has_key_phrases), entry["slack"]),
        build_notice,
    )


def _find_candidate_starts(words: Column, anchors: Column, slack: Column) -> Column:
    """Return distinct starts on which two anchor occurrences agree within ``slack`` (one if there is only one anchor)."""

    def find_anchor_positions(anchor_words: Column) -> Column:
        positions = F.sequence(F.lit(0), F.size(words) - 1)
        return F.filter(
            positions, lambda position: F.array_contains(anchor_words, words[position])
        )

    def infer_starts(position: Column) -> Column:
        posting = F.filter(anchors, lambda anchor: anchor["word"] == words[position])[0]
        return F.transform(
            posting["places"], lambda template_position: position - template_position
        )

    def filter_supported_starts(starts: Column) -> Column:
        lookahead = F.least(F.size(anchors), F.lit(2)) - 1
        return F.array_distinct(
            F.filter(
                starts, lambda start, i: F.get(starts, i + lookahead) - start <= slack
            )
        )

    return let(
        F.sort_array(
            F.flatten(
                F.transform(let(anchors["word"], find_anchor_positions), infer_starts)
            )
        ),
        filter_supported_starts,
    )


def _deduplicate_starts(starts: Column, slack: Column) -> Column:
    """Drop sorted starts that are within ``slack`` of the previous one, since they refer to the same notice."""
    return let(
        starts,
        lambda values: F.filter(
            values, lambda start, i: (i == 0) | (start - F.get(values, i - 1) > slack)
        ),
    )


def _words(wording: str) -> list[str]:
    return re.findall(
        _WORD_PATTERN,
        wording.translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        ),
    )


def _join_and_pad(words: list[str]) -> str:
    return f" {' '.join(words)} "
