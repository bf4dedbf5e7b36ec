"""Test MinHash signatures, and near-duplicate grouping against brute-force pairwise comparison."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from flowtable.llm import near_duplicates
from flowtable.llm.arrays import hash_words, mix64
from flowtable.llm.minhash import MinHash
from flowtable.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from flowtable.llm.queries import near_duplicate_groups
from tests.helpers import to_multiset, make_df, simulate_executor_loss, read_rows
from tests.llm.corpus import make_documents_df, generate_text


def shingles(text: str | None, size: int) -> set[tuple]:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_duplicate_groups(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    groups = [{idx} for idx in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            for idx in merged:
                groups[idx] = merged
    min_ids = [
        min({rows[idx][0] for idx in group} - {None}, default=None) for group in groups
    ]
    return [
        (row[0], len(shingle_set), min_id, row[0] == min_id)
        for row, shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    ]


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edit_indices = rng.sample(range(len(words)), num_edits)
    return [
        f"new{rng.randrange(4)}" if idx in edit_indices else word
        for idx, word in enumerate(words)
    ]


def make_near_duplicate_texts() -> list[str]:
    """Build texts above and below the similarity threshold: variants of an omitted original, chained edits and shared boilerplate."""
    rng = random.Random(5)
    original = generate_text(1, 50).split()
    edit_chain = [generate_text(2, 50).split()]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    variants = [apply_random_edits(original, rng.randint(1, 4), rng) for _ in range(80)]
    boilerplate = [
        f"{generate_text(3, 13)} {generate_text(100 + seed, 1 + seed % 6)}"
        for seed in range(80)
    ]
    return [
        *map(" ".join, variants + edit_chain),
        *boilerplate,
        *[generate_text(4)] * 90,
    ]


@pytest.mark.parametrize("size", [3, 30, 3_000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    hashes = mix64(np.arange(1, 400 * size + 1, dtype=np.uint64)).reshape(100, 4 * size)
    overlapping_sets = hashes[:, size:], hashes[:, :-size]
    left, right = (
        MinHash().signatures(hash_sets.ravel(), np.full(100, 3 * size))
        for hash_sets in overlapping_sets
    )
    assert (left == right).mean() == pytest.approx(0.5, abs=0.02)
    assert all(
        np.isin(signature, row_hashes).all()
        for signature, row_hashes in zip(left, hashes)
    )


def test_signature_is_independent_of_other_sets_in_batch():
    hashes = mix64(np.arange(1, 3_003, dtype=np.uint64))
    batch_signatures = MinHash().signatures(hashes, np.array([2, *[1] * 3_000]))
    assert np.array_equal(
        batch_signatures[:1], MinHash().signatures(hashes[:2], np.array([2]))
    )


def test_word_hash_uses_all_bytes_regardless_of_length():
    stems = ["x" * length for length in (1, 7, 8, 127, 128, 2_000_000)]
    words = [word for stem in stems for word in (f"{stem}a", f"{stem}b", f"a{stem}")]
    hashes = hash_words(pa.array(words)).tolist()
    assert len(set(hashes)) == len(words)
    assert hashes == [hash_words(pa.array([word]))[0] for word in words]


def test_groups_match_brute_force(spark, corpus):
    expected = brute_force_duplicate_groups(
        read_rows(corpus, "documents", "doc_id", "text"), 2
    )
    assert to_multiset(near_duplicate_groups(spark, corpus)) == to_multiset(expected)


@pytest.mark.parametrize(
    "minhash",
    [MinHash(2), MinHash(2, bands=8, band_rows=1)],
    ids=["usual", "crowded buckets"],
)
def test_finds_all_duplicates_when_bucket_representative_is_dissimilar(minhash):
    texts = make_near_duplicate_texts()
    assert to_multiset(
        group_near_duplicates(make_documents_df(texts), minhash)
    ) == to_multiset(brute_force_duplicate_groups(list(enumerate(texts)), 2))


def test_groups_pairs_at_exact_threshold_despite_executor_loss(
    spark, monkeypatch, no_broadcast
):
    original_materialize = near_duplicates.materialize

    def materialize_with_executor_loss(*args):
        materialized_df = original_materialize(*args)
        simulate_executor_loss(spark)
        return materialized_df

    monkeypatch.setattr(near_duplicates, "materialize", materialize_with_executor_loss)
    groups_df = group_near_duplicates(
        make_documents_df(["a b c d", "a b c d e", "p q r", "p q r s"]), MinHash(1)
    )
    assert dict(groups_df.select("doc_id", "component_id").collect()) == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
    }


def test_deduplication_keeps_one_row_per_group_with_all_columns():
    original = generate_text(1, 200)
    expected = [
        (1, original, "x"),
        (5, generate_text(2), None),
        (5, generate_text(3), "x"),
        (None, generate_text(4), "x"),
    ]
    expected += [(7, "", "x"), (8, "", "x")]
    duplicates = [
        (2, original.upper(), "x"),
        (3, f"{original} more", "x"),
        (None, original, "x"),
        *expected[1:4],
    ]
    deduplicated_df = drop_near_duplicates(
        make_df("doc_id bigint, text string, kept string", expected + duplicates)
    )
    assert to_multiset(deduplicated_df) == to_multiset(expected)
