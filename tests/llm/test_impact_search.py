"""Test top-k inner product search against a brute-force reference."""

import numpy as np
import pytest

from flowtable.llm.impact_index import ImpactIndex
from flowtable.llm.impact_search import build_index, search
from tests.helpers import to_multiset, make_df

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    ("spread", "levels"),
    [(2, 64), (40, 4), (5 * 10**8, 64)],
    ids=["ties", "coarse", "huge"],
)
def test_results_are_exact_across_shards_and_blocks(spread, levels, no_broadcast):
    vectors = np.random.default_rng(0).integers(-spread, spread, (600, 8))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    index_df = build_index(make_df(VECTOR_SCHEMA, rows), shard_rows=250, levels=levels)
    result_df = search(index_df, make_df(VECTOR_SCHEMA, rows[::10]), k=7, block_rows=25)
    assert index_df.count() == 3 and to_multiset(result_df) == to_multiset(
        brute_force_top_k(rows, rows[::10], 7)
    )


def test_pruning_discards_most_rows_but_retains_true_top_k():
    vectors = np.random.default_rng(1).normal(0, 8, (4_000, 32)).astype(np.int64)
    ids = np.arange(4_000)
    index = ImpactIndex.build(ids, vectors, levels=64)
    candidate_mask, _ = index.possible_members(ids[:50], vectors[:50], 10)
    scores = np.where(ids[:50, None] == ids, -np.inf, vectors[:50] @ vectors.T)
    assert (
        candidate_mask[scores >= np.sort(scores)[:, [-10]]].all()
        and candidate_mask.mean() < 0.1
    )
    assert (np.diff(np.abs(index.impacts)) <= 0).all()


def test_search_includes_ragged_empty_and_duplicate_vectors_and_skips_invalid_rows():
    valid_rows = [(1, [1, 2, 3]), (2, [5]), (2, [5]), (3, []), (4, [-1, -1, -1, 7])]
    vectors_df = make_df(
        VECTOR_SCHEMA,
        [*valid_rows, (5, None), (None, [9]), (6, [None, 9]), (7, [2**40])],
    )
    assert to_multiset(
        search(build_index(vectors_df, shard_rows=2), vectors_df, k=20)
    ) == to_multiset(brute_force_top_k(valid_rows, valid_rows, 20))
