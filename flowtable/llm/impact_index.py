"""A single shard of an impact-ordered index over integer vectors, with score-at-a-time search."""

from typing import NamedTuple

import numpy as np

_INT64_MIN = np.iinfo(np.int64).min
# Approximate cost of rescoring one vector component, relative to accumulating one posting.
_RESCORING_COST = 8
_RESCORE_BATCH_SIZE = 1 << 20


class ImpactIndex(NamedTuple):
    """Vectors and their posting segments, sorted by descending absolute impact.

    A segment lists the rows with the same impact (component value quantised towards 0) in one dimension.
    Segment s is ``postings[offsets[s] : offsets[s + 1]]``.
    """

    ids: np.ndarray
    vectors: np.ndarray
    dimensions: np.ndarray
    impacts: np.ndarray
    offsets: np.ndarray
    postings: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, levels: int) -> "ImpactIndex":
        """Index the rows of a matrix using at most ``levels`` quantisation levels per sign."""
        step = max(-(-int(np.abs(vectors).max(initial=0)) // levels), 1)
        rows, dimensions = np.nonzero(np.abs(vectors) >= step)
        values = vectors[rows, dimensions]
        level = np.abs(values) // step
        segment_keys = (-level * vectors.shape[1] + dimensions) * 2 + (values < 0)
        order = np.argsort(segment_keys, kind="stable")
        starts = np.flatnonzero(np.diff(segment_keys[order], prepend=_INT64_MIN // 2))
        first_indices = order[starts]
        impacts = np.sign(values[first_indices]) * level[first_indices] * step
        return cls(
            ids,
            vectors,
            dimensions[first_indices],
            impacts,
            np.append(starts, len(order)),
            rows[order],
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top k rows, excluding its own ID, as flat (query index, ID, score) arrays."""
        candidate_mask, thresholds = self.possible_members(query_ids, queries, k)
        query_idx, row_idx = np.nonzero(candidate_mask)
        scores = self._exact(queries, query_idx, row_idx)
        meets_threshold = scores >= thresholds[query_idx]
        query_idx = query_idx[meets_threshold]
        ids = self.ids[row_idx[meets_threshold]]
        scores = scores[meets_threshold]
        order = np.lexsort((ids, -scores, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        return query_idx[top_k], ids[top_k], scores[top_k]

    def possible_members(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a (query, row) mask of top-k candidates and a lower bound on each query's k-th best score.

        Segments are accumulated for all queries at once. Pruning is attempted whenever the residual norm of the
        vectors has halved, and the search terminates early if few enough candidates remain to rescore.
        """
        residuals = self.vectors.astype(np.float64)
        non_self_mask = query_ids[:, None] != self.ids
        row_norms = np.linalg.norm(residuals, axis=1)
        query_norms = np.linalg.norm(queries, axis=1)
        dtype = np.int32 if row_norms.max() * query_norms.max() < 2**30 else np.int64
        accumulators = np.zeros((len(self.ids), len(queries)), dtype)
        weights = queries.T.astype(dtype, order="C")
        level_ends = [
            *np.flatnonzero(np.diff(np.abs(self.impacts))) + 1,
            len(self.impacts),
        ]
        start = 0
        last_checked_norm = np.linalg.norm(row_norms)
        for end in level_ends:
            for segment in range(start, end):
                rows = self.postings[self.offsets[segment] : self.offsets[segment + 1]]
                dimension = self.dimensions[segment]
                impact = self.impacts[segment]
                accumulators[rows] += impact.astype(dtype) * weights[dimension]
                residuals[rows, dimension] -= impact
            start = end
            remaining_postings = len(self.postings) - self.offsets[end]
            if remaining_postings and np.linalg.norm(residuals) > last_checked_norm / 2:
                continue

            # By Cauchy-Schwarz, the residual adds at most the product of the norms. The margin covers rounding error.
            residual_bounds = np.outer(
                query_norms, np.linalg.norm(residuals, axis=1) + 1e-9 * row_norms
            )
            partial_scores = np.where(non_self_mask, accumulators.T, -np.inf)
            last_checked_norm = np.linalg.norm(residuals)
            thresholds = self._bar(queries, partial_scores, k)
            candidate_mask = partial_scores + residual_bounds >= thresholds[:, None]
            if candidate_mask.sum() * queries.shape[
                1
            ] * _RESCORING_COST <= remaining_postings * len(queries):
                break
        return candidate_mask, thresholds

    def _bar(
        self, queries: np.ndarray, partial_scores: np.ndarray, k: int
    ) -> np.ndarray:
        """Return each query's pruning threshold: the k-th best exact score among its top rows by partial score."""
        count = min(2 * k, len(self.ids))
        if count < k:
            return np.full(len(queries), _INT64_MIN)
        query_idx = np.repeat(np.arange(len(queries)), count)
        row_idx = np.argpartition(partial_scores, -count)[:, -count:].ravel()
        scores = np.where(
            partial_scores[query_idx, row_idx] > -np.inf,
            self._exact(queries, query_idx, row_idx),
            _INT64_MIN,
        )
        return np.sort(scores.reshape(-1, count))[:, -k]

    def _exact(
        self, queries: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(row_idx), np.int64)
        batch_size = _RESCORE_BATCH_SIZE // (queries.shape[1] + 1) + 1
        for start in range(0, len(row_idx), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] = np.einsum(
                "ij,ij->i", queries[query_idx[batch]], self.vectors[row_idx[batch]]
            )
        return scores
