"""SentencePiece segmentation as a best-path (Viterbi) search over a lattice, using max-plus arithmetic.

In a unigram model, a path's weight is the sum of its piece scores. A BPE model has no such weights, but its
segmentation is the only one in which every adjacent pair, re-encoded in isolation, yields the same two pieces.
Its lattice therefore assigns weight 0 to such pairs and negative infinity to all others. In both models, extending
a path depends only on its last piece.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from flowtable.llm.arrays import (
    NUM_CODE_POINTS,
    GOLDEN_RATIO_64,
    PackedSequences,
    flatten_bytes,
    flatten_code_points,
    to_list_array,
    lengths_to_offsets,
)

_SLOT_BITS = 20
# Penalty the unigram algorithm subtracts from the minimum score to score an unknown character.
_UNKNOWN_PENALTY = 10


@dataclass(frozen=True)
class _Lookup:
    """An integer map with vectorized lookups. Missing keys return -1."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, entries: dict[int, int]) -> "_Lookup":
        return cls(
            *np.array([*sorted(entries.items()), (np.iinfo(np.int64).max, -1)]).T.copy()
        )

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.keys, keys)
        return np.where(self.keys[indices] == keys, self.values[indices], -1)


class _MergeRules:
    """The merge history of each BPE piece: the score of each merge, and the first and last part before that merge."""

    def __init__(self, ids: dict[str, int], scores: list[float]):
        shape = (len(scores), max(map(len, ids)))
        self._scores = np.append(scores, -np.inf)
        self._next = np.full(shape, -np.inf, np.float32)
        self._first = np.full(shape, -1, np.int32)
        self._last = np.full(shape, -1, np.int32)
        self.reachable, merged_ids = {}, {}
        for piece, piece_id in ids.items():
            parts = list(piece)
            for step in range(len(piece)):
                self._first[piece_id, step], self._last[piece_id, step] = ids.get(
                    parts[0], -1
                ), ids.get(parts[-1], -1)
                merges = [
                    (-scores[ids[a + b]], pos)
                    for pos, (a, b) in enumerate(pairwise(parts))
                    if a + b in ids
                ]
                if not merges:
                    break
                cost, pos = min(merges)
                self._next[piece_id, step], parts[pos : pos + 2] = -cost, [
                    parts[pos] + parts[pos + 1]
                ]
            if len(parts) == 1:
                self.reachable[piece] = piece_id
            splits = ((piece[:i], piece[i:]) for i in range(1, len(piece)))
            merged_ids |= {
                ids[a] << 32 | ids[b]: piece_id
                for a, b in splits
                if a in ids and b in ids
            }
        self._joined = _Lookup.of(merged_ids)

    @cached_property
    def _verdicts(self) -> np.ndarray:
        """Hash-indexed cache of recently checked pairs, with the result in the lowest bit."""
        return np.full(1 << _SLOT_BITS, -1, np.int64)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check, for each pair, whether both pieces are fully built before any merge crosses their boundary."""
        pairs = left << 32 | right
        results = self._verdicts[_hash_to_slots(pairs)]
        cache_misses = np.flatnonzero(results >> 1 != pairs)
        if len(cache_misses):
            new_pairs, inverse = np.unique_inverse(pairs[cache_misses])
            self._verdicts[_hash_to_slots(new_pairs)] = new_results = (
                new_pairs << 1 | self._replay(new_pairs >> 32, new_pairs & 0xFFFFFFFF)
            )
            results[cache_misses] = new_results[inverse]
        return results & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay the merges of both pieces in score order, breaking ties leftmost first."""
        is_separate = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = left * self._next.shape[1]
        right = right * self._next.shape[1]
        while len(pending):
            left_score = self._next.take(left)
            right_score = self._next.take(right)
            cross_score = self._scores[
                self._joined[
                    self._last.take(left).astype(np.int64) << 32
                    | self._first.take(right)
                ]
            ]
            crosses_boundary = (cross_score > left_score) & (cross_score >= right_score)
            is_separate[pending[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_score, right_score) > -np.inf
            )
            left = (left + (left_score >= right_score))[is_active]
            right = (right + (left_score < right_score))[is_active]
            pending = pending[is_active]
        return is_separate


class PieceLattice:
    """Lookup tables for one model file. They are serialized with the tasks, so executors do not need the file."""

    def __init__(self, path: str | Path):
        self.processor = processor = SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        piece_ids = list(range(processor.get_piece_size()))
        self.pieces = processor.id_to_piece(piece_ids)
        self.unknown = processor.unk_id()
        scores = processor.get_score(piece_ids)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        is_special = np.any([check(piece_ids) for check in special_checks], axis=0)
        self.ids = {
            self.pieces[piece_id]: piece_id
            for piece_id in piece_ids
            if not is_special[piece_id]
        }
        self.byte_ids = np.flatnonzero(processor.is_byte(piece_ids))
        self.lengths = np.where(is_special, 1, list(map(len, self.pieces)))

        if _is_unigram(processor):
            self._rules = None
            self._weights = np.array(scores)
            self._weights[self.unknown] = (
                self._weights[~is_special].min() - _UNKNOWN_PENALTY
            )
        else:
            self._rules = _MergeRules(self.ids, scores)
            self._weights = np.zeros(len(piece_ids))
            if any(
                self.ids[piece] in processor.encode(piece)
                for piece in self.ids.keys() - self._rules.reachable
            ):
                raise ValueError(
                    f"{path} has user-defined symbols, which no merge builds"
                )
            self.ids = self._rules.reachable

        children, node_to_piece_id = {}, {}
        for piece, piece_id in self.ids.items():
            node = 0
            for character in piece:
                node = children.setdefault(
                    node * NUM_CODE_POINTS + ord(character), len(children) + 1
                )
            node_to_piece_id[node] = piece_id
        self._children = _Lookup.of(children)
        self._piece_at = np.array(
            [node_to_piece_id.get(node, -1) for node in range(len(children) + 2)]
        )
        bigrams = flatten_code_points(
            list({a + b for piece in self.ids for a, b in pairwise(piece)})
        )[0]
        self._joinable = np.zeros(1 << _SLOT_BITS, bool)
        self._joinable[_hash_bigrams_to_slots(bigrams)[::2]] = True

    def sure_cuts(self, code_points: np.ndarray) -> np.ndarray:
        """Return a mask of guaranteed token boundaries, with one entry per position and one for the end.

        Every path passes through a position if no piece contains the bigram that spans it.
        """
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[_hash_bigrams_to_slots(code_points)]
        return is_boundary

    def best_paths(
        self, code_points: np.ndarray, lengths: np.ndarray, context_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and last piece id of the best path ending at each character of the flattened texts.

        ``context_ids`` holds the piece preceding each text. Ties are broken in favour of the longer last piece.
        """
        packed = PackedSequences(lengths)
        weights = np.empty(len(code_points))
        last_ids = np.empty(len(code_points), np.int64)
        best_weights = np.zeros(len(lengths))
        best_ids = context_ids[packed.order]
        text_idx, nodes, prev_ids, prev_weights = (np.empty(0, np.int64),) * 4
        for positions in packed:
            # Track a partial trie match from every reachable position.
            is_active = (nodes > 0) & (text_idx < len(positions))
            new_idx = np.flatnonzero(best_weights[: len(positions)] > -np.inf)
            text_idx = np.concatenate([text_idx[is_active], new_idx])
            nodes = np.concatenate([nodes[is_active], 0 * new_idx])
            prev_ids = np.concatenate([prev_ids[is_active], best_ids[new_idx]])
            prev_weights = np.concatenate(
                [prev_weights[is_active], best_weights[new_idx]]
            )
            nodes = self._children[
                nodes * NUM_CODE_POINTS + code_points[positions][text_idx]
            ]
            piece_ids = self._piece_at[nodes]
            single_char_ids = piece_ids[len(piece_ids) - len(new_idx) :]
            single_char_ids[single_char_ids < 0] = self.unknown

            edges = np.flatnonzero(piece_ids >= 0)
            if self._rules:
                edges = edges[self._rules.stay_apart(prev_ids[edges], piece_ids[edges])]
            path_weights = prev_weights[edges] + self._weights[piece_ids[edges]]
            edge_text_idx = text_idx[edges]
            best_weights = np.full(len(positions), -np.inf)
            best_edges = np.full(len(positions), len(piece_ids))
            np.maximum.at(best_weights, edge_text_idx, path_weights)
            np.minimum.at(
                best_edges,
                edge_text_idx,
                np.where(
                    path_weights == best_weights[edge_text_idx], edges, len(piece_ids)
                ),
            )
            best_ids = np.append(piece_ids, self.unknown)[best_edges]
            weights[positions], last_ids[positions] = best_weights, best_ids
        return weights, last_ids

    def trace_words(self, words: pa.Array) -> pa.ListArray:
        """Return the piece ids on the best path through each UTF-32 word, with byte fallback for unknown characters."""
        data, offsets = flatten_bytes(words)
        code_points = data.view("<u4")
        offsets = offsets // 4
        last_ids = self.best_paths(
            code_points, np.diff(offsets), np.full(len(words), self.unknown)
        )[1]
        on_path = np.zeros(len(code_points), bool)
        starts = offsets[:-1]
        ends = offsets[1:]
        while len(ends):
            on_path[ends - 1] = True
            ends = ends - self.lengths[last_ids[ends - 1]]
            starts, ends = starts[ends > starts], ends[ends > starts]

        counts = on_path.astype(np.int64)
        needs_fallback = on_path & (last_ids == self.unknown) & (len(self.byte_ids) > 0)
        counts[needs_fallback] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], code_points[needs_fallback], side="right"
        )
        ids = np.repeat(last_ids, counts).astype(np.int32)
        fallback_bytes = (
            code_points[needs_fallback].tobytes().decode("utf-32-le").encode()
        )
        ids[np.repeat(needs_fallback, counts)] = self.byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return to_list_array(ids, lengths_to_offsets(counts)[offsets])


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        return bool(processor.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - _SLOT_BITS)).view(np.int64)


def _hash_bigrams_to_slots(code_points: np.ndarray) -> np.ndarray:
    """Hash each character bigram to a slot. A collision only loses a split point and does not change any path."""
    return (code_points[:-1] * 1021 + code_points[1:]) & ((1 << _SLOT_BITS) - 1)
