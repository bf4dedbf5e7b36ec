"""Shortest-pack-first histogram packing (Krell et al., "Efficient Sequence Packing").

The planner never handles individual pieces. Pieces are ranked by descending length, sequences with the same piece
lengths are grouped into one pattern with a count, and each step assigns a range of ranks to a range of sequences.
Planning cost depends on the sequence length, not the corpus size.
"""

import heapq
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """An assignment of ``count`` pieces starting at ``first_rank`` to sequences starting at ``first_sequence``.

    Each piece contributes the ``length`` tokens after its first ``skip``. Each sequence receives ``per_sequence``
    of these slices, stored contiguously from ``offset``.
    """

    first_rank: int
    count: int
    skip: int
    length: int
    first_sequence: int
    per_sequence: int
    offset: int


class _PackPattern(NamedTuple):
    """A range of sequences with the same piece lengths, totalling ``used`` tokens per sequence."""

    used: int
    first_sequence: int
    count: int


class _PendingRange(NamedTuple):
    """A range of ranked pieces whose tokens after the first ``skip`` have not been placed yet."""

    first_rank: int
    count: int
    skip: int


def plan_packing(
    histogram: Mapping[int, int], capacity: int, most_padding: float
) -> list[Placement]:
    """Assign pieces to the shortest pack, longest first, given a histogram of lengths from 1 to ``capacity``.

    If a piece does not fit, a new pack is opened, unless that would unnecessarily push the padding ratio above
    ``most_padding``. In that case the piece is split: its head fills the pack and the remainder is requeued.
    """
    pending_by_length = {length: [] for length in range(capacity, 0, -1)}
    num_pieces = 0
    for length in sorted(histogram, reverse=True):
        pending_by_length[length].append(
            _PendingRange(num_pieces, histogram[length], 0)
        )
        num_pieces += histogram[length]
    num_tokens = sum(length * count for length, count in histogram.items())
    max_packs = (
        num_pieces
        if most_padding >= 1
        else max(
            -(-num_tokens // capacity), int(num_tokens / capacity / (1 - most_padding))
        )
    )

    placements, patterns, num_packs = [], [], 0
    for length, pending_ranges in pending_by_length.items():
        while pending_ranges:
            pending = pending_ranges.pop()
            if num_packs == max_packs or (
                patterns and patterns[0].used + length <= capacity
            ):
                pattern, per_sequence = heapq.heappop(patterns), 1
            else:
                # No existing pack has room for this length, so fill each new pack with as many pieces as fit.
                per_sequence = min(capacity // length, pending.count)
                pattern = _PackPattern(
                    0,
                    num_packs,
                    min(pending.count // per_sequence, max_packs - num_packs),
                )
                num_packs += pattern.count
            num_sequences = min(pattern.count, pending.count)
            placed_length = min(length, capacity - pattern.used)
            count, used = (
                num_sequences * per_sequence,
                pattern.used + placed_length * per_sequence,
            )
            placements.append(
                Placement(
                    pending.first_rank,
                    count,
                    pending.skip,
                    placed_length,
                    pattern.first_sequence,
                    per_sequence,
                    pattern.used,
                )
            )

            if used < capacity:
                heapq.heappush(
                    patterns, _PackPattern(used, pattern.first_sequence, num_sequences)
                )
            if num_sequences < pattern.count:
                remaining_pattern = _PackPattern(
                    pattern.used,
                    pattern.first_sequence + num_sequences,
                    pattern.count - num_sequences,
                )
                heapq.heappush(patterns, remaining_pattern)
            if placed_length < length:
                pending_by_length[length - placed_length].append(
                    _PendingRange(
                        pending.first_rank, count, pending.skip + placed_length
                    )
                )
            if count < pending.count:
                pending_ranges.append(
                    _PendingRange(
                        pending.first_rank + count, pending.count - count, pending.skip
                    )
                )
    return placements
