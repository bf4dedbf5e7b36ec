"""Character n-gram models with interpolated Kneser-Ney smoothing, stored as sorted hash arrays."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from flowtable.llm.arrays import (
    NUM_CODE_POINTS,
    GOLDEN_RATIO_64,
    flatten_code_points,
    lengths_to_offsets,
    lengths_to_parent_indices,
)

_SPACE = ord(" ")
_BLOCK_CHARS = 1 << 20


@dataclass(frozen=True)
class HashTable:
    """Lookup table keyed by sorted 64-bit hashes and queried with binary search."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, parts: list[tuple[np.ndarray, np.ndarray]]) -> "HashTable":
        """Build a table from a list of (hashes, values) array pairs."""
        hashes, values = map(np.concatenate, zip(*parts))
        sort_indices = np.argsort(hashes)
        return cls(hashes[sort_indices], values[sort_indices].astype(np.float32))

    def get(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up hashes and return (found mask, values), with 0 for missing hashes."""
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        found = self.hashes[indices] == hashes
        return found, np.where(found, self.values[indices], 0)


@dataclass(frozen=True)
class CharacterModel:
    """Language model storing interpolated n-gram probabilities and per-context backoff weights, both as log2."""

    probabilities: HashTable
    backoffs: HashTable

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Fit a model from the distinct highest-order n-grams (one per row) and their counts.

        Lower-order n-grams use continuation counts: the number of distinct preceding characters. Unigrams are
        interpolated with a uniform distribution over all code points, so no text has zero probability.
        """
        levels = []
        while ngrams.shape[1]:
            _, first_indices, suffix_ids, continuation_counts = np.unique_all(
                hash_ngrams(ngrams[:, 1:])
            )
            levels.append((ngrams, counts, suffix_ids))
            ngrams = ngrams[first_indices, 1:]
            counts = continuation_counts

        log_probs = []
        log_backoffs = []
        probs = np.array([1 / NUM_CODE_POINTS])
        for ngrams, counts, suffix_ids in reversed(levels):
            context_hashes, _, context_ids, successor_counts = np.unique_all(
                hash_ngrams(ngrams[:, :-1])
            )
            context_totals = np.bincount(context_ids, counts)
            discount = _estimate_discount(counts)
            backoff = discount * successor_counts / context_totals
            probs = (counts - discount) / context_totals[context_ids] + backoff[
                context_ids
            ] * probs[suffix_ids]
            log_probs.append((hash_ngrams(ngrams), np.log2(probs)))
            log_backoffs.append((context_hashes, np.log2(backoff)))
        return cls(HashTable.of(log_probs), HashTable.of(log_backoffs))

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal of each n-gram in bits: -log2 P(last character | preceding characters)."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        while ngrams.shape[1]:
            found, log_probs = self.probabilities.get(hash_ngrams(ngrams))
            bits[pending] -= log_probs
            ngrams, pending = ngrams[~found], pending[~found]
            bits[pending] -= self.backoffs.get(hash_ngrams(ngrams[:, :-1]))[1]
            ngrams = ngrams[:, 1:]
        bits[pending] += np.log2(NUM_CODE_POINTS)
        return bits


class NgramBlock(NamedTuple):
    """The distinct n-grams in a block of characters, plus each character's n-gram index and text index."""

    grams: np.ndarray
    gram_at: np.ndarray
    text_at: np.ndarray


def iter_char_ngrams(texts: pa.Array, order: int) -> Iterator[NgramBlock]:
    """Yield the n-gram ending at each character of the texts, in blocks of bounded size.

    Texts are normalized to lowercase alphabetic words, each followed by one space. Texts without letters are skipped.
    """
    characters, lengths = _extract_letters(texts)
    if not len(characters):
        return
    padded = np.insert(
        characters, np.repeat(lengths_to_offsets(lengths)[:-1], order - 1), _SPACE
    )
    windows = np.lib.stride_tricks.sliding_window_view(padded, order)
    parent_indices = lengths_to_parent_indices(lengths)
    for start in range(0, len(characters), _BLOCK_CHARS):
        text_ids = parent_indices[start : start + _BLOCK_CHARS]
        positions = np.arange(start, start + len(text_ids)) + text_ids * (order - 1)
        ngram_ids, unique_hashes = pd.factorize(
            hash_ngrams(windows[positions[0] : positions[-1] + 1])[
                positions - positions[0]
            ]
        )
        ngram_positions = np.empty(len(unique_hashes), np.int64)
        ngram_positions[ngram_ids] = positions
        yield NgramBlock(windows[ngram_positions], ngram_ids, text_ids)


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of characters. Hashes of different n-gram orders can share a table."""
    hashes = np.ones(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes *= GOLDEN_RATIO_64
        hashes += column
    return hashes


def _estimate_discount(counts: np.ndarray) -> float:
    """Estimate Ney's discount from n-grams seen once and twice, clipped away from 0 and 1 for tiny samples."""
    n1, n2 = np.sum(counts == 1), np.sum(counts == 2)
    return float(np.clip((n1 + 1) / (n1 + 2 * n2 + 2), 0.1, 0.9))


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    code_points, offsets = flatten_code_points(
        [text + " " for text in texts.to_pylist()]
    )
    lowercase_map = np.full(code_points.max() + 1, _SPACE, np.uint32)
    is_letter = np.zeros(code_points.max() + 1, bool)
    for code_point in pd.unique(code_points):
        category = unicodedata.category(chr(code_point))[0]
        is_letter[code_point] = category == "L"
        # Combining marks (e.g. Indic vowel signs) are part of words, but a text with only marks counts as empty.
        if category in "LM":
            lowercase_map[code_point] = ord(chr(code_point).lower()[0])
    characters = lowercase_map[code_points]
    has_letter = np.logical_or.reduceat(is_letter[code_points], offsets[:-1])
    in_word = (characters != _SPACE) & np.repeat(has_letter, np.diff(offsets))
    keep_mask = in_word | np.roll(in_word, 1)
    return characters[keep_mask], np.add.reduceat(
        keep_mask, offsets[:-1], dtype=np.int64
    )
