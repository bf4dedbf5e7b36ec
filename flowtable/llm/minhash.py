"""Vectorized word shingling and one-permutation MinHash signatures for batches of texts."""

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from flowtable.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_words,
    to_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    to_struct_array,
)
from flowtable.llm.columns import map_texts

_PROBE_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class MinHash:
    """Converts texts to shingle sets and locality-sensitive hashing (LSH) bucket keys.

    Texts are ASCII-lowercased and split on ASCII whitespace. A shingle set holds a 64-bit hash of each distinct
    sequence of ``shingle_words`` consecutive words; a shorter text becomes a single shingle. Two sets with Jaccard
    similarity s share a bucket with probability about ``1 - (1 - s ** band_rows) ** bands``. With the defaults, the
    false negative rate at similarity 0.8 is five per million pairs.
    """

    shingle_words: int = 5
    bands: int = 40
    band_rows: int = 6

    def shingles(self, text: Column | str) -> Column:
        """Return the text's distinct shingle hashes as an array."""

        def compute_shingles(texts: pa.Array) -> pa.Array:
            hashes, sizes = self._sets(texts)
            return to_list_array(hashes.view(np.int64), lengths_to_offsets(sizes))

        return map_texts(text, compute_shingles, "array<long>")

    def sketch(self, text: Column | str) -> Column:
        """Return a struct with the shingle set's ``size``, exact-match ``fingerprint`` and LSH ``buckets``."""

        def compute_sketches(texts: pa.Array) -> pa.Array:
            hashes, sizes = self._sets(texts)
            digests = [
                hashlib.blake2b(hashes[start:end], digest_size=16).digest()
                for start, end in pairwise(lengths_to_offsets(sizes))
            ]
            banded_signatures = self.signatures(hashes, sizes[sizes > 0]).reshape(
                -1, self.bands, self.band_rows
            )
            bucket_keys = np.arange(self.bands, dtype=np.uint64)
            for row in range(self.band_rows):
                bucket_keys = mix64(
                    bucket_keys * GOLDEN_RATIO_64 + banded_signatures[:, :, row]
                )
            buckets = to_list_array(
                bucket_keys.ravel().view(np.int64),
                lengths_to_offsets((sizes > 0) * self.bands),
            )
            return to_struct_array(
                size=sizes, fingerprint=pa.array(digests, pa.binary()), buckets=buckets
            )

        return map_texts(
            text, compute_sketches, "size long, fingerprint binary, buckets array<long>"
        )

    def signatures(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute one signature row per non-empty set: the minimum hash in each equal-width bin of the hash range.

        Empty bins are filled using Shrivastava's optimal densification: each copies the first non-empty bin in its
        own pseudorandom probe sequence, which is the same for all sets.
        """
        num_bins = self.bands * self.band_rows
        flat_indices = lengths_to_parent_indices(sizes).astype(
            np.int64
        ) * num_bins + _assign_bins(hashes, num_bins)
        min_hashes = np.full(len(sizes) * num_bins, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(min_hashes, flat_indices, hashes)
        is_filled = np.zeros(len(min_hashes), bool)
        is_filled[flat_indices] = True

        empty_indices = np.flatnonzero(~is_filled)
        num_attempts = 0
        while len(empty_indices):
            attempts = np.arange(
                num_attempts,
                num_attempts
                + np.clip(_PROBE_BATCH_SIZE // len(empty_indices), 1, num_bins),
                dtype=np.uint64,
            )
            probes = _assign_bins(
                mix64(
                    np.arange(1, num_bins + 1, dtype=np.uint64)[:, None]
                    * GOLDEN_RATIO_64
                    + attempts
                ),
                num_bins,
            )
            bin_ids = empty_indices % num_bins
            source_indices = probes[bin_ids] + (empty_indices - bin_ids)[:, None]
            source_indices = source_indices[
                np.arange(len(empty_indices)), is_filled[source_indices].argmax(axis=1)
            ]
            min_hashes[empty_indices] = min_hashes[source_indices]
            empty_indices = empty_indices[~is_filled[source_indices]]
            num_attempts = num_attempts + len(attempts)
        return min_hashes.reshape(-1, num_bins)

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted distinct shingle hashes, concatenated, and the size of each set."""
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        word_counts = word_lists.value_lengths().fill_null(0).to_numpy()
        word_hashes = hash_words(word_lists.flatten())

        # Zero-pad each text so that a short text's only shingle does not include words from the next text.
        pad_width = self.shingle_words - 1
        padded = np.insert(
            word_hashes, np.repeat(lengths_to_offsets(word_counts)[1:], pad_width), 0
        )
        shingle_hashes = padded[: len(padded) - pad_width]
        for shift in range(1, self.shingle_words):
            shingle_hashes = mix64(
                shingle_hashes * GOLDEN_RATIO_64
                + padded[shift : shift + len(shingle_hashes)]
            )

        counts = np.maximum(word_counts - pad_width, np.minimum(word_counts, 1))
        shingle_sets = [
            _distinct(shingle_hashes[start : start + count])
            for start, count in zip(lengths_to_offsets(word_counts + pad_width), counts)
        ]
        return np.concatenate(shingle_sets), np.array(
            [len(hashes) for hashes in shingle_sets], np.int64
        )


def _distinct(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    return sorted_hashes[is_first]


def _assign_bins(hashes: np.ndarray, num_bins: int) -> np.ndarray:
    return ((hashes >> 32) * num_bins >> 32).view(np.int64)
