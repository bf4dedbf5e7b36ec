"""NumPy and Arrow helpers for vectorised processing of text batches.

A batch of lists is stored flattened, as an array of values plus the length of each list.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2 << 20
NUM_CODE_POINTS = 0x110000

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORIZED_WORD_BYTES = 128


def slice_by_bytes(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> list[slice]:
    """Split a batch into contiguous slices, each smaller than ``batch_bytes`` excluding its first text."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), batch_bytes)


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous slices, each with a total weight below ``limit`` excluding its first row."""
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(weights, dtype=np.int64) // limit)) + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(weights)])
        if end > start
    ]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each value's parent list."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array holding the raw bytes of each list, from flattened values and offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts, and the offset of each text."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), lengths_to_offsets(
        [len(text) for text in texts]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


class ByteReader:
    """Vectorised reader that loads up to eight bytes from each of many buffer offsets as a little-endian uint64."""

    def __init__(self, data: np.ndarray):
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self._numbers = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read ``lengths`` bytes at each offset in ``starts``; lengths are capped at eight."""
        return self._numbers[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word.

    Words are hashed in vectorised steps of eight bytes. A long word, such as a blob or a text without spaces, would
    need many extra steps with nothing to vectorise over, so it is hashed with a single BLAKE2b call instead.
    """
    data, offsets = flatten_bytes(words)
    reader, sizes = ByteReader(data), np.diff(offsets)
    hashes = sizes.astype(np.uint64) * GOLDEN_RATIO_64
    pending = np.flatnonzero(sizes <= _MAX_VECTORIZED_WORD_BYTES)
    starts = offsets[pending]
    remaining = sizes[pending]
    while len(pending):
        hashes[pending] = mix64(hashes[pending] ^ reader.read(starts, remaining))
        unfinished = np.flatnonzero(remaining > 8)
        pending = pending[unfinished]
        starts = starts[unfinished] + 8
        remaining = remaining[unfinished] - 8
    for idx in np.flatnonzero(sizes > _MAX_VECTORIZED_WORD_BYTES):
        hashes[idx] = int.from_bytes(
            hashlib.blake2b(
                data[offsets[idx] : offsets[idx + 1]], digest_size=8
            ).digest()
        )
    return hashes


class PackedSequences:
    """Iterates over many sequences in lockstep, so that a recurrence takes one vectorised step per position.

    ``order`` sorts the sequences by descending length, so the active sequences always form a prefix.
    """

    def __init__(self, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        self._starts = lengths_to_offsets(lengths)[self.order]
        self._running = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]

    def __iter__(self) -> Iterator[np.ndarray]:
        """Yield the flat indices of the active sequences' values at each step."""
        return (
            self._starts[:num_active] + step
            for step, num_active in enumerate(self._running)
        )
