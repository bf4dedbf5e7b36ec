"""A per-task cache of word encodings, since most words in a corpus are repeated."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from flowtable.llm.arrays import to_binary_array, flatten_bytes

_REMEMBERED_BYTES = 4 << 20


class WordEncodingCache:
    """Memoize a function mapping a binary array of words to token id lists. Keeps the earliest words once full."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, values: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode flattened texts, returning the token ids and each text's offset into them.

        ``split_mask`` marks the positions that no token can span. Its length must be ``len(values) + 1``.
        """
        split_mask[offsets] = True
        word_offsets = np.flatnonzero(split_mask)
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, to_binary_array(values, word_offsets)]
        ).dictionary_encode()
        words, ids = dict_encoded.dictionary, self._ids
        if len(words) > num_cached:
            ids = pa.concat_arrays([ids, self._encode_words(words[num_cached:])])
        num_to_cache = np.searchsorted(flatten_bytes(words)[1][1:], _REMEMBERED_BYTES)
        self._words, self._ids = words[:num_to_cache], ids[:num_to_cache]

        ids_per_word = ids.take(dict_encoded.indices[num_cached:])
        return (
            ids_per_word.flatten().to_numpy(),
            ids_per_word.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )
