"""Byte-level BPE using the ``tokenizers`` library, with batch encoding of full texts and per-token spans."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from flowtable.llm.arrays import flatten_bytes, to_list_array, lengths_to_offsets
from flowtable.llm.word_memo import WordEncodingCache

# Possible leading bytes of a whitespace character in UTF-8.
_MAY_BE_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_WORDS_PER_CALL = 256


def resolve_tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: the TOKENIZER_DIR environment variable)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"name the folder that holds {file_name}, or set TOKENIZER_DIR"
        )
    return Path(tokenizer_dir, file_name)


@dataclass(frozen=True)
class ByteBpe:
    """The contents of a tokenizer file, serialised with each task so that executors need no copy of the file."""

    definition: str
    vocabulary_size: int

    @classmethod
    def load(cls, path: str | Path) -> "ByteBpe":
        """Load a byte-level BPE tokenizer from JSON. It must pre-tokenize into words and not modify its input."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        splits_into_words = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        modifies_input = pre_tokenizer.get("add_prefix_space") or any(
            map(config.get, ("normalizer", "truncation", "padding"))
        )
        crosses_boundaries = any(
            token["lstrip"] or token["rstrip"] or set(" \n.,") & set(token["content"])
            for token in added_tokens
        )
        if not splits_into_words or modifies_input or crosses_boundaries:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        return cls(
            definition,
            1
            + max(
                [
                    *config["model"]["vocab"].values(),
                    *(token["id"] for token in added_tokens),
                ]
            ),
        )


class Encoder:
    """Per-task encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Texts are split into words at guaranteed token boundaries, and each distinct word is encoded once.
    """

    def __init__(self, bpe: ByteBpe):
        tokenizer = Tokenizer.from_str(bpe.definition)
        self._token_bytes = np.zeros(bpe.vocabulary_size, np.int32)
        vocabulary = tokenizer.get_vocab()
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._may_start_word = ~_MAY_BE_WHITESPACE
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
            # A space before an added token is tokenized with the preceding whitespace.
            self._may_start_word[token.content.encode()[0]] = False
        self._memo = WordEncodingCache(
            _make_word_encoder(tokenizer, self._token_bytes, self._may_start_word)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offset of each text."""
        data, offsets = flatten_bytes(texts)
        return self._memo.encode(
            data, offsets, _find_word_starts(data, offsets, self._may_start_word)
        )

    def spans(
        self, texts: pa.Array, token_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and exclusive end character offsets in the concatenated texts.

        A character whose bytes are split across several tokens is included in the span of each.
        """
        cumulative_chars = np.cumsum(
            flatten_bytes(texts)[0] & 0xC0 != 0x80, dtype=np.int32
        )
        byte_offsets = lengths_to_offsets(self._token_bytes[token_ids])
        return (
            cumulative_chars[byte_offsets[:-1]] - 1,
            cumulative_chars[byte_offsets[1:] - 1],
        )


def _find_word_starts(
    data: np.ndarray, offsets: np.ndarray, may_start_word: np.ndarray
) -> np.ndarray:
    """Return a mask of guaranteed token boundaries, with one entry per byte plus one for the end.

    A token always starts at a space or newline before a word, and at a full stop or comma after a lowercase letter.
    """
    is_start = np.zeros(len(data) + 1, bool)
    current = data[:-1]
    following = data[1:]
    is_start[:-2] = ((current == ord(" ")) | (current == ord("\n"))) & may_start_word[
        following
    ]
    is_start[offsets - 1] = False
    is_start[1:-1] |= (
        (current >= ord("a"))
        & (current <= ord("z"))
        & ((following == ord(".")) | (following == ord(",")))
    )
    return is_start


def _make_word_encoder(
    tokenizer: Tokenizer, token_lengths: np.ndarray, may_start_word: np.ndarray
) -> Callable[[pa.Array], pa.ListArray]:
    def encode_words(words: pa.Array) -> pa.ListArray:
        """Encode words in chunks, joined only at guaranteed token boundaries, to amortise per-call overhead."""
        data, offsets = flatten_bytes(words)
        split_mask = ~_find_word_starts(data, offsets, may_start_word)[offsets]
        split_mask[::_WORDS_PER_CALL] = True
        chunks = (
            pc.binary_join(to_list_array(words, np.flatnonzero(split_mask)), b"")
            .cast(pa.string())
            .to_pylist()
        )
        encodings = (
            tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0]
            for chunk in chunks
        )
        token_ids = np.concatenate(
            [np.array(encoding.ids, np.int32) for encoding in encodings]
        )
        return to_list_array(
            token_ids,
            np.searchsorted(lengths_to_offsets(token_lengths[token_ids]), offsets),
        )

    return encode_words
