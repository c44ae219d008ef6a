"""Encode texts as token ids with a byte-level BPE tokenizer."""

import json
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from stayline.llm.arrays import as_binary, sizes_to_offsets, from_binary
from stayline.llm.texts import byte_set

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_CHUNK_BYTES = 4 * 2**20
# Each task caches the token ids of the first distinct words it sees, up to this many bytes of words.
WORD_CACHE_BYTES = 4 * 2**20
WORDS_PER_STRING = 64
STRINGS_PER_CALL = 256

# Every UTF-8 whitespace character starts with one of these bytes.
_WHITESPACE_LEAD_BYTES = byte_set(bytes(range(33)) + b"\xc2\xe1\xe2\xe3")


class ByteTokenizer:
    """A ``tokenizers`` definition that is serialised with the job, so executors do not need the file.

    Special-token strings are encoded as ordinary text, so a document cannot inject control tokens.
    """

    def __init__(self, definition: str, vocabulary_size: int) -> None:
        self.definition = definition
        self.vocabulary_size = vocabulary_size
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    @classmethod
    def load(cls, path: str | None = None) -> "ByteTokenizer":
        """Load a tokenizer from ``path``, which defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        splits_at_words = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        if (
            not splits_at_words
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
        ):
            raise ValueError(
                "the tokenizer must be byte-level BPE without a normaliser or a prefix space"
            )
        return cls(definition, len(config["model"]["vocab"]))

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, with ``eos_id`` appended to each text.

        Texts are split into words at guaranteed token boundaries. Only words missing from this task's cache
        are encoded, which gives the same ids several times faster.
        """
        data, offsets = from_binary(texts)
        is_boundary = _token_boundary_mask(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids, id_offsets = from_binary(self._ids_of(as_binary(data, word_offsets)), "u4")
        id_offsets = id_offsets[word_offsets.searchsorted(offsets)]
        return np.insert(ids, id_offsets[1:], eos_id), id_offsets + np.arange(
            len(offsets)
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, encoding cache misses and updating the cache."""
        n_cached = len(self._known_words)
        chunk_words = words.dictionary_encode()
        all_words = pa.concat_arrays(
            [self._known_words, chunk_words.dictionary]
        ).dictionary_encode()
        packed_ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(all_words.dictionary[n_cached:])]
        )
        n_to_cache = from_binary(all_words.dictionary)[1][1:].searchsorted(
            WORD_CACHE_BYTES
        )
        self._known_words, self._known_ids = (
            all_words.dictionary[:n_to_cache],
            packed_ids[:n_to_cache],
        )
        return packed_ids.take(all_words.indices[n_cached:]).take(chunk_words.indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words concatenated into longer strings, then split the ids per word using token byte lengths."""
        data, offsets = from_binary(words)
        joinable = _token_boundary_mask(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        joinable[::WORDS_PER_STRING] = False
        raw = data.tobytes()
        strings = [
            raw[start:end].decode()
            for start, end in pairwise([*offsets[:-1][~joinable], len(raw)])
        ]
        ids = np.fromiter(chain.from_iterable(self._encode_strings(strings)), np.uint32)
        return as_binary(
            ids, sizes_to_offsets(self._token_bytes[ids]).searchsorted(offsets)
        )

    def _encode_strings(self, strings: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(strings), STRINGS_PER_CALL):
            batch = strings[start : start + STRINGS_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.array(
            [
                len(self._tokenizer.id_to_token(token_id))
                for token_id in range(self.vocabulary_size)
            ]
        )

    def __reduce__(self):
        """Pickle only the constructor arguments; a pickled ``Tokenizer`` would lose its special-token setting."""
        return type(self), (self.definition, self.vocabulary_size)


def _token_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed token boundaries over all byte offsets, including the end offset.

    A token always starts at a space not followed by whitespace, and at an ASCII non-letter after an ASCII letter.
    """
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces[~_WHITESPACE_LEAD_BYTES[data[spaces + 1]]]] = True
    return is_boundary
