"""Encode texts as token ids using a ``tokenizers`` definition file."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyloom.llm.words import sizes_to_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")
_WORDS_PER_BATCH = 128


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_LETTER = _build_byte_mask(string.ascii_letters.encode())
_IS_VISIBLE = _build_byte_mask(bytes(range(ord("!"), ord("~") + 1)))
_IS_SEPARATOR = _build_byte_mask(f" \n{string.punctuation}".encode())
# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BE_WHITESPACE = _build_byte_mask(b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3")


def _find_word_starts(content: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return byte offsets where a byte-level tokenizer always splits, regardless of context.

    These are the last space before a word, a separator after a letter, and the byte after a single
    newline. The result does not necessarily include every split point.
    """
    is_start = np.zeros(len(content) + 1, bool)
    is_start[text_starts] = True
    offsets = np.flatnonzero(_IS_SEPARATOR[content] & ~is_start[1:])
    previous_byte = content[offsets - 1]
    separator = content[offsets]
    next_is_non_space = ~_MAY_BE_WHITESPACE[content[offsets + 1]]
    is_start[
        offsets[
            ((separator == ord(" ")) & next_is_non_space) | _IS_LETTER[previous_byte]
        ]
    ] = True
    is_start[
        offsets[
            (separator == ord("\n")) & next_is_non_space & _IS_VISIBLE[previous_byte]
        ]
        + 1
    ] = True
    return np.flatnonzero(is_start)


class Encoder:
    """Encodes texts as little-endian 32-bit token ids using the tokenizer in ``definition``.

    Most words in a corpus are repeats, and a plain byte-level tokenizer encodes each word
    independently. For such tokenizers, about ``max_bytes`` of words and their ids are cached and
    only cache misses are encoded, which is several times faster.
    """

    def __init__(self, definition: str, max_bytes: int = 24 << 20) -> None:
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        self._definition = definition
        self._max_bytes = max_bytes
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.binary())
        self._markers = [token["content"] for token in config["added_tokens"]]
        self._splits_at_words = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and model.get("type") == "BPE"
            and not model.get("dropout")
            and not model.get("continuing_subword_prefix")
            and not model.get("end_of_word_suffix")
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, as Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Return the token ids of each text, without truncating or adding special tokens."""
        cacheable_mask = [
            self._splits_at_words
            and not any(added_token in text for added_token in self._markers)
            for text in texts
        ]
        encoded_texts = iter(
            self._by_word(
                [
                    text.encode()
                    for text, is_cacheable in zip(texts, cacheable_mask)
                    if is_cacheable
                ]
            )
        )
        return [
            next(encoded_texts) if is_cacheable else self._ids([text]).tobytes()
            for text, is_cacheable in zip(texts, cacheable_mask)
        ]

    def _ids(self, segments: list[str]) -> np.ndarray:
        """Encode each segment independently and return the concatenated token ids."""
        encode = self._tokenizer.encode_batch_fast
        return np.array(
            encode([segments], is_pretokenized=True, add_special_tokens=False)[0].ids,
            TOKEN_ID_DTYPE,
        )

    def _by_word(self, texts: list[bytes]) -> list[bytes]:
        content = np.frombuffer(b"".join(texts), np.uint8)
        text_starts = sizes_to_offsets(np.fromiter(map(len, texts), np.int64))
        word_starts = _find_word_starts(content, text_starts)
        buffers = [None, pa.py_buffer(word_starts), pa.py_buffer(content)]
        ids = self._recall(
            pa.Array.from_buffers(pa.large_binary(), len(word_starts) - 1, buffers)
        )
        ids_per_text = pa.ListArray.from_arrays(
            np.searchsorted(word_starts, text_starts), ids
        )
        return pc.binary_join(ids_per_text, b"").to_pylist()

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, encoding cache misses and updating the cache.

        Dictionary-encoding the input after the cached words puts new words last in the dictionary.
        """
        num_cached = len(self._known_words)
        dict_encoded = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        new_words = dict_encoded.dictionary[num_cached:].to_numpy(zero_copy_only=False)
        batches = (
            new_words[offset : offset + _WORDS_PER_BATCH]
            for offset in range(0, len(new_words), _WORDS_PER_BATCH)
        )
        new_ids = pa.array(
            [ids for batch in batches for ids in self._new_words(batch)], pa.binary()
        )
        all_words = dict_encoded.dictionary
        all_ids = pa.concat_arrays([self._known_ids, new_ids])
        # Keep the oldest cache entries, since the most frequent words tend to be seen first.
        capacity = (
            len(all_words)
            * self._max_bytes
            // max(all_words.nbytes + all_ids.nbytes, 1)
        )
        self._known_words, self._known_ids = all_words[:capacity], all_ids[:capacity]
        return all_ids.take(dict_encoded.indices[num_cached:])

    def _new_words(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode the words in a single call, then split the token ids at word boundaries."""
        ids = self._ids(list(map(bytes.decode, words)))
        word_ends = sizes_to_offsets(np.fromiter(map(len, words), np.int64))
        byte_offsets = (
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), word_ends)
            * TOKEN_ID_DTYPE.itemsize
        )
        packed_ids = ids.tobytes()
        return [packed_ids[start:end] for start, end in pairwise(byte_offsets.tolist())]
