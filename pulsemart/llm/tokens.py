"""Tokenization from a ``tokenizers`` file, caching each distinct word per task when that gives identical ids."""

import json
import os
from functools import cached_property
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pulsemart.llm.texts import build_string_array, sizes_to_offsets, get_text_buffers

ID_BYTES = 4

_MAX_CACHE_BYTES = 32 << 20
# Uncached words are concatenated into texts of up to this many words, which halves the cost of encoding one by one.
_WORDS_PER_TEXT = 128
_TEXTS_PER_BATCH = 64


class WordCachingTokenizer:
    """Produces the same ids as running the ``tokenizer_json`` tokenizer on whole texts, adding no special tokens."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._cuts_at_spaces = _never_merges_across_words(json.loads(tokenizer_json))
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text in a slice, packed as little-endian unsigned 32-bit integers."""
        if not self._cuts_at_spaces:
            return [self._encode_all([text]).tobytes() for text in texts.to_pylist()]
        data, text_offsets = get_text_buffers(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = build_string_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = get_text_buffers(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return [
            part.tobytes()
            for part in np.split(
                ids, id_offsets[np.searchsorted(word_offsets, text_offsets[1:-1])]
            )
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, and the model's built-in cache would never be hit but would outlive the task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self._cuts_at_spaces:
            tokenizer.model._resize_cache(0)
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by id. A byte-level vocabulary stores one character per byte."""
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        cache_indices = pc.index_in(words, self._known_words)
        is_new = cache_indices.is_null()
        new_words = words.filter(is_new)
        new_indices = pa.array(
            np.arange(len(new_words), dtype=np.int32) + len(self._known_words)
        )
        all_ids = pa.concat_arrays([self._known_ids, self._encode_words(new_words)])
        if self._known_ids.nbytes < _MAX_CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                all_ids,
            )
        return all_ids.take(pc.replace_with_mask(cache_indices, is_new, new_indices))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, word_offsets = get_text_buffers(words)
        is_text_boundary = ~_find_word_boundaries(data)[word_offsets]
        is_text_boundary[::_WORDS_PER_TEXT] = True
        ids = self._encode_all(
            build_string_array(data, word_offsets[is_text_boundary]).to_pylist()
        )
        id_offsets = (
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), word_offsets)
            * ID_BYTES
        )
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(words),
            [None, pa.py_buffer(id_offsets), pa.py_buffer(ids)],
        )

    def _encode_all(self, texts: list[str]) -> np.ndarray:
        encode = self._tokenizer.encode_batch_fast
        batches = (
            encode(text_batch, add_special_tokens=False)
            for text_batch in batched(texts, _TEXTS_PER_BATCH)
        )
        return np.fromiter(
            chain.from_iterable(
                encoding.ids for batch in batches for encoding in batch
            ),
            "<u4",
        )


def _never_merges_across_words(config: dict) -> bool:
    """Check whether a new token starts at every space that follows a visible character, as in plain byte-level BPE."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    return (
        config["model"].get("type", "BPE") == "BPE"
        and config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets 0 to ``len(data)`` where a space follows a character that cannot be whitespace.

    All non-ASCII whitespace has the UTF-8 lead byte C2 or E1 to E3.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20)
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return is_boundary
