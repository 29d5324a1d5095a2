"""Batch encoding of texts into token ids."""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from playtrail.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    numbered,
    to_binary_array,
)
from playtrail.llm.texts import is_space

_MAX_CACHED_WORDS = 1 << 19
_MAX_CACHED_WORD_LENGTH = 64
_ENCODE_BATCH_SIZE = 256


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word when doing so cannot change the output.

    A plain byte-level tokenizer never merges a character with the whitespace after it, or a letter with
    a following period or comma. Texts can be split at those points, and most of the resulting words are
    cache hits. Other tokenizers encode whole texts without caching.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = np.dtype(
            "<u2" if max(self._tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        self._token_bytes = (
            _bytes_per_token(self._tokenizer)
            if _is_plain_byte_level(self._tokenizer)
            else None
        )
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, adding no special tokens. Nulls have no tokens."""
        texts = texts.fill_null("")
        if self._token_bytes is None:
            ids_per_text = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.fromiter(
                chain.from_iterable(ids_per_text), self.id_type
            ), lengths_to_offsets([len(ids) for ids in ids_per_text])
        data, offsets = from_binary_array(texts, np.uint8)
        split_points = _find_split_points(data, offsets)
        word_indices, unique_words = numbered(
            to_binary_array(data, split_points).view(pa.string())
        )
        ids, token_offsets = from_binary_array(
            self._ids_of(unique_words).take(word_indices), self.id_type
        )
        return ids, token_offsets[split_points.searchsorted(offsets)]

    def _ids_of(self, unique_words: pa.Array) -> pa.Array:
        words = unique_words.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(map(self._known.get, words), object, len(words))
        is_cache_miss = np.equal(encoded, None)
        byte_lengths = pc.binary_length(unique_words).to_numpy()
        encoded[is_cache_miss] = self._encode_new(
            words[is_cache_miss].tolist(), byte_lengths[is_cache_miss]
        ).to_numpy(zero_copy_only=False)
        if len(self._known) > _MAX_CACHED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self._known = dict(islice(self._known.items(), _MAX_CACHED_WORDS // 2))
        should_cache = is_cache_miss & (byte_lengths <= _MAX_CACHED_WORD_LENGTH)
        self._known.update(zip(words[should_cache], encoded[should_cache]))
        return pa.array(encoded, pa.binary())

    def _encode_new(self, words: list[str], byte_lengths: np.ndarray) -> pa.Array:
        """Encode words in batches, then recover the word boundaries from the byte length of each token."""
        batches = (
            words[offset : offset + _ENCODE_BATCH_SIZE]
            for offset in range(0, len(words), _ENCODE_BATCH_SIZE)
        )
        encodings = (
            self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            for batch in batches
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self.id_type
        )
        return to_binary_array(
            ids,
            lengths_to_offsets(self._token_bytes[ids]).searchsorted(
                lengths_to_offsets(byte_lengths)
            ),
        )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(re.search(r"[\s.,]", token.content) for token in added_tokens)
    )


def _bytes_per_token(tokenizer: Tokenizer) -> np.ndarray:
    """Return byte lengths by token id. Byte-level tokens use one character per byte; added tokens are plain text."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def _find_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets in UTF-8 texts that no token can span."""
    # Neither printable ASCII nor the range U+00C0 to U+07FF contains whitespace.
    can_end_word = data - np.uint8(0x21) < 0x5E
    can_end_word[1:] |= data[:-1] - np.uint8(0xC3) < 0x1D
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_period_or_comma = (data == ord(".")) | (data == ord(","))
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = (can_end_word[:-1] & is_space(data[1:])) | (
        is_letter[:-1] & is_period_or_comma[1:]
    )
    is_split_point[offsets] = True
    return np.flatnonzero(is_split_point)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> CachingEncoder:
    """Return the encoder for a tokenizer's JSON definition. Workers reuse it, and its word cache, across tasks."""
    return CachingEncoder(definition)
