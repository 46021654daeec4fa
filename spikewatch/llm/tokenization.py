"""Batch encoding of texts to token IDs using a ``tokenizers`` file."""

import json
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from spikewatch.llm.arrays import Texts

WORD_CACHE_SIZE = 1 << 20

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

# A run of Latin or Cyrillic letters with an optional leading space.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+")

# A byte-level vocabulary maps printable bytes to their Latin-1 characters, and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_CODEPOINT = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]

_BYTES = np.arange(256)
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
_IS_NON_SPACE = (_BYTES > ord(" ")) & ~np.isin(_BYTES, _UNICODE_SPACE_LEAD_BYTES)


class Encoder:
    """Caching encoder that returns the same IDs as the tokenizer with ``add_special_tokens=False``.

    Byte-level BPE never merges across words, and most words repeat. Texts are therefore split where the
    pre-tokenizer regex is guaranteed to split, and only uncached words are passed to the tokenizer.
    Other tokenizer types receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._by_words = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        self._added = [token["content"] for token in config["added_tokens"]]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of ``texts`` and each text's offsets into that array."""
        if (
            len(self._words) > WORD_CACHE_SIZE
            or self._words.nbytes > 32 * WORD_CACHE_SIZE
        ):
            self._forget()
        text_buffer = Texts.of(texts)
        boundaries = self._word_edges(texts, text_buffer)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1,
            pa.py_buffer(boundaries),
            pa.py_buffer(text_buffer.data),
        )
        dict_encoded = words.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_buffer.offsets)],
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_list(pa.uint32())
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        num_cached = len(self._words)
        merged = pa.concat_arrays([self._words, distinct_words]).dictionary_encode()
        new_ids = list(
            map(
                self._encode_word,
                merged.dictionary[num_cached:].to_numpy(zero_copy_only=False),
            )
        )
        self._words, self._ids = merged.dictionary, pa.concat_arrays(
            [self._ids, pa.array(new_ids, self._ids.type)]
        )
        return self._ids.take(merged.indices[num_cached:])

    def _encode_word(self, word: str) -> list[int]:
        """Encode one word. Plain words need no pre-tokenization, so they go directly to the tokenizer's model."""
        if self._by_words and _PLAIN_WORD.fullmatch(word):
            byte_level_word = (
                word.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
            )
            return [token.id for token in self._model.tokenize(byte_level_word)]
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _word_edges(self, texts: pa.Array, text_buffer: Texts) -> np.ndarray:
        """Return split offsets: after a run of ASCII letters, before a word's leading space, and around its leading newline."""
        data = text_buffer.data
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_words:
            is_boundary[text_buffer.offsets] = True
            is_letter = _IS_LETTER.take(data)
            next_is_non_space = _IS_NON_SPACE.take(data[1:]) & ~is_boundary[1:-1]
            is_leading_newline = (data[:-1] == ord("\n")) & next_is_non_space
            is_boundary[1:-1] = (
                is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
            ) | is_leading_newline
            is_boundary[:-2] |= (
                (data[:-1] == ord(" ")) & next_is_non_space
            ) | is_leading_newline
            for token in self._added:
                for row in np.flatnonzero(pc.match_substring(texts, token)):
                    is_boundary[
                        text_buffer.offsets[row] : text_buffer.offsets[row + 1]
                    ] = False
        is_boundary[text_buffer.offsets] = True
        return np.flatnonzero(is_boundary)
