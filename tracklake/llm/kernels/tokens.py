"""Encode texts as token ids with a given tokenizer."""

import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tracklake.llm.kernels.arrays import Ragged
from tracklake.llm.kernels.words import TokenizedTexts

TOKEN_ID_DTYPE = np.dtype("<u4")

# Limits the word cache to about 100 MB.
MAX_CACHED_WORDS = 600_000

_TEXTS_PER_BATCH = 512

# A plain word is Latin letters, whose lowercasing is context-independent, optionally followed by
# punctuation that never shares a token with a letter.
_TRAILING_PUNCTUATION = '.,;:!?")#$%&*'
_PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_TRAILING_PUNCTUATION}]*$"


class Encoder:
    """Encodes texts without adding special tokens. `by_word` caches each distinct word's ids."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        if not self._by_word:
            return _unpack_token_ids(self._encode_each(texts.to_pylist()))
        if len(self._known) > MAX_CACHED_WORDS:
            self._known.clear()
        words = TokenizedTexts(texts)
        is_plain = pc.match_substring_regex(words.vocabulary, _PLAIN_WORD_PATTERN)
        spaced = pc.replace_substring_regex(
            words.vocabulary, f"[{_TRAILING_PUNCTUATION}]+$", r" \0"
        )
        pretokens = TokenizedTexts(
            pc.if_else(is_plain, pc.utf8_lower(spaced), words.vocabulary)
        )
        cache_keys = pretokens.strings().tolist()
        self._learn([key for key in cache_keys if key not in self._known])
        return _concat_word_tokens(
            _concat_word_tokens(
                _unpack_token_ids([self._known[key] for key in cache_keys]), pretokens
            ),
            words,
        )

    def _learn(self, words: list[str]) -> None:
        """Encode `words` and cache their token ids.

        Words made of lowercase ASCII letters need no normalisation or pre-tokenization, so they go
        directly to the tokenizer's model.
        """
        tokenize = self._tokenizer.model.tokenize
        slow_path_words = []
        for word in words:
            if word.isascii() and word.isalpha() and word.islower():
                self._known[word] = array(
                    "I", [token.id for token in tokenize(word)]
                ).tobytes()
            else:
                slow_path_words.append(word)
        self._known.update(zip(slow_path_words, self._encode_each(slow_path_words)))

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        encode = self._tokenizer.encode_batch_fast
        return [
            array("I", encoding.ids).tobytes()
            for start in range(0, len(texts), _TEXTS_PER_BATCH)
            for encoding in encode(
                texts[start : start + _TEXTS_PER_BATCH], add_special_tokens=False
            )
        ]


def _concat_word_tokens(by_word: Ragged, words: TokenizedTexts) -> Ragged:
    """Build each text's token ids from `by_word`, the token ids of each vocabulary entry."""
    tokens = by_word.take(words.codes)
    return Ragged(tokens.values, np.diff(tokens.offsets[words.offsets]))


def _unpack_token_ids(encoded: list[bytes]) -> Ragged:
    ids = np.frombuffer(b"".join(encoded), np.uint32)
    return Ragged(ids, np.fromiter(map(len, encoded), np.int64) // ids.itemsize)
