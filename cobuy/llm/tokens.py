"""Text tokenization using a ``tokenizers`` file."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cobuy.llm.arrays import lengths_to_offsets, concat_ranges, split_words

_MAX_CACHED_WORDS = 700_000
_WORDS_PER_CALL = 128
_SEPARATOR = "~"

# A tokenizer is treated as whitespace-insensitive if it produces the same ids for this text
# whether it is encoded whole or word by word.
_PROBE_TEXT = "It's  one\tsmall,\n\nGröße 12 ~ test.\r\n "


class TextEncoder:
    """Encodes texts as token ids, without truncation or added special tokens.

    If the tokenizer is whitespace-insensitive, each word is encoded once and cached. This produces
    the same ids as encoding the full text and is about 20x faster.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        separator_ids, text_ids, *word_ids = self._ids(
            [_SEPARATOR, _PROBE_TEXT, *_PROBE_TEXT.split()]
        )
        self._by_word = len(separator_ids) == 1 and text_ids == list(
            chain.from_iterable(word_ids)
        )
        self._separator = separator_ids
        self._cache: dict[str, bytes] = {}

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat 32-bit token ids and row offsets.

        ``eos_id`` is appended to every text, including null ones.
        """
        ids, offsets = (
            self._encode_words(texts) if self._by_word else self._encode_whole(texts)
        )
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        rows = self._ids(texts.fill_null("").to_pylist())
        return np.fromiter(chain.from_iterable(rows), "<u4"), lengths_to_offsets(
            list(map(len, rows))
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        encoded = self._look_up(words.distinct.to_numpy(zero_copy_only=False).tolist())
        token_counts = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        lengths = token_counts[words.codes]
        indices = concat_ranges(lengths_to_offsets(token_counts)[words.codes], lengths)
        return (
            np.frombuffer(b"".join(encoded), "<u4")[indices],
            lengths_to_offsets(lengths)[words.bounds],
        )

    def _look_up(self, words: list[str]) -> list[bytes]:
        if len(self._cache) > _MAX_CACHED_WORDS:
            self._cache.clear()
        encoded = list(map(self._cache.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch = cache_misses[start : start + _WORDS_PER_CALL]
            for i, ids in zip(batch, self._encode_each([words[i] for i in batch])):
                encoded[i] = self._cache[words[i]] = ids
        return encoded

    def _encode_each(self, words: list[str]) -> list[bytes]:
        """Encode the words as one delimited string, or separately if any yields the separator id."""
        ids = np.array(self._ids([f" {_SEPARATOR} ".join(words)])[0], "<u4")
        sep_offsets = (4 * np.flatnonzero(ids == self._separator)).tolist()
        if len(sep_offsets) != len(words) - 1:
            return [np.array(row, "<u4").tobytes() for row in self._ids(words)]
        buffer = ids.tobytes()
        return [
            buffer[start + 4 : stop]
            for start, stop in zip([-4, *sep_offsets], [*sep_offsets, None])
        ]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """Return the cached per-process encoder. The file must be at the same path on every executor."""
    return TextEncoder(tokenizer_file)
