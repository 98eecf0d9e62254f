"""Encode texts to token ids with a `tokenizers` vocabulary file, caching the ids of each word."""

from __future__ import annotations

import os
import string
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tagtide.llm.arrays import binary_to_ragged, ragged_to_binary, ragged_to_lists

REMEMBERED_BYTES = 32 * 2**20
CHUNK_BYTES = 4 * 2**20

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&()*+,-.:;=?@'))
# Word-level encoding is enabled only if it matches full-text encoding on these probe texts.
_PROBES = [
    "It's  a Test, isn't it...\n\nYes.\nSo\twe'll pay $1,234.50 (e.g., in New York) \r\n x   y ",
    " Café! cafe\u0301 \u0301a ΟΣ 日本 \u3000\u00a0a.b-c of the\n",
    f"{_LETTERS} {_LETTERS[::-1]}",
    "",
]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON `definition` and its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> Vocabulary:
        """Load a file from `folder` (default `$TOKENIZER_DIR`). Executors do not need the file."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8"), end_id
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat 32-bit token ids, with `end_id` after each text, and per-text offsets.

        No other special tokens are added, but one that appears literally in a text is encoded to
        its id. Null texts are treated as empty.
        """
        ids, offsets = _get_encoder(self.definition).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _CachingEncoder:
    """A tokenizer with a per-word token id cache, limited by `REMEMBERED_BYTES`."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._alphabet = {
            ord(letter): self._prepared(letter) for letter in _LETTERS + " "
        }
        self._words = pa.array([], pa.string())
        self._ids = _to_id_lists([])
        self._uses = np.zeros(0, np.int32)
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probes = pa.array([*_PROBES, " a ".join(added_tokens)])
        self._splits_at_words = ragged_to_lists(*self._by_words(probes)).equals(
            self._whole(probes)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._splits_at_words:
            return self._by_words(texts)
        id_lists = self._whole(texts.fill_null(""))
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()

    def _prepared(self, text: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a text."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if pre_tokenizer is None:
            return text
        return "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))

    def _whole(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode_batch_fast
        return _to_id_lists(
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_numpy(zero_copy_only=False)
        )

    def _plain(self, words: pa.Array) -> pa.Array:
        """Encode Latin-letter words directly with the model, since they need no splitting."""
        tokenize = self._tokenizer.model.tokenize
        return _to_id_lists(
            [token.id for token in tokenize(word.translate(self._alphabet))]
            for word in words.to_numpy(zero_copy_only=False)
        )

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, text_offsets = binary_to_ragged(texts)
        word_offsets = _find_word_boundaries(content, text_offsets)
        words = (
            ragged_to_binary(content, word_offsets)
            .view(pa.string())
            .dictionary_encode()
        )
        id_lists = self._recall(words.dictionary).take(words.indices)
        return (
            id_lists.values.to_numpy(),
            id_lists.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct `words`, encoding and caching any cache misses."""
        while self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            most_used = np.argsort(-self._uses)[: len(self._uses) // 2]
            self._words, self._ids = self._words.take(most_used), self._ids.take(
                most_used
            )
            self._uses = self._uses[most_used] // 2
        input_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_idx >= 0)
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        is_latin = np.array(
            pc.match_substring_regex(words.take(misses), f"^ ?[{_LETTERS}]+$"), bool
        )
        latin, other = misses[is_latin], misses[~is_latin]
        cache_idx[np.concatenate([latin, other])] = len(self._words) + np.arange(
            len(misses)
        )
        latin = words.take(latin)
        other = words.take(other)
        self._ids = pa.concat_arrays(
            [self._ids, self._plain(latin), self._whole(other)]
        )
        self._words = pa.concat_arrays([self._words, latin, other])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_idx] += 1
        return self._ids.take(cache_idx)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachingEncoder(definition)


def _to_id_lists(rows: Iterable[list[int]]) -> pa.Array:
    flat_ids, offsets = [], [0]
    for ids in rows:
        flat_ids += ids
        offsets.append(len(flat_ids))
    return ragged_to_lists(np.array(flat_ids, np.int32), np.array(offsets))


def _find_word_boundaries(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which UTF-8 text can be split without breaking a token.

    Boundaries fall before a space or newline that follows a known non-whitespace character,
    between such a newline and a letter, and between a letter and punctuation.
    """
    padded = np.concatenate([np.zeros(3, np.uint8), content, np.zeros(1, np.uint8)])
    current = padded[3:]
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    is_ascii_letter = (padded | 0x20) - ord("a") < 26
    after_letter = is_ascii_letter[2:-1] | ((prev2 == 0xC3) & (prev1 | 0x20 != 0xB7))
    after_non_space = (
        ((prev1 > 0x20) & (prev1 < 0x7F)) | (prev2 >= 0xC3) | (prev3 >= 0xE4)
    )
    is_boundary = after_non_space & (current == ord("\n"))
    is_boundary[1:] |= is_boundary[:-1] & is_ascii_letter[4:]
    is_boundary |= after_non_space & (current == ord(" "))
    punct_candidates = np.flatnonzero(
        after_letter & (current > 0x20) & (current <= ord("@"))
    )
    is_boundary[punct_candidates] = _IS_PUNCTUATION[current[punct_candidates]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
