"""Deobfuscation of words such as "1d10t", "i d i o t" and "idiooot" with a noisy channel model.

Each character of a token has several candidate decodings: keep it, substitute a letter that it
resembles, or delete it if it is a separator or a repeat. The candidates form a weighted lattice,
and the Viterbi algorithm finds the best path under a character language model and the channel
costs. All distinct tokens in a batch of texts are decoded together.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tagtide.llm import arrays
from tagtide.llm.corpus import count_cells

# Maps each leetspeak character to the letters it can represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
}
SEPARATORS = " .-_*~/\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}"

# Channel costs, as negative natural log probabilities.
_LEET_AS_LETTER_COST = 2.5
_LEET_AS_LITERAL_COST = 2.5
_SKIP_SEPARATOR_COST = 1.0
_SKIP_FIRST_REPEAT_COST = 4.5
_SKIP_EXTRA_REPEAT_COST = 0.5

_CONTEXT_LENGTHS = (0, 2, 4)
_BUCKET_BITS = 18
_SMOOTHING = 2.0
_NO_CHARACTER = -1
_MAX_LATTICE_LENGTH = 64
_POSITIONS_PER_BATCH = 2**15


@dataclass(frozen=True)
class CharacterModel:
    """Interpolated n-gram model of the next letter or word end, given the word's last four letters.

    A state packs those letters into one byte each and is 0 between words. `counts` holds two hashed
    count tables per context length: one for contexts and one for (context, next symbol) pairs.
    """

    counts: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame) -> CharacterModel:
        """Fit the model on the words in the `text` column."""
        shape = (len(_CONTEXT_LENGTHS), 2, 2**_BUCKET_BITS)

        def iter_cell_indices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            texts = pc.utf8_lower(batch["text"].drop_null()).to_pylist()
            symbols = _encode_symbols(_to_code_points(" ".join([*texts, ""])))
            states = np.zeros_like(symbols)
            in_word = np.ones(len(symbols), bool)
            for lag in range(_CONTEXT_LENGTHS[-1]):
                prev_symbols = np.roll(symbols, lag + 1)
                in_word &= prev_symbols > 0
                states |= (prev_symbols * in_word) << np.uint64(8 * lag)
            emitted = (states | symbols) > 0
            for table_idx, buckets in enumerate(
                _bucket_indices(states[emitted], symbols[emitted])
            ):
                yield (table_idx << _BUCKET_BITS) + buckets

        return cls(
            count_cells(documents.select("text"), iter_cell_indices, shape).astype(
                np.float32
            )
        )

    def advance(
        self, states: np.ndarray, chars: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next states and log probabilities for emitting the code points in `chars`."""
        symbols = _encode_symbols(chars)
        buckets = _bucket_indices(states, symbols)
        probs = 1 / 64
        for context_counts, ngram_counts in self.counts:
            n_context = context_counts[next(buckets)]
            n_ngram = ngram_counts[next(buckets)]
            probs = (np.minimum(n_ngram, n_context) + _SMOOTHING * probs) / (
                n_context + _SMOOTHING
            )
        next_states = ((states << np.uint64(8) | symbols) & np.uint64(0xFFFFFFFF)) * (
            symbols > 0
        )
        emitted = (chars != _NO_CHARACTER) & ((states | symbols) > 0)
        return np.where(emitted, next_states, states), np.log(probs) * emitted

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely decoding of each text, lowercased and with non-letters as spaces.

        Null texts become empty strings. Tokens with no letters, such as numbers, are never
        decoded as words. Very long tokens are decoded in chunks.
        """
        tokens = _merge_spelled_out_words(arrays.split_words(texts))
        vocab = pc.utf8_lower(tokens.vocabulary)
        chars = _to_code_points("".join(vocab.to_numpy(zero_copy_only=False)))
        token_ids = arrays.offsets_to_row_indices(
            arrays.sizes_to_offsets(pc.utf8_length(vocab).to_numpy())
        )
        run_offsets = arrays.run_offsets(arrays.run_start_mask(chars, token_ids))
        run_pos = np.arange(len(chars)) - np.repeat(
            run_offsets[:-1], np.diff(run_offsets)
        )
        # No word has the same letter four times in a row, so truncate longer runs before decoding.
        chars = chars[run_pos < 3]
        token_ids = token_ids[run_pos < 3]
        run_pos = run_pos[run_pos < 3]

        pos = _find_ambiguous_positions(chars, token_ids, run_pos, len(vocab))
        chars[pos] = self._decode(
            *_candidate_decodings(chars[pos], run_pos[pos]), token_ids[pos]
        )
        chars, token_ids = (
            chars[chars != _NO_CHARACTER],
            token_ids[chars != _NO_CHARACTER],
        )
        chars[_encode_symbols(chars) == 0] = ord(" ")
        ends = np.searchsorted(token_ids, np.arange(len(vocab)), "right")
        decoded = (
            np.insert(chars, ends, ord("\n"))
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
        )
        words = pa.array(decoded.split("\n")).take(tokens.codes)
        return pc.binary_join(arrays.ragged_to_lists(words, tokens.bounds), " ")

    def _decode(
        self, candidates: np.ndarray, costs: np.ndarray, token_ids: np.ndarray
    ) -> np.ndarray:
        token_offsets = arrays.run_offsets(arrays.run_start_mask(token_ids))
        pos = np.arange(len(token_ids)) - np.repeat(
            token_offsets[:-1], np.diff(token_offsets)
        )
        offsets = arrays.run_offsets(pos % _MAX_LATTICE_LENGTH == 0)
        batch_offsets = arrays.run_offsets(
            arrays.run_start_mask(offsets[:-1] // _POSITIONS_PER_BATCH)
        )
        decoded = np.empty(len(token_ids), np.int32)
        for start, end in zip(batch_offsets[:-1], batch_offsets[1:]):
            self._viterbi(candidates, costs, offsets[start : end + 1], decoded)
        return decoded

    def _viterbi(
        self,
        candidates: np.ndarray,
        costs: np.ndarray,
        offsets: np.ndarray,
        out: np.ndarray,
    ) -> None:
        """Write the best path through each lattice delimited by `offsets` to `out`."""
        pos, end = offsets[:-1], offsets[1:]
        states = np.zeros(len(pos), np.uint64)
        scores = np.zeros(len(pos))
        active, backpointers = np.arange(len(pos)), []
        while len(pos):
            parent, candidate_idx = np.nonzero(costs[pos] < np.inf)
            pos, end = pos[parent], end[parent]
            chars = candidates[pos, candidate_idx]
            is_last = pos + 1 == end
            states, log_probs = self.advance(states[parent], chars)
            scores = scores[parent] + log_probs - costs[pos, candidate_idx]
            states[is_last], log_probs = self.advance(
                states[is_last], np.array([ord(" ")])
            )
            scores[is_last] += log_probs

            state_keys = pos.astype(np.uint64) << np.uint64(32) | states
            order = np.lexsort((-scores, state_keys))
            best = order[arrays.run_start_mask(state_keys[order])]
            backpointers.append(
                (pos[best], chars[best], active[parent[best]], is_last[best])
            )
            active = np.flatnonzero(~is_last[best])
            survivors = best[active]
            pos = pos[survivors] + 1
            end = end[survivors]
            states = states[survivors]
            scores = scores[survivors]
        for pos, chars, parent, is_last in reversed(backpointers):
            active = np.append(active, np.flatnonzero(is_last))
            out[pos[active]] = chars[active]
            active = parent[active]


def _merge_spelled_out_words(words: arrays.TokenizedTexts) -> arrays.TokenizedTexts:
    """Merge each run of three or more one-character words into one token, keeping the spaces."""
    stripped = pc.ascii_rtrim(words.vocabulary, ".,;:!?")
    single_pos = np.flatnonzero((pc.utf8_length(stripped).to_numpy() <= 1)[words.codes])
    text_ids = np.searchsorted(words.bounds, single_pos, "right")
    sizes = np.diff(
        arrays.run_offsets(
            arrays.run_start_mask(single_pos - np.arange(len(single_pos)), text_ids)
        )
    )
    merge_pos = single_pos[np.repeat(sizes >= 3, sizes)]
    offsets = arrays.sizes_to_offsets(sizes[sizes >= 3])
    letters = arrays.ragged_to_lists(
        words.vocabulary.take(words.codes[merge_pos]), offsets
    )
    codes = words.codes.copy()
    drop_pos = np.delete(merge_pos, offsets[:-1])
    codes[merge_pos[offsets[:-1]]] = len(words.vocabulary) + np.arange(len(letters))
    merged_tokens = pc.binary_join(letters, pa.scalar(" ", words.vocabulary.type))
    return arrays.TokenizedTexts(
        pa.concat_arrays([words.vocabulary, merged_tokens]),
        np.delete(codes, drop_pos),
        words.bounds - np.searchsorted(drop_pos, words.bounds),
    )


def _find_ambiguous_positions(
    chars: np.ndarray, token_ids: np.ndarray, run_pos: np.ndarray, n_tokens: int
) -> np.ndarray:
    """Return the character positions of all tokens that have a letter and multiple decodings."""
    is_letter = _encode_symbols(chars) > 0
    has_next = np.roll(~arrays.run_start_mask(token_ids), -1)
    is_editable = _is_in_charset(chars, LEETSPEAK) | (
        _is_in_charset(chars, SEPARATORS) & has_next
    )
    has_letter = np.bincount(token_ids[is_letter], minlength=n_tokens) > 0
    is_ambiguous = (
        np.bincount(
            token_ids[is_editable | (is_letter & (run_pos > 0))], minlength=n_tokens
        )
        > 0
    )
    return np.flatnonzero((has_letter & is_ambiguous)[token_ids])


def _candidate_decodings(
    chars: np.ndarray, run_pos: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return four candidates and costs per character: keep, delete and up to two substitutions."""
    candidates = np.full((len(chars), 4), _NO_CHARACTER, np.int32)
    costs = np.full(candidates.shape, np.inf, np.float32)
    leet_pos = np.flatnonzero(_is_in_charset(chars, LEETSPEAK))
    candidates[:, 0], costs[:, 0], costs[leet_pos, 0] = chars, 0, _LEET_AS_LITERAL_COST
    costs[run_pos == 1, 1], costs[run_pos > 1, 1] = (
        _SKIP_FIRST_REPEAT_COST,
        _SKIP_EXTRA_REPEAT_COST,
    )
    costs[_is_in_charset(chars, SEPARATORS), 1] = _SKIP_SEPARATOR_COST
    for leet_char, letters in LEETSPEAK.items():
        pos = leet_pos[chars[leet_pos] == ord(leet_char)]
        slots = slice(2, 2 + len(letters))
        candidates[pos, slots], costs[pos, slots] = (
            _to_code_points(letters),
            _LEET_AS_LETTER_COST,
        )
    return candidates, costs


def _bucket_indices(states: np.ndarray, symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the bucket indices for each table in `CharacterModel.counts`, in table order."""
    for length in _CONTEXT_LENGTHS:
        context = states & np.uint64(256**length - 1)
        for key in (context, context << np.uint64(8) | symbols):
            yield arrays.multiplicative_hash(key, _BUCKET_BITS)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def _is_in_charset(chars: np.ndarray, charset: str | dict[str, str]) -> np.ndarray:
    return np.isin(chars, _to_code_points("".join(charset)), kind="table")


def _encode_symbols(chars: np.ndarray) -> np.ndarray:
    return _symbol_table().take(chars, mode="clip").astype(np.uint64)


@cache
def _symbol_table() -> np.ndarray:
    """Map letters and marks to a byte and other code points to 0. Non-ASCII ones may collide."""
    chars = np.arange(2**16)
    is_letter = [
        unicodedata.category(chr(code_point))[0] in "LM" for code_point in range(2**16)
    ]
    return (np.where(chars < 128, chars, 128 + chars % 128) * is_letter).astype(
        np.uint8
    )
