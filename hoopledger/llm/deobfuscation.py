"""Normalize leetspeak, spaced-out letters and repeated letters with a noisy channel model.

The observed text is modeled as plain text passed through an obfuscating channel. Candidate decodings form a lattice,
and the Viterbi algorithm finds the one that maximizes P(plain text) * P(observed | plain text). The prior is a
character language model trained on the corpus, so ``mp3`` is preserved if it is common while ``1d10t`` is decoded.

The model's history resets at whitespace. Unambiguous segments therefore cannot affect their neighbors, and only
ambiguous segments are decoded.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from hoopledger.llm.arrays import (
    code_points,
    positions_within_runs,
    python_strings,
    text_slices,
    sanitize_utf8,
)
from hoopledger.llm.words import tokenize_whitespace

# Maps each leetspeak sequence to the letters it can represent.
LEET = {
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
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
    "<": "c",
    "€": "e",
    "()": "o",
    "/\\": "a",
    "\\/": "v",
    "|)": "d",
    "|<": "k",
    "|_": "l",
    "|-|": "h",
    "|\\|": "n",
    "|_|": "u",
}
SEPARATORS = " .-_*~/"

# Channel costs, as negative natural log probabilities.
_LEET_COST = 2.0
_REPEAT_COST = 1.5
_SPACING_COST = 0.5
_SPLIT_COST = 7.0

# The model's alphabet: the word boundary, a to z, any digit, sentence punctuation, other ASCII symbols, and ten
# buckets for all non-ASCII characters.
_ORDER, _SYMBOLS = 4, 40
_BOUNDARY = 0
_DIGIT = 27
_PUNCTUATION = 28
_SIGN = 29
_FIRST_FOREIGN = 30
_NUM_HISTORIES = _SYMBOLS ** (_ORDER - 1)
_SLICE_BYTES = 4_000_000

_SPACED_OUT = r"(?:^|\s)[\pL\pN@$](?: [\pL\pN@$!]){2,}[.,;:!?]*(?:\s|$)"
_TRIPLED = "|".join(letter * 3 for letter in map(chr, range(0x100)) if letter.islower())
_AMBIGUOUS = rf"{_SPACED_OUT}|\S*(?:[0-9@$€!|+<)\\/.*~_-]\pL|\pL[0-9@$€]|{_TRIPLED})\S*"
# Delimits the segments to decode. Occurrences of this control character in the input are replaced with spaces.
_MARK = "\x1f"


@dataclass(frozen=True)
class Deobfuscator:
    """A noisy channel decoder backed by a character 4-gram model.

    ``costs[history, symbol]`` is the negative log probability of a symbol given the previous three.
    """

    costs: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> Deobfuscator:
        """Fit a character 4-gram model on the ``text`` column with Witten-Bell smoothing.

        The fixed alphabet limits the counts collected to the driver to 2.56 million. An empty corpus yields a uniform
        distribution.
        """
        partial_counts = docs.select(col("text").cast("string")).mapInArrow(
            _count_ngrams, "gram int, count long"
        )
        totals = (
            partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros(_SYMBOLS**_ORDER, np.float32)
        counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
        return cls(
            -np.log(_smooth_counts(counts.reshape([_SYMBOLS] * _ORDER))).reshape(
                _NUM_HISTORIES, _SYMBOLS
            )
        )

    def restored(self, text: Column | str) -> Column:
        """Return the most likely plain text for a column, in lowercase. Nulls become empty strings."""

        def restore(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(list(self.restore(texts)))

        return arrow_udf(restore, "string")(text)

    def restore(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield the deobfuscated texts in chunks of bounded size."""
        cached_decode = cache(self.decode)
        for chunk in text_slices(texts, _SLICE_BYTES):
            normalized = pc.replace_substring(
                pc.utf8_lower(sanitize_utf8(texts[chunk])), _MARK, " "
            )
            restored = []
            for delimited in pc.replace_substring_regex(
                normalized, _AMBIGUOUS, rf"{_MARK}\0{_MARK}"
            ).to_pylist():
                segments = delimited.split(_MARK)
                segments[1::2] = map(cached_decode, segments[1::2])
                restored.append("".join(segments))
            yield pa.array(restored)

    def decode(self, segment: str) -> str:
        """Decode a whitespace-delimited segment by finding the lowest-cost path through its lattice.

        Each position stores the best path per history as a cost and a linked list of decoded characters.
        """
        paths_by_pos = {0: {_BOUNDARY: (0.0, None)}}
        for pos in range(len(segment)):
            paths = paths_by_pos.pop(pos)
            for width, character, channel_cost in lattice_edges(segment, pos):
                next_paths = paths_by_pos.setdefault(pos + width, {})
                symbol = _encode_symbol(character) if character else None
                for history, (cost, backpointer) in paths.items():
                    cost += channel_cost
                    if character:
                        cost += self.costs.item(history, symbol)
                        history = (
                            _BOUNDARY
                            if symbol == _BOUNDARY
                            else (history * _SYMBOLS + symbol) % _NUM_HISTORIES
                        )
                        backpointer = (backpointer, character)
                    if history not in next_paths or cost < next_paths[history][0]:
                        next_paths[history] = (cost, backpointer)

        paths = paths_by_pos[len(segment)]
        _, backpointer = paths[
            min(
                paths,
                key=lambda history: paths[history][0]
                + self.costs.item(history, _BOUNDARY),
            )
        ]
        characters = []
        while backpointer:
            backpointer, character = backpointer
            characters.append(character)
        return "".join(reversed(characters))


def lattice_edges(segment: str, pos: int) -> Iterator[tuple[int, str, float]]:
    """Yield the lattice edges starting at ``pos`` as (characters consumed, decoded output, channel cost)."""
    character = segment[pos]
    yield 1, character, 0.0
    if (
        pos
        and character == segment[pos - 1]
        and (character.isalnum() or character in "@$")
    ):
        yield 1, "", _REPEAT_COST
    if character.isalpha():
        return

    def is_word_char(index: int) -> bool:
        return 0 <= index < len(segment) and (
            segment[index].isalnum() or segment[index] in "@$€"
        )

    for width in range(1, min(3, len(segment) - pos) + 1):
        # Treat an exclamation mark at the end of a word as punctuation, not leetspeak.
        if character != "!" or is_word_char(pos + 1):
            for letter in LEET.get(segment[pos : pos + width], ""):
                yield width, letter, _LEET_COST
    if character in SEPARATORS and is_word_char(pos - 1) and is_word_char(pos + 1):
        yield 1, "", (
            _SPLIT_COST
            if is_word_char(pos - 2) or is_word_char(pos + 2)
            else _SPACING_COST
        )


def _encode_symbol(character: str) -> int:
    if not character.isascii():
        return _FIRST_FOREIGN + ord(character) % (_SYMBOLS - _FIRST_FOREIGN)
    if character.isalpha():
        return string.ascii_lowercase.index(character.lower()) + 1
    if character.isspace():
        return _BOUNDARY
    return (
        _DIGIT
        if character.isdigit()
        else _PUNCTUATION if character in ".,;:!?'\"-" else _SIGN
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count character n-grams, processing each distinct word once per chunk and weighting by its frequency."""
    totals = np.zeros(_SYMBOLS**_ORDER, np.int64)
    padding = " " * (_ORDER - 1)
    for batch in batches:
        for chunk in text_slices(batch["text"], _SLICE_BYTES):
            words = tokenize_whitespace(batch["text"][chunk])
            padded_words = [
                word.lower() + padding for word in python_strings(words.vocabulary)
            ]
            char_codes = code_points(padding + "".join(padded_words))
            symbol_table = np.bincount(char_codes)
            symbol_table[symbol_table > 0] = [
                _encode_symbol(chr(code)) for code in np.flatnonzero(symbol_table)
            ]
            symbols = symbol_table[char_codes]
            ngrams = sum(
                symbols[len(padding) - lag : len(symbols) - lag] * _SYMBOLS**lag
                for lag in range(_ORDER)
            )
            lengths = np.fromiter(map(len, padded_words), np.int64, len(padded_words))
            up_to_boundary = positions_within_runs(lengths) <= np.repeat(
                lengths - len(padding), lengths
            )
            np.add.at(
                totals,
                ngrams,
                np.repeat(np.bincount(words.codes), lengths) * up_to_boundary,
            )
    observed_ngrams = np.flatnonzero(totals)
    yield pa.record_batch(
        {"gram": observed_ngrams.astype(np.int32), "count": totals[observed_ngrams]}
    )


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    """Apply Witten-Bell smoothing, weighting the lower-order model by each history's number of distinct successors."""
    lower_order = (
        _smooth_counts(counts.sum(axis=0))
        if counts.ndim > 1
        else np.float32(1 / _SYMBOLS)
    )
    num_successors = np.maximum(
        (counts > 0).sum(axis=-1, keepdims=True, dtype=np.float32), 1
    )
    probabilities = (counts + num_successors * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + num_successors
    )
    return np.maximum(probabilities, np.finfo(np.float32).tiny)
