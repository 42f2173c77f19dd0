"""Batch text tokenization and token hashing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from hoopledger.llm.arrays import (
    lengths_to_offsets,
    pack,
    positions_within_runs,
    run_sums,
    unpack,
    sanitize_utf8,
)

# Byte lookup table: lowercases ASCII letters, preserves digits and non-ASCII bytes, and maps the rest to a space.
_ASCII_FOLDING = np.array(
    [
        byte if byte > 127 else ord(chr(byte).lower() if chr(byte).isalnum() else " ")
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened tokens of a batch of texts, as ``codes`` into a ``vocabulary``, with per-text counts in ``lengths``."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        token_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, token_bytes), np.uint64, len(token_bytes)
        )

    def hashes(self) -> np.ndarray:
        return self.vocabulary_hashes()[self.codes]


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace. A null text has no tokens."""
    return _dictionary_encode(
        pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    )


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split texts into runs of Unicode letters, marks and digits, NFKC-normalized and lowercased."""
    content, sizes = unpack(sanitize_utf8(texts), np.uint8)
    pretokens = _dictionary_encode(
        pc.ascii_split_whitespace(
            pack(_ASCII_FOLDING.take(content), lengths_to_offsets(sizes)).view(
                pa.string()
            )
        )
    )
    # Run the expensive Unicode steps once per distinct token rather than once per occurrence.
    is_non_ascii = pc.invert(pc.string_is_ascii(pretokens.vocabulary))
    normalized = pc.utf8_lower(
        pc.utf8_normalize(pretokens.vocabulary.filter(is_non_ascii), "NFKC")
    )
    vocabulary = pc.replace_with_mask(pretokens.vocabulary, is_non_ascii, normalized)
    subtokens = _dictionary_encode(pc.split_pattern_regex(vocabulary, r"[^\pL\pM\pN]+"))
    counts = subtokens.lengths[pretokens.codes]
    indices = np.repeat(
        lengths_to_offsets(subtokens.lengths)[pretokens.codes], counts
    ) + positions_within_runs(counts)
    return TokenizedTexts(
        subtokens.vocabulary,
        subtokens.codes[indices],
        run_sums(counts, pretokens.lengths),
    )


def _dictionary_encode(token_lists: pa.ListArray) -> TokenizedTexts:
    tokens = token_lists.flatten()
    is_non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_non_empty).dictionary_encode()
    lengths = run_sums(is_non_empty, token_lists.value_lengths().to_numpy(), np.int64)
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), lengths)
