"""Detect credentials in text using three regex patterns, plus a conditional random field (CRF) for those they miss.

Tokens are alphanumeric runs or single symbols. Each line is a sequence whose tokens get BIO tags (beginning, inside or
outside of a secret). Features are the token's shape, the surrounding words and shapes, the shape of its
whitespace-delimited segment, and the inferred file type. Scanning takes one pass with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    concat,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

from hoopledger.llm.arrays import (
    lengths_to_offsets,
    code_points,
    positions_within_runs,
    lookup_sorted,
    python_strings,
    run_offsets,
    run_sums,
    text_slices,
)
from hoopledger.llm.crf import BEGIN, INSIDE, OUTSIDE, LinearChainCRF, TokenSequences
from hoopledger.llm.secret_examples import Span, generate_labeled_examples

# Maps each kind to (regex, capture group containing the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
CRF_KIND = "crf"
KINDS = (*PATTERNS, CRF_KIND)
MAX_TRAINING_ROWS = 3_000

_SECRETS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_PASSAGE_CHARACTERS = 200
_TEXTS_PER_BATCH = 100
_KNOWN_WORDS = 500
_PENALTY, _TRAINING_STEPS = 5e-5, 500
_CHUNK_BYTES = 1_500_000
# Knuth's multiplicative hash constant for 32-bit integers.
_HASH_MULTIPLIER = 2654435761

# Character class bit flags; _LOWER includes the _HEX_LETTER bit. A token's shape combines its character classes with
# its length bucket. Symbols (_SIGN) have their own shapes.
_HEX_LETTER = 1
_LOWER = 3
_UPPER = 4
_DIGIT = 8
_FOREIGN = 16
_SIGN = 32
_LENGTH_BUCKETS = np.searchsorted(
    [2, 4, 6, 9, 13, 20, 32], np.arange(33), side="right"
).astype(np.int32)
_NUM_WORD_SHAPES = 32 * 8
_NUM_SHAPES = _NUM_WORD_SHAPES + 128
_WORD_OFFSETS = (-4, -3, -2, -1, 0, 1)
_SHAPE_OFFSETS = (-2, -1, 0, 1, 2)
_FEATURE_CARDINALITIES = [_KNOWN_WORDS + 2] * len(_WORD_OFFSETS) + [4 * _NUM_SHAPES] * (
    len(_SHAPE_OFFSETS) + 3
)


def pattern_secrets(
    text: str, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each pattern's leftmost non-overlapping matches that meet its minimum length.

    An assignment's span covers only its value or, with ``whole_matches``, runs from its key to the end of the value.
    """
    return [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]


@dataclass(frozen=True)
class SecretScanner:
    known_words: np.ndarray
    model: LinearChainCRF

    @classmethod
    def fit(
        cls, docs: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
    ) -> SecretScanner:
        """Train on synthetic credentials injected into one passage from each of at most ``max_training_rows`` texts."""
        sample_hash = xxhash64("doc_id", "text")
        passage = substring(
            "text",
            (pmod(sample_hash, length("text")) + 1).cast("int"),
            _PASSAGE_CHARACTERS,
        )
        candidates = (
            docs.filter("text != ''")
            .select(sample_hash.alias("draw"), passage.alias("passage"))
            .orderBy("draw")
        )
        sample = (
            candidates.limit(max_training_rows).toArrow()["passage"].combine_chunks()
        )
        # Drop the first and last words, since a passage may start or end partway through a word or a real secret.
        passages = [" ".join(text.split(" ")[1:-1]) for text in python_strings(sample)]
        return cls.fit_examples(
            (text, [(start, end) for _, start, end in pattern_secrets(text)] + spans)
            for text, spans in generate_labeled_examples(passages, max_training_rows)
        )

    @classmethod
    def fit_examples(
        cls, examples: Iterable[tuple[str, Sequence[Span]]]
    ) -> SecretScanner:
        """Train on a small set of texts labelled with secret spans. Later spans take precedence where they overlap."""
        batches = [
            (_Tokens.of([text for text, _ in batch]), [spans for _, spans in batch])
            for batch in batched(examples, _TEXTS_PER_BATCH)
        ]
        word_hashes, counts = np.unique(
            np.concatenate([tokens.words for tokens, _ in batches]), return_counts=True
        )
        vocabulary = np.sort(
            word_hashes[
                np.argsort(-counts, kind="stable")[
                    : min(_KNOWN_WORDS, (counts > 2).sum())
                ]
            ]
        )
        tagged_batches = [
            (tokens.chains(vocabulary), tokens.tags(spans))
            for tokens, spans in batches
            if len(tokens.words)
        ]
        return cls(
            vocabulary,
            LinearChainCRF.fit(
                tagged_batches,
                _FEATURE_CARDINALITIES,
                _PENALTY,
                _TRAINING_STEPS if tagged_batches else 0,
            ),
        )

    def scan(self, docs: DataFrame, whole_matches: bool = False) -> DataFrame:
        """Add or replace ``secrets``, the ``kind``, ``start`` and ``end`` of each finding in the full ``text``.

        Offsets are zero-based code points, end exclusive. Findings are sorted by start, then by ``KINDS`` order, and
        different kinds may overlap. Null text has no findings, and each row's result depends only on its own text.
        With ``whole_matches`` an assignment's span starts at its key; otherwise redaction leaves the key readable.
        """
        vocabulary, model = self.known_words, self.model

        def scan_batch(texts: pa.Array) -> pa.Array:
            chunks = (
                python_strings(texts[chunk])
                for chunk in text_slices(texts, _CHUNK_BYTES)
            )
            findings = (
                _find_secrets(chunk, vocabulary, model, whole_matches)
                for chunk in chunks
            )
            return pa.concat_arrays(
                [
                    pa.array(chunk_findings, _SECRETS_ARROW_TYPE)
                    for chunk_findings in findings
                ]
            )

        scan_udf = arrow_udf(
            scan_batch, "array<struct<kind string, start long, end long>>"
        )
        return docs.withColumn("secrets", scan_udf("text"))


def redact_secrets(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace the spans found by ``SecretScanner.scan`` with ``mask``, merging overlapping spans."""

    def make_state(redacted: Column, position: Column) -> Column:
        return struct(redacted.alias("kept"), position.cast("int").alias("position"))

    def redact_span(acc: Column, secret: Column) -> Column:
        gap = (secret["start"] - acc["position"]).cast("int")
        with_mask = concat(
            acc["kept"], substring(text, acc["position"] + 1, gap), lit(mask)
        )
        redacted = when(gap >= 0, with_mask).otherwise(acc["kept"])
        return make_state(redacted, greatest(acc["position"], secret["end"]))

    def append_remainder(acc: Column) -> Column:
        return concat(acc["kept"], substr(text, acc["position"] + 1))

    return aggregate(
        secrets, make_state(lit(""), lit(0)), redact_span, append_remainder
    )


def _find_secrets(
    texts: list[str], vocabulary: np.ndarray, model: LinearChainCRF, whole_matches: bool
) -> list[list[tuple[str, int, int]]]:
    findings = [pattern_secrets(text, whole_matches) for text in texts]
    tokens = _Tokens.of(texts)
    for text_index, start, end in tokens.spans(model.decode(tokens.chains(vocabulary))):
        findings[text_index].append((CRF_KIND, start, end))
    return [sorted(secrets, key=lambda secret: secret[1]) for secrets in findings]


def _classify_character(character: str) -> int:
    if character.isspace():
        return 0
    if not character.isalnum():
        return _SIGN
    if not character.isascii():
        return _FOREIGN
    if character.islower():
        return _HEX_LETTER if character <= "f" else _LOWER
    return _DIGIT if character.isdigit() else _UPPER


# Code points beyond this lookup table are clipped to its last entry and classified as symbols.
_CHARACTER_CLASSES = np.array(
    [_classify_character(chr(codepoint)) for codepoint in range(1 << 16)], np.uint8
)


@dataclass(frozen=True)
class _Tokens:
    """Tokens for a batch of texts. Offsets index the newline-joined texts; ``text_starts`` marks where each begins."""

    text_starts: np.ndarray
    texts: np.ndarray
    lines: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    classes: np.ndarray
    shapes: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> _Tokens:
        char_codes = code_points("\n".join(texts) + "\n")
        char_classes = _CHARACTER_CLASSES.take(char_codes, mode="clip")
        in_word = (char_classes > 0) & (char_classes < _SIGN)
        continues_word = in_word & np.roll(in_word, 1)
        starts = np.flatnonzero((char_classes > 0) & ~continues_word)
        ends = np.flatnonzero((char_classes > 0) & ~np.roll(continues_word, -1)) + 1

        # Hash each word by summing the hashes of its character bigrams, ignoring ASCII case.
        lowercased = (char_codes | (char_classes == _UPPER) * np.int32(32)).view(
            np.uint32
        ) * (char_classes > 0)
        bigram_hashes = (
            lowercased + (np.roll(lowercased, 1) << 16) * continues_word
        ) * np.uint32(_HASH_MULTIPLIER)
        word_hashes = np.add.reduceat(
            bigram_hashes * (bigram_hashes >> 15 | 1), starts, dtype=np.uint32
        )

        token_classes = np.bitwise_or.reduceat(char_classes, starts).astype(np.int32)
        shapes = np.where(
            token_classes == _SIGN,
            _NUM_WORD_SHAPES + np.minimum(char_codes[starts], 127),
            _encode_word_shape(token_classes, ends - starts),
        )
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts))
        )
        line_indices = np.searchsorted(np.flatnonzero(char_codes == ord("\n")), starts)
        return cls(
            text_starts,
            text_indices,
            line_indices,
            starts,
            ends,
            token_classes,
            shapes,
            word_hashes,
        )

    def chains(self, vocabulary: np.ndarray) -> TokenSequences:
        in_vocabulary, vocabulary_indices = lookup_sorted(vocabulary, self.words)
        word_ids = np.ones(len(self.words), np.int32)
        word_ids[in_vocabulary] = vocabulary_indices + 2

        def shift_within_text(values: np.ndarray, offset: int) -> np.ndarray:
            """Return the value at ``offset`` from each token, padding with 0 at text boundaries."""
            return np.roll(values, -offset) * (
                (tokens_before >= -offset) & (tokens_after >= offset)
            )

        token_counts = np.bincount(self.texts, minlength=len(self.text_starts) - 1)
        tokens_before = positions_within_runs(token_counts)
        tokens_after = token_counts[self.texts] - 1 - tokens_before
        adjoins_previous = self.starts == np.roll(self.ends, 1)
        adjacency_flags = adjoins_previous + 2 * np.roll(adjoins_previous, -1)

        segment_starts = np.flatnonzero(~adjoins_previous)
        segment_ids = np.cumsum(~adjoins_previous) - 1
        lengths = self.ends - self.starts
        segment_shapes = _encode_word_shape(
            np.bitwise_or.reduceat(self.classes, segment_starts),
            np.add.reduceat(lengths, segment_starts),
        )
        longest_word_shapes = np.maximum.reduceat(
            self.shapes * (self.shapes < _NUM_WORD_SHAPES), segment_starts
        )
        features = [
            *(shift_within_text(word_ids, offset) for offset in _WORD_OFFSETS),
            *(
                4 * shift_within_text(self.shapes, offset) + adjacency_flags
                for offset in _SHAPE_OFFSETS
            ),
            4 * segment_shapes[segment_ids] + adjacency_flags,
            4 * longest_word_shapes[segment_ids] + adjacency_flags,
            4 * self.shapes + self._file_kinds(token_counts)[self.texts],
        ]
        return TokenSequences(features, np.diff(run_offsets(self.lines)))

    def tags(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        tags = np.full(len(self.starts), OUTSIDE)
        for offset, text_spans in zip(self.text_starts, spans):
            for start, end in text_spans:
                start_token = self.ends.searchsorted(offset + start, "right")
                end_token = self.starts.searchsorted(offset + end)
                tags[start_token:end_token] = np.where(
                    np.diff(self.lines[start_token:end_token], prepend=-1),
                    BEGIN,
                    INSIDE,
                )
        return tags

    def spans(self, tags: np.ndarray) -> Iterable[tuple[int, int, int]]:
        """Return (text index, start, end) for each tagged secret."""
        first_tokens = np.flatnonzero(tags == BEGIN)
        last_tokens = np.flatnonzero((tags != OUTSIDE) & (np.roll(tags, -1) != INSIDE))
        offsets = self.text_starts[self.texts[first_tokens]]
        return np.column_stack(
            [
                self.texts[first_tokens],
                self.starts[first_tokens] - offsets,
                self.ends[last_tokens] - offsets,
            ]
        ).tolist()

    def _file_kinds(self, token_counts: np.ndarray) -> np.ndarray:
        """Return two bit flags per text: whether it contains ``=``, and whether its symbol density suggests code."""
        assignment_counts = run_sums(
            self.shapes == _NUM_WORD_SHAPES + ord("="), token_counts, np.int64
        )
        symbol_counts = run_sums(self.classes == _SIGN, token_counts, np.int64)
        return (assignment_counts > 0) + 2 * (3 * symbol_counts > token_counts)


def _encode_word_shape(classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return _LENGTH_BUCKETS.take(lengths, mode="clip") * _SIGN + (classes & (_SIGN - 1))
