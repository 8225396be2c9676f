"""Tokenize batches of text into dictionary-encoded words.

A batch has far fewer distinct words than tokens, so expensive operations run once per vocabulary
entry and the results are mapped back to the tokens by index.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cartlens.llm import ragged

# Lowercases ASCII letters and maps ASCII punctuation to spaces. Non-ASCII bytes are unchanged.
_ASCII_NORMALISATION_TABLE = bytes(
    byte if byte > 127 else ord(chr(byte).lower() if chr(byte).isalnum() else " ")
    for byte in range(256)
)
_UNSPACED_SCRIPTS = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
)
# 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Text ``i`` consists of the ``vocabulary`` entries ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def expand(self, lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Replace each token with its entry in ``lists``; return values and per-text offsets."""
        values, offsets = ragged.from_lists(lists.take(self.codes))
        return values, offsets[self.offsets]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, deterministic across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.codes
        ]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace without normalizing the text."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy()
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def split_normalised_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase alphanumeric words, or characters for scripts without spaces."""
    content, offsets = ragged.from_binary(texts, np.uint8)
    content = np.frombuffer(
        content.tobytes().translate(_ASCII_NORMALISATION_TABLE), np.uint8
    )
    coarse = split_words(ragged.as_binary(content, offsets).view(pa.string()))

    non_ascii_mask = pc.invert(pc.string_is_ascii(coarse.vocabulary))
    normalized = pc.utf8_lower(coarse.vocabulary.filter(non_ascii_mask))
    normalized = pc.replace_substring_regex(normalized, r"[^\p{L}\p{M}\p{N}]+", " ")
    normalized = pc.replace_substring_regex(normalized, _UNSPACED_SCRIPTS, r" \1 ")
    fine = split_words(
        pc.replace_with_mask(coarse.vocabulary, non_ascii_mask, normalized)
    )
    return TokenizedTexts(
        fine.vocabulary, *coarse.expand(ragged.as_lists(fine.codes, fine.offsets))
    )


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values starting at each index, zero-padding the end."""
    padded = np.concatenate(
        [values.astype(np.uint64, copy=False), np.zeros(width, np.uint64)]
    )
    hashes = np.full(len(values), width, np.uint64)
    for shift in range(width):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[shift : shift + len(values)]
    hashes ^= hashes >> np.uint64(32)
    return hashes * _HASH_MULTIPLIER


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word n-gram hashes of each text in order, along with their offsets.

    A text with fewer than ``width`` words yields one n-gram of all its words. Empty texts yield none.
    """
    lengths = np.diff(offsets)
    starts = offsets[:-1] + np.arange(len(lengths)) * width
    padded = np.zeros(len(hashes) + len(lengths) * width, np.uint64)
    padded[ragged.concat_ranges(starts, lengths)] = hashes
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return window_hashes(padded, width)[
        ragged.concat_ranges(starts, counts)
    ], ragged.lengths_to_offsets(counts)
