"""Load tokenizer files in the ``tokenizers`` JSON format and encode text with a per-word cache."""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlens.llm import ragged
from cartlens.llm.words import split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ID_LISTS = pa.list_(pa.int32())

_MEMO_BYTES = 32 << 20
# Split pattern used by tokenizers with end-of-word markers. Its matches never contain whitespace.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Normalisers that give the same result for a word in isolation as within a text.
_PER_WORD_NORMALISERS = [
    *({"type": name} for name in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to ``DEFAULT_TOKENIZER`` in ``TOKENIZER_DIR``."""
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return tokenizer_path.read_text(encoding="utf-8")


def is_whitespace_insensitive(definition: str) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the whole text."""
    config = json.loads(definition)
    normalisers = _steps(config["normalizer"], "normalizers")
    first_step, *remaining_steps = _steps(config["pre_tokenizer"], "pretokenizers") or [
        None
    ]
    return (
        all(step in _PER_WORD_NORMALISERS for step in normalisers)
        and first_step
        in (_WORD_SPLIT, {"type": "Whitespace"}, {"type": "WhitespaceSplit"})
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
    )


def _steps(step: dict | None, sequence_key: str) -> list[dict]:
    return step.get(sequence_key, [step]) if step else []


class TextEncoder:
    """Encodes batches of texts with ``encode``, a function from strings to lists of token ids.

    For whitespace-insensitive tokenizers, ``encode`` is called only on uncached words. The cache
    is bounded in size and evicts its newer half when full, because frequent words tend to be seen
    early.
    """

    def __init__(
        self, definition: str, encode: Callable[[list[str]], pa.ListArray]
    ) -> None:
        self._by_word = is_whitespace_insensitive(definition)
        self._encode = encode
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], ID_LISTS)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return self._encode(texts.to_pylist())
        words = split_words(texts)
        return ragged.as_lists(*words.expand(self._recall(words.vocabulary)))

    def _recall(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            older_half = slice(len(self._words) // 2)
            self._words, self._ids = self._words[older_half], self._ids[older_half]
        # Build the hash table on the batch's words (the smaller side) and probe it with the cache.
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        encoded = self._encode(uncached_words.to_pylist())
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, encoded])
        return self._ids.take(cache_indices)
