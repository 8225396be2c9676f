"""Byte-pair encoding (BPE) and decoding using the merge rules of a ``tokenizers`` JSON file.

Merges are applied with a segment tree over the ranks of adjacent pairs, so a word of n symbols
takes O(n log n) time, even for a megabyte of text without spaces. Only normalisation and
pre-tokenization are delegated to ``tokenizers``, because they depend on its Unicode tables.
"""

import json
import re
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from cartlens.llm import ragged
from cartlens.llm.tasks import prepare_session, slice_by_size, text_column
from cartlens.llm.vocabulary import ID_LISTS, TextEncoder, read_tokenizer_definition

_NO_PAIR = 1 << 62
_PIECE_CACHE_SIZE = 1 << 16
_MAX_CACHED_LENGTH = 32
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "fuse_unk",
)
_UNSUPPORTED_FLAGS = ("single_word", "lstrip", "rstrip", "normalized")


class BytePairCodec:
    """BPE column functions that match the output of ``tokenizers`` for the file at ``path``.

    Encoding does not add special tokens, truncate or pad. Special tokens already in the text are
    recognised, and decoding preserves them. Rows are processed independently, so other columns and
    duplicate rows do not affect the result. Unsupported tokenizer options raise ``ValueError``.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        definition = read_tokenizer_definition(path)
        _check_tokenizer_supported(json.loads(definition))
        prepare_session(spark)
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text produces no ids."""
        definition = self._definition
        return text_column(
            lambda texts: _model(definition.value).encode(texts), text, "array<int>"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids, skipping null and unknown ids. A null array gives an empty string."""
        definition = self._definition

        @arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for chunk in slice_by_size(pc.list_value_length(id_lists), 1 << 20):
                    yield _model(definition.value).decode(id_lists[chunk])

        return decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of ``ids`` and ``decoded`` text."""
        definition = self._definition

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            model = _model(definition.value)
            ids = model.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, model.decode(ids)], ["ids", "decoded"]
            )

        return text_column(encode_and_decode, text, "ids array<int>, decoded string")


def merge_symbols(
    symbols: list[int], merges: Mapping[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Apply ``merges``, which maps id pairs to (rank, merged id), until no pair can be merged.

    Leaf i of the segment tree stores ``rank * n + i`` for the pair starting at symbol i, and each
    internal node stores the minimum of its children. The root therefore identifies the leftmost
    pair with the lowest rank.
    """
    count = len(symbols)
    if count < 2:
        return symbols
    symbols = [*symbols, None]
    next_pos = list(range(1, count + 2))
    prev_pos = list(range(-1, count))
    tree = [_NO_PAIR] * (2 * count)

    def pair_priority(pos: int) -> int:
        merge = merges.get((symbols[pos], symbols[next_pos[pos]]))
        return merge[0] * count + pos if merge else _NO_PAIR

    def update_tree(pos: int) -> None:
        node = count + pos
        min_priority = pair_priority(pos)
        while node and tree[node] != min_priority:
            tree[node] = min_priority
            min_priority = min(min_priority, tree[node ^ 1])
            node >>= 1

    tree[count:] = map(pair_priority, range(count))
    for node in range(count - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while tree[1] != _NO_PAIR:
        left = tree[1] % count
        right = next_pos[left]
        symbols[left], symbols[right] = merges[symbols[left], symbols[right]][1], None
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        update_tree(right)
        update_tree(left)
        if left:
            update_tree(prev_pos[left])
    return [symbol for symbol in symbols if symbol is not None]


def _check_tokenizer_supported(definition: dict) -> None:
    model = definition["model"]
    decoder = definition["decoder"]
    unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
    unsupported += [
        f for f in _UNSUPPORTED_FLAGS if any(t[f] for t in definition["added_tokens"])
    ]
    if model["type"] != "BPE":
        unsupported.append(f"a {model['type']} model")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"a {decoder['type']} decoder")
    if unsupported:
        raise ValueError(
            f"The tokenizer uses what is not supported: {', '.join(unsupported)}"
        )


class _Model:
    """Lookup tables for one tokenizer definition, built once per Python worker."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        model = config["model"]
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": empty_model, "added_tokens": []})
        )
        self._normaliser = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._ids = vocab = model["vocab"]
        self._unknown = vocab.get(model["unk_token"])
        self._word_end = model["end_of_word_suffix"] or ""
        self._whole_words_first = model.get("ignore_merges", False)
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }

        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_split = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        self._byte_level = config["decoder"] is not None
        to_bytes = _byte_level_bytes if self._byte_level else str.encode
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in (vocab | self._special).items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

        self._short_piece = lru_cache(_PIECE_CACHE_SIZE)(self._encode_piece)
        self.encode = TextEncoder(definition, self._encode_texts)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        offsets = ragged.lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        null_indices = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
        token_lists = ragged.as_lists(
            tokens.drop_null(), offsets - np.searchsorted(null_indices, offsets)
        )
        joined = pc.binary_join(
            token_lists, b"" if self._byte_level else b" "
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_texts(self, texts: list[str]) -> pa.ListArray:
        return pa.array([self._encode_text(text) for text in texts], ID_LISTS)

    def _encode_text(self, text: str) -> list[int]:
        ids = []
        for segment in self._special_split.split(text):
            if segment in self._special:
                ids.append(self._special[segment])
                continue
            segment = (
                self._normaliser.normalize_str(segment) if self._normaliser else segment
            )
            pieces = (
                self._splitter.pre_tokenize_str(segment)
                if self._splitter
                else [(segment, None)]
            )
            for piece, _ in pieces:
                is_cacheable = len(piece) <= _MAX_CACHED_LENGTH
                ids += (
                    self._short_piece(piece)
                    if is_cacheable
                    else self._encode_piece(piece)
                )
        return ids

    def _encode_piece(self, piece: str) -> tuple[int, ...]:
        if self._whole_words_first and piece in self._ids:
            return (self._ids[piece],)
        chars = [*piece[:-1], piece[-1] + self._word_end] if piece else []
        symbols = [self._ids.get(char, self._unknown) for char in chars]
        return tuple(merge_symbols([s for s in symbols if s is not None], self._merges))


@lru_cache(maxsize=2)
def _model(definition: str) -> _Model:
    return _Model(definition)


# In byte-level vocabularies, each visible Latin-1 character maps to its own byte value, and
# characters from U+0100 onwards map to the remaining bytes in order.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_CHAR_TO_BYTE = {chr(b): b for b in _PRINTABLE_BYTES} | {
    chr(256 + n): b for n, b in enumerate(_NON_PRINTABLE_BYTES)
}


def _byte_level_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if set(token) <= _CHAR_TO_BYTE.keys()
        else token.encode()
    )
