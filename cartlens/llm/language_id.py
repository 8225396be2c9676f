"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of its words' hashed character n-grams.
Each language is modelled by spherical k-means centroids fitted on its training texts, so it can
cover several scripts or registers. Short texts are less similar to every centroid than long ones,
so the rejection threshold is based on the cosine similarity of training texts of the same length.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size, xxhash64

from cartlens.llm import ragged
from cartlens.llm.sampling import bounded_sample
from cartlens.llm.tasks import text_column
from cartlens.llm.words import split_normalised_words, window_hashes
from cartlens.sources.workspace import materialize

UNDETERMINED = "und"

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
# N-grams extracted at each letter, as (number of characters before the letter, width).
_NGRAMS = ((0, 1), (0, 2), (1, 3))
_SLICE_BYTES = 1 << 20
_KMEANS_STEPS = 8
_TEXTS_PER_CENTROID = 8


class Centroids(NamedTuple):
    """L2-normalised centroid ``vectors``, their ``languages`` and per-bucket ``idf`` weights.

    ``usual[c, k]`` is the expected cosine similarity for a text with ``2**k`` distinct n-grams in
    the language of centroid ``c``.
    """

    idf: np.ndarray
    vectors: np.ndarray
    languages: list[str]
    usual: np.ndarray


class LanguageModel:
    """Model fitted by ``fit_languages``. Each centroid takes 256 KiB."""

    def __init__(self, centroids: Broadcast) -> None:
        self._centroids = centroids

    def predict(self, text: Column | str, tolerance: float = 0.35) -> Column:
        """Return a struct of the nearest centroid's ``lang``, cosine ``score`` and ``rejected``.

        A text is rejected if its score is below ``tolerance`` times the expected score for its
        length. The nearest language is still reported, with ties broken by name. Null texts and
        texts without letters are rejected as ``und`` with score 0. If the model is empty, all
        other texts are also ``und`` but are not rejected. Texts are never truncated, and identical
        texts get identical results.
        """
        centroids = self._centroids
        return text_column(
            lambda texts: _predict(texts, centroids.value, tolerance),
            text,
            "lang string, score double, rejected boolean",
            _SLICE_BYTES,
        )


def fit_languages(
    docs: DataFrame, centroids_per_language: int = 4, texts_per_language: int = 1000
) -> LanguageModel:
    """Fit a language identifier on ``text`` and ``lang`` in ``docs``; other columns are ignored.

    Uses at most ``texts_per_language`` distinct, untruncated texts per language, so duplicate rows
    add no weight. Rows with no language or no letters are skipped. Texts closer to another
    language's mean are treated as mislabelled and excluded from the centroids.
    """
    labelled = docs.select(col("lang").cast("string"), "text")
    sample = bounded_sample(labelled, texts_per_language, "lang").filter(
        col("text").rlike(r"\p{L}")
    )
    terms = text_column(
        _term_lists, "text", "buckets array<int>, tf array<float>", _SLICE_BYTES
    )
    sample = sample.select("lang", xxhash64("text").alias("draw"), terms.alias("terms"))
    sample = materialize(sample.select("lang", "draw", "terms.*"), "language-sample")
    sample = sample.filter(size("buckets") > 0)

    sc = docs.sparkSession.sparkContext
    means = sc.broadcast(_language_means(sample))
    centroid_table = (
        sample.groupBy("lang")
        .applyInArrow(
            lambda texts: _spherical_kmeans(texts, means.value, centroids_per_language),
            "lang string, vector array<float>, usual array<double>",
        )
        .toArrow()
        .sort_by("lang")
    )
    centroids = means.value._replace(
        vectors=_to_matrix(centroid_table["vector"], _BUCKETS),
        languages=centroid_table["lang"].to_pylist(),
        usual=_to_matrix(centroid_table["usual"], _BUCKET_BITS + 1),
    )
    return LanguageModel(sc.broadcast(centroids))


class _Vectors(NamedTuple):
    """CSR matrix: row ``i`` has ``values`` in columns ``buckets[offsets[i]:offsets[i + 1]]``."""

    buckets: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        sums = np.add.reduceat(np.append(values, np.float32(0)), self.offsets[:-1])
        return np.where(np.diff(self.offsets) > 0, sums, 0)

    def weighted(self, idf: np.ndarray) -> "_Vectors":
        values = self.values * idf[self.buckets]
        norms = np.sqrt(self.row_sums(values**2))
        return self._replace(values=values / norms.repeat(np.diff(self.offsets)))

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        return np.stack(
            [self.row_sums(row[self.buckets] * self.values) for row in centroids], 1
        )

    def total(self, row_mask: np.ndarray) -> np.ndarray:
        weights = self.values * row_mask.repeat(np.diff(self.offsets))
        return np.bincount(self.buckets, weights, _BUCKETS).astype(np.float32)

    def length_classes(self) -> np.ndarray:
        return np.rint(np.log2(np.diff(self.offsets).clip(1))).astype(int)


def _term_frequencies(texts: pa.Array) -> _Vectors:
    """Compute ``1 + log(count)`` for each text's n-grams, treating digits as word boundaries."""
    words = split_normalised_words(texts)
    vocab = pc.replace_substring_regex(words.vocabulary, r"\p{N}", " ").to_pylist()
    chars = np.frombuffer(" ".join(["", *vocab, ""]).encode("utf-32-le"), np.uint32)
    letter_idx = np.flatnonzero(chars != ord(" "))
    ngrams = np.stack(
        [window_hashes(chars, n)[letter_idx - shift] for shift, n in _NGRAMS], 1
    )
    word_offsets = ragged.lengths_to_offsets(
        pc.utf8_length(words.vocabulary).to_numpy() + 1
    )
    buckets_by_word = ragged.as_lists(
        (ngrams.ravel() >> (64 - _BUCKET_BITS)).astype(np.int32),
        np.searchsorted(letter_idx, word_offsets) * len(_NGRAMS),
    )
    buckets, offsets = words.expand(buckets_by_word)
    keys = np.sort(ragged.parent_indices(offsets) << _BUCKET_BITS | buckets)
    runs = ragged.run_offsets(keys)
    tf = 1 + np.log(np.diff(runs).astype(np.float32))
    return _Vectors(
        keys[runs[:-1]].astype(np.int64) % _BUCKETS, tf, np.searchsorted(runs, offsets)
    )


def _term_lists(texts: pa.Array) -> pa.Array:
    buckets, tf, offsets = _term_frequencies(texts)
    lists = [
        ragged.as_lists(buckets.astype(np.int32), offsets),
        ragged.as_lists(tf, offsets),
    ]
    return pa.StructArray.from_arrays(lists, ["buckets", "tf"])


def _stored_vectors(texts: pa.Table) -> _Vectors:
    texts = texts.sort_by("draw")
    buckets, offsets = ragged.from_lists(texts["buckets"])
    return _Vectors(
        buckets.astype(np.int64), ragged.from_lists(texts["tf"])[0], offsets
    )


def _to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(-1, width)


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=-1, keepdims=True)


def _language_means(sample: DataFrame) -> Centroids:
    """Compute the inverse document frequencies and one centroid per language."""

    def sum_vectors(texts: pa.Table) -> pa.Table:
        vectors = _stored_vectors(texts).weighted(np.ones(_BUCKETS, np.float32))
        return pa.table(
            {
                "lang": texts["lang"][:1],
                "texts": [len(texts)],
                "holders": [np.bincount(vectors.buckets, minlength=_BUCKETS)],
                "total": [vectors.total(np.ones(len(texts), bool))],
            }
        )

    schema = "lang string, texts long, holders array<long>, total array<float>"
    sums = (
        sample.groupBy("lang")
        .applyInArrow(sum_vectors, schema)
        .toArrow()
        .sort_by("lang")
    )
    n_docs = sums["texts"].to_numpy().sum()
    doc_freq = _to_matrix(sums["holders"], _BUCKETS).sum(axis=0)
    idf = (1 + np.log((1 + n_docs) / (1 + doc_freq))).astype(np.float32)
    means = _l2_normalize(_to_matrix(sums["total"], _BUCKETS) * idf)
    return Centroids(idf, means, sums["lang"].to_pylist(), usual=np.zeros(0))


def _spherical_kmeans(
    texts: pa.Table, means: Centroids, max_centroids: int
) -> pa.Table:
    """Run spherical k-means on one language, initialised by quantiles of similarity to its mean."""
    lang = texts["lang"][0].as_py()
    vectors = _stored_vectors(texts).weighted(means.idf)
    lang_scores = vectors.cosines(means.vectors)
    label_score = lang_scores[:, means.languages.index(lang)]
    is_inlier = (label_score == lang_scores.max(axis=1)) | (
        label_score == label_score.max()
    )

    k = int(np.clip(is_inlier.sum() // _TEXTS_PER_CENTROID, 1, max_centroids))
    nearest = np.searchsorted(
        np.quantile(label_score[is_inlier], np.arange(1, k) / k), label_score
    )
    for _ in range(_KMEANS_STEPS):
        masks = [
            is_inlier & (nearest == cluster)
            for cluster in np.unique(nearest[is_inlier])
        ]
        centroids = _l2_normalize(np.stack([vectors.total(mask) for mask in masks]))
        cosines = vectors.cosines(centroids)
        nearest = cosines.argmax(axis=1)

    expected = _expected_cosines(
        vectors.length_classes()[is_inlier], cosines.max(axis=1)[is_inlier]
    )
    k = len(centroids)
    return pa.table(
        {"lang": [lang] * k, "vector": list(centroids), "usual": [expected] * k}
    )


def _expected_cosines(length_classes: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """Return the median cosine per length class, scaled by sqrt(length) below the shortest seen."""
    observed = np.unique(length_classes)
    grid = np.arange(_BUCKET_BITS + 1)
    medians = [
        np.median(cosines[length_classes == length_class]) for length_class in observed
    ]
    expected = np.interp(grid, observed, medians) * np.sqrt(
        2.0 ** np.minimum(grid - observed[0], 0)
    )
    return np.minimum.accumulate(expected[::-1])[::-1]


def _predict(texts: pa.Array, model: Centroids, tolerance: float) -> pa.Array:
    has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    nearest = np.zeros(len(texts), int)
    score = np.zeros(len(texts))
    cutoff = np.zeros(len(texts))
    if model.languages:
        vectors = _term_frequencies(texts).weighted(model.idf)
        cosines = vectors.cosines(model.vectors)
        nearest = cosines.argmax(axis=1)
        score = cosines.max(axis=1).clip(0, 1).astype(float)
        cutoff = tolerance * model.usual[nearest, vectors.length_classes()]
    langs = pa.array([*model.languages, UNDETERMINED])
    langs = langs.take(np.where(has_letter, nearest, len(model.languages)))
    return pa.StructArray.from_arrays(
        [langs, score * has_letter, ~has_letter | (score < cutoff)],
        ["lang", "score", "rejected"],
    )
