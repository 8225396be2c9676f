"""Toxicity scoring with weak supervision.

1. Labelling functions (word lists and patterns) vote on every document. Some lists are mined from
   the labelled documents.
2. A label model, fitted to the votes of all documents, converts votes into a probability.
3. A logistic regression on votes and word or affix features is trained on those soft labels.

Texts are split into passages of a few dozen words. The classifier uses document-level votes and
the words of the most toxic passage. An insult therefore counts the same at the end of a book as in
a comment, and length alone does not inflate the score.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from cartlens.llm import ragged
from cartlens.llm.label_model import LabelModel, fit_label_model
from cartlens.llm.lstm import sigmoid
from cartlens.llm.sampling import bounded_sample
from cartlens.llm.tasks import map_texts, text_column
from cartlens.llm.voters import (
    LEXICONS,
    PATTERNS,
    WORD_SLICES,
    LabellingFunctions,
    build_labelling_functions,
    slice_words,
)
from cartlens.llm.words import TokenizedTexts, split_normalised_words
from cartlens.sources.workspace import materialize

# Minimum score at which a text is treated as toxic.
TOXICITY_THRESHOLD = 0.7

_PASSAGE_BYTES = 256
_TRAINING_STEPS = 200
# L1 penalty on term weights and L2 penalty on all weights, in units of training examples.
_SPARSITY, _SHRINKAGE = 1.0, 0.02


class ToxicityModel(NamedTuple):
    """A fitted toxicity classifier.

    ``weights`` covers the intercept, each labelling function, and each view's terms in ``cues``.
    """

    voters: LabellingFunctions
    label_model: LabelModel
    cues: dict[str, pa.Array]
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic, as the maximum over its passages.

        Null or empty text gets the low baseline score of a passage with no matches. The score is
        independent of other rows and columns, so identical texts get identical scores.
        """
        return text_column(self._scores, text, "double")

    def _scores(self, texts: pa.Array) -> pa.Array:
        passages, offsets = split_passages(texts)
        words = split_normalised_words(passages)
        vote_masks, _ = self.voters.vote(passages, words, offsets)
        votes = self.voters.unpack(vote_masks).repeat(np.diff(offsets), axis=0)
        rows, columns = _features(votes, words, self.cues)
        logits = np.bincount(rows, self.weights[columns])
        return pa.array(sigmoid(np.maximum.reduceat(logits, offsets[:-1])))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 20_000,
    examples_per_class: int = 5_000,
    lexicons: Mapping[str, str] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
) -> ToxicityModel:
    """Fit a model on the ``text`` of ``docs`` and the 0/1 ``toxic`` column of ``labels``.

    ``doc_id`` is only the join key, and other columns are ignored. At most ``max_labels`` labels
    are used. The label model is fitted on the votes of every document, and the classifier on at
    most ``examples_per_class`` distinct passages each from likely toxic and likely clean documents.

    Labels with a null value or id are ignored, and duplicate ids take the maximum label. With no
    labels, only the supplied lexicons and patterns vote. With no documents, nothing is learned and
    every text scores 0.5.
    """
    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = doc_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    doc_labels = broadcast(bounded_sample(doc_labels, max_labels))
    joined = (
        docs.select("doc_id", "text")
        .join(doc_labels, "doc_id", "left")
        .select("text", "toxic")
    )

    lfs = build_labelling_functions(
        joined.filter("toxic IS NOT NULL"), lexicons, patterns
    )
    doc_votes = materialize(
        map_texts(
            joined,
            lambda texts, rows: _compute_votes(texts, lfs).append_column(
                "toxic", rows["toxic"]
            ),
            "ballot long, passage string, toxic boolean",
        ),
        "toxicity-votes",
    )
    label = coalesce(col("toxic").cast("double"), lit(np.nan)).alias("label")
    vote_counts = doc_votes.groupBy("ballot", label).count().toArrow()
    vote_counts = vote_counts.sort_by([("ballot", "ascending"), ("label", "ascending")])
    vote_masks = vote_counts["ballot"].to_numpy()
    label_model = fit_label_model(
        lfs.unpack(vote_masks),
        vote_counts["count"].to_numpy(),
        vote_counts["label"].to_numpy(),
    )

    likely_toxic = col("ballot").isin(
        vote_masks[label_model.posterior(lfs.unpack(vote_masks)) >= 0.5].tolist()
    )
    examples = doc_votes.select("ballot", "passage", likely_toxic.alias("likely"))
    examples = bounded_sample(examples, examples_per_class, "likely").toArrow()
    examples = examples.sort_by([("ballot", "ascending"), ("passage", "ascending")])
    votes = lfs.unpack(examples["ballot"].to_numpy())
    words = split_normalised_words(examples["passage"].combine_chunks())
    terms, weights = _fit_classifier(votes, words, label_model.posterior(votes))
    return ToxicityModel(lfs, label_model, terms, weights)


def split_passages(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at the first whitespace after every ``_PASSAGE_BYTES`` bytes.

    Returns the passages and each text's offset into them. Every text has at least one passage,
    and concatenating its passages reproduces the text.
    """
    content, byte_offsets = ragged.from_binary(texts, np.uint8)
    counts = np.diff(byte_offsets) // _PASSAGE_BYTES + 1
    offsets = ragged.lengths_to_offsets(counts)
    passage_indices = ragged.concat_ranges(np.zeros(len(texts), int), counts)
    target_starts = byte_offsets[:-1].repeat(counts) + passage_indices * _PASSAGE_BYTES
    whitespace = np.append(np.flatnonzero(content <= ord(" ")), len(content))
    bounds = np.minimum(
        whitespace[np.searchsorted(whitespace, target_starts)],
        byte_offsets[1:].repeat(counts),
    )
    bounds = np.append(
        np.where(passage_indices == 0, target_starts, bounds), len(content)
    )
    return ragged.as_binary(content, bounds).view(pa.string()), offsets


def _compute_votes(texts: pa.Array, lfs: LabellingFunctions) -> pa.Table:
    """Return each text's vote bitmask and its passage with the most votes (the first on a tie)."""
    passages, offsets = split_passages(texts)
    vote_masks, top_indices = lfs.vote(
        passages, split_normalised_words(passages), offsets
    )
    # Truncate training examples, since a passage without whitespace can be arbitrarily long.
    examples = pc.utf8_slice_codeunits(
        passages.take(top_indices), 0, 4 * _PASSAGE_BYTES
    )
    return pa.table({"ballot": vote_masks, "passage": examples})


def _features(
    votes: np.ndarray, words: TokenizedTexts, terms: dict[str, pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the passages' binary feature matrix as sparse (COO) row and column indices."""
    base_features = np.column_stack([np.ones(len(votes), bool), votes])
    rows, columns = np.nonzero(base_features)
    packed_coords = [rows << 32 | columns]
    column_offset = base_features.shape[1]
    for view, view_terms in terms.items():
        term_indices = (
            pc.index_in(slice_words(words.vocabulary, view), view_terms)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero((term_indices >= 0)[words.codes])
        rows = np.searchsorted(words.offsets, hits, side="right") - 1
        packed_coords.append(
            np.unique(rows << 32 | column_offset + term_indices[words.codes[hits]])
        )
        column_offset += len(view_terms)
    return np.divmod(np.concatenate(packed_coords), 1 << 32)


def _fit_classifier(
    votes: np.ndarray, words: TokenizedTexts, targets: np.ndarray
) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Fit an elastic-net logistic regression with proximal RMSProp and drop zero-weight terms.

    All weights except the intercept are non-negative, so benign words cannot offset toxic ones.
    """
    terms = {}
    for view in WORD_SLICES:
        counts = slice_words(words.vocabulary, view).take(words.codes).value_counts()
        # Skip terms that are too rare to overcome the L1 penalty.
        terms[view] = counts.field("values").filter(
            pc.greater(counts.field("counts"), _SPARSITY)
        )
    rows, columns = _features(votes, words, terms)

    group_sizes = [1 + votes.shape[1], *map(len, terms.values())]
    l1_penalty = np.where(np.arange(sum(group_sizes)) < group_sizes[0], 0, _SPARSITY)
    weights = np.zeros(sum(group_sizes))
    squared_grads = np.ones(sum(group_sizes))
    for _ in range(_TRAINING_STEPS):
        errors = sigmoid(np.bincount(rows, weights[columns], len(targets))) - targets
        gradient = (
            np.bincount(columns, errors[rows], len(weights)) + _SHRINKAGE * weights
        )
        squared_grads = 0.95 * squared_grads + gradient**2 + 1
        learning_rates = 1 / np.sqrt(squared_grads)
        weights -= learning_rates * gradient
        weights[1:] = np.maximum(weights - learning_rates * l1_penalty, 0)[1:]

    base_weights, *view_weights = np.split(weights, np.cumsum(group_sizes)[:-1])
    selected_terms = {
        view: terms[view].filter(w != 0) for view, w in zip(terms, view_weights)
    }
    return selected_terms, np.concatenate(
        [base_weights, *(w[w != 0] for w in view_weights)]
    )
