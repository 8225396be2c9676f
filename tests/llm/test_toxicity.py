"""Tests for toxicity scoring. Insults are either invented or appear only in synthetic sentences."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from cartlens.llm import queries
from cartlens.llm.label_model import fit_label_model
from cartlens.llm.toxicity import TOXICITY_THRESHOLD, split_passages, fit_toxicity
from cartlens.llm.voters import PATTERNS, LabellingFunctions, mine_toxic_terms
from cartlens.llm.words import split_normalised_words
from tests import by_hand
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    generate_text,
    write_corpus,
)
from tests.support import make_df, tuples

DOCS = "doc_id int, text string, toxic string, score string"
LABELS = "doc_id int, toxic int"


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    np_rng = np.random.default_rng(0)
    y_true = np_rng.random(100_000) < 0.2
    vote_rates = np.array([[0.02, 0.05, 0.01, 0.2, 0.15], [0.7, 0.6, 0.4, 0.2, 0.5]])
    votes = np_rng.random((len(y_true), 5)) < vote_rates[y_true.astype(int)]
    votes = np.column_stack([votes, votes[:, 4] ^ (np_rng.random(len(y_true)) < 0.01)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))

    assert model.accuracy == pytest.approx(
        [y_true[fired].mean() for fired in votes.T], abs=0.08
    )
    assert model.correlation[4, 5] > 0.9 > 0.2 > abs(model.correlation[0, 1])
    assert model.parents[5] == 4 or model.parents[4] == 5
    p_correlated, p_independent = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0]], bool)
    )
    assert p_correlated < 0.3 < 0.9 < p_independent


def test_passages_concatenate_to_original_texts(rng):
    texts = [generate_text(rng, 500, "lu"), *EDGE_CASE_TEXTS[1:], ""]
    passages, offsets = split_passages(pa.array(texts))
    parts = passages.to_pylist()
    assert [
        "".join(parts[start:stop]) for start, stop in zip(offsets, offsets[1:])
    ] == texts
    assert offsets[1] > 10 and all(
        part.startswith(" ") for part in parts[1 : offsets[1]] if part
    )


def test_phrase_matches_regardless_of_passage_boundaries():
    texts = [
        f"{'a ' * n_words}nobody likes {pronoun}"
        for n_words in range(400)
        for pronoun in ("you", "it")
    ]
    labelling_functions, (passages, offsets) = LabellingFunctions(
        {}, PATTERNS
    ), split_passages(pa.array(texts))
    vote_masks, most_toxic_indices = labelling_functions.vote(
        passages, split_normalised_words(passages), offsets
    )
    assert (
        vote_masks.tolist()
        == [1 << labelling_functions.names.index("dismissal"), 0] * 400
    )
    assert passages[most_toxic_indices[-2]].as_py().endswith("nobody likes you")


def test_term_mining_ignores_benign_words_in_duplicated_toxic_text(spark, rng):
    rows = [
        (f"{generate_text(rng, 30)} zorgle {generate_text(rng, 30)}", True)
        for _ in range(20)
    ]
    rows += [("the harmless teapot zorgle", True)] * 300
    rows += [(generate_text(rng, 60), False) for _ in range(200)]
    assert mine_toxic_terms(make_df(spark, rows, "text string, toxic boolean"))[
        "word"
    ] == ["zorgle"]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_learns_new_insults_and_detects_them_at_any_position(spark, rng):
    def generate_toxic_text():
        return " ".join(
            f"{generate_text(rng, 40)} zorg{generate_text(rng, 1)}"
            for _ in range(rng.randint(1, 4))
        )

    docs = [
        (n, generate_text(rng, 150) if n % 6 else generate_toxic_text())
        for n in range(600)
    ]
    docs += [(None, text) for text in EDGE_CASE_TEXTS] + docs[:5]
    labels = [(n, int(n % 6 == 0)) for n in range(250)] + [
        (0, 0),
        (None, 1),
        (301, None),
        (999, 1),
    ]
    model = fit_toxicity(make_df(spark, docs, DOCS), make_df(spark, labels, LABELS))

    long_text = generate_text(rng, 60_000)
    toxic = [
        generate_toxic_text(),
        generate_toxic_text().upper(),
        f"{long_text} {generate_toxic_text()} {generate_toxic_text()}",
    ]
    test_df = make_df(
        spark, enumerate([*toxic, long_text, long_text, *EDGE_CASE_TEXTS]), DOCS
    )
    scores = [
        score
        for _, score in sorted(tuples(test_df.select("doc_id", model.score("text"))))
    ]
    assert min(scores[:3]) >= TOXICITY_THRESHOLD > 0.3 > max(scores[3:])
    assert scores[3] == scores[4] and scores[5] == scores[6] > 0


def test_default_lexicons_detect_toxicity_without_labels(spark, rng):
    insults = "idiot moron loser clown pathetic worthless scum trash".split()
    docs = [
        (n, " ".join([generate_text(rng, 80), *rng.sample(insults, 0 if n % 8 else 3)]))
        for n in range(400)
    ]
    docs = make_df(spark, docs, DOCS)
    score = fit_toxicity(docs, make_df(spark, [], LABELS)).score("text")
    flagged = tuples(docs.filter(score >= TOXICITY_THRESHOLD).select("doc_id"))
    assert sorted(flagged) == [(n,) for n in range(0, 400, 8)]


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    result = queries.toxicity_scores(spark, sample_dir)
    assert result.filter(
        col("predicted") != (col("score") >= 0.7).cast("int")
    ).isEmpty()
    scores = dict(tuples(result.filter("held_out").select("doc_id", "score")))
    labels = run_corpus_sql(sample_dir, "FROM labels")
    scores_and_labels = [
        (scores[doc_id], toxic == 1) for doc_id, _, toxic in labels if doc_id in scores
    ]
    # Two of the 18 documents labelled toxic are garbled and contain no abusive words.
    assert by_hand.area_under_curve(*zip(*scores_and_labels)) > 0.93
    assert (
        np.mean([(score >= 0.7) == toxic for score, toxic in scores_and_labels]) > 0.97
    )

    flipped_labels = [
        (doc_id, 0, toxic ^ (doc_id in scores)) for doc_id, _, toxic in labels
    ]
    docs = run_corpus_sql(
        sample_dir, "SELECT doc_id, text FROM documents ORDER BY text"
    )
    rescored = queries.toxicity_scores(
        spark, write_corpus(tmp_path, documents=docs, labels=flipped_labels)
    )
    assert dict(
        tuples(rescored.filter("held_out").select("doc_id", "score"))
    ) == pytest.approx(scores)
