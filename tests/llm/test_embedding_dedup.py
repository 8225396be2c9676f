import math

import numpy as np
import pytest

from cartlens.llm import queries
from cartlens.llm.embedding_dedup import (
    near_duplicate_vectors,
    candidate_pairs,
    quantise,
    unit_vectors,
)
from cartlens.llm.tables import read_corpus_table
from cartlens.plain_sql import build_statement
from tests.llm.corpus import run_corpus_sql, write_corpus
from tests.support import assert_same_rows, make_df, tuples


def make_clustered_vectors(count, dimensions=16):
    """Generate vectors around a few centroids, with many cosine similarities just above and below 0.98."""
    normal = np.random.default_rng(1).standard_normal
    return normal((8, dimensions))[np.arange(count) % 8] + 0.17 * normal(
        (count, dimensions)
    )


@pytest.mark.parametrize("dimensions", [1, 16, 1_100])
def test_candidate_pairs_have_full_recall_and_exclude_dissimilar_vectors(dimensions):
    normalised = unit_vectors(
        make_clustered_vectors(200, dimensions) * 10.0 ** np.arange(-100, 100)[:, None]
    )
    similarities = np.triu(normalised @ normalised.T, 1)
    is_candidate = np.zeros_like(similarities, bool)
    for left, right in candidate_pairs(quantise(normalised), len(normalised), 0.97):
        is_candidate[left, right] = True
    assert is_candidate[similarities >= 0.97].all() and is_candidate.any()
    assert similarities[is_candidate].min() > 0.94


@pytest.mark.usefixtures("as_on_a_cluster")
def test_tiled_comparison_matches_brute_force(spark, tmp_path):
    vectors = make_clustered_vectors(400).tolist()
    vectors += [vectors[0]] * 200
    rows = [(1_000 - n, vector, n % 5 // 4) for n, vector in enumerate(vectors)]
    data_dir = write_corpus(tmp_path, embeddings=rows)
    actual_df = near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), tile_rows=70
    )
    expected = run_corpus_sql(data_dir, build_statement("cosine_classes"))
    assert_same_rows(tuples(actual_df), expected)
    assert 16 < sum(kept for *_, kept in expected) < 300


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, "a", 0) for n, vector in enumerate(invalid_vectors * 2, 100)]
    rows += [
        (1, [1.0, 0.0], "a", 0),
        (1, [1.0, 0.0], "a", 0),
        (1, None, "b", 0),
        (2, [3e38, 1e30], "a", 0),
        (3, [1e-44, 0.0], "a", 0),
        (4, [1.0, 0.0, 0.0], "a", 0),
        (5, [1.0, 0.0], None, 0),
        (6, [1.0, 0.0], None, 0),
        (7, [-1.0, 0.0], "a", 0),
        (8, [1.0, 0.0], "b", 0),
        (None, [1.0, 0.0], "a", 0),
    ]
    vectors_df = make_df(
        spark, rows, "vec_id int, embedding array<float>, label string, digest int"
    )
    duplicates = [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)]
    singletons = [(n, 0, n, True) for n in [*range(4, 9), *range(100, 112)]]
    assert_same_rows(
        tuples(near_duplicate_vectors(vectors_df)), duplicates + singletons
    )


def test_query_matches_reference_sql(spark, sample_dir):
    actual = tuples(queries.embedding_duplicates(spark, sample_dir))
    assert_same_rows(
        actual, run_corpus_sql(sample_dir, build_statement("cosine_classes"))
    )
