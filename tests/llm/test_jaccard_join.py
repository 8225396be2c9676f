import numpy as np
import pyarrow as pa
import pytest

from cartlens.llm import jaccard_join, queries
from cartlens.llm.tables import read_corpus_table
from cartlens.plain_sql import build_statement
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    edited,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, tuples


def test_sparse_product_matches_dense_product(monkeypatch):
    monkeypatch.setattr(jaccard_join, "_CELLS_AT_ONCE", 500)
    np_rng = np.random.default_rng(0)
    weights = np_rng.integers(1, 9, 300)
    density = np_rng.random(300) ** 6
    left, right = (np_rng.random((n_rows, 300)) < density for n_rows in (90, 70))

    def to_sparse(matrix):
        columns = map(np.flatnonzero, matrix)
        return pa.array(
            [[{"column": c, "weight": weights[c]} for c in row] for row in columns]
        )

    assert (
        jaccard_join.pairwise_overlaps(to_sparse(left), to_sparse(right))
        == (left * weights) @ right.T
    ).all()


@pytest.mark.usefixtures("as_on_a_cluster")
def test_multi_block_join_matches_brute_force(spark, rng, tmp_path):
    popular, boilerplate, window_source, long_text = (
        generate_text(rng, n_words) for n_words in (150, 60, 400, 9_000)
    )
    texts = [edited(rng, popular, rng.randrange(5)) for _ in range(150)] + [
        popular
    ] * 150
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(20))}" for _ in range(80)
    ]
    texts += [
        " ".join(window_source.split()[start : start + 100])
        for start in range(0, 300, 9)
    ]
    texts += [
        long_text,
        edited(rng, long_text, 150),
        edited(rng, long_text, 300),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    data_dir = write_corpus(tmp_path, documents=enumerate(texts, -50))
    docs = read_corpus_table(spark, data_dir, "documents").repartition(3)
    result = jaccard_join.jaccard_classes(docs, block_rows=30).drop("n_rows")
    expected = run_corpus_sql(data_dir, build_statement("jaccard_classes"))
    assert_same_rows(tuples(result), expected)
    without_link_counts = jaccard_join.jaccard_classes(
        docs, block_rows=8, count_links=False
    ).drop("n_rows")
    assert_same_rows(
        tuples(without_link_counts), [(*row[:3], row[4]) for row in expected]
    )


@pytest.fixture
def products(monkeypatch):
    """Record the number of block multiplications in each pass of a join."""
    counts = []
    original_multiply = jaccard_join._multiply

    def multiply_spy(pairs, *args):
        counts.append(pairs.count())
        return original_multiply(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_multiply", multiply_spy)
    return counts


def test_templated_duplicates_collapse_to_one_row_and_preserve_link_counts(
    spark, rng, products
):
    template = generate_text(rng, 100)
    short_text = generate_text(rng, 20)
    texts = [f"{template} {number}" for number in range(2_000)]
    # These variants share 16 of their 20 shingles: enough to match the short text, but not each other.
    texts += [f"{short_text} {number} a b c" for number in range(5)] + [short_text]
    docs = make_df(spark, enumerate(texts), "doc_id long, text string")
    result = jaccard_join.jaccard_classes(docs, block_rows=10).select(
        "component_id", "n_links"
    )
    assert sorted(tuples(result)) == [(0, 1_999)] * 2_000 + [(2_000, 1)] * 5 + [
        (2_000, 5)
    ]
    assert products == [1]


def test_large_near_duplicate_clusters_need_few_block_multiplications(
    spark, rng, products
):
    originals = [generate_text(rng, 200) for _ in range(2)]
    affixes = [generate_text(rng, 6) for _ in range(40)]
    texts = [
        f"{prefix} {text} {suffix}"
        for text in originals
        for prefix in affixes
        for suffix in affixes
    ]
    docs = make_df(spark, enumerate(texts), "doc_id long, text string")
    result = jaccard_join.jaccard_classes(docs, block_rows=20, count_links=False)
    assert sorted(tuples(result.groupBy("component_id").count())) == [
        (0, 1_600),
        (1_600, 1_600),
    ]
    assert sum(products) < 2 * len(texts) / 20


def test_threshold_boundary_short_texts_and_edge_cases(spark):
    rows = [
        (1, "a b c d e f g h"),
        (2, "A  b\tc d e\nf g h i"),
        (3, "a b c d e f g h i j k"),
        (4, "É x"),
        (5, "é x"),
        (6, "é X "),
        (7, "é x é x"),
        (8, None),
        (9, " "),
        (10, "a b c d e f g h"),
        (10, "a b c d e f g h"),
        (10, "something else"),
        (None, "a b c d e f g h"),
    ]
    docs = make_df(
        spark, rows, "doc_id int, text string, size int, digest int, node int"
    )
    assert sorted(tuples(jaccard_join.jaccard_classes(docs))) == [
        (1, 4, 1, 2, True, 1),
        (2, 5, 1, 2, False, 1),
        (3, 7, 3, 0, True, 1),
        (4, 1, 4, 0, True, 1),
        (5, 1, 5, 1, True, 1),
        (6, 1, 5, 1, False, 1),
        (7, 1, 7, 0, True, 1),
        (8, 0, 8, 0, True, 1),
        (9, 0, 9, 0, True, 1),
        (10, 4, 1, 2, False, 3),
    ]


def test_shingle_duplicates_matches_reference_sql(spark, sample_dir):
    actual = tuples(queries.shingle_duplicates(spark, sample_dir))
    assert_same_rows(
        actual, run_corpus_sql(sample_dir, build_statement("jaccard_classes"))
    )
    assert not all(is_canonical for *_, is_canonical in actual)
