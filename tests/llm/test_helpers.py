"""Tests for shared corpus helpers: tokenization, slicing, sampling, key filters and connected components."""

import re

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from cartlens.llm import classes, queries
from cartlens.llm.joins import KeyFilter
from cartlens.llm.sampling import bounded_sample
from cartlens.llm.tasks import slice_by_size
from cartlens.llm.words import ngram_hashes, split_normalised_words, split_words
from tests import by_hand
from tests.support import make_df, tuples

TEXTS = st.lists(
    st.text("abAB1 \t\n\v\0,.é\N{NO-BREAK SPACE}É—日", max_size=20), min_size=1
)


def decode_words(words):
    tokens = words.vocabulary.take(words.codes).to_pylist()
    return [tokens[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])]


@given(TEXTS)
def test_word_splitting_matches_regex(texts):
    sliced = pa.array(["before", *texts, "after"])[1:-1]
    assert decode_words(split_words(sliced)) == [
        re.findall(r"[^ \t-\r]+", text) for text in texts
    ]
    normalised = [
        regex.findall(r"日|(?:(?!日)[\p{L}\p{N}])+", text.lower()) for text in texts
    ]
    assert decode_words(split_normalised_words(sliced)) == normalised


@given(TEXTS)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts):
    words = split_words(pa.array(texts))
    hashes, offsets = ngram_hashes(words.hashes(), words.offsets, 3)
    ngrams = [
        [
            tuple(tokens[start : start + 3])
            for start in range(max(len(tokens) - 2, bool(tokens)))
        ]
        for tokens in decode_words(words)
    ]
    assert np.diff(offsets).tolist() == [len(doc_ngrams) for doc_ngrams in ngrams]
    all_ngrams = sum(ngrams, [])
    assert len(set(zip(all_ngrams, hashes))) == len(set(all_ngrams)) == len(set(hashes))


def test_slice_by_size_bounds_slices_without_splitting_rows():
    bounds = [
        (chunk.start, chunk.stop)
        for chunk in slice_by_size(pa.array([4, 6, None, 25, 0, 9, 2]), 10)
    ]
    assert bounds == [(0, 3), (3, 4), (4, 6), (6, 7)]


def test_sample_is_bounded_distinct_and_independent_of_partitioning(spark):
    df = spark.range(3_000).selectExpr(
        "id % 1000 AS n", "nullif(id % 1000 % 3, 2) AS kind"
    )
    first, second = (
        tuples(bounded_sample(df.repartition(n), 40, "kind")) for n in (1, 5)
    )
    assert sorted(first) == sorted(set(second))
    assert sorted(kind for _, kind in first) == [0] * 40 + [1] * 40
    with pytest.raises(ValueError, match="more than"):
        bounded_sample(df, 1, "n")


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(20_000).select(xxhash64("id"))
    matched_indices = KeyFilter(hashes.filter("id < 5000")).passing(
        hashes.toArrow()[0].to_numpy()
    )
    assert matched_indices[:5_000].tolist() == list(range(5_000))
    assert len(matched_indices) < 5_010


@pytest.mark.usefixtures("as_on_a_cluster")
def test_connected_components_on_chain_star_and_random_graphs(spark, rng):
    shuffled = rng.sample(range(1_000, 1_500), 500)
    edges = [(n, n + 1) for n in range(-200, 200)] + list(zip(shuffled, shuffled[1:]))
    edges += [(2_999, n) for n in range(2_000, 2_999)]
    edges += [
        (rng.randrange(5_000, 6_000), rng.randrange(5_000, 6_000)) for _ in range(500)
    ]
    edges_df = make_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, parent long"
    )
    expected = [
        (n, min(component))
        for component in by_hand.groups(edges)
        for n in component - {min(component)}
    ]
    assert sorted(tuples(classes.connected_components(edges_df))) == sorted(expected)


def test_node_has_single_parent_when_edges_span_batches(monkeypatch):
    monkeypatch.setattr(classes, "_EDGES_AT_ONCE", 2)
    batches = [
        pa.record_batch({"node": [9, 9], "parent": parents})
        for parents in ([5, 6], [1, 2])
    ]
    contracted = pa.Table.from_batches(classes._contract_partition(iter(batches)))
    edges = list(zip(*contracted.to_pydict().values()))
    assert by_hand.groups(edges) == {frozenset([1, 2, 5, 6, 9])}
    assert [parent for node, parent in edges if node == 9] == [1]


@pytest.mark.parametrize(
    "name",
    """embedding_duplicates url_verdicts page_main_text shingle_duplicates toxicity_scores
    document_languages stored_token_ids benchmark_contamination bpe_round_trip
    archived_captures""".split(),
)
def test_queries_return_no_rows_for_empty_tables(spark, empty_corpus, name):
    assert tuples(getattr(queries, name)(spark, empty_corpus)) == []
