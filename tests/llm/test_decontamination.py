import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartlens.llm import queries
from cartlens.llm.decontamination import find_contamination, smith_waterman
from tests.llm.corpus import EDGE_CASE_TEXTS, run_corpus_sql, edited, generate_text
from tests.support import make_df, tuples

DOC_SCHEMA = "doc_id int, text string, item_id int, seed int"
ITEM_SCHEMA = "item_id int, text string, words int"
SEQUENCES = st.lists(st.integers(0, 3), max_size=25)


@given(SEQUENCES, SEQUENCES)
def test_smith_waterman_matches_naive_implementation(first, second):
    scores = np.zeros((len(first) + 1, len(second) + 1), int)
    for i, j in np.ndindex(len(first), len(second)):
        diagonal = scores[i, j] + (2 if first[i] == second[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    assert smith_waterman(np.array(first), np.array(second)) == scores.max()


@given(SEQUENCES, SEQUENCES)
def test_zero_reward_matches_do_not_change_score(first, second):
    rewards = np.array(first, int) % 2 * 2
    scores = np.zeros((len(first) + 1, len(second) + 1), int)
    for i, j in np.ndindex(len(first), len(second)):
        diagonal = scores[i, j] + (rewards[i] if first[i] == second[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    assert smith_waterman(np.array(first), np.array(second), rewards) == scores.max()


@pytest.mark.usefixtures("as_on_a_cluster")
def test_detects_injected_copies_without_false_positives(spark, rng):
    template = "read the following question with care and then choose the one best answer below"
    items = [generate_text(rng, 40) for _ in range(20)] + [generate_text(rng, 2_000)]
    items += [f"{template} {generate_text(rng, 20)}" for _ in range(12)]
    words = [item.split() for item in items]
    copies = {
        0: items[0],
        1: ",\n".join(words[1]).upper(),
        2: edited(rng, items[2], 8),
        3: " ".join(word for n, word in enumerate(words[3]) if n % 5),
        4: " ".join(
            word if n % 4 else f"{word} indeed" for n, word in enumerate(words[4])
        ),
        5: " ".join(words[5][20:] + words[5][:20]),
        20: " ".join(words[20][900:930]),
        25: items[25],
    }
    contaminated = [
        (item, f"{generate_text(rng, 300)} {text} {generate_text(rng, 9)}")
        for item, text in copies.items()
    ]
    contaminated += [
        (6, f"{generate_text(rng, prefix_length)} {items[6]}")
        for prefix_length in [*range(80, 140, 5), 80_000]
    ]
    contaminated += [(7, items[7])] * 700
    clean = [
        " ".join(words[8][:7]),
        " ".join(sorted(words[9])),
        f"{template} {generate_text(rng, 30)}",
    ]
    clean += [generate_text(rng, 80_000), *EDGE_CASE_TEXTS]

    docs = make_df(
        spark, enumerate([text for _, text in contaminated] + clean), DOC_SCHEMA
    ).repartition(3)
    actual = sorted(
        tuples(find_contamination(docs, make_df(spark, enumerate(items), ITEM_SCHEMA)))
    )
    assert [row[1:3] for row in actual[: len(contaminated)]] == [
        (True, item) for item, _ in contaminated
    ]
    assert [row[1:] for row in actual[len(contaminated) :]] == [
        (False, None, 0.0)
    ] * len(clean)
    assert {row[3] for row in actual if row[2] in (0, 1, 6, 7)} == {1.0}
    assert actual[3][3] == pytest.approx((2 * 32 - 7) / 80)


@pytest.fixture(scope="module")
def close_calls(spark):
    """Return contamination results for easily misclassified documents, keyed by case name."""
    rng = random.Random(11)
    template = "read the following question with care and then choose the one best answer below"
    long, medium, short = (
        generate_text(rng, num_words).split() for num_words in (2_000, 60, 7)
    )
    questions = [generate_text(rng, 12).split() for _ in range(12)]
    items = [long, medium, short, *([template, *question] for question in questions)]
    docs = {
        "long copy": [generate_text(rng, 500), *long, generate_text(rng, 500)],
        "two excerpts": [*long[:900], generate_text(rng, 3_000), *long[1_000:1_600]],
        "copy and near miss": [*medium[:20], generate_text(rng, 30), *short[:6]],
        "template and a start": [template, *questions[0][:4], generate_text(rng, 30)],
        "template and edited question": [
            template,
            edited(rng, " ".join(questions[1]), 1),
        ],
        "question alone": [
            generate_text(rng, 30),
            *questions[2],
            generate_text(rng, 30),
        ],
    }
    contamination_df = find_contamination(
        make_df(spark, enumerate(map(" ".join, docs.values())), DOC_SCHEMA),
        make_df(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA),
    )
    return {name: row[1:] for name, row in zip(docs, sorted(tuples(contamination_df)))}


def test_aligns_full_length_of_copy(close_calls):
    assert close_calls["long copy"] == (True, 0, 1.0)
    assert close_calls["two excerpts"] == (True, 0, 0.45)


def test_reports_copied_item_instead_of_near_miss(close_calls):
    assert close_calls["copy and near miss"] == (True, 1, pytest.approx(1 / 3))


def test_matches_on_item_content_not_template(close_calls):
    assert close_calls["template and a start"] == (False, None, 0.0)
    assert close_calls["template and edited question"][:2] == (True, 4)


def test_detects_question_without_template(close_calls):
    assert close_calls["question alone"] == (True, 5, pytest.approx(12 / 26))


@pytest.fixture(scope="module", params=[9, 60])
def shared_content(request, spark):
    """Return contamination results for text shared by ``request.param`` items, keyed by case name."""
    rng = random.Random(13)
    template = "read the following question with care and then choose the one best answer below"
    passage, long_passage, body, short_body, math_problem = (
        generate_text(rng, n).split() for n in (150, 700, 40, 20, 36)
    )
    questions = [generate_text(rng, 12) for _ in range(request.param)]

    def make_variant(words, positions, number):
        return [
            str(number) if position in positions else word
            for position, word in enumerate(words)
        ]

    items = {}
    for n, question in enumerate(questions):
        items[n] = [*passage, question]
        items[100 + n] = [
            template,
            *long_passage,
            generate_text(rng, 9 if n == 3 else 12),
        ]
        items[200 + n] = make_variant(body, [20], n)
        items[300 + n] = make_variant(short_body, [10], n)
        items[400 + n] = make_variant(math_problem, range(2, 36, 6), n)
        items[500 + n] = [template, generate_text(rng, 12)]
    docs = {
        "passage": passage,
        "excerpt": passage[60:80],
        "edited passage": make_variant(passage, range(5, 150, 10), 999),
        "passage and question": items[5],
        "long passage": long_passage,
        "long item": items[107],
        "question": [questions[6]],
        "known variant": items[204],
        "new variant": make_variant(body, [20], 999),
        "new brief variant": make_variant(short_body, [10], 999),
        "new numbers": make_variant(math_problem, range(2, 36, 6), 999),
        "template": [template],
        "few words": passage[60:67],
    }
    texts = [
        " ".join([generate_text(rng, 200, "ol"), *doc, generate_text(rng, 30, "ol")])
        for doc in docs.values()
    ]
    contamination_df = find_contamination(
        make_df(spark, enumerate(texts), DOC_SCHEMA),
        make_df(
            spark, [(n, " ".join(words)) for n, words in items.items()], ITEM_SCHEMA
        ),
    )
    return {name: row[1:] for name, row in zip(docs, sorted(tuples(contamination_df)))}


def test_detects_shared_passage_regardless_of_item_count(shared_content):
    assert shared_content["passage"] == (True, 0, pytest.approx(150 / 162))
    assert shared_content["excerpt"] == (True, 0, pytest.approx(20 / 162))
    assert shared_content["edited passage"] == (
        True,
        0,
        pytest.approx((135 - 15 / 2) / 162),
    )
    assert shared_content["few words"] == (False, None, 0.0)


def test_reports_best_matching_item_for_shared_passage(shared_content):
    assert shared_content["passage and question"] == (True, 5, 1.0)
    assert shared_content["question"] == (True, 6, pytest.approx(12 / 162))
    assert shared_content["long item"] == (True, 107, 1.0)
    assert shared_content["long passage"] == (True, 103, pytest.approx(700 / 723))


def test_detects_variants_with_different_numbers(shared_content):
    assert shared_content["known variant"] == (True, 204, 1.0)
    assert shared_content["new variant"] == (True, 200, pytest.approx(38.5 / 40))
    assert shared_content["new brief variant"] == (True, 300, pytest.approx(18.5 / 20))
    assert shared_content["new numbers"] == (True, 400, pytest.approx(27 / 36))


def test_template_preceding_shared_passage_is_not_flagged(shared_content):
    assert shared_content["template"] == (False, None, 0.0)


def test_handles_edge_case_documents_and_items(spark, rng):
    item = generate_text(rng, 20)
    null_id_item = generate_text(rng, 20)
    items = [(9, item), (4, item), (4, item), (None, null_id_item)]
    items += [(1, "two words"), (2, "just three words")]
    items += [(50, text) for text in EDGE_CASE_TEXTS[:4]]
    docs = [
        (1, item),
        (1, "other"),
        (None, null_id_item),
        (2, "two words"),
        (3, "Just three words!"),
    ]
    docs = make_df(spark, [*docs, (4, None)], DOC_SCHEMA)
    contamination_df = find_contamination(docs, make_df(spark, items, ITEM_SCHEMA))
    actual = {row[0]: row[1:] for row in tuples(contamination_df)}
    assert actual == {
        1: (True, 4, 1.0),
        None: (True, None, 1.0),
        2: (False, None, 0.0),
        3: (True, 2, 1.0),
        4: (False, None, 0.0),
    }
    assert (
        find_contamination(docs, make_df(spark, [], ITEM_SCHEMA))
        .filter("NOT contaminated")
        .count()
        == 5
    )


def test_query_flags_documents_with_benchmark_ngram_overlap(spark, sample_dir):
    def extract_ngrams(text):
        words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
        return set(zip(*(words[offset:] for offset in range(8))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for _, text in run_corpus_sql(sample_dir, "FROM benchmark")
        )
    )
    docs = run_corpus_sql(sample_dir, "SELECT doc_id, text FROM documents")
    expected = {
        doc_id: bool(extract_ngrams(text) & benchmark_ngrams) for doc_id, text in docs
    }
    actual_df = queries.benchmark_contamination(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert dict(tuples(actual_df)) == expected and any(expected.values())
