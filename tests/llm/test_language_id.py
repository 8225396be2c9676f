import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from cartlens.llm import queries
from cartlens.llm.language_id import fit_languages
from cartlens.llm.tables import read_corpus_table
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support import make_df, tuples

DOC_SCHEMA = "text string, lang string, terms string, score string"
# Transliteration table that gives a synthetic language a second script.
LATIN_TO_CYRILLIC = str.maketrans("kaiutornmsh", "каиуторнмсх")


def collect_predictions(spark, model, texts):
    df = make_df(spark, enumerate(texts), "lang int, text string")
    return [
        prediction
        for _, prediction in sorted(tuples(df.select("lang", model.predict("text"))))
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_handles_multiple_scripts_noisy_labels_unknown_languages_and_edge_cases(
    spark, rng
):
    docs = [
        (generate_text(rng, rng.choice([2, 10, 200]), lang), lang)
        for lang in ("ka", "ol") * 90
    ]
    docs += [
        (generate_text(rng, 100).translate(LATIN_TO_CYRILLIC), "ka") for _ in range(30)
    ]
    docs += [(generate_text(rng, 200, "ka"), "ol") for _ in range(12)]
    docs += [
        (generate_text(rng, 100, "lu"), None),
        (None, "xx"),
        ("123", "xx"),
        *docs[:3] * 50,
    ]
    model = fit_languages(make_df(spark, docs, DOC_SCHEMA))

    known_docs = [
        (generate_text(rng, n_words, lang), lang)
        for lang in ("ka", "ol")
        for n_words in (2, 200, 90_000)
    ]
    known_docs.append(
        (generate_text(rng, 50).translate(LATIN_TO_CYRILLIC).upper(), "ka")
    )
    known_docs.append(
        (f"{generate_text(rng, 300, 'ka')} {generate_text(rng, 9_000, 'ol')}", "ol")
    )
    predictions = collect_predictions(spark, model, [text for text, _ in known_docs])
    assert [(row.lang, row.rejected) for row in predictions] == [
        (lang, False) for _, lang in known_docs
    ]

    unknown_texts = [
        generate_text(rng, 200, "lu"),
        "ελληνικά γράμματα " * 9,
        "zzzz qqqq xxxx jjjj",
    ]
    assert all(
        row.rejected and row.lang != "und"
        for row in collect_predictions(spark, model, unknown_texts)
    )

    edge_case_predictions = collect_predictions(spark, model, EDGE_CASE_TEXTS)
    assert [row.lang == "und" for row in edge_case_predictions] == [
        True,
        True,
        True,
        False,
        True,
    ] + [False] * 5
    assert edge_case_predictions[0] == ("und", 0.0, True) and all(
        0 <= row.score <= 1 for row in edge_case_predictions
    )


def test_ties_break_alphabetically_and_untrained_model_predicts_undetermined(spark):
    tied_model = fit_languages(
        make_df(spark, [("same words", "b"), ("same words", "a")], DOC_SCHEMA)
    )
    assert collect_predictions(spark, tied_model, ["same words"]) == [
        ("a", pytest.approx(1), False)
    ]
    untrained_model = fit_languages(make_df(spark, [("some words", None)], DOC_SCHEMA))
    predictions = collect_predictions(
        spark, untrained_model, ["some words", "123", None]
    )
    assert predictions == [("und", 0.0, False), ("und", 0.0, True), ("und", 0.0, True)]


def test_held_out_accuracy(spark, sample_dir):
    predictions = queries.document_languages(spark, sample_dir).filter("held_out")
    joined = predictions.join(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id"
    )
    accuracy_expr = avg(
        ((col("lang") == col("lang_pred")) & ~col("rejected")).cast("int")
    )
    count, accuracy = joined.agg(F.count("*"), accuracy_expr).first()
    assert 150 < count < 250 and accuracy > 0.98
