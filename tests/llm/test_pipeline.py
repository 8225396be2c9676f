"""Tests for the corpus pipeline. Insults appear only in synthetic sentences."""

import corpus_pipeline
from tests.llm.corpus import edited, generate_text, write_corpus
from tests.llm.test_tokens import reference_encode
from tests.support import make_df, tuples


def test_each_stage_drops_expected_rows_and_leaves_others_unchanged(
    spark, rng, tmp_path
):
    clean_texts = {
        n: generate_text(rng, rng.choice([3, 60, 300]), "ol" if n % 2 else "ka")
        for n in range(200)
    }
    clean_texts |= {200: generate_text(rng, 50_000), 201: generate_text(rng, 300)}
    benchmark_text = generate_text(rng, 30)
    expected_drops = {
        "language_id": {300: None, 301: "", 302: "1234", 303: "ελληνικά γράμματα " * 9},
        "toxicity": {
            n: f"{generate_text(rng, 50)} stupid {generate_text(rng, 50)} scum"
            for n in range(400, 425)
        },
        "near_duplicates": {
            500: clean_texts[201],
            501: edited(rng, clean_texts[201], 2),
        },
        "decontamination": {
            600: f"{generate_text(rng, 200)} {edited(rng, benchmark_text, 3)}"
        },
    }
    texts = clean_texts | {
        n: text
        for stage_drops in expected_drops.values()
        for n, text in stage_drops.items()
    }
    rows = [
        (n, text, "ol" if n % 2 and n < 200 else "ka", "kept")
        for n, text in texts.items()
    ]
    rows = [(*row[:2], None if row[0] in (0, 303) else row[2], row[3]) for row in rows]
    rows += [rows[5], (None, generate_text(rng, 40), "ka", None)]
    schema = "doc_id long, text string, lang string, kept string, rejected int, row int, ids int"
    labels = [(n, 1, int(n in expected_drops["toxicity"])) for n in texts if n % 3]
    data_dir = write_corpus(tmp_path, labels=labels, benchmark=[(0, benchmark_text)])

    docs = make_df(spark, rows, schema)
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_rows = set(tuples(docs))
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert set(tuples(docs)) == {
            row for row in input_rows if row[0] not in expected_drops[name]
        }, name
    encoded = (
        encode(spark, docs, data_dir)
        .filter("doc_id IS NOT NULL")
        .select("doc_id", "ids")
    )
    assert sorted(tuples(encoded)) == [
        (n, reference_encode(text)) for n, text in clean_texts.items()
    ]


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    result = corpus_pipeline.run(spark, empty_corpus)
    assert (
        result.columns == ["doc_id", "ids", "decoded", "n_tokens"] and result.isEmpty()
    )
