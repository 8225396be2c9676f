"""Tests for byte-pair encoding and flat token files, using ``tokenizers`` as the reference."""

import hashlib
import json
import os
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from cartlens.llm import bpe, queries, token_files, vocabulary
from cartlens.llm.task_files import read_manifest
from cartlens.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_TEXTS, run_corpus_sql, generate_text
from tests.support import make_df, tuples

TOKENIZER_PATHS = [
    os.path.join(os.environ["TOKENIZER_DIR"], name)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
]
REFERENCE_TOKENIZERS = {path: Tokenizer.from_file(path) for path in TOKENIZER_PATHS}
DEFINITIONS = {
    path: vocabulary.read_tokenizer_definition(path) for path in TOKENIZER_PATHS
}
parametrize_tokenizers = pytest.mark.parametrize(
    "path", TOKENIZER_PATHS, ids=["word ends", "byte level"]
)


def reference_encode(text, path=TOKENIZER_PATHS[0]):
    return REFERENCE_TOKENIZERS[path].encode(text or "", add_special_tokens=False).ids


def reference_decode(ids, path=TOKENIZER_PATHS[0]):
    return REFERENCE_TOKENIZERS[path].decode(ids, skip_special_tokens=False)


@given(
    st.lists(st.integers(0, 2), max_size=40),
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), unique=True, max_size=25),
)
def test_merge_symbols_matches_naive_rescan(symbols, pairs):
    merges = {pair: (rank, 3 + rank % 4) for rank, pair in enumerate(pairs)}
    actual = bpe.merge_symbols(symbols, merges)
    expected = list(symbols)
    while candidates := [
        (merges[p], n) for n, p in enumerate(pairwise(expected)) if p in merges
    ]:
        (_, merged), index = min(candidates)
        expected[index : index + 2] = [merged]
    assert actual == expected


@parametrize_tokenizers
@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text() | st.text("aE' \t\n1.ßİΣ\N{COMBINING ACUTE ACCENT}\x85st"), min_size=1
    )
)
def test_encode_and_decode_match_reference_tokenizer(path, texts):
    model = bpe._model(DEFINITIONS[path])
    ids = model.encode(pa.array(texts))
    expected = [reference_encode(text, path) for text in texts]
    assert ids.to_pylist() == expected
    assert model.decode(ids).to_pylist() == [
        reference_decode(token_ids, path) for token_ids in expected
    ]
    encode, _ = token_files._library_encoder(DEFINITIONS[path])
    assert encode(pa.array(texts)).to_pylist() == expected


def test_full_cache_does_not_affect_encoding(rng, monkeypatch):
    monkeypatch.setattr(vocabulary, "_MEMO_BYTES", 2_000)
    model = bpe._model(DEFINITIONS[TOKENIZER_PATHS[0]])
    for text in (generate_text(rng, 200) for _ in range(10)):
        assert model.encode(pa.array([text]))[0].as_py() == reference_encode(text)


@parametrize_tokenizers
def test_column_functions_handle_edge_cases(spark, path):
    codec = bpe.BytePairCodec(spark, path)
    docs = make_df(
        spark, [(text,) for text in EDGE_CASE_TEXTS * 2], "ids string, decoded int"
    )
    result = docs.select(
        "ids", codec.round_trip("ids"), codec.decode(codec.encode("ids"))
    )
    for text, (ids, decoded), chained_decoded in tuples(result):
        assert ids == reference_encode(
            text, path
        ) and decoded == chained_decoded == reference_decode(ids, path)

    ids_df = make_df(
        spark, [(None,), ([],), ([70, None, -1, 10**6, 71],)], "ids array<long>"
    )
    decoded = [text for (text,) in tuples(ids_df.select(codec.decode("ids")))]
    assert decoded == ["", "", reference_decode([70, 71], path)]


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    definition = json.loads(DEFINITIONS[TOKENIZER_PATHS[0]])
    definition["model"]["byte_fallback"] = True
    (tmp_path / "other.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.BytePairCodec(spark, str(tmp_path / "other.json"))


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(("end_id", "dtype"), [(1, "<u2"), (70_000, "<u4")])
def test_shards_form_contiguous_stream_ordered_by_doc_id(
    spark, rng, tmp_path, end_id, dtype
):
    rows = [(2**40 - 7 * n, generate_text(rng, rng.randrange(30))) for n in range(200)]
    rows += [*enumerate(EDGE_CASE_TEXTS, -5), (None, "no id"), rows[0]]
    docs = make_df(spark, rows, "doc_id long, text string, start int")
    output_dir = tmp_path / "a b%"
    write_token_files(docs, str(output_dir), end_id)
    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    expected = [[*reference_encode(text), end_id] for _, text in rows]

    # An orphaned file from a failed task attempt is not listed in the manifest.
    (output_dir / "shard-000001-lost.tokens").write_bytes(b"half")
    shards = read_manifest(spark, str(output_dir)).orderBy("base").collect()
    stream = np.concatenate(
        [np.memmap(output_dir / f"{s.name}.tokens", dtype, "r") for s in shards]
    )
    assert len(shards) == 3 and stream.tolist() == sum(expected, [])

    actual = tuples(read_token_files(spark, str(output_dir)).orderBy("start"))
    starts = accumulate(map(len, expected), initial=0)
    assert actual == [
        (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, _), start, ids in zip(rows, starts, expected)
    ]


def test_shard_count_exceeds_session_partitions_for_large_corpus(spark, tmp_path):
    docs = spark.range(1_200, numPartitions=2).selectExpr(
        "id AS doc_id", "'some words' AS text"
    )
    write_token_files(docs, str(tmp_path), 1, shard_bytes=1_100)
    assert read_manifest(spark, str(tmp_path)).count() == 11
    tokens_per_doc = len(reference_encode("some words")) + 1
    starts = tuples(read_token_files(spark, str(tmp_path)).select("doc_id", "start"))
    assert sorted(starts) == [(n, n * tokens_per_doc) for n in range(1_200)]


def test_raises_on_overwrite_or_truncated_token_file(spark, tmp_path):
    docs = make_df(spark, [(1, "some words")], "doc_id long, text string")
    write_token_files(docs, str(tmp_path), 1)
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), 1)
    (shard_path,) = tmp_path.glob("*.tokens")
    shard_path.write_bytes(shard_path.read_bytes()[:-2])
    with pytest.raises(PythonException, match="smaller than requested"):
        read_token_files(spark, str(tmp_path)).collect()


def test_token_queries_match_reference_tokenizer(spark, sample_dir):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = run_corpus_sql(
        sample_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    )
    encoded = [(doc_id, reference_encode(text)) for doc_id, text in docs]
    assert sorted(tuples(queries.bpe_round_trip(spark, sample_dir))) == [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(reference_decode(ids)),
        )
        for doc_id, ids in encoded
    ]
    starts = accumulate((len(ids) + 1 for _, ids in encoded), initial=0)
    assert sorted(tuples(queries.stored_token_ids(spark, sample_dir))) == [
        (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")))
        for (doc_id, ids), start in zip(encoded, starts)
    ]
