"""Queries that run the corpus operators on a data directory, each as ``name(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    get,
    length,
    sha2,
    size,
)

from cartlens.llm.bpe import BytePairCodec
from cartlens.llm.captures import assemble_captures, with_originals
from cartlens.llm.decontamination import find_contamination
from cartlens.llm.embedding_dedup import near_duplicate_vectors
from cartlens.llm.jaccard_join import jaccard_classes
from cartlens.llm.language_id import fit_languages
from cartlens.llm.main_text import fit_block_labeller
from cartlens.llm.page_outcomes import page_outcomes
from cartlens.llm.tables import read_corpus_table
from cartlens.llm.token_files import read_token_files, write_token_files
from cartlens.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity
from cartlens.llm.url_filter import Rule, classify_urls
from cartlens.llm.warc import list_published_archives, read_records, write_archives
from cartlens.operators.sizing import spread
from cartlens.sources.tables import DEFAULT_AS_OF
from cartlens.sources.workspace import new_scratch_path

URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
END_OF_DOCUMENT = 1


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and cluster near-duplicate vectors (cosine similarity >= 0.98) within each label."""
    return near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to host reputation."""
    pages, docs, labels = (
        read_corpus_table(spark, data_dir, name)
        for name in ("pages", "documents", "labels")
    )
    outcomes = page_outcomes(pages, docs, labels)
    return classify_urls(pages.select("page_id", "url"), outcomes, URL_RULES).drop(
        "url"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, adverts, comments and markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    text = fit_block_labeller(pages).main_text("html")
    extracted = spread(pages).select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_classes(
        spread(read_corpus_table(spark, data_dir, "documents"))
    ).drop("n_rows")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the ``held_out`` third from training."""
    docs = spread(read_corpus_table(spark, data_dir, "documents"))
    labels = read_corpus_table(spark, data_dir, "labels")
    held_out = _fold(3) == 1
    model = fit_toxicity(docs.filter(~held_out), labels.filter(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` fifth from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _fold(5) == 0
    prediction = fit_languages(docs.filter(~held_out)).predict("text").alias("found")
    return (
        spread(docs)
        .select("doc_id", held_out.alias("held_out"), prediction)
        .select("doc_id", "held_out", "found.*")
        .withColumnRenamed("lang", "lang_pred")
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write flat token files, then read back each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "token-files")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), output_dir, END_OF_DOCUMENT
    )
    tokens = read_token_files(spark, output_dir)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the closest matching item."""
    docs = spread(read_corpus_table(spark, data_dir, "documents"))
    return find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    docs = spread(read_corpus_table(spark, data_dir, "documents"))
    round_tripped = docs.select(
        "doc_id", BytePairCodec(spark).round_trip("text").alias("coded")
    )
    token_ids = col("coded.ids")
    return round_tripped.select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        sha2(array_join(token_ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back each page's capture."""
    output_dir = new_scratch_path(spark, "archives")
    write_archives(
        spread(read_corpus_table(spark, data_dir, "pages")), output_dir, DEFAULT_AS_OF
    )
    columns = "record_id type concurrent_to refers_to fields payload_bytes payload_digest".split()
    records = read_records(list_published_archives(spark, output_dir)).select(columns)
    full_response = coalesce("original.response", "response")
    return with_originals(assemble_captures(records)).select(
        _page_id("metadata").alias("page_id"),
        full_response["payload_bytes"].alias("payload_bytes"),
        full_response["payload_digest"].alias("payload_digest"),
        col("response.type").alias("record_type"),
        _page_id("original.metadata").alias("refers_to"),
    )


def _fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def _page_id(metadata_col: str) -> Column:
    return get(metadata_col, 0)["fields"]["page-id"].cast("long")
