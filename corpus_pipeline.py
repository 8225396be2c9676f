"""From raw documents to token ids: language, toxicity, near duplicates, benchmarks, BPE.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing
``labels`` and ``benchmark``, and fits any model it needs on its input documents. The four filters
return retained rows unchanged, preserving all columns regardless of their names. Empty input
produces empty output.

Usage: ``python corpus_pipeline.py DATA_DIR OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, max_by, size, struct

from cartlens.llm.bpe import BytePairCodec
from cartlens.llm.decontamination import find_contamination
from cartlens.llm.jaccard_join import jaccard_classes
from cartlens.llm.joins import skew_safe_join
from cartlens.llm.language_id import fit_languages
from cartlens.llm.tables import read_corpus_table
from cartlens.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity
from cartlens.operators.sizing import spread
from cartlens.session import build_session
from cartlens.sources.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages in ``lang`` or contain no letters.

    Rows with a null ``lang`` are classified like any other. Duplicate rows get the same result.
    """
    return spread(docs).filter(~fit_languages(docs).predict("text")["rejected"])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic.

    Null and empty texts are retained. Duplicate rows get the same result.
    """
    docs = spread(docs)
    model = fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") < TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Rows that share an id are deduplicated to one with the longest text. Rows with a null id or
    no words are not considered duplicates and are retained.
    """
    clusters_df = jaccard_classes(spread(docs), count_links=False)
    unique_id_df = skew_safe_join(
        docs, _ids(clusters_df, "NOT kept OR n_rows > 1"), ["doc_id"], "left_anti"
    )
    duplicate_id_df = skew_safe_join(
        docs, _ids(clusters_df, "kept AND n_rows > 1"), ["doc_id"], "left_semi"
    )
    longest_row = max_by(struct("*"), struct(length("text"), "text")).alias("row")
    return unique_id_df.union(
        duplicate_id_df.groupBy("doc_id").agg(longest_row).select("row.*")
    )


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, and all rows sharing their id (null-safe)."""
    contamination_df = find_contamination(
        spread(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return skew_safe_join(
        docs, _ids(contamination_df, "contaminated"), ["doc_id"], "left_anti"
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, token ``ids``, ``decoded`` text and ``n_tokens``.

    Null or empty text produces no token ids.
    """
    encoded_df = spread(docs).select(
        "doc_id", BytePairCodec(spark).round_trip("text").alias("coded")
    )
    return encoded_df.select(
        "doc_id", "coded.*", size("coded.ids").cast("long").alias("n_tokens")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all filters and tokenize the remaining documents.

    Each filter's output is materialized as Parquet in the shared directory and read by the next
    stage, so losing an executor recomputes at most part of one stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filters, (_, encode) = STAGES
    for name, apply_filter in filters:
        docs = materialize(apply_filter(spark, docs, sf_dir), name)
    return encode(spark, docs, sf_dir)


def _ids(df: DataFrame, condition: str) -> DataFrame:
    return df.filter(condition).select("doc_id")


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
