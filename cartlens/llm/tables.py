"""Corpus tables, each stored as a ``<name>.parquet`` file or directory in the data directory.

- ``documents``: ``doc_id``, ``text`` and, if known, ``lang``
- ``labels``: ``doc_id`` and 0/1 ``quality`` and ``toxic`` labels for a subset of the documents
- ``benchmark``: ``item_id`` and ``text`` of items that must not appear in training data
- ``pages``: ``page_id``, ``url`` and ``html``
- ``embeddings``: ``vec_id``, ``embedding`` and cluster ``label``
"""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its stored schema, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
