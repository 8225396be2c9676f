"""Hadoop file system helpers for table storage: listings, small text files and renames."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def escape_glob(name: str) -> str:
    """Escape Hadoop glob characters so that ``name`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)


def list_names(
    spark: SparkSession, folder: str, pattern: str | None = None
) -> list[str]:
    """List the names directly in ``folder``, or those matching a glob; empty if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(
        spark, f"{folder}/{pattern}" if pattern else folder
    )
    if pattern:
        statuses = fs.globStatus(hadoop_path)
    else:
        statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else None
    if statuses is None:
        return []
    # Concatenate in the JVM, since fetching thousands of names one by one takes seconds.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    listing = spark._jvm.scala.collection.mutable.ArraySeq.make(paths).mkString("\n")
    return [path.rpartition("/")[2] for path in listing.splitlines()]


def input_files(rows: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file, including empty ones, without leaving the JVM."""
    spark = rows.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        rows._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    ).toDF("path")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. Raises ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def archive_existing_path(spark: SparkSession, path: str) -> None:
    """Move ``path``, if it exists, into a sibling ``_superseded`` folder. Nothing is deleted."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        relative_path = f"_superseded/{uuid.uuid4().hex}/{hadoop_path.getName()}"
        archive_path = spark._jvm.org.apache.hadoop.fs.Path(
            hadoop_path.getParent(), relative_path
        )
        if not (
            fs.mkdirs(archive_path.getParent()) and fs.rename(hadoop_path, archive_path)
        ):
            raise OSError(f"Cannot move {path} to {archive_path.toString()}")


@contextmanager
def drafting(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a hidden staging folder and move its entries into ``folder`` if the block succeeds.

    Replaced entries are archived in ``<folder>-superseded``, for the storage retention policy
    to remove. If a move fails, the earlier moves are rolled back.
    """
    fs, target_dir = _resolve_hadoop_path(spark, folder)
    make_path = spark._jvm.org.apache.hadoop.fs.Path
    write_id = uuid.uuid4().hex
    staging_dir = make_path(target_dir, f"_draft-{write_id}")
    archive_dir = make_path(target_dir.suffix("-superseded"), write_id)
    completed_moves = []

    def move(source, destination) -> None:
        if not (fs.mkdirs(destination.getParent()) and fs.rename(source, destination)):
            raise OSError(
                f"Cannot move {source.toString()} to {destination.toString()}"
            )
        completed_moves.append((source, destination))

    try:
        yield staging_dir.toString()
        for name in sorted(list_names(spark, staging_dir.toString())):
            if fs.exists(target_path := make_path(target_dir, name)):
                move(target_path, make_path(archive_dir, name))
            move(make_path(staging_dir, name), target_path)
    except BaseException:
        for source, destination in reversed(completed_moves):
            fs.rename(destination, source)
        raise
    finally:
        fs.delete(staging_dir, True)
