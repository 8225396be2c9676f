"""Task-level file I/O for formats that Spark has no writer for.

Each task attempt writes uniquely named files and returns their names as rows. Spark writes these
rows to a manifest, committing one attempt per task. Readers only open files listed in the manifest,
so they never see partial output or orphaned files from a lost executor.
"""

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from cartlens.sources import filesystem


def unique_name() -> str:
    """Return a file name that is unique across calls, tasks and attempts."""
    return f"shard-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"


def create(path: str) -> pa.NativeFile:
    """Create a file on a shared mount or an Arrow-supported filesystem such as HDFS or S3."""
    arrow_fs, fs_path = _resolve_filesystem(path)
    arrow_fs.create_dir(fs_path.rpartition("/")[0])
    return arrow_fs.open_output_stream(fs_path, compression=None, buffer_size=1 << 20)


def open_mapped(path: str) -> pa.NativeFile:
    """Open a file for random access, using mmap on a mount and range reads on remote storage."""
    arrow_fs, fs_path = _resolve_filesystem(path)
    return arrow_fs.open_input_file(fs_path)


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Qualify ``folder`` with the scheme Spark would use, so tasks resolve the same location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return path.getFileSystem(hadoop_conf).makeQualified(path).toString()


def require_unpublished(spark: SparkSession, folder: str) -> str:
    """Return the qualified output path, raising ``FileExistsError`` if it is already published."""
    if filesystem.list_names(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder}/manifest already exists")
    return _qualify_path(spark, folder)


def write_manifest(files: DataFrame, folder: str) -> None:
    """Publish ``files``, identified by ``name``, by writing an unpublished folder's manifest."""
    # Use append mode because a failed job leaves an empty manifest directory behind.
    files.write.mode("append").parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of ``folder`` and add each published file's qualified ``path``."""
    files = spark.read.parquet(f"{folder}/manifest")
    return files.withColumn(
        "path", concat(lit(f"{_qualify_path(spark, folder)}/"), "name")
    )


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition by file path, since Spark would otherwise process the small list in one task."""
    return files.repartitionByRange(max(files.count(), 1), "path")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, location = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{location}" if scheme == "s3a" else path)
