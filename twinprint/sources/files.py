"""Path utilities built on the Hadoop FileSystem API, to support any storage Spark can read."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from twinprint.errors import InputError

# Writer option that controls whether a _SUCCESS file is written on job commit.
SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, in ascending order."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``InputError`` if it does not exist."""
    if not find(spark, path):
        raise InputError(f"Input path does not exist: {path}")
    return path


def file_metadata_digest(spark: SparkSession, path: str) -> str:
    """Return a digest that changes when a file under ``path`` is added, removed or rewritten.

    Reads only file paths, sizes and modification times, and does so on the executors.
    """
    files_df = spark.read.load(
        require_path(spark, path), "binaryFile", recursiveFileLookup=True
    )
    file_hash = xxhash64("path", "length", "modificationTime")
    file_count, combined_hash = files_df.agg(count("*"), bit_xor(file_hash)).first()
    return f"{file_count}:{combined_hash}"
