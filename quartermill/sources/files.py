"""Helpers for listing files and creating marker files on any Hadoop-compatible file system. None of them delete data."""

import hashlib
import re

from pyspark.sql import SparkSession

from quartermill.functions.shipping import register_module_by_value

register_module_by_value(__name__)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def count_data_files(spark: SparkSession, folder: str) -> int:
    """Count the folder entries that Spark would read, excluding marker and hidden files."""
    fs, pattern = _resolve_hadoop_path(spark, f"{folder}/[^._]*")
    return len(fs.globStatus(pattern))


def touch(spark: SparkSession, path: str) -> bool:
    """Create an empty file if it does not exist, and return whether this call created it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.createNewFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, which resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def get_symbol_folder(symbol: str) -> str:
    """Return a unique relative folder for the symbol, safe for special characters and case-insensitive file systems."""
    digest = hashlib.sha256(symbol.encode()).hexdigest()
    return f"{digest[:2]}/{'-'.join([*re.findall('[A-Za-z0-9]+', symbol[:32]), digest[2:26]])}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
