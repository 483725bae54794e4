"""File-system helpers that go through Hadoop, so they work on any cluster store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def create_empty(spark: SparkSession, path: str) -> None:
    """Make a new empty file, and the folders above it where they are missing."""
    fs, p = _fs_path(spark, path)
    fs.create(p, False).close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder this run created itself (never an input or setting path)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def read_or_empty(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a dataset with its schema, or an empty frame when nothing was written."""
    if exists(spark, path):
        return spark.read.schema(schema).format(fmt).load(path).select(*schema.fieldNames())
    return spark.createDataFrame([], schema)
