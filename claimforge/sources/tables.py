"""Read the intake's source tables with their declared schemas (no inference)."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from claimforge.schema import SOURCE_SCHEMAS
from claimforge.sources.files import is_dir


def table_path(base_dir: str, name: str) -> str:
    """Path of a source table stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One source table, read with its explicit schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread an under-split scan over all cores before per-row work.

    A feed stored as one large row group is read by a single task, which
    would then validate every row alone.  Only such inputs (fewer scan
    partitions than cores) are redistributed round-robin; a large feed made
    of many files is left as scanned, with no shuffle added.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_stream_table(spark: SparkSession, base_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A source table as a stream of files.

    A landing folder ``<base_dir>/<name>`` streams every file that arrives in
    it; a single ``<name>.parquet`` file is streamed through a name filter on
    its folder.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))
