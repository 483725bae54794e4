"""The lake table: a Parquet dataset partitioned by policy type, then year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimforge.schema import LAKE, LAKE_PARTITIONS
from claimforge.sources.files import read_or_empty


class SchemaMismatch(ValueError):
    """A write whose columns or types differ from the table's schema."""


def schema_differences(df: DataFrame, schema: StructType = LAKE) -> list[str]:
    """Human-readable differences between a frame's columns/types and a schema."""
    have = {f.name: f.dataType for f in df.schema.fields}
    want = {f.name: f.dataType for f in schema.fields}
    problems = [f"missing column {c}" for c in want if c not in have]
    problems += [f"unexpected column {c}" for c in have if c not in want]
    problems += [f"column {c} is {have[c].simpleString()}, expected {want[c].simpleString()}"
                 for c in want if c in have and have[c] != want[c]]
    return problems


def enforce_schema(df: DataFrame, schema: StructType = LAKE) -> DataFrame:
    """Return ``df`` in the schema's column order, or raise :class:`SchemaMismatch`."""
    problems = schema_differences(df, schema)
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*schema.fieldNames())


def by_partition(df: DataFrame, *outer: str) -> DataFrame:
    """Rows dealt out by lake partition before a write, so that files follow the size of the data.

    Otherwise every task writes a small file into each partition.  Spark splits a large partition over
    several tasks and gives small ones a task together.  ``outer`` are columns that part the rows before that.
    """
    return df.hint("rebalance", *outer, *LAKE_PARTITIONS)


def write_lake(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the whole lake table at ``path``, laid out by type then year."""
    by_partition(enforce_schema(df)).write.mode("overwrite").partitionBy(*LAKE_PARTITIONS).format(fmt).save(path)


def read_lake(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The lake table with its declared schema (partition values stay text)."""
    return read_or_empty(spark, path, LAKE, fmt)


def read_lake_partition(spark: SparkSession, path: str, policy_type: str, accident_year: str,
                        fmt: str = "parquet") -> DataFrame:
    """One (policy type, year) partition; the filter prunes every other folder."""
    lake = read_lake(spark, path, fmt)
    return lake.filter((lake.policy_type == policy_type) & (lake.accident_year == accident_year))
