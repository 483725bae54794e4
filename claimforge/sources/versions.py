"""Tables that are replaced as a whole while others read them.

Each version has a folder of its own, and Spark puts a marker file into it as the
last step of a write.  So a version is either complete or not there for a reader,
who takes the latest complete one.  Nothing is ever overwritten: a stopped write
leaves a folder without marker, and its repetition gets a new folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.sources.files import create_empty, exists, list_dirs


def complete(spark: SparkSession, root: str) -> list[str]:
    """The folders of all complete versions, in order of their numbers."""
    return [f"{root}/{name}" for name in list_dirs(spark, root) if exists(spark, f"{root}/{name}/_SUCCESS")]


def latest(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest complete version."""
    for name in reversed(list_dirs(spark, root)):
        if exists(spark, f"{root}/{name}/_SUCCESS"):
            return f"{root}/{name}"
    return None


def by_number(spark: SparkSession, root: str) -> dict[int, str]:
    """The folders of all complete versions by number; of several with one number, the last."""
    return {int(path.rpartition("/version=")[2].partition("-")[0]): path for path in complete(spark, root)}


def read_all(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all complete versions, for tables whose versions add rows; there must be one."""
    return spark.read.option("basePath", root).parquet(*complete(spark, root)).drop("version")


def write(df: DataFrame, root: str, number: int, partition_by: tuple[str, ...] = ()) -> str:
    """Write version ``number`` of the table and return its folder."""
    path = f"{root}/version={number:012d}-{uuid.uuid4().hex[:8]}"
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").partitionBy(*partition_by).parquet(path)
    return path


def write_several(df: DataFrame, root: str, number: str, numbers: list[int], partition_by: tuple[str, ...] = (),
                  sort_by: tuple[str, ...] = ()) -> None:
    """Write several versions in one job; column ``number`` tells each row's version, one of ``numbers``.

    Spark marks the root only, so every version gets its own marker once the job is done.
    """
    run = uuid.uuid4().hex[:8]
    names = {n: f"{n:012d}-{run}" for n in numbers}
    version = F.coalesce(*[F.when(F.col(number) == n, name) for n, name in names.items()])
    named = df.withColumn("version", version).drop(number).sortWithinPartitions("version", *partition_by, *sort_by)
    named.write.mode("append").partitionBy("version", *partition_by).parquet(root)
    for name in names.values():
        create_empty(df.sparkSession, f"{root}/version={name}/_SUCCESS")
