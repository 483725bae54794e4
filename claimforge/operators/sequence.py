"""Global running numbers over an ordered frame without a single-task window.

Rows are range-partitioned by the order, numbered within each range, and
shifted by the totals of the ranges before them.  Only one row per range
partition meets in the offset step, so no partition ever holds all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimforge.session import new_run_dir


def time_part(df: DataFrame, column: str, parts: int) -> Column | None:
    """The span of time, from 0 to at most ``parts`` - 1, that a row belongs to; None if ``df`` has no time.

    The spans hold about equally many rows of ``df``, and rows of one time are never parted.
    """
    time = F.unix_micros(column)
    bounds = df.agg(F.percentile_approx(time, [k / parts for k in range(1, parts)], 10_000)).first()[0]
    return None if bounds is None else sum((F.when(time > b, 1).otherwise(0) for b in bounds), F.lit(0))


def in_ranges(df: DataFrame, order_cols: list[str], partitions: int | None = None) -> DataFrame:
    """``df`` dealt out by ranges of a total order, with each row's range as ``_part``.

    It is stored in the shared folder so that several passes over it see the same ranges, and so that a lost
    executor does not change them.  Sorted columns take a fraction of the space of a checkpoint's rows.
    """
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols).withColumn("_part", F.spark_partition_id())
    path = new_run_dir(df.sparkSession, "ranges")
    ranged.write.parquet(path)
    return df.sparkSession.read.schema(ranged.schema).parquet(path)


def with_neighbour(ranged: DataFrame, order_cols: list[str], name: str, columns: list[str], ahead: bool = False) -> DataFrame:
    """Add a struct of the previous (or next) row's ``columns``; NULL for the first (last) row of all.

    ``ranged`` comes from :func:`in_ranges` and may have lost rows since.  However many rows share a key, they
    stay in their ranges; only one row per range meets in the step between ranges.
    """
    value, place = F.struct(*columns), F.struct(*order_cols)
    look, edge = (F.lead, F.min_by) if ahead else (F.lag, F.max_by)
    edges = ranged.groupBy("_part").agg(edge(value, place).alias("_edge"))
    outside = edges.select("_part", look("_edge").over(Window.orderBy("_part")).alias("_outside"))
    inside = look(value).over(Window.partitionBy("_part").orderBy(*order_cols))
    found = ranged.withColumn(name, inside).join(F.broadcast(outside), "_part")
    return found.withColumn(name, F.coalesce(name, "_outside")).drop("_outside")


def with_running_counts(df: DataFrame, order_cols: list[str], flag_col: str, seq_col: str,
                        cum_col: str, partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in the global order and a running count of ``flag_col``.

    ``order_cols`` must order the rows totally.
    """
    flag = F.col(flag_col).cast("long")
    ranged = in_ranges(df, order_cols, partitions)
    w = Window.partitionBy("_part").orderBy(*order_cols)
    local = ranged.select("*", F.row_number().over(w).alias("_pos"),
                          F.sum(flag).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"))
    totals = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.sum(flag).alias("_f"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n0"),
                            F.coalesce(F.sum("_f").over(before), F.lit(0)).alias("_f0"))
    # One offset row per range partition: few rows are broadcast.
    out = local.join(F.broadcast(offsets), "_part")
    return out.select(*df.columns, (F.col("_pos") + F.col("_n0")).alias(seq_col),
                      (F.col("_cum") + F.col("_f0")).alias(cum_col))
