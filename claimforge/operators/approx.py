"""Approximate analytics for data too large for exact quantiles or distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank accuracy of the quantile sketches: rank error at most claims / ACCURACY.
QUANTILE_ACCURACY = 10_000


def monthly_median(silver: DataFrame) -> DataFrame:
    """Exact claim count and sketch median amount per month and normalised type."""
    return silver.groupBy("year_month", F.col("policy_type_norm").alias("policy_type")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.percentile_approx("amount", 0.5, QUANTILE_ACCURACY).alias("amount_median_approx"))


def amount_quantiles(lake: DataFrame) -> DataFrame:
    """Exact claim count and sketch 50th, 90th and 99th amount percentiles per type."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (lake.groupBy("policy_type").agg(F.count(F.lit(1)).alias("claims"), q.alias("_q"))
            .select("policy_type", "claims", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def distinct_insured(lake: DataFrame) -> DataFrame:
    """Distinct national ids per (type, year) lake partition, counted in bitmaps.

    The letter of a valid id follows from its eight digits, so each id is one of 10^8 bits, in pieces of
    4 KB.  Pieces are joined map-side: no id is shuffled, and a partition needs at most 12.5 MB however many
    claims it has.  The count is exact, which a hashing sketch can't promise for small groups.
    """
    keys = ["policy_type", "accident_year"]
    number = F.substring("national_id", 1, 8).cast("bigint")
    pieces = lake.groupBy(*keys, F.bitmap_bucket_number(number).alias("_piece")).agg(
        F.count(F.lit(1)).alias("n"), F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(number))).alias("ids"))
    return pieces.groupBy(*keys).agg(F.sum("n").alias("claims"), F.sum("ids").alias("insured_approx"))
