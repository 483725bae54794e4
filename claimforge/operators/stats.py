"""Reusable aggregates: exact median from a value histogram, per-group moments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width (in currency units) of the coarse value buckets that locate a median.
MEDIAN_BUCKET_WIDTH = 100.0


def exact_median(df: DataFrame, keys: list[str], value: str, out: str = "median",
                 width: float | None = None) -> DataFrame:
    """Exact median per group, interpolated between the two middle values.

    The values are reduced to a (group, value, count) histogram with a
    map-side partial aggregation and checkpointed once; the median is then
    found by :func:`weighted_median` without any task holding a whole group.
    Groups whose values are all NULL get no row.
    """
    from claimforge.session import shared_dir

    hist = (df.filter(F.col(value).isNotNull()).groupBy(*keys, value)
            .agg(F.count(F.lit(1)).alias("_n")))
    shared_dir(df.sparkSession)
    return weighted_median(hist.checkpoint(eager=True), keys, value, "_n", out, width)


def weighted_median(cells: DataFrame, keys: list[str], value: str, weight: str, out: str = "median",
                    width: float | None = None) -> DataFrame:
    """Exact interpolated median per group of (keys, value, count) cells.

    Two levels keep every task bounded even when one group holds a third of
    all rows: counts per coarse value bucket (``floor(value / width)``) run
    through a window of at most (value range / width) rows per group to find
    the one or two buckets holding the middle positions, and only the cells
    of those buckets are ranked.  ``cells`` is read twice, so pass a stored or
    checkpointed frame.
    """
    width = width or MEDIAN_BUCKET_WIDTH
    v, n = F.col(value), F.col(weight)
    bucket = F.floor(v / width)
    per_bucket = (cells.filter(v.isNotNull()).groupBy(*keys, bucket.alias("_b"))
                  .agg(F.sum(n).alias("_bn")))
    w = Window.partitionBy(*keys).orderBy("_b")
    cum = F.sum("_bn").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    tot = F.sum("_bn").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    pb = per_bucket.select(*keys, "_b", "_bn", cum.alias("_cum"), tot.alias("_tot"))
    lo, hi = F.floor((F.col("_tot") - 1) / 2), F.ceil((F.col("_tot") - 1) / 2)
    before = F.col("_cum") - F.col("_bn")
    # One or two buckets per group: the broadcast is bounded by the number of groups.
    middle = pb.filter((F.col("_cum") > lo) & (before <= hi)).select(*keys, "_b", before.alias("_before"), "_tot")
    picked = (cells.filter(v.isNotNull()).select(*keys, value, weight, bucket.alias("_b"))
              .join(F.broadcast(middle), [*keys, "_b"]))
    w2 = Window.partitionBy(*keys, "_b").orderBy(value)
    ccum = F.col("_before") + F.sum(n).over(w2.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    c = picked.select(*keys, value, weight, "_tot", ccum.alias("_cum"))
    first = F.col("_cum") - n
    med = c.groupBy(*keys).agg(
        F.max(F.when((first <= lo) & (F.col("_cum") > lo), v)).alias("_vlo"),
        F.max(F.when((first <= hi) & (F.col("_cum") > hi), v)).alias("_vhi"),
        F.max("_tot").alias("_tot"))
    pos = (F.col("_tot") - 1) / 2
    frac = pos - F.floor(pos)
    return med.select(*keys, (F.col("_vlo") * (1 - frac) + F.col("_vhi") * frac).alias(out))


def type_moments(df: DataFrame, key: str, value: str) -> DataFrame:
    """Mean and sample standard deviation of ``value`` per ``key``."""
    return df.groupBy(key).agg(F.avg(value).alias("_mean"), F.stddev_samp(value).alias("_sd"))


def histogram_kpis(hist: DataFrame, materialize: bool = True) -> DataFrame:
    """Monthly KPIs from a (month keys, amount, provider, n) histogram of silver rows.

    Counts, sums, extremes, category counts and distinct providers add up
    from coarse amount buckets (width ``MEDIAN_BUCKET_WIDTH``), so one month
    of one type never has to sit in one task however many claims it has:
    its bucket rows are bounded by the largest amount cap over the width.
    The exact, interpolated median comes from :func:`weighted_median` over
    the same cells.  The histogram is read more than once, so it is first
    checkpointed to the shared folder (unless it is already stored).
    """
    from claimforge.functions.bands import model_category
    from claimforge.session import shared_dir

    keys = ["year_month", "policy_type", "accident_month"]
    if materialize:
        shared_dir(hist.sparkSession)
        hist = hist.checkpoint(eager=True)
    n, a = F.col("n"), F.col("amount")
    cat = model_category(a)
    bucket = F.floor(a / MEDIAN_BUCKET_WIDTH).alias("_b")
    per_bucket = hist.groupBy(*keys, bucket).agg(
        F.sum(n).alias("n"), F.sum(a * n).alias("_sum"), F.min(a).alias("_min"), F.max(a).alias("_max"),
        F.sum(F.when(cat == "ALTO", n).otherwise(0)).alias("_high"),
        F.sum(F.when(cat == "MEDIO", n).otherwise(0)).alias("_medium"),
        F.sum(F.when(cat == "BAJO", n).otherwise(0)).alias("_low"),
        F.sum(F.when(a > 10000, n).otherwise(0)).alias("_over"),
        # At most the providers the rules allow for the type: a bounded set.
        F.collect_set("provider_code").alias("_providers"))
    figures = per_bucket.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("claims"), F.sum("_sum").alias("amount_total"),
        F.min("_min").alias("amount_min"), F.max("_max").alias("amount_max"),
        F.sum("_high").cast("bigint").alias("claims_high"), F.sum("_medium").cast("bigint").alias("claims_medium"),
        F.sum("_low").cast("bigint").alias("claims_low"), F.sum("_over").cast("bigint").alias("claims_over_10k"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_providers")))).cast("bigint").alias("distinct_providers"))

    med = weighted_median(hist, keys, "amount", "n", "amount_median")
    # Both sides hold one row per group.
    out = figures.join(med, keys, "left")
    return out.select(*keys, "claims", "amount_total", (F.col("amount_total") / F.col("claims")).alias("amount_avg"),
                      "amount_min", "amount_max", "amount_median",
                      "claims_high", "claims_medium", "claims_low", "claims_over_10k", "distinct_providers")
