"""Exact median, outlier labels and approximate sketches on rows built by the tests."""

from __future__ import annotations

import statistics

from pyspark.sql import functions as F

from claimforge.operators.approx import amount_quantiles, distinct_insured
from claimforge.operators.marts import outliers_3sigma
from claimforge.operators.stats import exact_median
from claimforge.plans.feed import lake_rows
from claimforge.rules import ClaimRules


def test_exact_median_interpolates(spark):
    df = spark.createDataFrame([("a", 100.0), ("a", 200.0), ("a", 400.0), ("a", 1000.0), ("b", 5.0),
                                ("b", None), ("c", 7.0), ("c", 7.0), ("c", 1.0)], "k string, v double")
    got = {r.k: r.median for r in exact_median(df, ["k"], "v").collect()}
    assert got == {"a": 300.0, "b": 5.0, "c": 7.0}


def test_exact_median_matches_python_on_lake(spark, odd_dir):
    lake = lake_rows(spark, odd_dir)
    got = {r.policy_type: r.median for r in exact_median(lake, ["policy_type"], "amount").collect()}
    amounts: dict[str, list[float]] = {}
    for r in lake.select("policy_type", "amount").collect():
        amounts.setdefault(r.policy_type, []).append(r.amount)
    assert got == {k: statistics.median(v) for k, v in amounts.items()}


def test_outlier_labels(spark):
    rules = ClaimRules(caps={"SALUD": 1e6, "HOGAR": 1e6}, providers={"SALUD": (), "HOGAR": ()})
    rows = [("SALUD", 10000.0)] * 20 + [("SALUD", 1.0)] + [("HOGAR", 100.0)] * 20 + [("HOGAR", 20000.0)]
    df = spark.createDataFrame([(1, i, i, t, a, None) for i, (t, a) in enumerate(rows)],
                               "batch_id bigint, line_no int, claim_id int, policy_type_norm string, amount double, "
                               "provider_code string")
    got = sorted((r.policy_type_norm, r.amount, r.outlier_type) for r in outliers_3sigma(df, rules).collect())
    assert got == [("HOGAR", 20000.0, "OUTLIER_SUPERIOR"), ("SALUD", 1.0, "OUTLIER_INFERIOR")]


def test_approx_quantiles_within_rank_bounds(spark, odd_dir):
    lake = lake_rows(spark, odd_dir)
    values: dict[str, list[float]] = {}
    for r in lake.select("policy_type", "amount").collect():
        values.setdefault(r.policy_type, []).append(r.amount)
    for r in amount_quantiles(lake).collect():
        v = sorted(values[r.policy_type])
        n = len(v)
        assert r.claims == n and r.p50 <= r.p90 <= r.p99
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_distinct_insured_exact_when_small(spark, odd_dir):
    lake = lake_rows(spark, odd_dir)
    exact = {(r.policy_type, r.accident_year): r.n for r in
             lake.groupBy("policy_type", "accident_year").agg(F.count_distinct("national_id").alias("n")).collect()}
    for r in distinct_insured(lake).collect():
        e = exact[(r.policy_type, r.accident_year)]
        if e < 1000:
            assert r.insured_approx == e
        else:
            assert abs(r.insured_approx - e) <= 0.05 * e


def test_approx_monthly_median_within_rank_bounds(spark, odd_dir):
    from claimforge.operators.approx import monthly_median
    from claimforge.plans.feed import silver_rows

    silver = silver_rows(spark, odd_dir)
    values: dict[tuple, list[float]] = {}
    for r in silver.select("year_month", "policy_type_norm", "amount").collect():
        values.setdefault((r.year_month, r.policy_type_norm), []).append(r.amount)
    rows = monthly_median(silver).collect()
    assert len(rows) == len(values)
    for r in rows:
        v = sorted(values[(r.year_month, r.policy_type)])
        n = len(v)
        assert r.claims == n
        ranks = [i + 1 for i, x in enumerate(v) if x == r.amount_median_approx]
        assert ranks and min(abs(k - n / 2) for k in ranks) <= 0.01 * n + 1


def test_exact_median_across_bucket_edges(spark):
    import random

    rng = random.Random(7)
    rows = [("edge", 99.0), ("edge", 100.0)]  # middle pair split across two buckets
    rows += [("hot", round(rng.uniform(0.01, 5000), 2)) for _ in range(5001)]  # one large group
    rows += [("dup", x) for x in (300.0, 300.0, 300.0, 100.0, 700.0, 700.0)]
    rows += [(f"g{i}", round(rng.uniform(1, 100000), 2)) for i in range(20) for _ in range(rng.randint(1, 40))]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.median for r in exact_median(df, ["k"], "v").collect()}
    groups: dict[str, list[float]] = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    assert got.keys() == groups.keys()
    for k, vals in groups.items():
        assert abs(got[k] - statistics.median(vals)) < 1e-9, k
