"""Table-level data tests on the model tables.

A test passes when it finds no offending row.  ``unique`` and
``accepted_values`` ignore NULLs.  Each test is one aggregate, so the whole
suite is a union of small one-row results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.rules import POLICY_TYPES

AMOUNT_CATEGORIES = ("BAJO", "MEDIO", "ALTO")

# (model, column) pairs declared not null.
NOT_NULL_TESTS = (("silver_claims_model", "claim_id"), ("silver_claims_model", "amount"),
                  ("monthly_kpi_mart", "year_month"), ("monthly_kpi_mart", "claims"),
                  ("provider_scorecard_mart", "provider_code"))
ACCEPTED_VALUES = (("policy_type_norm", POLICY_TYPES), ("amount_category", AMOUNT_CATEGORIES))


def duplicates(df: DataFrame, column: str) -> DataFrame:
    """Values occurring in more than one row, with their row counts (NULL ignored)."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))


def null_rows(df: DataFrame, model: str, column: str) -> DataFrame:
    """One row: model, column and the number of rows where it is NULL."""
    return df.agg(F.count_if(F.col(column).isNull()).alias("null_rows")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), "null_rows")


def not_null_report(models: dict[str, DataFrame]) -> DataFrame:
    """NULL counts of every declared not-null column."""
    return reduce(DataFrame.unionByName, [null_rows(models[m], m, c) for m, c in NOT_NULL_TESTS])


def unaccepted_values(silver: DataFrame) -> DataFrame:
    """(column, value, n) for non-NULL values outside their accepted list; all columns are checked in one pass."""
    offending = [F.struct(F.lit(c).alias("column_name"), F.when(~F.col(c).isin(list(values)), F.col(c)).alias("value"))
                 for c, values in ACCEPTED_VALUES]
    return (silver.select(F.inline(F.array(*offending))).filter(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def data_test_suite(models: dict[str, DataFrame]) -> DataFrame:
    """The eight declared tests: model, column_name, test, failures, passed.

    Each model table is scanned once: its not-null and accepted-value tests
    are conditional counts of one aggregate, and uniqueness is one grouped
    count over the silver ids.
    """
    per_model: dict[str, list[tuple[str, str, "F.Column"]]] = {}
    for m, c in NOT_NULL_TESTS:
        per_model.setdefault(m, []).append((c, "not_null", F.col(c).isNull()))
    for c, values in ACCEPTED_VALUES:
        per_model.setdefault("silver_claims_model", []).append(
            (c, "accepted_values", F.col(c).isNotNull() & ~F.col(c).isin(list(values))))
    parts = []
    silver = models["silver_claims_model"]
    unique = duplicates(silver, "claim_id").agg(F.count(F.lit(1)).alias("failures"))
    parts.append(unique.select(F.lit("silver_claims_model").alias("model"), F.lit("claim_id").alias("column_name"),
                               F.lit("unique").alias("test"), "failures"))
    for m, tests in per_model.items():
        counts = models[m].agg(*[F.count_if(cond).alias(f"_t{i}") for i, (_, _, cond) in enumerate(tests)])
        rows = F.array(*[F.struct(F.lit(m).alias("model"), F.lit(c).alias("column_name"), F.lit(t).alias("test"),
                                  F.col(f"_t{i}").alias("failures")) for i, (c, t, _) in enumerate(tests)])
        parts.append(counts.select(F.inline(rows)))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("model", "column_name", "test", F.col("failures").cast("bigint"),
                      (F.col("failures") == 0).alias("passed"))
