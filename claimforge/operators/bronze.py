"""Bronze layer: every raw row, id and amount read as numbers, and feed profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.functions.parsing import amount_number, claim_id_number
from claimforge.operators.validate import rate
from claimforge.rules import POLICY_TYPES

# Placeholder provider codes some senders use.
PLACEHOLDER_PROVIDERS = ("INVALIDO", "CODIGO_FALSO")


def bronze(raw: DataFrame) -> DataFrame:
    """All raw rows; claim_id (bigint) and amount (double) parsed, NULL when unreadable."""
    return raw.select("batch_id", "line_no",
                      claim_id_number(F.col("claim_id")).alias("claim_id"),
                      "accident_date", "policy_type",
                      amount_number(F.col("amount")).alias("amount"),
                      "national_id", "provider_code")


def _allowed(types) -> "F.Column":
    return F.col("policy_type").isin(list(types))


def overview(b: DataFrame) -> DataFrame:
    """Bronze rows that carry any policy type (the empty string included)."""
    return b.filter(F.col("policy_type").isNotNull())


def status_counts(raw: DataFrame, types=POLICY_TYPES) -> DataFrame:
    """Rows per VALIDO / INVALIDO by policy type alone; NULL types are INVALIDO."""
    status = F.when(F.coalesce(_allowed(types), F.lit(False)), "VALIDO").otherwise("INVALIDO")
    return raw.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("total"))


def bad_policy_type(b: DataFrame, types=POLICY_TYPES) -> DataFrame:
    """Rows whose type is NULL or not exactly one of the allowed types."""
    return (b.filter(F.col("policy_type").isNull() | ~_allowed(types))
            .select("batch_id", "line_no", "claim_id", "policy_type", "provider_code", "amount", "national_id"))


def suspect_provider(b: DataFrame, placeholders=PLACEHOLDER_PROVIDERS) -> DataFrame:
    """Rows with a NULL or placeholder provider code (exact match)."""
    p = F.col("provider_code")
    return (b.filter(p.isNull() | p.isin(list(placeholders)))
            .select("batch_id", "line_no", "claim_id", "policy_type", "provider_code"))


def bad_amount(b: DataFrame) -> DataFrame:
    """Rows whose amount is missing, unreadable, zero or negative."""
    a = F.col("amount")
    return b.filter(a.isNull() | (a <= 0)).select("batch_id", "line_no", "claim_id", "policy_type", "amount")


def error_rate(raw: DataFrame, types=POLICY_TYPES) -> DataFrame:
    """Total rows, rows with a non-NULL disallowed type, and their percentage."""
    t = F.col("policy_type")
    agg = raw.agg(F.count(F.lit(1)).alias("total_rows"),
                  F.count_if(t.isNotNull() & ~_allowed(types)).alias("invalid_rows"))
    return agg.select("total_rows", "invalid_rows",
                      rate(F.col("invalid_rows") * 100, F.col("total_rows"), 2).alias("error_pct"))
