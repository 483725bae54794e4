"""Validate claim rows: reason codes, valid claims, quarantine and error reports.

Everything here is a narrow projection of the input (no shuffle) except the
reports that count errors, which aggregate partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.functions.codes import ParsedClaim, claim_errors, codes_of
from claimforge.functions.parsing import accident_date_value, amount_number, claim_id_number
from claimforge.rules import ClaimRules
from claimforge.schema import CLAIM_FIELDS, ERROR

ERRORS = "errors"
ID_VALUE = "_claim_id_value"
DATE_VALUE = "_accident_date_value"
AMOUNT_VALUE = "_amount_value"


def annotate(df: DataFrame, rules: ClaimRules) -> DataFrame:
    """Add parsed values and the ``errors`` array to rows holding the six text fields.

    All input columns are kept untouched.  ``errors`` is empty for a valid row.
    """
    parsed = df.select("*", claim_id_number(F.col("claim_id")).alias(ID_VALUE),
                       accident_date_value(F.col("accident_date")).alias(DATE_VALUE),
                       amount_number(F.col("amount")).alias(AMOUNT_VALUE))
    parsed, type_ok, cap, providers = rules.attach(parsed)
    p = ParsedClaim(*[F.col(c) for c in CLAIM_FIELDS], id_value=F.col(ID_VALUE),
                    date_value=F.col(DATE_VALUE), amount_value=F.col(AMOUNT_VALUE),
                    type_ok=type_ok, cap=cap, allowed_providers=providers)
    errors = claim_errors(p, rules).cast(f"array<{ERROR.simpleString()}>")
    # The optimizer copies deterministic projections into filters pushed below
    # them (and below any repartition), which would validate each row several
    # times in the scan task.  A nondeterministic, always-true guard makes this
    # projection a boundary: rows are validated once, where it stands.
    out = parsed.withColumn(ERRORS, F.when(F.spark_partition_id() >= 0, errors))
    return rules.detach(out)


def is_valid() -> "F.Column":
    return F.size(ERRORS) == 0


def is_rejected() -> "F.Column":
    return F.size(ERRORS) > 0


def typed_claim_columns() -> list:
    """The six fields typed as a valid claim carries them."""
    return [F.col(ID_VALUE).cast("int").alias("claim_id"),
            F.col(DATE_VALUE).alias("accident_date"),
            F.col("policy_type"),
            F.col(AMOUNT_VALUE).alias("amount"),
            F.col("national_id"),
            F.col("provider_code")]


def valid_claims(annotated: DataFrame, keys: tuple[str, ...] = ("batch_id", "line_no")) -> DataFrame:
    """Rows without errors, typed.  Repeats and repeated claim ids are kept."""
    return annotated.filter(is_valid()).select(*keys, *typed_claim_columns())


def quarantine(annotated: DataFrame, keys: tuple[str, ...] = ("batch_id", "line_no")) -> DataFrame:
    """Rows with errors: key, raw id text, the errors and the untouched original."""
    return annotated.filter(is_rejected()).select(
        *keys, F.col("claim_id").alias("raw_claim_id"), ERRORS,
        F.struct(*[F.col(c) for c in CLAIM_FIELDS]).alias("original"))


def rule_codes(annotated: DataFrame, keys: tuple[str, ...] = ("batch_id", "line_no")) -> DataFrame:
    """Every row with its reason codes in field order (empty when valid)."""
    return annotated.select(*keys, codes_of(F.col(ERRORS)).alias("codes"))


def error_list(annotated: DataFrame, keys: tuple[str, ...] = ("batch_id", "line_no"),
               extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per error: key, field, code and the field's original text."""
    return (annotated.filter(is_rejected())
            .select(*keys, *extra, F.explode(ERRORS).alias("e"))
            .select(*keys, *extra, "e.field", "e.code", "e.input"))


def reason_counts(annotated: DataFrame) -> DataFrame:
    """Errors per reason code, counted per error (not per row)."""
    return (annotated.filter(is_rejected())
            .select(F.explode(codes_of(F.col(ERRORS))).alias("code"))
            .groupBy("code").agg(F.count(F.lit(1)).alias("errors")))


def money_sum(column: str) -> "F.Column":
    """A sum that doesn't depend on the order of the rows, so that equal totals are equal."""
    return F.sum(F.col(column).cast("decimal(28,10)")).cast("double")


def rate(part, whole, places: int) -> "F.Column":
    """part / whole rounded half up, NULL when whole is 0."""
    return F.round(F.try_divide(part.cast("double"), whole.cast("double")), places)


def run_metrics(annotated: DataFrame) -> DataFrame:
    """One row: rows in, valid, invalid, total errors, rejection rate (4 places)."""
    agg = annotated.agg(F.count(F.lit(1)).alias("rows_in"),
                        F.count_if(F.size(ERRORS) == 0).alias("valid"),
                        F.count_if(F.size(ERRORS) > 0).alias("invalid"),
                        F.coalesce(F.sum(F.size(ERRORS)), F.lit(0)).cast("bigint").alias("errors"))
    return agg.select("rows_in", "valid", "invalid", "errors",
                      rate(F.col("invalid"), F.col("rows_in"), 4).alias("rejection_rate"))
