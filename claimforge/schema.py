"""Explicit schemas of the source tables and of every stored claim table."""

from pyspark.sql import types as T

# The six claim fields in validation order, as sent by the feeds.
CLAIM_FIELDS = ("claim_id", "accident_date", "policy_type", "amount", "national_id", "provider_code")

RAW_CLAIMS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    *[T.StructField(name, T.StringType()) for name in CLAIM_FIELDS],
])

CLAIM_LINES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

CLAIM_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("content", T.StringType()),
])

CLAIM_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("source_format", T.StringType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("configured_error_rate", T.DoubleType()),
])

CLAIM_CORRECTIONS = T.StructType([
    T.StructField("correction_id", T.LongType()),
    T.StructField("corrected_at", T.TimestampType()),
    *[T.StructField(name, T.StringType()) for name in CLAIM_FIELDS],
    T.StructField("reason", T.StringType()),
])

COVERAGE_RULES = T.StructType([
    T.StructField("policy_type", T.StringType()),
    T.StructField("provider_code", T.StringType()),
    T.StructField("max_amount", T.DoubleType()),
])

RUN_TRACE = T.StructType([
    T.StructField("trace_line", T.LongType()),
    T.StructField("line", T.StringType()),
])

SOURCE_SCHEMAS = {
    "raw_claims": RAW_CLAIMS,
    "claim_lines": CLAIM_LINES,
    "claim_files": CLAIM_FILES,
    "claim_batches": CLAIM_BATCHES,
    "claim_corrections": CLAIM_CORRECTIONS,
    "coverage_rules": COVERAGE_RULES,
    "run_trace": RUN_TRACE,
}

# A validated claim: the six fields typed, keyed by its place in the feed.
VALID_CLAIMS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("claim_id", T.IntegerType()),
    T.StructField("accident_date", T.DateType()),
    T.StructField("policy_type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("national_id", T.StringType()),
    T.StructField("provider_code", T.StringType()),
])

# The lake table: valid claims plus accident year (text) and amount band.
LAKE = T.StructType(VALID_CLAIMS.fields + [
    T.StructField("accident_year", T.StringType()),
    T.StructField("amount_band", T.StringType()),
])

LAKE_PARTITIONS = ("policy_type", "accident_year")

ERROR = T.StructType([
    T.StructField("field", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("input", T.StringType()),
])

ORIGINAL = T.StructType([T.StructField(name, T.StringType()) for name in CLAIM_FIELDS])

QUARANTINE = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("raw_claim_id", T.StringType()),
    T.StructField("errors", T.ArrayType(ERROR)),
    T.StructField("original", ORIGINAL),
])

# Lake rows and quarantined rows in one table, told apart by status: what a single pass over a feed stores.
CHECKED = T.StructType([*LAKE.fields, *QUARANTINE.fields[2:], T.StructField("status", T.StringType())])
CHECKED_PARTITIONS = ("status", *LAKE_PARTITIONS)
