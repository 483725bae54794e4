"""Shared building blocks of the jobs: rules, validated feed, lake and silver rows.

These compose lazily: a report over lake rows is one Catalyst plan from the
raw-claims scan through validation and enrichment to its aggregate, with only
the columns it needs read from Parquet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from claimforge.operators.enrich import silver_model, to_lake
from claimforge.operators.legacy import parse_lines
from claimforge.operators.validate import annotate, valid_claims
from claimforge.rules import DEFAULT_AS_OF, ClaimRules
from claimforge.session import new_run_dir
from claimforge.sources.tables import read_table, spread


def rules_of(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> ClaimRules:
    """The coverage rules of a folder of tables."""
    return ClaimRules.from_table(read_table(spark, base_dir, "coverage_rules"), as_of=as_of)


def validated_feed(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every raw claim row with its parsed values and ``errors``."""
    return annotate(spread(read_table(spark, base_dir, "raw_claims")), rules_of(spark, base_dir, as_of))


def lake_rows(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
              lake_path: str | None = None) -> DataFrame:
    """The rows the lake holds after loading the raw feed: valid claims, enriched.

    With ``lake_path`` the stored lake is read instead (columns pruned,
    partitions filtered by the scan), which is how reports run once a load
    has written it.
    """
    if lake_path:
        from claimforge.sources.lake import read_lake

        return read_lake(spark, lake_path)
    return to_lake(valid_claims(validated_feed(spark, base_dir, as_of)))


def silver_rows(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                lake_path: str | None = None) -> DataFrame:
    """The silver claims model over the lake rows."""
    return silver_model(lake_rows(spark, base_dir, as_of, lake_path))


def stored_once(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder of the run and read back.

    For reports that need their rows more than once, so that the feed is read and validated a single time.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def validated_lines(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Non-blank legacy export lines, parsed and checked; malformed lines flagged."""
    lines = parse_lines(spread(read_table(spark, base_dir, "claim_lines")))
    return annotate(lines, rules_of(spark, base_dir, as_of))


def validated_corrections(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every correction row with its parsed values and ``errors``."""
    return annotate(read_table(spark, base_dir, "claim_corrections"), rules_of(spark, base_dir, as_of))


__all__ = ["rules_of", "validated_feed", "lake_rows", "silver_rows", "stored_once", "validated_lines",
           "validated_corrections"]
