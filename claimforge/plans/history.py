"""What changed in the lake, and when: differences of versions, and every state a claim has had."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimforge.operators.sequence import in_ranges, with_neighbour
from claimforge.operators.validate import annotate, is_valid, typed_claim_columns, valid_claims
from claimforge.plans.feed import rules_of, stored_once, validated_feed
from claimforge.plans.intake import RunPaths, run_paths
from claimforge.plans.merge import checked_batches
from claimforge.plans.replay import load_plan
from claimforge.rules import DEFAULT_AS_OF
from claimforge.schema import CLAIM_FIELDS, LAKE
from claimforge.sources import versions
from claimforge.sources.tables import read_table, spread

STATE_FIELDS = [c for c in CLAIM_FIELDS if c != "claim_id"]
HISTORY = T.StructType([
    LAKE["claim_id"], T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType()),
    T.StructField("source", T.StringType()), T.StructField("source_id", T.LongType()), *[LAKE[c] for c in STATE_FIELDS]])


def changes(rows: DataFrame, last_version: int) -> DataFrame:
    """Claims added, removed or changed from each lake version to the next.

    ``rows`` are claims with their ``lake_version``, 0 to ``last_version``.  Every row counts for its own version
    and, as what was there before, for the next one.  Equal rows are counted first, so that two versions of a
    claim are compared by the counts of their rows, and no task gathers a claim that much of the feed repeats.
    """
    content = [c for c in rows.columns if c not in ("lake_version", "batch_id", "line_no")]
    sides = F.when(F.col("lake_version") < last_version, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    counted = rows.groupBy("lake_version", *content).agg(F.count(F.lit(1)).alias("n"))
    seen = counted.withColumn("later", F.explode(sides)).withColumn("lake_version", F.col("lake_version") + F.col("later"))
    equal = seen.groupBy("lake_version", *content).agg(
        F.sum(F.when(F.col("later") == 1, F.col("n")).otherwise(0)).alias("before"),
        F.sum(F.when(F.col("later") == 0, F.col("n")).otherwise(0)).alias("after"))

    def total(side: str) -> F.Column:
        return F.sum(F.when(F.col(side) > 0, F.col("amount").cast("decimal(28,10)") * F.col(side))).cast("double")

    claims = equal.groupBy("lake_version", "claim_id").agg(
        F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"), total("before").alias("amount_before"),
        total("after").alias("amount_after"), F.bool_or(F.col("before") != F.col("after")).alias("differs"))
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return claims.filter("differs").select("lake_version", "claim_id", change.alias("change"), "rows_before", "rows_after",
                                           "amount_before", "amount_after")


def lake_change_feed(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The claims that each load of the batch-by-batch intake added to the lake, removed or changed."""
    feed = stored_once(validated_feed(spark, base_dir, as_of), "lake_change_feed")
    plan = stored_once(load_plan(read_table(spark, base_dir, "claim_batches"), feed).filter("written")
                       .select("batch_id", "lake_version"), "lake_change_feed")
    last = plan.agg(F.max("lake_version")).first()[0]
    return changes(valid_claims(feed, ("batch_id",)).join(plan, "batch_id"), last or 0)


def claim_events(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """What set each claim's state at each time: one row per claim and time.

    Of several loads and corrections at one time the last counts: loads first, by batch and line, then
    corrections, by their id.
    """
    rules = rules_of(spark, base_dir, as_of)
    loaded = (read_table(spark, base_dir, "claim_batches").filter(F.col("loaded_at").isNotNull())
              .select("batch_id", "source_format", F.col("loaded_at").alias("valid_from")))
    loads = checked_batches(spark, base_dir, loaded, rules).filter(F.col("status") == "valid").select(
        "claim_id", "valid_from", F.lit(0).alias("turn"), F.col("batch_id").alias("source_id"), "line_no", *STATE_FIELDS)
    checked = annotate(spread(read_table(spark, base_dir, "claim_corrections")), rules).filter(is_valid())
    corrections = checked.select(F.col("corrected_at").alias("valid_from"), F.lit(1).alias("turn"), F.col("correction_id").alias("source_id"),
                                 F.lit(0).alias("line_no"), *typed_claim_columns())
    last = F.max(F.struct("turn", "source_id", "line_no", *STATE_FIELDS)).alias("last")
    each = loads.unionByName(corrections).groupBy("claim_id", "valid_from").agg(last)
    source = F.when(F.col("last.turn") == 0, "load").otherwise("correction")
    return each.select("claim_id", "valid_from", source.alias("source"), "last.source_id", *[f"last.{c}" for c in STATE_FIELDS])


def states(events: DataFrame) -> DataFrame:
    """The states that events put claims into, each from its start to the claim's next state."""
    order = ["claim_id", "valid_from"]
    seen = with_neighbour(in_ranges(events, order), order, "before", ["claim_id", *STATE_FIELDS])
    same = F.struct("claim_id", *STATE_FIELDS).eqNullSafe(F.col("before"))
    # With all columns of its rows, this step's edges share the shuffle of the rows.
    started = seen.filter(~same).drop("before")
    followed = with_neighbour(started, order, "next", [c for c in started.columns if c != "_part"], ahead=True)
    until = F.when(F.col("next.claim_id") == F.col("claim_id"), F.col("next.valid_from"))
    return followed.withColumn("valid_to", until).select(*HISTORY.fieldNames())


def known_at(history: DataFrame, at: dt.datetime) -> DataFrame:
    """The claims as they were known at a time, one row each."""
    at = F.lit(at)
    return history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def stored_history(spark: SparkSession, paths: RunPaths) -> DataFrame:
    """The history that the latest run has stored."""
    return spark.read.schema(HISTORY).parquet(versions.latest(spark, f"{paths.root}/claim_history"))


def claim_history(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Store and return every state that loads and corrections have put each claim into."""
    paths = run_paths(spark, "claim_history", out_dir)
    root = f"{paths.root}/claim_history"
    versions.write(states(claim_events(spark, base_dir, as_of)), root, len(versions.complete(spark, root)))
    return stored_history(spark, paths)
