"""The chain-ladder estimate: what accidents will finally cost, from how earlier ones were reported over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _quarter(date: Column) -> Column:
    """Quarters since year 0."""
    return F.year(date) * 4 + F.quarter(date) - 1


def ultimate_cost(claims: DataFrame, until: dt.date) -> DataFrame:
    """Reported and expected final cost per policy type and accident quarter.

    ``claims`` has policy_type, accident_date, received (a date before ``until``) and amount.  Claims shrink to
    one row per type, accident quarter and reporting delay before anything else, so all later steps work on a
    few hundred rows.
    """
    quarter, delay = _quarter(F.col("accident_date")), _quarter(F.col("received")) - _quarter(F.col("accident_date"))
    cells = claims.groupBy("policy_type", quarter.alias("q"), F.greatest(delay, F.lit(0)).alias("delay")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("amount").cast("decimal(28,10)")).cast("double").alias("amount"),
        F.min(_quarter(F.col("received"))).alias("first"))
    last = _quarter(F.lit(until)) - 1
    # Quarters before the first report would lack their early reports.
    first = cells.agg(F.min("first").alias("first_report"))
    cells = cells.drop("first").join(F.broadcast(first), F.col("q").between(F.col("first_report"), last)).withColumn("age", last - F.col("q"))
    # C(q, a): what was reported up to age a, for every age that the quarter has reached.
    reached = cells.select("policy_type", "q", "age", "amount", F.explode(F.sequence("delay", "age")).alias("a"))
    known = reached.groupBy("policy_type", "q", "age", "a").agg(F.sum("amount").alias("c"))
    older = known.filter(F.col("age") > F.col("a")).groupBy("policy_type", "a").agg(F.sum("c").alias("now"))
    later = known.filter(F.col("a") > 0).groupBy("policy_type", (F.col("a") - 1).alias("a")).agg(F.sum("c").alias("next"))
    factors = older.join(later, ["policy_type", "a"]).select("policy_type", "a", (F.col("next") / F.col("now")).alias("factor"))
    totals = cells.groupBy("policy_type", "q", "age").agg(F.sum("n").alias("claims"), F.sum("amount").alias("reported"))
    ahead = totals.select("policy_type", "q", "age").join(factors, "policy_type").filter(F.col("a") >= F.col("age"))
    growth = ahead.groupBy("policy_type", "q").agg(F.product("factor").alias("development"))
    start = F.make_date(F.floor(F.col("q") / 4).cast("int"), (F.col("q") % 4 * 3 + 1).cast("int"), F.lit(1))
    development = F.coalesce("development", F.lit(1.0))
    return totals.join(growth, ["policy_type", "q"], "left").select(
        "policy_type", start.alias("accident_quarter"), "claims", "reported", development.alias("development"),
        (F.col("reported") * development).alias("ultimate"))
