"""Corrections: pick each claim's winning valid correction and merge it into the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimforge.operators.enrich import to_lake
from claimforge.operators.validate import is_valid, typed_claim_columns
from claimforge.rules import ClaimRules
from claimforge.schema import CLAIM_CORRECTIONS, CLAIM_FIELDS, LAKE

CORRECTION_KEYS = ("correction_id", "corrected_at")
# A claim's correction that counts, typed.
WINNER = T.StructType([LAKE["claim_id"], CLAIM_CORRECTIONS["correction_id"], CLAIM_CORRECTIONS["corrected_at"],
                       *[LAKE[c] for c in CLAIM_FIELDS if c != "claim_id"]])


def latest(corrections: DataFrame) -> DataFrame:
    """Per claim id, the correction with the latest time, then the largest id.

    ``max`` over a struct ordered (corrected_at, correction_id) is an ordinary
    aggregate with a map-side partial step, so a claim corrected very often
    is reduced before the shuffle instead of being gathered in one task.
    """
    rest = [c for c in WINNER.fieldNames() if c not in ("claim_id", *CORRECTION_KEYS)]
    best = corrections.groupBy("claim_id").agg(F.max(F.struct("corrected_at", "correction_id", *rest)).alias("w"))
    return best.select("claim_id", "w.correction_id", "w.corrected_at", *[f"w.{c}" for c in rest])


def latest_valid(annotated_corrections: DataFrame) -> DataFrame:
    """Per claim id, the latest of the corrections that pass the claim rules."""
    return latest(annotated_corrections.filter(is_valid()).select(*CORRECTION_KEYS, *typed_claim_columns()))


UPSERT_COLUMNS = ["batch_id", "line_no", "correction_id", *[f.name for f in LAKE.fields[2:]]]


def upsert(lake: DataFrame, winners: DataFrame, rules: ClaimRules) -> DataFrame:
    """Lake rows of claims without a winner, plus one lake row per winner.

    Winners are valid corrections, so their claim ids lie in the legal id
    range: there are at most ``id_max - id_min + 1`` of them, a proven bound
    that lets the id list be broadcast and the lake filtered without a shuffle.
    """
    lo, hi = rules.id_range
    ids = winners.select("claim_id")
    if hi - lo + 1 <= 1_000_000:
        ids = F.broadcast(ids)
    kept = (lake.join(ids, "claim_id", "left_anti")
            .withColumn("correction_id", F.lit(None).cast("bigint")))
    new = to_lake(winners.select(F.lit(None).cast("bigint").alias("batch_id"),
                                 F.lit(None).cast("int").alias("line_no"), "correction_id", "claim_id",
                                 "accident_date", "policy_type", "amount", "national_id", "provider_code"))
    return kept.select(*UPSERT_COLUMNS).unionByName(new.select(*UPSERT_COLUMNS))
