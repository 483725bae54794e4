"""Business rule data: allowed policy types, their amount caps and providers.

The rules come from the ``coverage_rules`` table (one row per allowed
(policy type, provider) pair with the type's inclusive cap).  A rule table is
configuration: a handful of rows.  When it is that small it is collected once
and folded into literal maps, so validation stays one narrow projection inside
whole-stage codegen with no join at all.  A rule table beyond the size bound is
joined instead (see :meth:`ClaimRules.attach`).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Check letters of a Spanish national id, indexed by the 8-digit number mod 23.
NID_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"

# The policy types that a claim may have, exactly as spelled.
POLICY_TYPES = ("HOGAR", "COCHE", "SALUD")

DEFAULT_AS_OF = dt.date(2027, 1, 1)
CLAIM_ID_RANGE = (10000, 99999)

# Rule tables up to this many (type, provider) pairs become literal maps.
LITERAL_RULE_LIMIT = 10_000

_CAP = "_rule_cap"
_PROVIDERS = "_rule_providers"


@dataclass(frozen=True)
class ClaimRules:
    """Rule data plus the evaluation date and the legal claim-id range.

    ``caps`` maps a policy type to its inclusive maximum amount and
    ``providers`` maps it to the providers allowed for it.  When ``table`` is
    set the rules were too many to inline and are joined from it instead.
    Claims may only have one of ``policy_types``, whatever else the table lists.
    """

    caps: dict[str, float] = field(default_factory=dict)
    providers: dict[str, tuple[str, ...]] = field(default_factory=dict)
    as_of: dt.date = DEFAULT_AS_OF
    id_range: tuple[int, int] = CLAIM_ID_RANGE
    table: DataFrame | None = None
    policy_types: tuple[str, ...] = POLICY_TYPES

    @classmethod
    def from_table(cls, coverage: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                   id_range: tuple[int, int] = CLAIM_ID_RANGE,
                   literal_limit: int = LITERAL_RULE_LIMIT) -> "ClaimRules":
        """Build the rules from a coverage table, checking its size first.

        A type listed with different caps keeps the largest one; repeated
        rows collapse.  Only ``literal_limit + 1`` rows are ever fetched to
        the driver; a larger table takes the join path.
        """
        pairs = coverage.select("policy_type", "provider_code", "max_amount").dropDuplicates()
        probe = pairs.limit(literal_limit + 1).collect()
        if len(probe) > literal_limit:
            per_type = (pairs.groupBy("policy_type")
                        .agg(F.max("max_amount").alias(_CAP),
                             F.collect_set("provider_code").alias(_PROVIDERS)))
            return cls(as_of=as_of, id_range=id_range, table=per_type)
        caps: dict[str, float] = {}
        providers: dict[str, set[str]] = {}
        for row in probe:
            if row.policy_type is None:
                continue
            if row.max_amount is not None:
                caps[row.policy_type] = max(caps.get(row.policy_type, row.max_amount), row.max_amount)
            providers.setdefault(row.policy_type, set())
            if row.provider_code is not None:
                providers[row.policy_type].add(row.provider_code)
        return cls(caps=caps, providers={k: tuple(sorted(v)) for k, v in providers.items()},
                   as_of=as_of, id_range=id_range)

    def attach(self, df: DataFrame, type_col: str = "policy_type") -> tuple[DataFrame, Column, Column, Column]:
        """Return ``df`` with what the rules need, plus three Columns.

        The Columns are: whether the type is allowed, the type's cap and the
        array of its allowed providers (both NULL for an unknown type).
        """
        t = F.col(type_col)
        type_ok = F.coalesce(t.isin(list(self.policy_types)), F.lit(False))
        if self.table is None:
            cap_map = F.create_map(*chain.from_iterable(
                (F.lit(k), F.lit(float(v))) for k, v in sorted(self.caps.items())))
            prov_map = F.create_map(*chain.from_iterable(
                (F.lit(k), F.array(*[F.lit(p) for p in v]).cast("array<string>"))
                for k, v in sorted(self.providers.items())))
            cap = F.when(type_ok, F.try_element_at(cap_map, t)) if self.caps else F.lit(None).cast("double")
            prov = (F.when(type_ok, F.try_element_at(prov_map, t)) if self.providers
                    else F.lit(None).cast("array<string>"))
            return df, type_ok, cap, prov
        joined = df.join(self.table.withColumnRenamed("policy_type", "_rule_type"),
                         F.col(type_col) == F.col("_rule_type"), "left")
        return joined, type_ok, F.col(_CAP), F.col(_PROVIDERS)

    def detach(self, df: DataFrame) -> DataFrame:
        """Drop the helper columns :meth:`attach` may have added."""
        return df.drop("_rule_type", _CAP, _PROVIDERS) if self.table is not None else df
