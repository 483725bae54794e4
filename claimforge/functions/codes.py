"""Reason codes of the six field rules, as one array-valued expression.

Per field the first failing check wins, so a row has at most one error per
field; errors come in field order.  Cap and provider checks only apply when
the policy type passed.  Codes, in field and priority order:

claim_id       id_missing, id_not_integer, id_out_of_range
accident_date  date_missing, date_unparseable, date_in_future
policy_type    type_missing, type_not_allowed
amount         amount_missing, amount_not_numeric, amount_not_positive, amount_over_cap
national_id    nid_missing, nid_length, nid_format, nid_check_letter
provider_code  provider_not_allowed
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimforge.functions.parsing import ID_TEXT, NATIONAL_ID_TEXT, strip_spaces
from claimforge.rules import NID_LETTERS, ClaimRules
from claimforge.schema import ERROR


@dataclass(frozen=True)
class ParsedClaim:
    """Columns of one claim row: the raw texts and their parsed values."""

    claim_id: Column
    accident_date: Column
    policy_type: Column
    amount: Column
    national_id: Column
    provider_code: Column
    id_value: Column
    date_value: Column
    amount_value: Column
    type_ok: Column
    cap: Column
    allowed_providers: Column


def _first_failure(field: str, value: Column, checks: list[tuple[str, Column]]) -> Column:
    """A one-element error array for the first failing check, else an empty array.

    Built from CASE and array literals only, so the whole error computation
    stays inside whole-stage codegen (a lambda-based filter would not).
    """
    out = None
    for code, failed in checks:
        err = F.array(F.struct(F.lit(field).alias("field"), F.lit(code).alias("code"),
                               value.cast("string").alias("input")))
        out = F.when(failed, err) if out is None else out.when(failed, err)
    return out.otherwise(F.array().cast(f"array<{ERROR.simpleString()}>"))


def national_id_letter(nid: Column) -> Column:
    """The check letter the 8-digit number of a national id calls for."""
    number = F.substring(nid, 1, 8).try_cast("int")
    return F.substr(F.lit(NID_LETTERS), F.pmod(number, F.lit(23)) + 1, F.lit(1))


def claim_errors(p: ParsedClaim, rules: ClaimRules) -> Column:
    """array<struct<field, code, input>> of a claim's failed rules."""
    lo, hi = rules.id_range
    t_id = strip_spaces(p.claim_id)
    per_field = [
        _first_failure("claim_id", p.claim_id, [
            ("id_missing", p.claim_id.isNull()),
            # A parsed id has the right shape, so only others are matched again.
            ("id_not_integer", p.id_value.isNull() & ~t_id.rlike(ID_TEXT)),
            ("id_out_of_range", p.id_value.isNull() | ~p.id_value.between(lo, hi)),
        ]),
        _first_failure("accident_date", p.accident_date, [
            ("date_missing", p.accident_date.isNull()),
            ("date_unparseable", p.date_value.isNull()),
            ("date_in_future", p.date_value > F.lit(rules.as_of)),
        ]),
        _first_failure("policy_type", p.policy_type, [
            ("type_missing", p.policy_type.isNull()),
            ("type_not_allowed", ~p.type_ok),
        ]),
        _first_failure("amount", p.amount, [
            ("amount_missing", p.amount.isNull()),
            ("amount_not_numeric", p.amount_value.isNull()),
            ("amount_not_positive", p.amount_value <= 0),
            ("amount_over_cap", F.coalesce(p.type_ok & (p.amount_value > p.cap), F.lit(False))),
        ]),
        _first_failure("national_id", p.national_id, [
            ("nid_missing", p.national_id.isNull()),
            ("nid_length", F.length(p.national_id) != 9),
            ("nid_format", ~p.national_id.rlike(NATIONAL_ID_TEXT)),
            ("nid_check_letter", F.substring(p.national_id, 9, 1) != national_id_letter(p.national_id)),
        ]),
        _first_failure("provider_code", p.provider_code, [
            ("provider_not_allowed", F.coalesce(
                p.provider_code.isNotNull() & p.type_ok
                & ~F.coalesce(F.array_contains(p.allowed_providers, p.provider_code), F.lit(False)),
                F.lit(False))),
        ]),
    ]
    return F.concat(*per_field)


def codes_of(errors: Column) -> Column:
    """The reason codes of an error array, in the same order."""
    return errors["code"]
