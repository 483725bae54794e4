"""Undo formatting faults of the six claim texts; what a text says is never changed or guessed."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"\p{IsWhite_Space}"
CURRENCY = "(?:EUR|€)"
DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
YEAR_FIRST = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
TIME_WITH_ZONE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)(?:Z|[+-][0-9]{2}:[0-9]{2})\z"
DECIMAL_COMMA = r"^[+-]?(?:[0-9]{1,3}(?:\.[0-9]{3})+|[0-9]+),[0-9]+\z"


def _stripped(c: Column) -> Column:
    return F.regexp_replace(c, rf"^{SPACE}+|{SPACE}+\z", "")


def _capitals(c: Column) -> Column:
    return F.translate(c, string.ascii_lowercase, string.ascii_uppercase)


def _date(c: Column) -> Column:
    """d/M/yyyy and yyyy-M-d as yyyy-MM-dd; a date-time without its zone, which keeps the written date."""

    def parts(pattern: str, year: int, month: int, day: int) -> Column:
        return F.concat_ws("-", F.regexp_extract(c, pattern, year), *[
            F.lpad(F.regexp_extract(c, pattern, k), 2, "0") for k in (month, day)])

    return (F.when(c.rlike(DAY_FIRST), parts(DAY_FIRST, 3, 2, 1)).when(c.rlike(YEAR_FIRST), parts(YEAR_FIRST, 1, 2, 3))
            .otherwise(F.regexp_replace(c, TIME_WITH_ZONE, "$1")))


def _amount(c: Column) -> Column:
    """The number without one currency sign before or after it, and with a decimal point."""
    before = rf"^{CURRENCY}{SPACE}*"
    bare = F.when(c.rlike(before), F.regexp_replace(c, before, "")).otherwise(F.regexp_replace(c, rf"{SPACE}*{CURRENCY}\z", ""))
    return F.when(bare.rlike(DECIMAL_COMMA), F.translate(bare, ",.", ".")).otherwise(bare)


def cleaned_texts() -> dict[str, Column]:
    """Each claim field's text without its formatting faults; NULL stays NULL."""
    text = {c: _stripped(F.col(c)) for c in ("claim_id", "accident_date", "policy_type", "amount", "national_id", "provider_code")}
    return text | {
        "accident_date": _date(text["accident_date"]), "policy_type": _capitals(text["policy_type"]), "amount": _amount(text["amount"]),
        "national_id": _capitals(F.regexp_replace(text["national_id"], rf"[{SPACE}-]+", "")),
        "provider_code": F.nullif(_capitals(text["provider_code"]), F.lit(""))}
