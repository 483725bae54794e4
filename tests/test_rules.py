"""Hand-built boundary cases for each field rule and for the amount bandings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimforge.functions.bands import lake_band, macro_band, model_category, segment
from claimforge.operators.validate import annotate, rule_codes
from claimforge.rules import ClaimRules

RULES = ClaimRules(caps={"HOGAR": 50000.0, "COCHE": 30000.0, "SALUD": 100000.0},
                   providers={"HOGAR": ("HOGAR_REPAR_001", "HOGAR_REPAR_002"), "COCHE": ("TALLER_001", "TALLER_002"),
                              "SALUD": ("CLINICA_001", "HOSP_001", "HOSP_002")},
                   as_of=dt.date(2026, 1, 1))
BASE = dict(claim_id="12345", accident_date="2025-03-10", policy_type="HOGAR", amount="2500",
            national_id="12345678Z", provider_code="HOGAR_REPAR_001")

CASES = [
    ({}, []),
    ({"claim_id": "10000"}, []), ({"claim_id": "99999"}, []), ({"claim_id": " 12345 "}, []),
    ({"claim_id": "12345.0"}, []), ({"claim_id": "0012345"}, []),
    ({"claim_id": "9999"}, ["id_out_of_range"]), ({"claim_id": "100000"}, ["id_out_of_range"]),
    ({"claim_id": "99999999999999999999999"}, ["id_out_of_range"]),
    ({"claim_id": "abc"}, ["id_not_integer"]), ({"claim_id": "12345.5"}, ["id_not_integer"]),
    ({"claim_id": "1.2e4"}, ["id_not_integer"]), ({"claim_id": "１２３４５"}, ["id_not_integer"]),
    ({"claim_id": ""}, ["id_not_integer"]), ({"claim_id": None}, ["id_missing"]),
    ({"accident_date": "2026-01-01"}, []), ({"accident_date": "2025-03-10T08:30:00"}, []),
    ({"accident_date": "2025-03-10T08:30:00.123"}, []),
    ({"accident_date": "2026-01-02"}, ["date_in_future"]),
    ({"accident_date": "2025-02-30"}, ["date_unparseable"]), ({"accident_date": "10/3/2025"}, ["date_unparseable"]),
    ({"accident_date": "2025-3-10"}, ["date_unparseable"]), ({"accident_date": "N/A"}, ["date_unparseable"]),
    ({"accident_date": "2025-03-10T08:30:00+01:00"}, ["date_unparseable"]),
    ({"accident_date": "2025-03-10T08:30:00Z"}, ["date_unparseable"]),
    ({"accident_date": "2025-03-10T25:30:00"}, ["date_unparseable"]),
    ({"accident_date": "0000-00-00"}, ["date_unparseable"]), ({"accident_date": None}, ["date_missing"]),
    ({"policy_type": "hogar"}, ["type_not_allowed"]), ({"policy_type": " HOGAR"}, ["type_not_allowed"]),
    ({"policy_type": "HOGAR "}, ["type_not_allowed"]), ({"policy_type": ""}, ["type_not_allowed"]),
    ({"policy_type": None}, ["type_missing"]),
    ({"amount": "0.01"}, []), ({"amount": "50000"}, []), ({"amount": " 2500 "}, []), ({"amount": "2.5e3"}, []),
    ({"amount": "0"}, ["amount_not_positive"]), ({"amount": "-1"}, ["amount_not_positive"]),
    ({"amount": "-0"}, ["amount_not_positive"]), ({"amount": "50000.01"}, ["amount_over_cap"]),
    ({"amount": "abc"}, ["amount_not_numeric"]), ({"amount": "NaN"}, ["amount_not_numeric"]),
    ({"amount": "Infinity"}, ["amount_not_numeric"]), ({"amount": "-inf"}, ["amount_not_numeric"]),
    ({"amount": "12,50"}, ["amount_not_numeric"]), ({"amount": "EUR 300"}, ["amount_not_numeric"]),
    ({"amount": "1e999"}, ["amount_not_numeric"]), ({"amount": None}, ["amount_missing"]),
    ({"policy_type": "OTRO", "amount": "999999", "provider_code": "X"}, ["type_not_allowed"]),
    ({"national_id": "00000000T"}, []), ({"national_id": "99999999R"}, []),
    ({"national_id": "12345678A"}, ["nid_check_letter"]), ({"national_id": "12345678z"}, ["nid_format"]),
    ({"national_id": "1234567Z"}, ["nid_length"]), ({"national_id": "12345678-Z"}, ["nid_length"]),
    ({"national_id": "1234567 Z"}, ["nid_format"]), ({"national_id": None}, ["nid_missing"]),
    ({"provider_code": None}, []), ({"provider_code": ""}, ["provider_not_allowed"]),
    ({"provider_code": "TALLER_001"}, ["provider_not_allowed"]),
    ({"provider_code": "hogar_repar_001"}, ["provider_not_allowed"]),
    ({"claim_id": "abc", "accident_date": "x", "amount": "-5", "national_id": "1", "provider_code": "X"},
     ["id_not_integer", "date_unparseable", "amount_not_positive", "nid_length", "provider_not_allowed"]),
]


@pytest.fixture(scope="module")
def coded(spark):
    # Claim rows made up for the test, one per case.
    rows = [(i, {**BASE, **change}) for i, (change, _) in enumerate(CASES)]
    df = spark.createDataFrame(
        [(1, i, r["claim_id"], r["accident_date"], r["policy_type"], r["amount"], r["national_id"],
          r["provider_code"]) for i, r in rows],
        "batch_id bigint, line_no int, claim_id string, accident_date string, policy_type string, "
        "amount string, national_id string, provider_code string")
    return {r.line_no: list(r.codes) for r in rule_codes(annotate(df, RULES)).collect()}


@pytest.mark.parametrize("index", range(len(CASES)))
def test_rule_codes(coded, index):
    change, expected = CASES[index]
    assert coded[index] == expected, change


def test_rules_from_table_collapse_copies(spark):
    coverage = spark.createDataFrame(
        [("HOGAR", "HOGAR_REPAR_001", 50000.0), ("HOGAR", "HOGAR_REPAR_001", 50000.0), ("COCHE", "TALLER_001", 30000.0)],
        "policy_type string, provider_code string, max_amount double")
    rules = ClaimRules.from_table(coverage)
    assert sorted(rules.caps) == ["COCHE", "HOGAR"]
    assert rules.providers["HOGAR"] == ("HOGAR_REPAR_001",)


def test_large_rule_table_takes_join_path(spark, small_dir):
    from claimforge.operators.validate import annotate as ann
    from claimforge.sources.tables import read_table

    coverage = read_table(spark, small_dir, "coverage_rules")
    literal = ClaimRules.from_table(coverage)
    joined = ClaimRules.from_table(coverage, literal_limit=2)
    assert joined.table is not None
    raw = read_table(spark, small_dir, "raw_claims")
    a = sorted((r.batch_id, r.line_no, tuple(r.codes)) for r in rule_codes(ann(raw, literal)).collect())
    b = sorted((r.batch_id, r.line_no, tuple(r.codes)) for r in rule_codes(ann(raw, joined)).collect())
    assert a == b


def test_bandings_disagree_where_intended(spark):
    df = spark.createDataFrame([(x,) for x in (999.99, 1000.0, 5000.0, 5000.01, 20000.0, 20000.01, None)],
                               "amount double")
    got = df.select(lake_band(F.col("amount")).alias("a"), macro_band(F.col("amount")).alias("b"),
                    model_category(F.col("amount")).alias("c"), segment(F.col("amount")).alias("d")).collect()
    assert [tuple(r) for r in got] == [
        ("bajo", "BAJO", "BAJO", "BAJO (<1k)"), ("medio", "MEDIO", "MEDIO", "MEDIO (1k-5k)"),
        ("alto", "ALTO", "MEDIO", "MEDIO (1k-5k)"), ("alto", "ALTO", "ALTO", "ALTO (5k-20k)"),
        ("alto", "ALTO", "ALTO", "ALTO (5k-20k)"), ("alto", "ALTO", "ALTO", "MUY ALTO (>20k)"),
        ("alto", "ALTO", "SIN_CLASIFICAR", "MUY ALTO (>20k)")]
