"""Text that only looks valid, strict JSON, exact totals and streams over empty feeds."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from claimforge.functions import parsing
from claimforge.operators import approx, audit, gold, legacy
from claimforge.operators.validate import annotate
from claimforge.rules import ClaimRules
from claimforge.schema import CLAIM_FIELDS, LAKE, SOURCE_SCHEMAS
from claimforge.sources import jsonl
from claimforge.streaming import jobs


def test_a_last_newline_is_no_part_of_a_value(spark):
    rows = spark.createDataFrame([("12345\n", "2500\n", "2025-03-10T08:30:00\n"), ("12345", "2500", "2025-03-10T08:30:00")],
                                 "a string, b string, c string")
    found = rows.select(parsing.claim_id_number(F.col("a")), parsing.amount_number(F.col("b")),
                        parsing.accident_date_value(F.col("c"))).collect()
    assert [[v is None for v in r] for r in found] == [[True] * 3, [False] * 3]


def test_only_one_strict_json_object_is_a_record(spark):
    # Made-up lines in the shapes that broken exports have.
    lines = ['{"siniestro_id": 1}', '{"siniestro_id": 1}{"siniestro_id": 2}', '{"siniestro_id": 1}, {"siniestro_id": 2}',
             '{"siniestro_id": 1} junk}', "{'siniestro_id': 1}", '{"importe_reclamado": NaN}', "[1]",
             '{"siniestro_id": 12345}]', '{"siniestro_id": 12345}] junk', '{"siniestro_id": 12345}, {"_end": "1"}], [',
             '{"siniestro_id": 12345},']
    df = spark.createDataFrame([(k, line) for k, line in enumerate(lines)], "k int, line string")
    found = [r.malformed for r in legacy.parse_lines(df).orderBy("k").collect()]
    assert found == [False] + [True] * 10


def test_trail_records_survive_odd_counts_and_times(spark):
    base = {"fase": "ingesta", "timestamp": "2025-01-01T10:00:00"}
    lines = [base | {"registros_entrada": 10}, base | {"registros_entrada": "10"}, base | {"registros_entrada": 10.0},
             base | {"timestamp": "yesterday"}]
    df = spark.createDataFrame([(k, json.dumps(x)) for k, x in enumerate(lines)], "trace_line long, line string")
    rows = audit.history(df).orderBy("trace_line").collect()
    assert [r.rows_in for r in rows] == [10, 10, 10, None]
    assert rows[3].logged_at is None and rows[0].logged_at is not None


def test_cut_off_trail_lines_are_no_records(spark):
    # Made-up lines: a whole record, and ones that another write has damaged.
    good = '{"fase": "ingesta", "timestamp": "2025-01-01T10:00:00", "estado": "ok"}'
    df = spark.createDataFrame(list(enumerate([good, good + "]", good + "] cut", good[:-9]])), "trace_line long, line string")
    assert [r.trace_line for r in audit.history(df).collect()] == [0]


def test_only_the_known_policy_types_pass(spark):
    table = spark.createDataFrame([("HOGAR", "A", 10.0), ("VIDA", "B", 10.0)], "policy_type string, provider_code string, max_amount double")
    claims = [("12345", "2025-01-01", kind, "5", "00000000T", provider) for kind, provider in
              (("HOGAR", "A"), ("VIDA", "B"), ("SALUD", None), ("SALUD", "A"))]
    df = spark.createDataFrame(claims, ", ".join(f"{c} string" for c in CLAIM_FIELDS))
    for limit in (10, 0):  # rules as literals and as a joined table
        checked = annotate(df, ClaimRules.from_table(table, literal_limit=limit))
        found = {(r.policy_type, r.provider_code): [e.code for e in r.errors] for r in checked.collect()}
        assert found == {("HOGAR", "A"): [], ("VIDA", "B"): ["type_not_allowed"], ("SALUD", None): [],
                         ("SALUD", "A"): ["provider_not_allowed"]}


def test_distinct_insured_are_counted_exactly(spark):
    ids = ["00000000T", "00000000T", "00000001R", "00032768X", "00032769B", "99999999R"]
    rows = [(None, None, 1, None, "HOGAR", 1.0, nid, None, "2025", None) for nid in ids]
    assert approx.distinct_insured(spark.createDataFrame(rows, LAKE)).collect() == [("HOGAR", "2025", 6, 5)]


def test_times_are_exported_as_dates(spark, tmp_path):
    jsonl.write_jsonl(spark.sql("SELECT timestamp'2025-03-01 10:20:30' t, array(date'2025-03-02') d, null n"), f"{tmp_path}/x")
    assert [r.value for r in spark.read.text(f"{tmp_path}/x").collect()] == ['{"t":"2025-03-01","d":["2025-03-02"],"n":null}']


def test_equal_costs_share_a_rank_in_any_order(spark):
    values = [("A", x) for x in (0.1, 0.2, 0.3)] + [("B", x) for x in (0.3, 0.2, 0.1)]
    rows = [(None, None, k, None, "HOGAR", amount, None, code, None, None) for k, (code, amount) in enumerate(values)]
    lake = spark.createDataFrame(rows, LAKE).coalesce(1)
    assert {r["rank"] for r in gold.provider_rank(lake).collect()} == {1}


def test_streams_over_an_empty_folder_give_empty_results(spark, tmp_path, small_dir):
    for name in ("raw_claims", "claim_lines"):
        spark.createDataFrame([], SOURCE_SCHEMAS[name]).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    spark.read.parquet(f"{small_dir}/coverage_rules.parquet").write.parquet(f"{tmp_path}/coverage_rules.parquet")
    for job in (jobs.stream_validate_claims, jobs.stream_load_lake, jobs.stream_legacy_json_export,
                jobs.stream_rejection_counts, jobs.stream_cost_by_type, jobs.stream_monthly_kpis):
        assert job(spark, str(tmp_path), out_dir=f"{tmp_path}/{job.__name__}").count() == 0, job.__name__
