"""Write jobs, streams and replays agree with the lazily derived rows and the reference SQL."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from claimforge.operators import audit
from claimforge.plans import intake, reference_sql, replay
from claimforge.plans.feed import lake_rows
from claimforge.plans.intake import RunPaths
from claimforge.schema import LAKE, VALID_CLAIMS
from claimforge.sources.lake import read_lake
from claimforge.sources.tables import read_table
from claimforge.streaming import jobs as streams
from tests.compare import assert_same_rows, duck_rows

VALID_SQL = reference_sql.FEED + "SELECT " + ", ".join(VALID_CLAIMS.fieldNames()) + " FROM lake"
LAKE_SQL = reference_sql.FEED + "SELECT * FROM lake"


def fresh() -> str:
    return tempfile.mkdtemp(prefix="claimforge-run-")


def test_validate_batch_splits_and_audits(spark, odd_dir):
    out = fresh()
    valid = intake.validate_claim_batch(spark, odd_dir, out_dir=out)
    assert_same_rows(valid.collect(), duck_rows(odd_dir, VALID_SQL))
    quarantined = intake.read_quarantine(spark, RunPaths(out))
    raw = read_table(spark, odd_dir, "raw_claims").count()
    assert valid.count() + quarantined.count() == raw
    assert quarantined.filter(F.size("errors") == 0).count() == 0
    trail = audit.history(audit.read_trail(spark, RunPaths(out).trace)).orderBy("trace_line").collect()
    assert [r.phase for r in trail] == ["ingesta", "validacion"]
    assert trail[1].rows_in == raw and trail[1].rows_valid == valid.count()


def test_load_lake_reads_back_and_keeps_old_table_when_empty(spark, small_dir):
    out = fresh()
    lake = intake.load_claims_lake(spark, small_dir, out_dir=out)
    assert lake.schema == LAKE
    assert_same_rows(lake.collect(), duck_rows(small_dir, LAKE_SQL))
    before = lake.count()
    empty = spark.createDataFrame([], VALID_CLAIMS)
    assert intake.load_into(spark, empty, RunPaths(out).lake, RunPaths(out).trace) is None
    assert intake.read_lake(spark, RunPaths(out).lake).count() == before


def test_partition_read_prunes(spark, small_dir):
    df = intake.read_lake_partitions(spark, small_dir, out_dir=fresh())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "SALUD" in plan
    expected = lake_rows(spark, small_dir).filter("policy_type = 'SALUD' AND accident_year = '2025'")
    assert_same_rows(df.collect(), expected.collect())


def test_end_to_end_rerun_appends_trail(spark, small_dir):
    out = fresh()
    first = intake.claims_end_to_end(spark, small_dir, out_dir=out).collect()
    n1 = audit.read_trail(spark, RunPaths(out).trace).count()
    second = intake.claims_end_to_end(spark, small_dir, out_dir=out).collect()
    n2 = audit.read_trail(spark, RunPaths(out).trace).count()
    assert first == second and n2 == 2 * n1
    assert {r.metric: r.value for r in first}["TOTAL INGESTADOS"] == read_table(spark, small_dir, "raw_claims").count()
    tests = {(r.model, r.column_name, r.test): r for r in
             spark.read.parquet(f"{out}/models/_data_tests").collect()}
    assert len(tests) == 8


def test_jsonl_round_trip_keeps_nulls(spark, odd_dir):
    out = fresh()
    back = intake.write_claims_jsonl(spark, odd_dir, out_dir=out)
    assert_same_rows(back.collect(), duck_rows(odd_dir, VALID_SQL))
    line = spark.read.text(f"{out}/jsonl/valid").filter(F.col("value").contains('"provider_code":null')).first()
    assert line is not None


def test_legacy_export_matches_python_parse(spark, odd_dir):
    valid = intake.validate_legacy_json_export(spark, odd_dir, out_dir=fresh())
    lines = read_table(spark, odd_dir, "claim_lines").collect()
    keys = {"siniestro_id": "claim_id", "fecha_accidente": "accident_date", "tipo_seguro": "policy_type",
            "importe_reclamado": "amount", "dni_asegurado": "national_id", "codigo_proveedor": "provider_code"}
    # Brute force: parse each line with the json module and run the same rules on the texts.
    rows = []
    for r in lines:
        if not r.line.strip():
            continue
        try:
            obj = json.loads(r.line)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        rec = {}
        for k, f in keys.items():
            v = obj.get(k)
            rec[f] = None if v is None else (v if isinstance(v, str) else json.dumps(v))
        rows.append((r.batch_id, r.line_no, rec["claim_id"], rec["accident_date"], rec["policy_type"],
                     rec["amount"], rec["national_id"], rec["provider_code"]))
    from claimforge.operators.validate import annotate, valid_claims
    from claimforge.plans.feed import rules_of
    df = spark.createDataFrame(rows, "batch_id bigint, line_no int, claim_id string, accident_date string, "
                                     "policy_type string, amount string, national_id string, provider_code string")
    expected = valid_claims(annotate(df, rules_of(spark, odd_dir))).collect()
    assert_same_rows(valid.collect(), expected)


def test_streams_equal_batch_results(spark, small_dir):
    valid = streams.stream_validate_claims(spark, small_dir, out_dir=fresh())
    assert_same_rows(valid.collect(), duck_rows(small_dir, VALID_SQL))
    lake = streams.stream_load_lake(spark, small_dir, out_dir=fresh())
    assert_same_rows(lake.collect(), duck_rows(small_dir, LAKE_SQL))
    counts = streams.stream_rejection_counts(spark, small_dir, out_dir=fresh())
    assert_same_rows(counts.collect(), duck_rows(small_dir, reference_sql.REJECTION_REASON_COUNTS))
    cost = streams.stream_cost_by_type(spark, small_dir, out_dir=fresh())
    assert_same_rows(cost.collect(), duck_rows(small_dir, reference_sql.GOLD_COST_BY_TYPE))
    kpis = streams.stream_monthly_kpis(spark, small_dir, out_dir=fresh())
    assert_same_rows(kpis.collect(), duck_rows(small_dir, reference_sql.MONTHLY_KPI_MART))


def test_stream_restart_neither_loses_nor_repeats(spark, small_dir):
    out = fresh()
    first = streams.stream_validate_claims(spark, small_dir, out_dir=out).count()
    again = streams.stream_validate_claims(spark, small_dir, out_dir=out).count()
    assert first == again == len(duck_rows(small_dir, VALID_SQL))


def test_replay_resumes_and_snapshots(spark):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    paths = RunPaths(fresh())
    part = replay.replay_into(spark, base, paths, stop_after=3).count()
    resumed = sorted(tuple(r) for r in replay.replay_into(spark, base, paths).collect())
    whole = sorted(tuple(r) for r in replay.replay_batch_loads(spark, base, out_dir=fresh()).collect())
    assert part == 3 and resumed == whole
    assert [r[0] for r in whole] == list(range(1, len(whole) + 1))
    v0 = replay.read_version(spark, paths, 0)
    first_batch = whole[0][1]
    expected = lake_rows(spark, base).filter(F.col("batch_id") == first_batch)
    assert_same_rows(v0.collect(), expected.collect())
    assert replay.read_version(spark, paths, 10_000).count() == 0
    plan = spark.read.parquet(f"{paths.root}/load_plan")
    v = replay.version_at(plan, dt.datetime(2025, 6, 30, tzinfo=dt.timezone.utc))
    assert v is None or v >= 0
    # Stored versions are read without the source tables.
    at = dt.datetime(2025, 6, 30, tzinfo=dt.timezone.utc)
    stored = replay.lake_snapshot_as_of(spark, "/no/such/folder", at, stored_dir=paths.root)
    assert_same_rows(stored.collect(), replay.read_version(spark, paths, v).collect())
    assert replay.lake_snapshot_as_of(spark, base, version=10_000, stored_dir=paths.root).isEmpty()


def test_snapshots_ignore_loads_that_were_not_committed(spark, small_dir):
    paths, late = RunPaths(fresh()), dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    assert replay.stored_snapshot(spark, paths, late).isEmpty()
    replay.replay_into(spark, small_dir, paths, stop_after=2)
    done = spark.read.parquet(f"{paths.root}/load_plan").filter("written and load_seq <= 2")
    last = done.agg(F.max("lake_version")).first()[0]
    assert last is not None
    assert_same_rows(replay.stored_snapshot(spark, paths, late).collect(), replay.read_version(spark, paths, last).collect())
    assert replay.stored_snapshot(spark, paths, version=last + 1).isEmpty()


def test_upsert_matches_brute_force(spark, small_dir):
    merged = intake.upsert_claim_corrections(spark, small_dir, out_dir=fresh()).collect()
    from claimforge.plans.reports import latest_valid_corrections
    winners = {r.claim_id: r for r in latest_valid_corrections(spark, small_dir).collect()}
    lake = lake_rows(spark, small_dir).collect()
    kept = [r for r in lake if r.claim_id not in winners]
    assert len(merged) == len(kept) + len(winners)
    got_new = {r.claim_id: r for r in merged if r.correction_id is not None}
    assert set(got_new) == set(winners)
    for cid, w in winners.items():
        assert got_new[cid].correction_id == w.correction_id and got_new[cid].amount == w.amount


def test_trace_history_matches_python(spark, odd_dir):
    got = {r.trace_line: r for r in audit.history(read_table(spark, odd_dir, "run_trace")).collect()}
    first: dict[str, int] = {}
    for r in read_table(spark, odd_dir, "run_trace").collect():
        first[r.line] = min(first.get(r.line, r.trace_line), r.trace_line)
    want = {}
    for line, tl in first.items():
        try:
            obj = json.loads(line)
        except ValueError:
            continue
        if isinstance(obj, dict):
            want[tl] = obj
    assert set(got) == set(want)
    for tl, obj in want.items():
        g = got[tl]
        assert g.phase == obj.get("fase") and g.status == obj.get("estado")
        assert g.version == obj.get("delta_version")
        reasons = obj.get("motivos_rechazo")
        assert (g.reasons is None) == (reasons is None)
        if reasons is not None:
            assert [(x.message, x.n) for x in g.reasons] == sorted(reasons.items())


def test_export_lines_split_into_valid_and_quarantine(spark, odd_dir):
    from claimforge.plans.reports import legacy_export_quarantine

    valid = intake.validate_legacy_json_export(spark, odd_dir, out_dir=fresh())
    quarantined = legacy_export_quarantine(spark, odd_dir).collect()
    lines = read_table(spark, odd_dir, "claim_lines").collect()
    non_blank = [r for r in lines if r.line.strip()]
    assert valid.count() + len(quarantined) == len(non_blank)

    def is_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    malformed = {(r.batch_id, r.line_no) for r in non_blank if not is_object(r.line)}
    flagged = {(r.batch_id, r.line_no) for r in quarantined if list(r.codes) == ["malformed_json"]}
    assert malformed and flagged == malformed
    assert all(r.codes for r in quarantined)


def test_corrections_split_into_winners_and_quarantine(spark, odd_dir):
    from claimforge.plans.feed import validated_corrections
    from claimforge.plans.reports import correction_quarantine

    rejected = correction_quarantine(spark, odd_dir)
    checked = validated_corrections(spark, odd_dir)
    assert rejected.count() + checked.filter(F.size("errors") == 0).count() == checked.count()
    assert rejected.filter(F.size("errors") == 0).count() == 0


def test_data_tests_match_sql(spark, odd_dir):
    got = {(r.model, r.column_name, r.test): r.failures for r in intake.run_data_tests(spark, odd_dir, out_dir=fresh()).collect()}
    dup = len(duck_rows(odd_dir, reference_sql.DUPLICATE_CLAIM_IDS))
    nulls = {(m, c): n for m, c, n in duck_rows(odd_dir, reference_sql.CHECK_NOT_NULL)}
    bad_values = duck_rows(odd_dir, reference_sql.CHECK_ACCEPTED_VALUES)
    assert len(got) == 8
    assert got[("silver_claims_model", "claim_id", "unique")] == dup
    for (m, c), n in nulls.items():
        assert got[(m, c, "not_null")] == n
    for c in ("policy_type_norm", "amount_category"):
        assert got[("silver_claims_model", c, "accepted_values")] == sum(n for col, _, n in bad_values if col == c)


def test_write_metrics_come_from_the_written_rows(spark, odd_dir):
    out = fresh()
    m = intake.audit_write_metrics(spark, odd_dir, out_dir=out).collect()
    assert len(m) == 1
    lake = intake.read_lake(spark, RunPaths(out).lake)
    n = lake.count()
    assert m[0].rows_in == m[0].rows_out == n
    assert list(m[0].partitions) == sorted(r.policy_type for r in lake.select("policy_type").distinct().collect())
    assert list(m[0].added_columns) == ["accident_year", "amount_band"] and m[0].status == "ok"
    assert m[0].output_path == RunPaths(out).lake and m[0].format == "parquet"


def test_schema_enforcement_refuses_changed_writes(spark, small_dir):
    folder = fresh()
    got = {r.attempt: r for r in intake.enforce_lake_schema(spark, small_dir, out_dir=folder).collect()}
    assert got["as stored"].accepted
    assert not got["extra column"].accepted and "note" in got["extra column"].reason
    assert not got["amount as float"].accepted and "amount" in got["amount as float"].reason
    assert_same_rows(read_lake(spark, RunPaths(folder).lake).collect(), lake_rows(spark, small_dir).collect())


def test_stream_resumes_as_files_arrive(spark, odd_dir):
    """Files land in a folder over time; each restart picks up only the new ones."""
    import os
    import shutil

    base = fresh()
    shutil.copy(os.path.join(odd_dir, "coverage_rules.parquet"), base)
    raw = read_table(spark, odd_dir, "raw_claims")
    batches = sorted(r.batch_id for r in raw.select("batch_id").distinct().collect())
    landing = os.path.join(base, "raw_claims.parquet")
    waves = [batches[: len(batches) // 3], batches[len(batches) // 3:]]
    out = fresh()
    counts = []
    for i, wave in enumerate(waves):
        raw.filter(F.col("batch_id").isin(wave)).write.mode("overwrite").parquet(os.path.join(landing, f"wave={i}"))
        counts.append(streams.stream_validate_claims(spark, base, out_dir=out).count())
    expected = duck_rows(odd_dir, VALID_SQL)
    final = streams.stream_validate_claims(spark, base, out_dir=out).collect()
    assert counts[0] < counts[1] == len(expected)
    assert_same_rows(final, expected)


def test_kpi_stream_merges_late_claims_into_stored_months(spark, odd_dir):
    """Claims of the same months arrive in three files; the mart must equal the whole-table one."""
    import os
    import shutil

    base = fresh()
    shutil.copy(os.path.join(odd_dir, "coverage_rules.parquet"), base)
    raw = read_table(spark, odd_dir, "raw_claims")
    landing = os.path.join(base, "raw_claims.parquet")
    out = fresh()
    for i in range(3):
        raw.filter(F.pmod(F.col("line_no"), F.lit(3)) == i).write.mode("overwrite").parquet(
            os.path.join(landing, f"wave={i}"))
        mart = streams.stream_monthly_kpis(spark, base, out_dir=out)
    assert_same_rows(mart.collect(), duck_rows(odd_dir, reference_sql.MONTHLY_KPI_MART))


def test_export_stream_equals_batch(spark, odd_dir):
    streamed = streams.stream_legacy_json_export(spark, odd_dir, out_dir=fresh()).collect()
    batch = intake.validate_legacy_json_export(spark, odd_dir, out_dir=fresh()).collect()
    assert_same_rows(streamed, batch)


def test_reports_over_a_stored_lake_match_the_derived_lake(spark, odd_dir):
    from claimforge.plans import reports

    out = fresh()
    intake.load_claims_lake(spark, odd_dir, out_dir=out)
    stored = RunPaths(out).lake
    for name in ("gold_cost_by_type", "gold_yearly_change", "monthly_kpi_mart", "provider_scorecard_mart",
                 "outliers_3sigma", "silver_amount_segments", "check_not_null"):
        derived = getattr(reports, name)(spark, odd_dir).collect()
        from_store = getattr(reports, name)(spark, odd_dir, lake_path=stored).collect()
        assert_same_rows(from_store, derived)
    # A sketch estimate may differ with the data layout, within its error bound.
    a = {(r.policy_type, r.accident_year): r.insured_approx for r in reports.approx_distinct_insured(spark, odd_dir).collect()}
    b = {(r.policy_type, r.accident_year): r.insured_approx
         for r in reports.approx_distinct_insured(spark, odd_dir, lake_path=stored).collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) <= 0.05 * a[k] for k in a)
