"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

from claimforge.operators.corrections import latest_valid, upsert
from claimforge.plans import reports
from claimforge.plans.feed import lake_rows, rules_of, validated_corrections


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_has_no_python_and_stays_in_codegen(spark, small_dir):
    df = reports.claim_rule_codes(spark, small_dir)
    df.collect()
    plan = plan_of(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    # Every projection, the one computing the reason codes included, is in a codegen stage.
    tree = formatted.split("\n\n")[0].split("== Initial Plan ==")[0]
    projects = [line.strip(" :+-") for line in tree.splitlines() if "Project (" in line]
    assert projects and all(p.startswith("* Project") for p in projects), projects


def test_outlier_reports_do_not_window_claim_rows(spark, small_dir):
    for df in (reports.gold_outliers_2sigma(spark, small_dir), reports.outliers_3sigma(spark, small_dir)):
        df.collect()
        plan = plan_of(df)
        assert "Window" not in plan
        assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_upsert_filters_the_lake_with_a_broadcast(spark, small_dir):
    rules = rules_of(spark, small_dir)
    merged = upsert(lake_rows(spark, small_dir), latest_valid(validated_corrections(spark, small_dir)), rules)
    merged.collect()
    plan = plan_of(merged)
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_lake_reports_read_only_needed_columns(spark, small_dir):
    df = reports.bronze_error_rate(spark, small_dir)
    df.collect()
    plan = plan_of(df)
    assert "ReadSchema: struct<policy_type:string>" in plan


def test_reports_that_need_their_rows_twice_validate_the_feed_once(spark, small_dir):
    for report in (reports.gold_outliers_2sigma, reports.outliers_3sigma, reports.check_not_null):
        assert "raw_claims" not in plan_of(report(spark, small_dir))
    assert plan_of(reports.check_accepted_values(spark, small_dir)).count("FileScan") == 1
