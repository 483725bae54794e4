"""Raw JSON readers: lines and arrays, blank lines skipped, malformed lines kept and flagged."""

from __future__ import annotations

import json
import os
import tempfile

from claimforge.sources.jsonl import read_raw_jsonl, read_typed_jsonl, write_jsonl
from claimforge.schema import VALID_CLAIMS
from claimforge.sources.tables import read_table


def _claim(i):
    return {"claim_id": str(10000 + i), "accident_date": "2025-03-10", "policy_type": "HOGAR",
            "amount": 100 + i, "national_id": "12345678Z", "provider_code": None}


def test_raw_lines_skip_blanks_and_flag_malformed(spark):
    folder = tempfile.mkdtemp(prefix="claimforge-jsonl-")
    # Claim lines made up for the test, with a blank line and a truncated one.
    lines = [json.dumps(_claim(1)), "", "   ", '{"claim_id": "10002", "accid', json.dumps(_claim(3))]
    with open(os.path.join(folder, "part-0.json"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = read_raw_jsonl(spark, folder).collect()
    assert len(rows) == 3
    assert sum(r.malformed for r in rows) == 1
    good = sorted((r.claim_id, r.amount, r.provider_code) for r in rows if not r.malformed)
    assert good == [("10001", "101", None), ("10003", "103", None)]


def test_raw_array_file(spark):
    folder = tempfile.mkdtemp(prefix="claimforge-jsonarray-")
    with open(os.path.join(folder, "sample.json"), "w", encoding="utf-8") as fh:
        json.dump([_claim(i) for i in range(5)], fh, indent=2)
    rows = read_raw_jsonl(spark, folder, multiline=True).collect()
    assert len(rows) == 5 and not any(r.malformed for r in rows)


def test_typed_round_trip_keeps_nulls_and_dates(spark):
    import datetime as dt

    data = [(1, 0, 10001, dt.date(2025, 3, 10), "HOGAR", 99.5, "12345678Z", None),
            (1, 1, 10002, dt.date(2024, 1, 1), "SALUD", 100000.0, "00000000T", "HOSP_001")]
    df = spark.createDataFrame(data, VALID_CLAIMS)
    path = os.path.join(tempfile.mkdtemp(prefix="claimforge-typed-"), "valid")
    write_jsonl(df, path)
    text = spark.read.text(path).collect()
    assert any('"provider_code":null' in r.value for r in text)
    assert any('"accident_date":"2025-03-10"' in r.value for r in text)
    back = sorted(tuple(r) for r in read_typed_jsonl(spark, path, VALID_CLAIMS).collect())
    assert back == sorted(data)


def test_command_line_lists_every_job():
    from claimforge.__main__ import jobs

    names = set(jobs())
    assert {"gold_cost_by_type", "claims_end_to_end", "stream_monthly_kpis", "replay_batch_loads"} <= names
    assert "replay_into" not in names and "validate_stream_into" not in names


def test_command_line_runs_a_job_and_saves_rows(spark, small_dir):
    from claimforge.__main__ import main
    from claimforge.plans.reports import bronze_error_rate

    target = os.path.join(tempfile.mkdtemp(prefix="claimforge-cli-"), "rate")
    assert main(["bronze_error_rate", "--tables", small_dir, "--save", target]) == 0
    saved = [tuple(r) for r in spark.read.parquet(target).collect()]
    assert saved == [tuple(r) for r in bronze_error_rate(spark, small_dir).collect()]


def test_exported_lines_are_compressed_without_loss(spark, small_dir, tmp_path):
    raw = read_table(spark, small_dir, "raw_claims").coalesce(1)
    write_jsonl(raw, f"{tmp_path}/a")
    write_jsonl(raw, f"{tmp_path}/b", compression="none")
    assert sorted(spark.read.text(f"{tmp_path}/a").collect()) == sorted(spark.read.text(f"{tmp_path}/b").collect())
    packed, plain = (sum(f.stat().st_size for f in (tmp_path / x).glob("part-*")) for x in "ab")
    assert 0 < packed < plain / 3
