"""Batches merged by claim equal a merge row by row, however the run is stopped and resumed."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from claimforge.operators import audit
from claimforge.plans import intake, merge
from claimforge.plans.intake import RunPaths
from claimforge.schema import LAKE
from claimforge.sources import versions
from claimforge.sources.tables import read_table
from tests.compare import assert_same_rows


def merged_row_by_row(spark, base, tmp_path):
    """The lake after replacing claims batch by batch, line by line."""
    loaded = sorted((b.loaded_at, b.batch_id, b.source_format) for b in read_table(spark, base, "claim_batches").collect()
                    if b.loaded_at)
    rows = {"table": intake.load_claims_lake(spark, base, out_dir=f"{tmp_path}/t").collect(),
            "jsonl": intake.to_lake(intake.validate_legacy_json_export(spark, base, out_dir=f"{tmp_path}/l")).collect()}
    lake = {}
    for _, batch, source_format in loaded:
        for r in sorted((r for r in rows[source_format] if r.batch_id == batch), key=lambda r: r.line_no):
            lake[r.claim_id] = r
    return lake.values()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_merge_equals_one_row_by_row(spark, request, folder, tmp_path):
    base = request.getfixturevalue(folder)
    want = merged_row_by_row(spark, base, tmp_path)
    got = merge.merge_batch_loads(spark, base, out_dir=f"{tmp_path}/m")
    assert got.schema == LAKE and len(want) > 100
    assert_same_rows(got.collect(), want)
    # A rerun finds nothing to do.
    before = audit.read_trail(spark, f"{tmp_path}/m/audit_trail").count()
    assert_same_rows(merge.merge_batch_loads(spark, base, out_dir=f"{tmp_path}/m").collect(), want)
    assert audit.read_trail(spark, f"{tmp_path}/m/audit_trail").count() == before


def test_stopped_merge_resumes_and_takes_new_batches(spark, odd_dir, tmp_path):
    base, paths = str(tmp_path / "tables"), RunPaths(str(tmp_path / "run"))
    shutil.copytree(odd_dir, base, copy_function=shutil.copyfile)
    os.chmod(base, 0o755)
    batches = read_table(spark, odd_dir, "claim_batches")
    loaded = sorted((b.loaded_at, b.batch_id) for b in batches.collect() if b.loaded_at)
    late = [b for _, b in loaded[::3]]  # these come in a second delivery, some of them loaded before others
    for own in (batches.filter(~F.col("batch_id").isin(late)), batches):
        own.toPandas().to_parquet(f"{base}/claim_batches.parquet", coerce_timestamps="us")
        merge.merge_into(spark, base, paths, stop_after=1)
        # A stop between the lake's new version and its audit records: the part is merged again.
        got = merge.merge_into(spark, base, paths)
    assert_same_rows(got.collect(), merged_row_by_row(spark, odd_dir, tmp_path))
    records = audit.parsed_records(audit.read_trail(spark, paths.trace)).collect()
    assert sorted(r.lote for r in records) == sorted(b for _, b in loaded)
    rows = sum(r.registros_entrada for r in records)
    stored = versions.read_all(spark, paths.validation)
    assert rows == stored.count() and sum(r.registros_invalidos for r in records) == stored.filter("status <> 'valid'").count()
    assert stored.filter("status <> 'valid' AND (codes IS NULL OR (original IS NULL AND line IS NULL))").count() == 0


def test_files_follow_the_size_of_the_lake(spark, small_dir, tmp_path):
    from claimforge.sources.lake import read_lake, write_lake

    lake = intake.load_claims_lake(spark, small_dir, out_dir=f"{tmp_path}/a")
    write_lake(lake.repartition(40), f"{tmp_path}/b")
    stored = read_lake(spark, f"{tmp_path}/b")
    assert len(stored.inputFiles()) == stored.select("policy_type", "accident_year").distinct().count()
