"""Streams whose input arrives in pieces, twice, out of order, and with stops in between."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from claimforge.operators import audit
from claimforge.plans import intake, reference_sql
from claimforge.plans.feed import lake_rows, rules_of
from claimforge.plans.intake import RunPaths
from claimforge.sources.tables import read_table
from claimforge.streaming import corrections, jobs, once
from tests.compare import assert_same_rows, duck_rows


@pytest.fixture
def landing(odd_dir, tmp_path):
    """A folder of tables to which files can be added."""
    base = tmp_path / "tables"
    base.mkdir()
    for name in ("coverage_rules", "raw_claims"):
        shutil.copyfile(f"{odd_dir}/{name}.parquet", base / f"{name}.parquet")
    return str(base)


def test_corrections_in_any_order_equal_the_batch_upsert(spark, odd_dir, landing, tmp_path):
    every = read_table(spark, odd_dir, "claim_corrections")
    paths, rules = RunPaths(str(tmp_path / "run")), rules_of(spark, odd_dir)
    for wave in (2, 0, 1):  # later corrections come first
        arrived = every.filter(F.col("correction_id") % 3 == wave).orderBy(F.desc("correction_id"))
        arrived.write.parquet(f"{landing}/claim_corrections.parquet/wave={wave}")
        got = corrections.stream_upsert_corrections(spark, landing, out_dir=paths.root)
        claims = {r.claim_id for r in got.select("claim_id").distinct().collect()}
        assert claims >= {r.claim_id for r in lake_rows(spark, landing).select("claim_id").collect()}
    want = duck_rows(odd_dir, reference_sql.UPSERTED_LAKE)
    assert_same_rows(got.collect(), want)
    # A micro-batch that comes again after a stop changes nothing.
    corrections.apply_corrections(arrived, 2, paths, rules)
    assert_same_rows(corrections.corrected_lake(spark, paths, rules).collect(), want)
    rejected = spark.read.parquet(f"{paths.root}/corrections_quarantine")
    assert rejected.count() == intake.correction_rejects(intake.annotate(every, rules)).count() > 0


def test_every_record_is_loaded_once(spark, odd_dir, tmp_path):
    base, paths = tmp_path / "tables", RunPaths(str(tmp_path / "run"))
    base.mkdir()
    shutil.copyfile(f"{odd_dir}/coverage_rules.parquet", base / "coverage_rules.parquet")
    raw = read_table(spark, odd_dir, "raw_claims")
    waves = [raw.filter("line_no % 2 = 0"), raw.filter("line_no % 3 = 0"), raw]
    for k, wave in enumerate(waves):
        wave.write.parquet(f"{base}/raw_claims.parquet/wave={k}")
        lake = once.stream_intake_once(spark, str(base), out_dir=paths.root)
    want = set(duck_rows(odd_dir, reference_sql.LAKE_ROWS))
    assert_same_rows(lake.collect(), want)
    n_records = raw.select("batch_id", "line_no").distinct().count()
    rejected = once.stored_records(spark, paths, "quarantined")
    assert rejected.count() == n_records - len(want) and rejected.filter("size(errors) = 0 OR original IS NULL").count() == 0
    # The last micro-batch comes again after a stop behind its audit record.
    once.load_part(raw.withColumn("repeated", F.lit(False)), 2, paths, rules_of(spark, odd_dir))
    assert lake.count() == once.stored_records(spark, paths, "valid").count()
    trail = audit.parsed_records(audit.read_trail(spark, paths.trace)).collect()
    total = {c: sum(r[c] for r in trail) for c in trail[0].asDict() if c.startswith("registros") and trail[0][c] is not None}
    assert len(trail) == 3 and total["registros_entrada"] == sum(w.count() for w in waves)
    assert total["registros_entrada"] == total["registros_repetidos"] + total["registros_validos"] + total["registros_invalidos"]
    assert total["registros_validos"] == total["registros_salida"] == len(want)
    assert sum(sum(r.motivos_rechazo.values()) for r in trail) == rejected.select(F.sum(F.size("errors"))).first()[0]


def test_one_large_file_is_shared_out_among_tasks(spark, small_dir, tmp_path):
    keys = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"}
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        jobs.stream_load_lake(spark, small_dir, out_dir=str(tmp_path))
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert len({f.name.split("-")[1] for f in tmp_path.glob("records/**/part-*.parquet")}) > 1
