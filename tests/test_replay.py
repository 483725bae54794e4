"""Replays take a few jobs however many loads there are, and every load stays readable."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from claimforge.plans import replay
from claimforge.plans.feed import lake_rows
from claimforge.plans.intake import RunPaths
from claimforge.rules import DEFAULT_AS_OF
from claimforge.schema import CLAIM_BATCHES, COVERAGE_RULES, RAW_CLAIMS
from claimforge.sources import versions
from tests.compare import assert_same_rows

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
LOADS = 30


@pytest.fixture(scope="module")
def many_loads(spark, tmp_path_factory):
    """Thirty made-up batches of two claims each; every fifth holds no valid one."""
    base = str(tmp_path_factory.mktemp("loads"))
    times = [START + dt.timedelta(hours=k // 2) for k in range(LOADS)]
    batches = [(k, "table", "s", None, t, t, None) for k, t in enumerate(times)]
    rows = [(k, line, t, str(20000 + k), "2024-05-01", "HOGAR", "bad" if k % 5 == 0 else str(10 + line), "12345678Z", "H1")
            for k, t in enumerate(times) for line in (0, 1)]
    for name, data, schema in (("claim_batches", batches, CLAIM_BATCHES), ("raw_claims", rows, RAW_CLAIMS),
                               ("coverage_rules", [("HOGAR", "H1", 1000.0)], COVERAGE_RULES)):
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    return base


def test_loads_are_written_in_a_few_parts(spark, many_loads, tmp_path):
    paths = RunPaths(f"{tmp_path}/r")
    plan = sorted(tuple(r) for r in replay.replay_into(spark, many_loads, paths).collect())
    written = [k for k in range(LOADS) if k % 5]
    assert plan == [(k + 1, k, 2, 2 * (k % 5 > 0), 2 * (k % 5 == 0), k % 5 > 0, sum(w <= k for w in written) - 1 if k else None)
                    for k in range(LOADS)]
    assert 1 < len(versions.complete(spark, f"{paths.root}/lake_versions")) <= replay.PARTS


def test_every_row_is_stored_once(spark, many_loads, tmp_path):
    replay.replay_into(spark, many_loads, RunPaths(f"{tmp_path}/r"))
    files = [pq.ParquetFile(path) for path in tmp_path.rglob("*.parquet")]
    assert sum(f.metadata.num_rows for f in files if "line_no" in f.schema_arrow.names) == 2 * LOADS


def test_a_replay_stopped_before_its_plan_keeps_complete_parts(spark, many_loads, tmp_path):
    paths = RunPaths(f"{tmp_path}/r")
    plan = replay.store_loads(spark, many_loads, paths, DEFAULT_AS_OF, 3)
    first, *others = versions.complete(spark, f"{paths.root}/lake_versions")
    for folder in others:
        Path(folder, "_SUCCESS").unlink()
    again = replay.store_loads(spark, many_loads, paths, DEFAULT_AS_OF, 3)
    assert first in versions.complete(spark, f"{paths.root}/lake_versions")
    assert not set(others) & {r.folder for r in again.collect()}
    assert_same_rows(again.drop("folder").collect(), plan.drop("folder").collect())


def test_a_replay_stopped_within_a_part_resumes_there(spark, many_loads, tmp_path):
    paths = RunPaths(f"{tmp_path}/r")
    for stop in (4, 5, 17, None):
        replay.replay_into(spark, many_loads, paths, parts=2, stop_after=stop)
        assert replay.committed_through(spark, paths) == (stop or LOADS)
    assert replay.committed_loads(spark, paths).count() == LOADS
    lake = lake_rows(spark, many_loads).collect()
    for version, batch in ((0, 1), (3, 4), (12, 16), (23, 29)):
        assert_same_rows(replay.stored_snapshot(spark, paths, version=version).collect(), [r for r in lake if r.batch_id == batch])
    assert_same_rows(replay.stored_snapshot(spark, paths, START + dt.timedelta(hours=2)).collect(), [r for r in lake if r.batch_id == 4])


def test_a_snapshot_reads_one_part_only(spark, many_loads, tmp_path):
    snapshot = replay.lake_snapshot_as_of(spark, many_loads, START + dt.timedelta(hours=2), out_dir=f"{tmp_path}/s")
    assert {r.batch_id for r in snapshot.collect()} == {4}
    assert len(versions.complete(spark, f"{tmp_path}/s/lake_versions")) > 1
    assert len({f.split("/version=")[1].split("/")[0] for f in snapshot.inputFiles()}) == 1
