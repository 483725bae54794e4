"""Raw JSON exports and reconciled runs equal brute-force versions in plain Python."""

from __future__ import annotations

import json

import pytest

from claimforge.operators import audit, legacy
from claimforge.operators.legacy import LEGACY_KEYS
from claimforge.plans import reports
from claimforge.sources.tables import read_table
from tests.compare import assert_same_rows


def parsed(text):
    """The JSON value with numbers as written, or None if the text is not standard JSON."""

    def refuse(name):
        raise ValueError(name)

    try:
        return json.loads(text, parse_int=str, parse_float=str, parse_constant=refuse)
    except ValueError:
        return None


def fields(obj):
    values = [obj.get(k) for k in LEGACY_KEYS]
    return [json.dumps(v) if isinstance(v, bool) else v for v in values]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_raw_json_keeps_every_value(spark, request, folder):
    base = request.getfixturevalue(folder)
    want = []
    for r in read_table(spark, base, "claim_lines").collect():
        if r.line and r.line.strip():
            obj = parsed(r.line)
            ok = isinstance(obj, dict)
            want.append(("jsonl", r.batch_id, r.line_no, *(fields(obj) if ok else [None] * 6), None if ok else r.line))
    for r in read_table(spark, base, "claim_files").collect():
        if r.content and r.content.strip():
            objs = parsed(r.content)
            if isinstance(objs, list) and all(isinstance(o, dict) for o in objs):
                want += [("array", r.file_id, k, *fields(o), None) for k, o in enumerate(objs)]
            else:
                want.append(("array", r.file_id, 0, *[None] * 6, r.content))
    assert_same_rows(reports.read_raw_json(spark, base).collect(), want)


def test_raw_files_of_every_kind(spark):
    # File texts made up for the test.
    texts = ['[{"siniestro_id": 12345.0, "importe_reclamado": 1e2}, {"siniestro_id": " x "}]', "[]", " ", None,
             '{"siniestro_id": 1}', '[{"siniestro_id": 1}', '[{"siniestro_id": 1}] x', "[1]", "[null]",
             '[{"siniestro_id": 1, "siniestro_id": "é2"}]', '[{"siniestro_id": 1}, "{x"]', '[{"siniestro_id": 1}]]',
             '[{"siniestro_id": [1, 2.50], "importe_reclamado": {"a" : 1e2}}, {"importe_reclamado": true}]',
             '[{"siniestro_id": 1},]', '[{"siniestro_id": 1,}]', '[{"siniestro_id": NaN}]', '[{siniestro_id: 1}]']
    files = spark.createDataFrame(list(enumerate(texts)), "file_id long, content string")
    got = {(r.source_id, r.record_no): (r.claim_id, r.amount, r.malformed) for r in legacy.raw_file_records(files).collect()}
    assert got == {(0, 0): ("12345.0", "1e2", None), (0, 1): (" x ", None, None), (9, 0): ("é2", None, None),
                   (12, 0): ("[1, 2.50]", '{"a" : 1e2}', None), (12, 1): (None, "true", None),
                   **{(k, 0): (None, None, texts[k]) for k in (4, 5, 6, 7, 8, 10, 11, 13, 14, 15, 16)}}


def test_raw_lines_keep_numbers_as_written(spark):
    line = '{"siniestro_id": 1e4, "importe_reclamado": 0.10000000000000000001}'
    lines = spark.createDataFrame([(1, 0, line)], "batch_id long, line_no int, line string")
    row = legacy.raw_line_records(lines).first()
    assert (row.claim_id, row.amount) == ("1e4", "0.10000000000000000001")


def runs_of(rows):
    runs = []
    for r in sorted(rows, key=lambda r: r.trace_line):
        if r.phase == "ingesta":
            runs.append([])
        if runs:
            runs[-1].append(r)
    for run in runs:
        check = ([r for r in run if r.phase == "validacion"] or [None])[-1]
        write = ([r for r in run if (r.phase or "").startswith("transformacion")] or [None])[-1]
        if any(r.status != "ok" for r in run):
            outcome = "failed"
        elif not check or not write:
            outcome = "incomplete"
        else:
            pairs = [(run[0].rows_in, check.rows_in), (check.rows_valid, write.rows_in), (write.rows_in, write.rows_out)]
            known = all(None not in p for p in pairs) and check.rows_invalid is not None
            same = known and all(a == b for a, b in pairs) and check.rows_in == check.rows_valid + check.rows_invalid
            outcome = "ok" if same else "mismatch"
        yield (run[0].trace_line, run[0].logged_at, max((r.logged_at for r in run if r.logged_at), default=None),
               run[0].rows_in, check and check.rows_valid, check and check.rows_invalid, write and write.rows_out,
               write and write.output_path, write and write.version, outcome)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_runs_are_reconciled(spark, request, folder):
    trace = read_table(spark, request.getfixturevalue(folder), "run_trace")
    want = list(runs_of(audit.history(trace).collect()))
    assert want
    assert_same_rows(audit.reconciled_runs(trace).collect(), want)


def test_no_runs_without_an_intake_record(spark):
    trace = spark.createDataFrame([(1, '{"fase": "validacion", "estado": "ok"}')], "trace_line long, line string")
    assert audit.reconciled_runs(trace).count() == 0
    assert audit.reconciled_runs(trace.limit(0)).count() == 0
