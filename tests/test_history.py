"""Changes, histories, repairs and reserves equal plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from claimforge.operators import audit
from claimforge.operators.sequence import in_ranges, with_neighbour
from claimforge.operators.validate import valid_claims
from claimforge.plans import history, intake, repair, reports
from claimforge.plans.feed import lake_rows, rules_of, validated_corrections, validated_feed
from claimforge.plans.intake import RunPaths
from claimforge.schema import CLAIM_FIELDS, LAKE
from claimforge.sources.tables import read_table
from tests.compare import assert_same_rows

FOLDERS = pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])


def loaded_batches(spark, base):
    return sorted((b.loaded_at, b.batch_id, b.source_format) for b in read_table(spark, base, "claim_batches").collect() if b.loaded_at)


@FOLDERS
def test_change_feed(spark, request, folder):
    base = request.getfixturevalue(folder)
    by_batch, want, before, version = defaultdict(lambda: defaultdict(Counter)), [], {}, 0
    for r in lake_rows(spark, base).collect():
        by_batch[r.batch_id][r.claim_id][tuple(r)[2:]] += 1
    for _, batch, _ in loaded_batches(spark, base):
        if not by_batch[batch]:
            continue
        after = by_batch[batch]
        for claim in before.keys() | after.keys():
            a, b = before.get(claim, Counter()), after.get(claim, Counter())
            if a != b:
                totals = [float(sum(Decimal(str(row[3])) * n for row, n in c.items())) if c else None for c in (a, b)]
                want.append((version, claim, "added" if not a else "changed" if b else "removed", a.total(), b.total(), *totals))
        before, version = dict(after), version + 1
    assert version > 1
    assert_same_rows(history.lake_change_feed(spark, base).collect(), want)


def test_a_version_that_only_repeats_rows_has_changed(spark):
    row = (None, None, 7, None, "HOGAR", 1.5, None, None, "2025", None)
    rows = [(*row, v) for v in (0, 1, 1, 2, 2)]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LAKE.fields) + ", lake_version long"
    got = sorted(tuple(r) for r in history.changes(spark.createDataFrame(rows, schema), 3).collect())
    assert got == [(0, 7, "added", 0, 1, None, 1.5), (1, 7, "changed", 1, 2, 1.5, 3.0), (3, 7, "removed", 2, 0, 3.0, None)]


def plain_history(spark, base, tmp_path):
    times = {b: (t, f) for t, b, f in loaded_batches(spark, base)}
    events = defaultdict(dict)  # claim -> (time, turn, source) -> (line, state)
    for source_format, rows in (("table", intake.validate_claim_batch(spark, base, out_dir=f"{tmp_path}/t")),
                                ("jsonl", intake.validate_legacy_json_export(spark, base, out_dir=f"{tmp_path}/l"))):
        for r in rows.collect():
            if times.get(r.batch_id, (None, None))[1] == source_format:
                key = (times[r.batch_id][0], 0, r.batch_id)
                events[r.claim_id][key] = max(events[r.claim_id].get(key, (-1,)), (r.line_no, tuple(r)[3:]), key=lambda x: x[0])
    for r in valid_claims(validated_corrections(spark, base), ("correction_id", "corrected_at")).collect():
        events[r.claim_id][r.corrected_at, 1, r.correction_id] = (0, tuple(r)[3:])
    for claim, own in events.items():
        last = {time: (turn, source, state) for (time, turn, source), (_, state) in sorted(own.items(), key=lambda e: e[0])}
        kept = []
        for time, (turn, source, state) in sorted(last.items()):
            if not kept or kept[-1][3] != state:
                kept.append((time, ("load", "correction")[turn], source, state))
        for k, (time, kind, source, state) in enumerate(kept):
            yield (claim, time, kept[k + 1][0] if k + 1 < len(kept) else None, kind, source, *state)


@FOLDERS
def test_claim_history(spark, request, folder, tmp_path):
    base = request.getfixturevalue(folder)
    want = list(plain_history(spark, base, tmp_path))
    got = history.claim_history(spark, base, out_dir=f"{tmp_path}/h")
    assert len({r[0] for r in want}) < len(want)
    assert_same_rows(got.collect(), want)
    at = sorted(r[1] for r in want)[len(want) // 2]
    known = history.known_at(history.stored_history(spark, RunPaths(f"{tmp_path}/h")), at).collect()
    assert sorted(r.claim_id for r in known) == sorted({r[0] for r in want if r[1] <= at})


def test_neighbours_across_ranges(spark):
    ranged = in_ranges(spark.range(100).withColumn("k", F.lit(1)), ["k", "id"], 7)
    rows = with_neighbour(ranged.filter("id % 3 = 0"), ["k", "id"], "p", ["id"])
    assert sorted((r.id, r.p and r.p.id) for r in rows.collect()) == [(k, k - 3 if k else None) for k in range(0, 100, 3)]
    rows = with_neighbour(ranged.filter("id < 30 OR id = 98"), ["k", "id"], "n", ["id"], ahead=True)
    assert sorted((r.id, r.n and r.n.id) for r in rows.collect()) == [*((k, k + 1) for k in range(29)), (29, 98), (98, None)]


def test_ranges_are_stored_compactly(spark):
    ranged = in_ranges(spark.range(100_000).withColumn("state", F.lit("a state that most claims share")), ["id"], 4)
    files = [Path(f.removeprefix("file://")) for f in ranged.inputFiles()]
    assert files and sum(f.stat().st_size for f in files) < 100_000 * 10
    spans = sorted(tuple(r)[1:] for r in ranged.groupBy("_part").agg(F.min("id"), F.max("id")).collect())
    assert len(spans) == 4 and all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def plain_clean(row):
    """The six texts without formatting faults."""
    space = "[\\s\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
    out = {c: None if row[c] is None else re.sub(rf"^{space}+|{space}+\Z", "", row[c]) for c in CLAIM_FIELDS}
    upper = str.maketrans({chr(97 + k): chr(65 + k) for k in range(26)})
    for c in ("policy_type", "provider_code", "national_id"):
        out[c] = out[c] and out[c].translate(upper)
    out["provider_code"] = out["provider_code"] or None
    out["national_id"] = out["national_id"] and re.sub(rf"({space}|-)+", "", out["national_id"])
    if out["accident_date"]:
        d = out["accident_date"]
        if m := re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", d):
            d = f"{m[3]}-{int(m[2]):02}-{int(m[1]):02}"
        elif m := re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", d):
            d = f"{m[1]}-{int(m[2]):02}-{int(m[3]):02}"
        elif m := re.fullmatch(r"([0-9-]{10}T[0-9:]{8}(\.[0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})", d):
            d = m[1]
        out["accident_date"] = d
    if out["amount"]:
        a = out["amount"]
        for sign in ("EUR", "€"):
            if a.startswith(sign):
                a = a[len(sign):].lstrip()
                break
            if a.endswith(sign):
                a = a[:-len(sign)].rstrip()
                break
        if re.fullmatch(r"[+-]?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]+", a):
            a = a.replace(".", "").replace(",", ".")
        out["amount"] = a
    return out


@FOLDERS
def test_repaired_claims(spark, request, folder, tmp_path):
    base = request.getfixturevalue(folder)
    rejected = reports.quarantine_claims(spark, base).collect()
    cleaned = [(r.batch_id, r.line_no, plain_clean(r.original), r.original) for r in rejected]
    texts = [(b, n, *c.values(), [f for f in CLAIM_FIELDS if c[f] != o[f]]) for b, n, c, o in cleaned]
    df = spark.createDataFrame(texts, "batch_id long, line_no int, " + ", ".join(f"{c} string" for c in CLAIM_FIELDS) + ", repaired array<string>")
    checked = intake.annotate(df, rules_of(spark, base))
    want = intake.to_lake(valid_claims(checked, ("batch_id", "line_no", "repaired"))).collect()
    got = repair.repair_quarantined_claims(spark, base, out_dir=str(tmp_path)).collect()
    assert want and {f for r in want for f in r.repaired} >= {"accident_date", "amount", "policy_type", "national_id"}
    assert_same_rows(got, want)
    stored = spark.read.parquet(f"{tmp_path}/records").drop("version")
    assert stored.filter("status = 'valid'").count() == lake_rows(spark, base).count() + len(want)
    failing = stored.filter("status <> 'valid'")
    assert failing.count() == len(rejected) - len(want) and failing.filter("original IS NULL OR size(errors) = 0").count() == 0
    record = audit.parsed_records(audit.read_trail(spark, f"{tmp_path}/audit_trail")).first()
    assert (record.registros_entrada, record.registros_validos) == (len(rejected), len(want))


@FOLDERS
def test_ultimate_cost(spark, request, folder):
    base = request.getfixturevalue(folder)
    def quarter(d):
        return d.year * 4 + (d.month - 1) // 3

    claims = {(r.batch_id, r.line_no): r for r in valid_claims(validated_feed(spark, base), ("batch_id", "line_no", "received_at")).collect()
              if r.received_at < dt.datetime(2027, 1, 1)}.values()
    last, first, want = 2026 * 4 + 3, min(quarter(r.received_at) for r in claims), []
    for kind in sorted({r.policy_type for r in claims}):
        own = defaultdict(list)
        for r in claims:
            q = quarter(r.accident_date)
            if r.policy_type == kind and first <= q <= last:
                own[q].append((max(0, quarter(r.received_at) - q), r.amount))

        def c(q, a):
            return sum(x for age, x in own[q] if age <= a)

        def f(a):
            old = [q for q in list(own) if last - q >= a + 1]
            below = sum(c(q, a) for q in old)
            return sum(c(q, a + 1) for q in old) / below if below else 1.0

        for q in list(own):
            growth = 1.0
            for a in range(last - q, last - first + 1):
                growth *= f(a)
            reported = sum(x for _, x in own[q])
            want.append((kind, dt.date(q // 4, q % 4 * 3 + 1, 1), len(own[q]), reported, growth, reported * growth))
    got = reports.claims_ultimate_cost(spark, base).collect()
    assert any(r.development > 1 for r in got)
    assert_same_rows(got, want)
