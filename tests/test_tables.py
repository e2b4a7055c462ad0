"""Curated upserts, CSV exports and the clean-and-export job."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from arribo.operators import curation, quality
from arribo.plans import queries
from arribo.sources.tables import read_table
from tests.conftest import data_dir


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_upsert_in_batches_equals_one_load_and_is_idempotent(spark, workdir):
    raw = read_table(spark, data_dir("odd"), "arrivals_raw")
    full = os.path.join(workdir, "full")
    curation.merge_latest(spark, full, raw)

    batched = os.path.join(workdir, "batched")
    files = F.abs(F.hash("source_file")) % 3
    for b in (2, 0, 1):
        curation.merge_latest(spark, batched, raw.where(files == b))
    assert _sorted_rows(curation.read_curated(spark, batched)) == _sorted_rows(curation.read_curated(spark, full))

    before = _sorted_rows(curation.read_curated(spark, batched))
    version = curation.merge_latest(spark, batched, raw.where(files == 0))
    assert version == 4
    assert _sorted_rows(curation.read_curated(spark, batched)) == before


def test_upsert_keeps_one_row_per_key(spark):
    out = queries.arrivals_period_upsert(spark, data_dir("odd"))
    keys = ["year", "month_no", "nationality"]
    assert out.count() == out.select(*keys).distinct().count()


# Made-up values that a CSV round trip must keep unchanged.
TRICKY = [
    (1, 'Gueth "del Sur"', "008", " padded  "),
    (2, "Nelovia, Rep. de", "010", "Rëia"),
    (3, None, None, "x" * 3000),
    (4, '"', "0", "a,b,\"c\""),
]


def test_sorted_queries_are_ordered(spark):
    folder = data_dir("odd")
    rows = queries.sort_by_total_desc(spark, folder).select("total", "source_file", "line_no").collect()
    keys = [(r[0] is None, -(r[0] or 0), r[1], r[2]) for r in rows]
    assert keys == sorted(keys)
    periods = queries.valued_periods_sorted(spark, folder).select("amount", "period_id").collect()
    pkeys = [(r[0] is None, -(r[0] or 0.0), r[1]) for r in periods]
    assert pkeys == sorted(pkeys)
    years = [r["year"] for r in queries.count_by_year(spark, folder).collect()]
    assert years[0] is None and years[1:] == sorted(years[1:])


def test_quantiles_by_nationality_within_rank_error(spark):
    folder = data_dir("sf0.001")
    got = {r["nationality"]: r for r in queries.total_quantiles_by_nationality(spark, folder).collect()}
    cleaned = queries.arrivals_report(spark, folder).where(F.col("total").isNotNull())
    groups = {}
    for r in cleaned.select("nationality", "total").collect():
        groups.setdefault(r[0], []).append(r[1])
    assert set(got) == set(groups)
    for nationality, values in groups.items():
        values.sort()
        n = len(values)
        assert got[nationality]["n"] == n
        for p, name in ((0.5, "p50"), (0.9, "p90")):
            target = -(-int(p * n * 1000000) // 1000000)
            lo, hi = max(1, int(target - 0.01 * n)), min(n, int(target + 0.01 * n))
            assert got[nationality][name] in {values[i - 1] for i in range(lo, hi + 1)}


def test_every_row_lands_in_clean_or_quarantine(spark):
    raw = read_table(spark, data_dir("odd"), "arrivals_raw")
    clean, bad = quality.split_valid(raw)
    assert clean.count() + bad.count() == raw.count()
    assert clean.exceptAll(raw).count() == 0
    assert bad.where(F.size("reasons") == 0).count() == 0
    with_reasons = quality.with_arrival_reasons(raw)
    assert with_reasons.where(F.size("reasons") == 0).count() == clean.count()


def test_late_messages_same_for_any_block_size(spark):
    cols = ["topic", "partition", "offset", "timestamp"]
    folder = data_dir("odd")
    messages = read_table(spark, folder, "arrival_messages").select(*cols).unionByName(
        read_table(spark, folder, "arrival_lines").select(*cols)
    )
    whole = _sorted_rows(quality.late_messages(messages))
    for block in (1, 7, 64):
        assert _sorted_rows(quality.late_messages(messages, block_size=block)) == whole, block
    assert any(r[3] > 0 for r in whole)


def test_upsert_continues_after_an_interrupted_merge(spark, workdir):
    raw = read_table(spark, data_dir("sf0.001"), "arrivals_raw")
    target = os.path.join(workdir, "curated")
    curation.merge_latest(spark, target, raw)
    # An interrupted merge: a version's folder without its _SUCCESS marker.
    os.makedirs(os.path.join(target, "version=000000000002-interrupted"))
    assert curation.merge_latest(spark, target, raw) == 3
    assert curation.read_curated(spark, target).count() == curation.latest_per_period(curation.period_rows(raw)).count()


def test_valued_periods_set_apart(spark):
    periods = read_table(spark, data_dir("odd"), "valued_periods")
    valid, bad = quality.split_valued_periods(periods)
    assert valid.count() + bad.count() == periods.count()
    failing = {r["period_id"]: r["reasons"] for r in bad.collect()}
    listed = {r["period_id"]: r["reasons"] for r in quality.valued_period_failures(periods).collect()}
    assert failing == listed
