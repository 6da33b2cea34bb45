"""Incremental refresh against a brute-force replay, restarts, load statistics and set checks."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgermart.plans import jobs
from ledgermart.plans.contracts import GL_ENTRIES, VENDOR_LEDGER
from ledgermart.plans.staging import Warehouse, refresh_ledger_incremental, replace_from_date
from ledgermart.sources.tables import new_warehouse

START = dt.date(2024, 1, 1)


def brute_force_replay(spark, landing_dir, landing, contract, lookback=14):
    """Replay the runs with plain Python lists: the staged table after every run."""
    from ledgermart.operators.conform import conform

    raw = spark.read.parquet(f"{landing_dir}/{landing}.parquet")
    typed = conform(raw, contract, dt.datetime(2000, 1, 1), keep=("extracted_at",)).collect()
    cols = contract.columns
    runs = collections.defaultdict(list)
    for r in typed:
        runs[r["extracted_at"].date()].append(tuple(r[c] for c in cols))
    days = sorted(runs)
    pos = cols.index("posting_date")
    staged = [r for r in runs[days[0]] if r[pos] is not None and r[pos] >= START]
    for day in days[1:]:
        w = day - dt.timedelta(days=lookback)
        staged = [r for r in staged if r[pos] is None or r[pos] < w]
        staged += [r for r in runs[day] if r[pos] is not None and r[pos] >= w]
    return collections.Counter(staged)


@pytest.mark.parametrize("landing,contract,job", [
    ("gl_entries_raw", GL_ENTRIES, jobs.refresh_gl_entries_incremental),
    ("vendor_entries_raw", VENDOR_LEDGER, jobs.refresh_vendor_ledger_incremental),
])
def test_refresh_matches_brute_force(spark, small_dir, landing, contract, job):
    got = collections.Counter(tuple(r) for r in job(spark, small_dir).select(*contract.columns).collect())
    assert got == brute_force_replay(spark, small_dir, landing, contract)


def test_later_runs_share_one_scan_of_the_landing(spark, small_dir, monkeypatch):
    from ledgermart.plans import staging

    scanned, scan = [], staging.run_rows
    monkeypatch.setattr(staging, "run_rows", lambda raw, day: scanned.append(day) or scan(raw, day))
    stats = refresh_ledger_incremental(spark, small_dir, Warehouse(spark, new_warehouse(spark)), "gl_entries_raw")
    assert len(stats) > 2 and scanned == [dt.date.fromisoformat(stats[0].extraction_date)]


def test_restart_anywhere_gives_the_same_table(spark, small_dir):
    full = jobs.refresh_gl_entries_incremental(spark, small_dir).drop("loaded_at")
    for stops in [(1,), (2, 3), (1, 1, 4)]:
        again = jobs.restartable_gl_refresh(spark, small_dir, stops=stops).drop("loaded_at")
        assert full.exceptAll(again).count() == 0 and again.exceptAll(full).count() == 0


def test_rerun_changes_nothing(spark, small_dir):
    wh = Warehouse(spark, new_warehouse(spark))
    refresh_ledger_incremental(spark, small_dir, wh, "gl_entries_raw")
    version = wh.staging(GL_ENTRIES.table).manifest().version
    refresh_ledger_incremental(spark, small_dir, wh, "gl_entries_raw")
    assert wh.staging(GL_ENTRIES.table).manifest().version == version


def test_load_counts_add_up(spark, small_dir):
    rows = jobs.incremental_load_counts(spark, small_dir).orderBy("table_name", "extraction_date").collect()
    by_table = collections.defaultdict(list)
    for r in rows:
        by_table[r["table_name"]].append(r)
    assert set(by_table) == {"gl_entries", "vendor_ledger", "customer_ledger"}
    for runs in by_table.values():
        assert runs[0]["rows_deleted"] == 0 and runs[0]["rows_after"] == runs[0]["rows_loaded"]
        for prev, cur in zip(runs, runs[1:]):
            assert cur["rows_after"] == prev["rows_after"] - cur["rows_deleted"] + cur["rows_loaded"]
            assert cur["rows_loaded"] <= cur["rows_landed"]


def test_empty_run_empties_the_window_and_keeps_older_rows(spark):
    wh = Warehouse(spark, new_warehouse(spark))
    table = wh.staging(GL_ENTRIES.table)
    cols = GL_ENTRIES.staged_columns()

    def row(entry, day):
        vals = {"entry_no": entry, "posting_date": day, "source_system": "NAV", "loaded_at": dt.datetime(2026, 1, 1)}
        return tuple(vals.get(c) for c in cols)

    base = spark.createDataFrame([row(1, dt.date(2026, 1, 10)), row(2, dt.date(2026, 1, 20)),
                                  row(3, dt.date(2026, 2, 5)), row(4, None)], GL_ENTRIES.ddl())
    table.overwrite(base)
    empty = spark.createDataFrame([], GL_ENTRIES.ddl())
    parts, stats = replace_from_date(table, empty, dt.date(2026, 1, 15), table.manifest())
    from ledgermart.sources.tables import Manifest

    table.commit(Manifest(table.manifest().version + 1, parts, {}))
    left = sorted(r["entry_no"] for r in table.read().collect())
    assert left == [1, 4] and stats == {"rows_loaded": 0, "rows_deleted": 2}


def test_compare_refreshes_reports_only_differences(spark, small_dir):
    diff = jobs.compare_gl_refreshes(spark, small_dir)
    assert diff.where(~F.col("side").isin("full_only", "incremental_only")).count() == 0
    assert diff.where(F.col("copies") <= 0).count() == 0


def test_crash_between_write_and_commit_then_restart(spark, small_dir, monkeypatch):
    from ledgermart.sources.tables import VersionedTable

    expected = jobs.refresh_gl_entries_incremental(spark, small_dir).drop("loaded_at")
    wh = Warehouse(spark, new_warehouse(spark))
    real_commit = VersionedTable.commit
    calls = {"n": 0}

    def failing_commit(self, manifest):
        calls["n"] += 1
        if calls["n"] == 3:
            raise RuntimeError("made-up crash after the run's data was written")
        return real_commit(self, manifest)

    monkeypatch.setattr(VersionedTable, "commit", failing_commit)
    with pytest.raises(RuntimeError):
        refresh_ledger_incremental(spark, small_dir, wh, "gl_entries_raw")
    # Readers still see the last whole run: two runs committed, the third not.
    assert len(wh.staging(GL_ENTRIES.table).manifest().meta["history"]) == 2
    monkeypatch.setattr(VersionedTable, "commit", real_commit)
    refresh_ledger_incremental(spark, small_dir, wh, "gl_entries_raw")
    got = wh.read_staging(GL_ENTRIES.table).drop("loaded_at")
    assert expected.exceptAll(got).count() == 0 and got.exceptAll(expected).count() == 0


def test_append_adds_rows_and_empty_batch_is_a_no_op(spark):
    wh = Warehouse(spark, new_warehouse(spark))
    table = wh.staging(GL_ENTRIES.table)
    cols = GL_ENTRIES.staged_columns()

    def rows(*entries):
        return spark.createDataFrame(
            [tuple({"entry_no": e, "posting_date": dt.date(2026, 1, 5 + e), "source_system": "NAV",
                    "loaded_at": dt.datetime(2026, 1, 1)}.get(c) for c in cols) for e in entries], GL_ENTRIES.ddl())

    table.overwrite(rows(1, 2))
    table.append(rows(3))
    assert table.append(spark.createDataFrame([], GL_ENTRIES.ddl())) is None
    assert sorted(r["entry_no"] for r in table.read().collect()) == [1, 2, 3]
    # A later window replacement still sees both folders of the month.
    parts, stats = replace_from_date(table, rows(4), dt.date(2026, 1, 8), table.manifest())
    from ledgermart.sources.tables import Manifest

    table.commit(Manifest(table.manifest().version + 1, parts, {}))
    assert sorted(r["entry_no"] for r in table.read().collect()) == [1, 2, 4]
    assert stats == {"rows_loaded": 1, "rows_deleted": 1}


def test_full_load_registers_the_warehouse_for_sql(spark, small_dir):
    jobs.run_full_load(spark, small_dir)
    names = {t.name for t in spark.catalog.listTables()}
    assert {"staging_stg_gl_ledger_entries", "mart_fact_gl_entries", "v_plan_actual_vendor"} <= names
    assert spark.sql("SELECT count(*) FROM mart_dim_date").collect()[0][0] > 0


def test_a_warehouse_keeps_generated_methods_small_enough_to_compile(spark, tmp_path):
    key = "spark.sql.codegen.hugeMethodLimit"
    spark.conf.unset(key)
    Warehouse(spark, str(tmp_path))
    assert int(spark.conf.get(key)) == 8000
    spark.conf.set(key, "20000")
    Warehouse(spark, str(tmp_path))
    assert int(spark.conf.get(key)) == 20000
    spark.conf.unset(key)
