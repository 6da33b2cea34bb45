"""Undo records: late parts after old versions are gone, archived runs, and taking runs back."""

from __future__ import annotations

import datetime as dt
import pathlib
import shutil

import pytest
from pyspark.sql import functions as F

from ledgermart.plans import jobs
from ledgermart.plans.contracts import ENTITIES
from ledgermart.plans.mart import MartStore
from ledgermart.plans.staging import Warehouse, refresh_ledger_incremental, state_before
from ledgermart.sources.landing import landing_runs, read_landing
from ledgermart.sources.tables import VersionedTable, new_warehouse
from ledgermart.streaming.ledger_streams import start_staging_stream

LEDGER = "gl_entries_raw"
TABLE = ENTITIES[LEDGER].table


def same(one, two):
    one, two = one.drop("loaded_at"), two.drop("loaded_at")
    return one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty()


@pytest.fixture(scope="module")
def whole(spark, small_dir):
    return jobs.refresh_gl_entries_incremental(spark, small_dir)


def expire(table):
    """Delete all but the newest manifest of a table made here, and the data that it doesn't name."""
    folder, newest = pathlib.Path(table.path), table.manifest()
    for old in sorted((folder / "_manifests").glob("*.json"))[:-1]:
        old.unlink()
    for data in (folder / "data").iterdir():
        if data.name not in newest.to_json():
            shutil.rmtree(data)


def parts_of(spark, small_dir, number):
    """The landing without half of one run, and that half."""
    raw = read_landing(spark, small_dir, LEDGER)
    day = landing_runs(spark, small_dir, LEDGER)[number].day
    late = (F.to_date("extracted_at") == F.lit(day)) & (F.crc32("odata_etag") % 2 == 0)
    return raw.where(~late), raw.where(late)


@pytest.mark.parametrize("number", [0, 2, -1])
def test_late_part_needs_only_the_newest_manifest(spark, small_dir, tmp_path, whole, number):
    early, late = parts_of(spark, small_dir, number)
    warehouse, folder = Warehouse(spark, new_warehouse(spark)), f"{tmp_path}/{LEDGER}.parquet"
    early.write.parquet(f"{folder}/part=1")
    refresh_ledger_incremental(spark, str(tmp_path), warehouse, LEDGER)
    expire(warehouse.staging(TABLE))
    late.write.parquet(f"{folder}/part=2")
    refresh_ledger_incremental(spark, str(tmp_path), warehouse, LEDGER)
    assert same(warehouse.read_staging(TABLE), whole)


def test_late_part_by_stream_needs_only_the_newest_manifest(spark, small_dir, tmp_path, whole):
    warehouse, folder = Warehouse(spark, new_warehouse(spark)), f"{tmp_path}/landed"
    for part in parts_of(spark, small_dir, 1):
        part.write.mode("append").parquet(folder)
        start_staging_stream(spark, folder, warehouse, LEDGER, f"{tmp_path}/state").awaitTermination()
        expire(warehouse.staging(TABLE))
    assert same(warehouse.read_staging(TABLE), whole)


def test_archived_files_change_nothing_or_stop_the_load(spark, small_dir, tmp_path, whole):
    warehouse = Warehouse(spark, new_warehouse(spark))
    first, _ = parts_of(spark, small_dir, 1)
    kept, _ = parts_of(spark, small_dir, 2)
    first.write.parquet(f"{tmp_path}/first/{LEDGER}.parquet")
    refresh_ledger_incremental(spark, f"{tmp_path}/first", warehouse, LEDGER)
    before, version = warehouse.read_staging(TABLE), warehouse.staging(TABLE).manifest().version
    # The second run now lands whole, but files of the third one are archived.
    kept.write.parquet(f"{tmp_path}/both/{LEDGER}.parquet")
    with pytest.raises(RuntimeError, match="landed late"):
        refresh_ledger_incremental(spark, f"{tmp_path}/both", warehouse, LEDGER)
    assert warehouse.staging(TABLE).manifest().version == version and same(warehouse.read_staging(TABLE), before)

    loaded = Warehouse(spark, new_warehouse(spark))
    refresh_ledger_incremental(spark, small_dir, loaded, LEDGER)
    refresh_ledger_incremental(spark, f"{tmp_path}/both", loaded, LEDGER)
    assert same(loaded.read_staging(TABLE), whole)


def test_state_before_a_run_is_the_table_after_the_run_before(spark, small_dir):
    warehouse = Warehouse(spark, new_warehouse(spark))
    table, runs = warehouse.staging(TABLE), landing_runs(spark, small_dir, LEDGER)
    versions = []
    for _ in runs:
        refresh_ledger_incremental(spark, small_dir, warehouse, LEDGER, stop_after_runs=1)
        versions.append(table.manifest())
    for run, before in zip(runs[1:], versions):
        assert state_before(table, run.day).parts == before.parts
    assert state_before(table, runs[0].day).parts == {}


@pytest.fixture(scope="module")
def undone(spark, small_dir, tmp_path_factory):
    """A load of all runs of which the last two were taken back."""
    root = str(tmp_path_factory.mktemp("undone"))
    jobs.run_incremental_load(spark, small_dir, warehouse=root)
    to = landing_runs(spark, small_dir, LEDGER)[-3].day
    return root, to, {r.dataset: r.rows for r in jobs.undo_incremental_load(spark, small_dir, root, to).collect()}


def test_undone_load_equals_one_that_never_saw_the_runs(spark, small_dir, tmp_path, undone):
    root, to, counts = undone
    for name in ENTITIES:
        rows = read_landing(spark, small_dir, name)
        if name in ("gl_entries_raw", "vendor_entries_raw", "customer_entries_raw"):
            rows = rows.where(F.to_date("extracted_at") <= F.lit(to))
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    expected = jobs.incremental_load(spark, str(tmp_path))
    for name in ("gl_entries_raw", "vendor_entries_raw", "customer_entries_raw"):
        table = ENTITIES[name].table
        assert same(Warehouse(spark, root).read_staging(table), expected.staging(table))
    found = jobs.opened(spark, small_dir, published=root)
    assert same(found.view("v_gl_entries"), expected.view("v_gl_entries"))
    assert found.as_of() == to
    assert counts == {f"staging.{t}": n for t, n in expected.staging_rows.items()} | {
        f"mart.{t}": n for t, n in expected.store.rows().items()}


def test_undo_before_the_first_run_is_an_error_and_loading_again_restores(spark, small_dir, undone, whole):
    root, _, _ = undone
    version = MartStore(spark, root).manifest().version
    with pytest.raises(ValueError):
        jobs.undo_incremental_load(spark, small_dir, root, dt.date(2020, 1, 1))
    assert MartStore(spark, root).manifest().version == version
    refresh_ledger_incremental(spark, small_dir, Warehouse(spark, root), LEDGER)
    assert same(Warehouse(spark, root).read_staging(TABLE), whole)


def test_report_pages_are_written_for_the_date_of_the_mart(spark, small_dir, tmp_path):
    root = str(tmp_path)
    jobs.run_incremental_load(spark, small_dir, warehouse=root)
    last = max(landing_runs(spark, small_dir, name)[-1].day for name in ("gl_entries_raw", "vendor_entries_raw"))
    pages = {r.report: r for r in jobs.publish_report_pages(spark, "/no/landings", root).collect()}
    assert len(pages) == 6 and {r.as_of for r in pages.values()} == {last}
    payables = jobs.open_payables(spark, "/no/landings", published=root)
    assert pages["open_payables"].rows == payables.count()
    assert pages["open_payables"].amount == payables.agg(F.sum("open_amount")).first()[0]
    stored = VersionedTable(spark, f"{root}/reports/open_payables", payables.schema).read()
    assert same(stored, payables)
    matrix = jobs.pnl_matrix(spark, "/no/landings", published=root)
    assert pages["pnl_matrix"].amount == matrix.where("depth = 0").first().year_total
    vendor = payables.where("open_amount < 0").first().vendor_no
    one = {r.report: r for r in jobs.publish_report_pages(spark, "/no/landings", root, vendor_no=[vendor]).collect()}
    assert one["open_payables"].rows == payables.where(F.col("vendor_no") == vendor).count()
    none = {r.report: (r.rows, r.amount) for r in jobs.publish_report_pages(
        spark, "/no/landings", root, vendor_no=[]).collect()}
    assert none["payables_detail"] == (0, 0) and none["plan_actual_by_vendor"] == (0, 0)
