"""Runs that land in parts, nested landing folders, and loads that must not reuse earlier results."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgermart.functions.parse import parse_integer
from ledgermart.plans import jobs, reports
from ledgermart.plans.contracts import ENTITIES
from ledgermart.plans.staging import Warehouse, refresh_ledger_incremental
from ledgermart.sources.landing import landing_runs, read_landing
from ledgermart.sources.tables import new_warehouse
from ledgermart.streaming.ledger_streams import start_staging_stream

LEDGER = "vendor_entries_raw"
TABLE = ENTITIES[LEDGER].table


def rows(df):
    return sorted(map(str, df.drop("loaded_at").collect()))


@pytest.fixture(scope="module")
def whole(spark, small_dir):
    warehouse = Warehouse(spark, new_warehouse(spark))
    refresh_ledger_incremental(spark, small_dir, warehouse, LEDGER)
    return rows(warehouse.read_staging(TABLE))


def halves(spark, small_dir):
    """All runs but half of the first and of the last one, and then the rest."""
    raw = read_landing(spark, small_dir, LEDGER)
    days = [run.day for run in landing_runs(spark, small_dir, LEDGER)]
    late = F.to_date("extracted_at").isin(days[0], days[-1]) & (F.crc32("odata_etag") % 2 == 0)
    return raw.where(~late), raw.where(late)


def test_run_landing_in_parts_ends_like_a_whole_one(spark, small_dir, whole, tmp_path):
    early, late = halves(spark, small_dir)
    warehouse, folder = Warehouse(spark, new_warehouse(spark)), f"{tmp_path}/{LEDGER}.parquet"
    early.write.parquet(f"{folder}/part=1")
    refresh_ledger_incremental(spark, str(tmp_path), warehouse, LEDGER)
    assert rows(warehouse.read_staging(TABLE)) != whole
    late.write.parquet(f"{folder}/part=2")
    refresh_ledger_incremental(spark, str(tmp_path), warehouse, LEDGER)
    assert rows(warehouse.read_staging(TABLE)) == whole
    version = warehouse.staging(TABLE).manifest().version
    refresh_ledger_incremental(spark, str(tmp_path), warehouse, LEDGER)
    assert warehouse.staging(TABLE).manifest().version == version


def test_stream_takes_late_parts_of_a_run(spark, small_dir, whole, tmp_path):
    warehouse, folder = Warehouse(spark, new_warehouse(spark)), f"{tmp_path}/landed"
    for part in halves(spark, small_dir):
        part.write.mode("append").parquet(folder)
        start_staging_stream(spark, folder, warehouse, LEDGER, f"{tmp_path}/state").awaitTermination()
    assert rows(warehouse.read_staging(TABLE)) == whole


def test_stream_reads_only_files_with_rows_of_the_new_run(spark, small_dir, tmp_path, monkeypatch):
    from ledgermart.sources.landing import landing_runs, read_landing, run_rows
    from ledgermart.streaming import ledger_streams

    read, replay = [], ledger_streams.replay_runs
    monkeypatch.setattr(ledger_streams, "replay_runs", lambda table, contract, landed, *rest: (
        read.append(landed._jdf.queryExecution().optimizedPlan().toString()), replay(table, contract, landed, *rest)))
    warehouse = Warehouse(spark, new_warehouse(spark))
    for run, name in zip(landing_runs(spark, small_dir, LEDGER), ("first", "second")):
        run_rows(read_landing(spark, small_dir, LEDGER), run.day).coalesce(1).write.parquet(f"{tmp_path}/in/{name}")
        start_staging_stream(spark, f"{tmp_path}/in/*", warehouse, LEDGER, f"{tmp_path}/state").awaitTermination()
    assert "/in/first/" in read[0] and "/in/second/" in read[1] and "/in/first/" not in read[1]


def test_integers_are_cut_not_rounded(spark):
    cases = {"7.9999999": 7, "-7.9999999": -7, "7." + "9" * 30: 7, "-0." + "9" * 25: 0, "1.2345678e7": 12345678,
             "7.99999999999999999999999e0": 7, "79999999999999999999e-19": 7, "-12e-1": -1,
             " 5 ": 5, "1e400": None, "0.0012e3": 1, "1e-5": 0, "e5": None, "1.5e3": 1500, "129.9e-1": 12, ".5": 0, "2026.0": 2026, "12": 12,
             "1.2.3": None, ".": None, "x": None, "1.5d": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "text string").select("text", parse_integer("text").alias("n"))
    assert {r.text: r.n for r in df.collect()} == cases


def test_key_figures_take_several_labels_per_category(spark):
    view = spark.createDataFrame(
        [(2026, 1, "Sales", Decimal(-100)), (2026, 1, "Services", Decimal(-50)), (2026, 1, "Goods", Decimal(30))],
        "posting_year int, posting_month int, pnl_level_1 string, amount decimal(18,2)")
    row = reports.pnl_kpis(view, {"Sales": "output", "Services": "output", "Goods": "material"}).first()
    assert (row.total_output, row.material_cost, row.personnel_cost, row.ebitda) == (150, 30, 0, 120)


def test_every_full_load_writes_a_new_mart(spark, small_dir):
    jobs.run_full_load(spark, small_dir)
    first = jobs.full_load(spark, small_dir)
    jobs.build_mart_job(spark, small_dir)
    assert jobs.full_load(spark, small_dir).wh.root != first.wh.root


def test_slices_keep_exactly_the_listed_values(spark, small_dir):
    whole = jobs.v_gl_entries(spark, small_dir)
    assert jobs.report_filters(spark, small_dir).count() == whole.count()
    year = whole.agg(F.max("posting_year")).first()[0]
    assert jobs.report_filters(spark, small_dir, {"posting_year": [year]}).count() == whole.where(
        F.col("posting_year") == year).count()
    assert jobs.payables_filters(spark, small_dir, {"open_status": []}).isEmpty()
