"""Job entry points: each takes a session and the landing folder.

Every job loads what it needs into a warehouse (a fresh one under the
cluster's shared work folder unless one is given), writes its tables, and
returns its result as a DataFrame read back from what was written. Rows
never pass through the driver; the driver only orchestrates runs and reads
manifests and scalar bounds.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.plans import cash as C
from ledgermart.plans import quality as Q
from ledgermart.plans import reports as R
from ledgermart.plans import views as V
from ledgermart.plans.contracts import ENTITIES, GL_ENTRIES, LEDGER_LANDINGS
from ledgermart.plans.mart import MART_TABLES, DimensionBuild, MartStore, build_mart
from ledgermart.plans.pages import write_pages
from ledgermart.plans.staging import (
    DEFAULT_LOOKBACK,
    DEFAULT_START,
    Warehouse,
    default_loaded_at,
    full_meta,
    full_refresh,
    load_staging_full,
    refresh_ledger_incremental,
    staged_landing,
    undo_runs,
)
from ledgermart.sources.landing import landing_runs, read_landing, source_limit
from ledgermart.sources.tables import new_warehouse

STAGING_OF = {landing: c.table for landing, c in ENTITIES.items()}
LEDGER_TABLE_NAMES = {"gl_entries_raw": "gl_entries", "vendor_entries_raw": "vendor_ledger",
                      "customer_entries_raw": "customer_ledger"}


def _warehouse(spark: SparkSession, warehouse: str | None) -> Warehouse:
    return Warehouse(spark, warehouse or new_warehouse(spark))


def _counts(spark: SparkSession, rows: list[tuple[str, int]], name: str) -> DataFrame:
    return spark.createDataFrame(rows, f"{name} string, rows bigint")


# -- staging --------------------------------------------------------------------
def stage_table(spark: SparkSession, landing_dir: str, landing: str, start_date: _dt.date = DEFAULT_START,
                loaded_at: _dt.datetime | None = None, warehouse: str | None = None) -> DataFrame:
    """Full refresh of one staging table from its landing; returns the staged table."""
    wh = _warehouse(spark, warehouse)
    table = wh.staging(STAGING_OF[landing])
    full_refresh(table, staged_landing(spark, landing_dir, landing, start_date, loaded_at),
                 full_meta(spark, landing_dir, landing))
    return table.read()


def stage_gl_entries(spark: SparkSession, landing_dir: str, **kw) -> DataFrame:
    """Staged G/L entries of the full dump, from ``start_date`` on."""
    return stage_table(spark, landing_dir, "gl_entries_raw", **kw)


def stage_vendor_ledger(spark: SparkSession, landing_dir: str, **kw) -> DataFrame:
    """Staged payables of the full dump, from ``start_date`` on."""
    return stage_table(spark, landing_dir, "vendor_entries_raw", **kw)


def stage_customer_ledger(spark: SparkSession, landing_dir: str, **kw) -> DataFrame:
    """Staged receivables of the full dump, from ``start_date`` on."""
    return stage_table(spark, landing_dir, "customer_entries_raw", **kw)


def stage_vendors(spark: SparkSession, landing_dir: str, **kw) -> DataFrame:
    """Staged vendor master."""
    return stage_table(spark, landing_dir, "vendor_master", **kw)


def stage_customers(spark: SparkSession, landing_dir: str, **kw) -> DataFrame:
    """Staged customer master."""
    return stage_table(spark, landing_dir, "customer_master", **kw)


def stage_projects(spark: SparkSession, landing_dir: str, **kw) -> DataFrame:
    """Staged project master."""
    return stage_table(spark, landing_dir, "project_master", **kw)


def stage_cost_centers(spark: SparkSession, landing_dir: str, **kw) -> DataFrame:
    """Staged cost-centre master."""
    return stage_table(spark, landing_dir, "cost_center_master", **kw)


def stage_pnl_layout(spark: SparkSession, landing_dir: str, **kw) -> DataFrame:
    """Staged P&L layout sheet."""
    return stage_table(spark, landing_dir, "pnl_layout", **kw)


def stage_plan_values(spark: SparkSession, landing_dir: str, **kw) -> DataFrame:
    """Staged vendor cost plan of all workbooks."""
    return stage_table(spark, landing_dir, "plan_lines", **kw)


def capped_gl_extract(spark: SparkSession, landing_dir: str, n: int | None = None,
                      start_date: _dt.date = DEFAULT_START, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Trial load: the staged G/L limited to its first ``n`` entries by entry number; all without ``n``."""
    if n is not None and (isinstance(n, bool) or not isinstance(n, int) or n <= 0):
        raise ValueError(f"row cap must be a positive integer, got {n!r}")
    staged = staged_landing(spark, landing_dir, "gl_entries_raw", start_date, loaded_at)
    return source_limit(staged, n, "entry_no")


def load_staging(spark: SparkSession, landing_dir: str, start_date: _dt.date = DEFAULT_START,
                 loaded_at: _dt.datetime | None = None, warehouse: str | None = None) -> DataFrame:
    """Full load of the nine staging tables; one row per table with its row count."""
    wh = _warehouse(spark, warehouse)
    counts = load_staging_full(spark, landing_dir, wh, start_date, loaded_at)
    return _counts(spark, sorted(counts.items()), "table_name")


def refresh_incremental(spark: SparkSession, landing_dir: str, landing: str, start_date: _dt.date = DEFAULT_START,
                        lookback_days: int = DEFAULT_LOOKBACK, loaded_at: _dt.datetime | None = None,
                        warehouse: str | None = None) -> DataFrame:
    """Replay all extraction runs of one ledger landing; returns the staged table."""
    wh = _warehouse(spark, warehouse)
    refresh_ledger_incremental(spark, landing_dir, wh, landing, start_date, lookback_days, loaded_at)
    return wh.read_staging(STAGING_OF[landing])


def refresh_gl_entries_incremental(spark: SparkSession, landing_dir: str, **kw) -> DataFrame:
    """Incremental refresh of staged G/L entries, run by run."""
    return refresh_incremental(spark, landing_dir, "gl_entries_raw", **kw)


def refresh_vendor_ledger_incremental(spark: SparkSession, landing_dir: str, **kw) -> DataFrame:
    """Incremental refresh of the staged vendor ledger, run by run."""
    return refresh_incremental(spark, landing_dir, "vendor_entries_raw", **kw)


def refresh_customer_ledger_incremental(spark: SparkSession, landing_dir: str, **kw) -> DataFrame:
    """Incremental refresh of the staged customer ledger, run by run."""
    return refresh_incremental(spark, landing_dir, "customer_entries_raw", **kw)


def restartable_gl_refresh(spark: SparkSession, landing_dir: str, stops: tuple[int, ...] = (1, 2),
                           warehouse: str | None = None, **kw) -> DataFrame:
    """Incremental G/L refresh that is stopped after the given numbers of runs and restarted.

    Each start resumes at the first run its table has not recorded; the
    final start completes the replay. The result equals an uninterrupted
    refresh in every column but ``loaded_at``.
    """
    wh = _warehouse(spark, warehouse)
    for n in stops:
        refresh_ledger_incremental(spark, landing_dir, wh, "gl_entries_raw", stop_after_runs=n, **kw)
    refresh_ledger_incremental(spark, landing_dir, wh, "gl_entries_raw", **kw)
    refresh_ledger_incremental(spark, landing_dir, wh, "gl_entries_raw", **kw)
    return wh.read_staging(GL_ENTRIES.table)


def incremental_load_counts(spark: SparkSession, landing_dir: str, start_date: _dt.date = DEFAULT_START,
                            lookback_days: int = DEFAULT_LOOKBACK, warehouse: str | None = None) -> DataFrame:
    """Rows landed, loaded, deleted and kept per ledger and extraction run."""
    from ledgermart.plans.concurrency import run_together

    wh = _warehouse(spark, warehouse)
    replays = run_together({
        landing: (lambda landing=landing: refresh_ledger_incremental(
            spark, landing_dir, wh, landing, start_date, lookback_days))
        for landing in LEDGER_LANDINGS
    })
    rows = [(LEDGER_TABLE_NAMES[landing], _dt.date.fromisoformat(s.extraction_date), s.rows_landed, s.rows_loaded,
             s.rows_deleted, s.rows_after)
            for landing in LEDGER_LANDINGS for s in replays[landing]]
    return spark.createDataFrame(
        rows, "table_name string, extraction_date date, rows_landed bigint, rows_loaded bigint, "
              "rows_deleted bigint, rows_after bigint")


def latest_state_gl(spark: SparkSession, landing_dir: str, start_date: _dt.date = DEFAULT_START,
                    loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Staged G/L of each entry's latest landed state (a full refresh of today's ERP state).

    Per entry number, the rows of its latest extraction date; rows without
    an entry number come from the full dump only.
    """
    from ledgermart.operators.conform import conform
    from ledgermart.plans.staging import full_dump
    from ledgermart.sources.landing import posting_window

    raw = read_landing(spark, landing_dir, "gl_entries_raw")
    run = F.to_date("extracted_at")
    keyed = raw.where(F.col("entry_no").isNotNull())
    latest = keyed.groupBy("entry_no").agg(F.max(run).alias("_latest"))
    current = keyed.join(latest, (keyed["entry_no"] == latest["entry_no"]) & (run == F.col("_latest")), "left_semi")
    unkeyed = full_dump(spark, landing_dir, "gl_entries_raw").where(F.col("entry_no").isNull())
    state = current.unionByName(unkeyed)
    return posting_window(conform(state, GL_ENTRIES, loaded_at or default_loaded_at(spark, landing_dir)), start_date)


def compare_gl_refreshes(spark: SparkSession, landing_dir: str, start_date: _dt.date = DEFAULT_START,
                         lookback_days: int = DEFAULT_LOOKBACK, warehouse: str | None = None) -> DataFrame:
    """Rows where the incremental G/L refresh differs from a full refresh of the latest state."""
    inc = refresh_incremental(spark, landing_dir, "gl_entries_raw", start_date, lookback_days, warehouse=warehouse)
    full = latest_state_gl(spark, landing_dir, start_date)
    return Q.compare_tables(full, inc, GL_ENTRIES.columns)


def quarantine(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Quarantine table of unusable full-dump ledger rows, written and read back."""
    from ledgermart.plans.staging import full_dump
    from ledgermart.sources.tables import VersionedTable

    wh = _warehouse(spark, warehouse)
    parts = [Q.quarantine_rejected_rows(full_dump(spark, landing_dir, t), t) for t in LEDGER_LANDINGS]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    table = VersionedTable(spark, f"{wh.root}/quality/quarantine",
                           "source_table string, entry_no bigint, extracted_at timestamp_ntz, reason string, "
                           "raw_value string")
    table.overwrite(out, {"kind": "quarantine"})
    return table.read()


def late_ledger_arrivals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Entries first landed by an incremental run though posted before the previous run."""
    parts = []
    for t in LEDGER_LANDINGS:
        raw = read_landing(spark, landing_dir, t)
        parts.append(Q.late_arrivals(raw, t, [r.day for r in landing_runs(spark, landing_dir, t)]))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# -- mart -----------------------------------------------------------------------
class Loaded:
    """A staged and published warehouse, with its mart tables at hand."""

    def __init__(self, spark: SparkSession, wh: Warehouse, staging_rows: dict[str, int] | None = None):
        self.spark = spark
        self.wh = wh
        self.store = MartStore(spark, wh.root)
        self.manifest = self.store.manifest()
        self.staging_rows = staging_rows or {}
        self.tables = V.MartTables(self.store.tables(self.manifest), self.store.rows(self.manifest))

    def mart(self, name: str) -> DataFrame:
        return self.tables[name]

    def staging(self, name: str) -> DataFrame:
        return self.wh.read_staging(name)

    def view(self, name: str) -> DataFrame:
        return V.VIEWS[name](self.tables)

    def as_of(self, *ledgers: str) -> _dt.date:
        """Latest extraction date of the ledger landings (all by default) when the mart was loaded from them.

        It is kept with the published mart, so newer landings don't move it.
        """
        known = self.manifest.meta.get("as_of", {})
        dates = [known[STAGING_OF[name]] for name in ledgers or LEDGER_LANDINGS if known.get(STAGING_OF[name])]
        if not dates:
            raise LookupError(f"the mart in {self.wh.root} has no date of its data: pass one")
        return _dt.date.fromisoformat(max(dates))


_BUILDS: dict[tuple, Loaded] = {}


def landing_fingerprint(spark: SparkSession, landing_dir: str) -> tuple:
    """Size and modification time of every landed table file: a cheap change detector."""
    from ledgermart.sources.landing import _file_fingerprint

    return tuple((name, _file_fingerprint(spark, f"{landing_dir.rstrip('/')}/{name}.parquet")) for name in ENTITIES)


def clear_build_cache() -> None:
    """Forget published builds, so the next job loads from the landings again."""
    _BUILDS.clear()


def full_load(spark: SparkSession, landing_dir: str, start_date: _dt.date = DEFAULT_START,
              loaded_at: _dt.datetime | None = None, warehouse: str | None = None, reuse: bool = True) -> Loaded:
    """Stage all nine inputs, build and publish the mart; returns the loaded warehouse.

    Within one session, a build of unchanged landings (same files, sizes and
    modification times) with the same parameters is reused instead of being
    loaded again; ``reuse=False`` or an explicit ``warehouse`` always loads.
    """
    key = None
    if warehouse is None:
        key = (spark.sparkContext.applicationId, landing_dir.rstrip("/"), start_date, loaded_at,
               landing_fingerprint(spark, landing_dir))
        if reuse and key in _BUILDS:
            return _BUILDS[key]
    wh = _warehouse(spark, warehouse)
    counts = load_staging_full(spark, landing_dir, wh, start_date, loaded_at)
    build_mart(spark, wh, start_date)
    loaded = Loaded(spark, wh, counts)
    if key is not None:
        _BUILDS[key] = loaded
    return loaded


def opened(spark: SparkSession, landing_dir: str, published: str | None = None, **loading) -> Loaded:
    """The mart that an earlier load published in the warehouse ``published``; without one, a full load."""
    if published is None:
        return full_load(spark, landing_dir, **loading)
    if MartStore(spark, published).manifest() is None:
        raise LookupError(f"no mart is published in {published}")
    return Loaded(spark, Warehouse(spark, published))


def incremental_load(spark: SparkSession, landing_dir: str, start_date: _dt.date = DEFAULT_START,
                     lookback_days: int = DEFAULT_LOOKBACK, loaded_at: _dt.datetime | None = None,
                     warehouse: str | None = None) -> Loaded:
    """Ledgers by look-back replay, masters and sheets fully; mart rebuilt and published."""
    from ledgermart.plans.concurrency import run_together

    wh = _warehouse(spark, warehouse)
    full_stamp = loaded_at or default_loaded_at(spark, landing_dir)

    def load(landing: str, table: str):
        def run() -> int:
            if landing in LEDGER_LANDINGS:
                refresh_ledger_incremental(spark, landing_dir, wh, landing, start_date, lookback_days, loaded_at)
                return wh.staging(table).manifest().rows
            df = staged_landing(spark, landing_dir, landing, start_date, full_stamp)
            return full_refresh(wh.staging(table), df, full_meta(spark, landing_dir, landing)).rows
        return run

    counts = run_together({c.table: load(landing, c.table) for landing, c in ENTITIES.items()})
    build_mart(spark, wh, start_date)
    return Loaded(spark, wh, counts)


def _dataset_counts(spark: SparkSession, loaded: Loaded) -> DataFrame:
    V.register_warehouse(loaded)
    rows = [(f"staging.{t}", n) for t, n in sorted(loaded.staging_rows.items())]
    rows += [(f"mart.{t}", n) for t, n in sorted(loaded.store.rows(loaded.manifest).items())]
    return _counts(spark, rows, "dataset")


def run_full_load(spark: SparkSession, landing_dir: str, **kw) -> DataFrame:
    """Full load end to end: staging, mart, views; rows per written dataset. Every call loads anew."""
    return _dataset_counts(spark, full_load(spark, landing_dir, **{"reuse": False, **kw}))


def run_incremental_load(spark: SparkSession, landing_dir: str, **kw) -> DataFrame:
    """Incremental load end to end: staging by window, mart, views; rows per written dataset."""
    return _dataset_counts(spark, incremental_load(spark, landing_dir, **kw))


def undo_incremental_load(spark: SparkSession, landing_dir: str, warehouse: str | None = None,
                          to: _dt.date | None = None) -> DataFrame:
    """Take back the latest extraction runs of an incremental load; rows per dataset afterwards.

    All runs after ``to`` go, by default the latest. The staged ledgers return to their state before, from the
    undo records of each run, and the mart and its views are rebuilt from them. The old mart is served until the
    new one is complete, and the next load applies the runs again. Master and sheet staging stays as it is.
    Without a ``warehouse``, an incremental load runs first.
    """
    wh = Warehouse(spark, warehouse) if warehouse else incremental_load(spark, landing_dir).wh
    published = MartStore(spark, wh.root).manifest()
    if published is None:
        raise LookupError(f"no mart is published in {wh.root}")
    days = sorted({run.day for landing in LEDGER_LANDINGS for run in landing_runs(spark, landing_dir, landing)})
    to = to or days[-2:][0]
    if to < days[0]:
        raise ValueError(f"nothing was loaded up to {to}; the first extraction run is of {days[0]}")
    for landing in LEDGER_LANDINGS:
        undo_runs(wh.staging(STAGING_OF[landing]), to)
    start = published.meta.get("start_date", DEFAULT_START.isoformat())
    build_mart(spark, wh, start and _dt.date.fromisoformat(start))
    return _dataset_counts(spark, Loaded(spark, wh, {c.table: wh.staging(c.table).manifest().rows
                                                     for c in ENTITIES.values()}))


def build_mart_job(spark: SparkSession, landing_dir: str, **kw) -> DataFrame:
    """Stage, then rebuild and publish the mart; one row per mart table with its row count. Every call loads anew."""
    loaded = full_load(spark, landing_dir, **{"reuse": False, **kw})
    return _counts(spark, sorted(loaded.store.rows(loaded.manifest).items()), "table_name")


def mart_table(spark: SparkSession, landing_dir: str, name: str, **kw) -> DataFrame:
    """One published mart table after a full load."""
    if name not in MART_TABLES:
        raise KeyError(name)
    return opened(spark, landing_dir, **kw).mart(name)


def dimension(spark: SparkSession, landing_dir: str, name: str, **kw) -> DataFrame:
    """One dimension: of the mart that ``kw`` names or has loaded, or else written alone, without loading a mart."""
    if kw.keys() - {"start_date"}:
        return mart_table(spark, landing_dir, name, **kw)
    return DimensionBuild(spark, _warehouse(spark, None), **kw).build(landing_dir, name)


def view(spark: SparkSession, landing_dir: str, name: str, **kw) -> DataFrame:
    """One reporting view after a full load."""
    return opened(spark, landing_dir, **kw).view(name)


def dim_date(spark, landing_dir, **kw):
    """Calendar dimension."""
    return dimension(spark, landing_dir, "dim_date", **kw)


def dim_pnl_structure(spark, landing_dir, **kw):
    """P&L structure dimension."""
    return dimension(spark, landing_dir, "dim_pnl_structure", **kw)


def dim_gl_account(spark, landing_dir, **kw):
    """G/L account dimension."""
    return dimension(spark, landing_dir, "dim_gl_account", **kw)


def dim_vendor(spark, landing_dir, **kw):
    """Vendor dimension."""
    return dimension(spark, landing_dir, "dim_vendor", **kw)


def dim_customer(spark, landing_dir, **kw):
    """Customer dimension."""
    return dimension(spark, landing_dir, "dim_customer", **kw)


def dim_project(spark, landing_dir, **kw):
    """Project dimension."""
    return dimension(spark, landing_dir, "dim_project", **kw)


def dim_cost_center(spark, landing_dir, **kw):
    """Cost-centre dimension."""
    return dimension(spark, landing_dir, "dim_cost_center", **kw)


def fact_gl_entries(spark, landing_dir, **kw):
    """G/L fact."""
    return mart_table(spark, landing_dir, "fact_gl_entries", **kw)


def fact_vendor_ledger(spark, landing_dir, **kw):
    """Payables fact."""
    return mart_table(spark, landing_dir, "fact_vendor_ledger_entries", **kw)


def fact_customer_ledger(spark, landing_dir, **kw):
    """Receivables fact."""
    return mart_table(spark, landing_dir, "fact_customer_ledger_entries", **kw)


def fact_plan_costs(spark, landing_dir, **kw):
    """Plan fact."""
    return mart_table(spark, landing_dir, "fact_plan_costs", **kw)


def v_gl_entries(spark, landing_dir, **kw):
    """Flat G/L reporting view."""
    return view(spark, landing_dir, "v_gl_entries", **kw)


def v_vendor_ledger_entries(spark, landing_dir, **kw):
    """Flat payables reporting view."""
    return view(spark, landing_dir, "v_vendor_ledger_entries", **kw)


def v_customer_ledger_entries(spark, landing_dir, **kw):
    """Flat receivables reporting view."""
    return view(spark, landing_dir, "v_customer_ledger_entries", **kw)


def v_plan_actual_vendor(spark, landing_dir, **kw):
    """Plan versus actual per month, P&L path and vendor."""
    return view(spark, landing_dir, "v_plan_actual_vendor", **kw)


# -- reports -----------------------------------------------------------------------
def pnl_matrix(spark, landing_dir, year: int | None = None, **kw):
    """P&L matrix of one year (default: the year of the latest extraction run)."""
    ld = opened(spark, landing_dir, **kw)
    return R.pnl_matrix(ld.view("v_gl_entries"), year or ld.as_of("gl_entries_raw").year)


def pnl_kpis(spark, landing_dir, categories: dict | None = None, **kw):
    """Monthly P&L key figures."""
    return R.pnl_kpis(opened(spark, landing_dir, **kw).view("v_gl_entries"), categories)


def plan_actual_by_vendor(spark, landing_dir, **kw):
    """Yearly plan versus actual per vendor."""
    return R.plan_actual_by_vendor(opened(spark, landing_dir, **kw).view("v_plan_actual_vendor"))


def plan_actual_by_cost_type(spark, landing_dir, **kw):
    """Yearly plan versus actual per cost type."""
    return R.plan_actual_by_cost_type(opened(spark, landing_dir, **kw).view("v_plan_actual_vendor"))


def vendors_over_budget(spark, landing_dir, **kw):
    """Plan-versus-actual rows whose actual cost exceeds a non-zero plan."""
    return R.vendors_over_budget(opened(spark, landing_dir, **kw).view("v_plan_actual_vendor"))


def open_payables(spark, landing_dir, as_of: _dt.date | None = None, invoice_type: str = "Invoice", **kw):
    """Open and overdue payables per vendor (default as of the latest extraction run)."""
    ld = opened(spark, landing_dir, **kw)
    return R.open_payables(ld.view("v_vendor_ledger_entries"), as_of or ld.as_of("vendor_entries_raw"), invoice_type)


def open_receivables(spark, landing_dir, as_of: _dt.date | None = None, invoice_type: str = "Invoice", **kw):
    """Open and overdue receivables per customer (default as of the latest extraction run)."""
    ld = opened(spark, landing_dir, **kw)
    return R.open_receivables(ld.view("v_customer_ledger_entries"), as_of or ld.as_of("customer_entries_raw"), invoice_type)


def payables_detail(spark, landing_dir, status: str = "Open", **kw):
    """Payables documents of one payment status."""
    return R.payables_detail(opened(spark, landing_dir, **kw).view("v_vendor_ledger_entries"), status)


def overdue_payables_detail(spark, landing_dir, as_of: _dt.date | None = None, **kw):
    """Overdue payables with days overdue (default as of the latest extraction run)."""
    ld = opened(spark, landing_dir, **kw)
    return R.overdue_payables_detail(ld.view("v_vendor_ledger_entries"), as_of or ld.as_of("vendor_entries_raw"))


def report_filters(spark, landing_dir, filters: dict | None = None, **kw):
    """G/L view sliced by the filters of the P&L page; the whole view without any."""
    return R.sliced(opened(spark, landing_dir, **kw).view("v_gl_entries"), R.GL_FILTERS, filters)


def payables_filters(spark, landing_dir, filters: dict | None = None, **kw):
    """Payables view sliced by vendor, project, year and payment status."""
    view = opened(spark, landing_dir, **kw).view("v_vendor_ledger_entries")
    return R.sliced(view, R.PAYABLES_FILTERS, filters)


def plan_actual_filters(spark, landing_dir, filters: dict | None = None, **kw):
    """Plan-versus-actual view sliced by year, month, P&L line and vendor."""
    view = opened(spark, landing_dir, **kw).view("v_plan_actual_vendor")
    return R.sliced(view, R.PLAN_ACTUAL_FILTERS, filters)


def project_pnl(spark, landing_dir, **kw):
    """Per-project P&L by year and top level."""
    return R.project_pnl(opened(spark, landing_dir, **kw).view("v_gl_entries"))


def approx_open_invoice_counts(spark, landing_dir, **kw):
    """Approximate distinct open invoices per vendor."""
    return R.approx_open_invoice_counts(opened(spark, landing_dir, **kw).view("v_vendor_ledger_entries"))


# -- checks --------------------------------------------------------------------------
def check_double_entry(spark, landing_dir, **kw):
    """Unbalanced G/L documents."""
    return Q.check_double_entry(opened(spark, landing_dir, **kw).mart("fact_gl_entries"))


def reconcile_totals(spark, landing_dir, **kw):
    """G/L totals per month across staging, fact and views."""
    ld = opened(spark, landing_dir, **kw)
    fact = Q.summed_fact(ld.mart("fact_gl_entries"))
    tables = V.MartTables({**ld.tables.frames, "fact_gl_entries": fact}, ld.tables.rows)
    return Q.reconcile_totals(ld.staging("stg_gl_ledger_entries"), fact, ld.mart("dim_date"),
                              V.v_gl_entries(tables), V.v_plan_actual_vendor(tables))


def check_constraints(spark, landing_dir, **kw):
    """Key, uniqueness and reference violations of the published mart."""
    ld = opened(spark, landing_dir, **kw)
    return Q.check_constraints(ld.tables.frames, ld.tables.rows)


def unmapped_accounts(spark, landing_dir, **kw):
    """Booked accounts missing from the P&L layout."""
    ld = opened(spark, landing_dir, **kw)
    return Q.unmapped_accounts(ld.mart("dim_gl_account"), ld.mart("fact_gl_entries"))


def document_vendor_conflicts(spark, landing_dir, **kw):
    """Purchase documents with several vendors."""
    ld = opened(spark, landing_dir, **kw)
    return Q.document_vendor_conflicts(ld.staging("stg_vendor_ledger_entries"), ld.mart("fact_gl_entries"))


def unmatched_plan_lines(spark, landing_dir, **kw):
    """Plan lines that can never meet an actual, per reason."""
    return Q.unmatched_plan_lines(opened(spark, landing_dir, **kw).mart("fact_plan_costs"))


MASTER_STAGING = ("stg_vendors", "stg_customers", "stg_projects", "stg_cost_centers")


def inferred_members(spark, landing_dir, **kw):
    """Dimension members added by transactions without master data."""
    ld = opened(spark, landing_dir, **kw)
    return Q.inferred_members(ld.tables.frames, {t: ld.staging(t) for t in MASTER_STAGING})


def duplicate_master_keys(spark, landing_dir, start_date: _dt.date = DEFAULT_START, loaded_at=None,
                          warehouse: str | None = None):
    """Master keys delivered more than once."""
    wh = _warehouse(spark, warehouse)
    masters = {}
    for landing in ("vendor_master", "customer_master", "project_master", "cost_center_master"):
        t = wh.staging(STAGING_OF[landing])
        full_refresh(t, staged_landing(spark, landing_dir, landing, start_date, loaded_at), {"mode": "full"})
        masters[STAGING_OF[landing]] = t.read()
    return Q.duplicate_master_keys(masters)


def upsert_vendor_batch(spark, landing_dir, **kw):
    """Merge the staged vendor master batch into the vendor dimension (incoming non-NULL wins)."""
    from ledgermart.plans.dimensions import vendor_master_members
    from ledgermart.plans.merge import merge_vendor_batch

    ld = opened(spark, landing_dir, **kw)
    ld = Loaded(spark, ld.wh, ld.staging_rows)  # as published now, since an earlier merge may have followed the load
    incoming = vendor_master_members(ld.staging("stg_vendors"))
    return merge_vendor_batch(ld, ld.mart("dim_vendor"), incoming)


def overdue_receivables_detail(spark, landing_dir, as_of: _dt.date | None = None, **kw):
    """Overdue receivables with days overdue (default as of the latest extraction run)."""
    ld = opened(spark, landing_dir, **kw)
    return R.overdue_receivables_detail(ld.view("v_customer_ledger_entries"), as_of or ld.as_of("customer_entries_raw"))


def aged_payables(spark, landing_dir, as_of: _dt.date | None = None, **kw):
    """Open payables per vendor by days past due (default as of the latest extraction run)."""
    ld = opened(spark, landing_dir, **kw)
    return R.aged_payables(ld.view("v_vendor_ledger_entries"), as_of or ld.as_of("vendor_entries_raw"))


def cost_center_pnl(spark, landing_dir, **kw):
    """Per-cost-centre P&L by year and top level."""
    return R.cost_center_pnl(opened(spark, landing_dir, **kw).view("v_gl_entries"))


def reversal_pairs(spark, landing_dir, start_date: _dt.date = DEFAULT_START, loaded_at=None,
                   warehouse: str | None = None):
    """Reversed G/L entries with their reversing entry, from the staged G/L."""
    staged = stage_table(spark, landing_dir, "gl_entries_raw", start_date, loaded_at, warehouse)
    return Q.reversal_pairs(staged)


def plan_actual_by_month(spark, landing_dir, **kw):
    """Monthly plan versus actual summed over all vendors and P&L lines."""
    return R.plan_actual_by_month(opened(spark, landing_dir, **kw).view("v_plan_actual_vendor"))


# -- cash and ledger control -----------------------------------------------------------
REPORT_DATE = _dt.date(2026, 6, 30)


def cash_forecast(spark, landing_dir, as_of: _dt.date = REPORT_DATE, **kw):
    """Expected cash flow per week from all open receivables and payables."""
    ld = opened(spark, landing_dir, **kw)
    return C.cash_forecast(ld.view("v_customer_ledger_entries"), ld.view("v_vendor_ledger_entries"), as_of)


def duplicate_invoices(spark, landing_dir, **kw):
    """Vendor invoices that were probably entered twice."""
    return C.duplicate_invoices(opened(spark, landing_dir, **kw).view("v_vendor_ledger_entries"))


def reconcile_subledgers(spark, landing_dir, payables_accounts=C.PAYABLES_ACCOUNTS,
                         receivables_accounts=C.RECEIVABLES_ACCOUNTS, **kw):
    """Documents whose sub-ledger amount differs from the one booked on the control accounts."""
    ld = opened(spark, landing_dir, **kw)
    return C.reconcile_subledgers(ld.view("v_gl_entries"), ld.view("v_vendor_ledger_entries"),
                                  ld.view("v_customer_ledger_entries"), payables_accounts, receivables_accounts)


def report_published_mart(spark, landing_dir, warehouse: str | None = None, as_of: _dt.date = REPORT_DATE):
    """Yearly headline figures of a published mart; without a ``warehouse``, an incremental load publishes one first."""
    ld = opened(spark, landing_dir, published=warehouse) if warehouse else incremental_load(spark, landing_dir)
    return C.yearly_headlines(ld.view("v_gl_entries"), ld.view("v_vendor_ledger_entries"),
                              ld.view("v_plan_actual_vendor"), as_of)


def publish_report_pages(spark, landing_dir, warehouse: str | None = None, as_of: _dt.date | None = None,
                         year: int | None = None, customer_no: list[str] | None = None,
                         vendor_no: list[str] | None = None, project_no: list[str] | None = None):
    """Write the six reports of the report pages from a published mart; one row per report with rows and amount.

    ``as_of`` defaults to the date of the mart's data and ``year`` to its year. The value lists narrow every view
    that has their column. Without a ``warehouse``, an incremental load publishes a mart first.
    """
    ld = opened(spark, landing_dir, published=warehouse) if warehouse else incremental_load(spark, landing_dir)
    as_of = as_of or ld.as_of()
    asked = {"customer_no": customer_no, "vendor_no": vendor_no, "project_no": project_no}
    return write_pages(ld, as_of, year or as_of.year, {k: v for k, v in asked.items() if v is not None})


def vendor_days_to_pay(spark, landing_dir):
    """Days from invoice posting to payment per vendor and month of payment."""
    return C.days_to_pay(read_landing(spark, landing_dir, "vendor_entries_raw"),
                         read_landing(spark, landing_dir, "vendor_applications_raw"))
