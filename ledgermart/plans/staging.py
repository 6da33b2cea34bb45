"""Staging: conform landings into typed tables, by full or incremental refresh.

Full refresh replaces a table by the conformed full dump (ledgers windowed
by posting date). Incremental refresh replays each later extraction run:
the staged rows dated on or after the run's look-back start are replaced by
the run's rows in that window, older and NULL-dated rows survive. Each run
is committed as one table version, so a stopped load restarts at the first
run not yet applied and readers never see half a run.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.operators.conform import conform
from ledgermart.plans.contracts import ENTITIES, LEDGER_LANDINGS, Contract
from ledgermart.sources.landing import (
    extraction_date,
    incremental_start,
    landing_runs,
    posting_window,
    Run,
    read_landing,
    run_rows,
    spread_thin_scan,
)
from ledgermart.settings import compile_wide_projections
from ledgermart.sources.tables import NULL_PART, Manifest, VersionedTable

DEFAULT_START = _dt.date(2024, 1, 1)
DEFAULT_LOOKBACK = 14


TIMESTAMPED_LANDINGS = ("gl_entries_raw", "vendor_entries_raw", "customer_entries_raw", "vendor_master",
                        "customer_master", "project_master", "cost_center_master")


def default_loaded_at(spark: SparkSession, landing_dir: str) -> _dt.datetime:
    """Load timestamp of a full load: the latest extraction time among the ERP landings.

    Deterministic, so that reloading the same landings reproduces the same
    staged rows; pass ``loaded_at`` explicitly to stamp the wall clock.
    """
    lasts = [r.last for t in TIMESTAMPED_LANDINGS for r in landing_runs(spark, landing_dir, t)]
    return max(lasts) if lasts else _dt.datetime(1970, 1, 1)


class Warehouse:
    """Staging and mart tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        compile_wide_projections(spark)

    def staging(self, table: str) -> VersionedTable:
        contract = next(c for c in ENTITIES.values() if c.table == table)
        return VersionedTable(
            self.spark, f"{self.root}/staging/{table}", contract.ddl(), partition_date=contract.date_column
        )

    def read_staging(self, table: str) -> DataFrame:
        return self.staging(table).read()


def stage_entity(raw: DataFrame, contract: Contract, start_date: _dt.date | None, loaded_at) -> DataFrame:
    """Conform landed rows; ledgers keep posting dates on or after ``start_date``."""
    df = conform(raw, contract, loaded_at)
    if contract.date_column is not None and start_date is not None:
        df = posting_window(df, start_date, contract.date_column)
    return df


def full_dump(spark: SparkSession, landing_dir: str, landing: str) -> DataFrame:
    """The landed rows of the earliest extraction date (the full dump)."""
    raw = read_landing(spark, landing_dir, landing)
    runs = landing_runs(spark, landing_dir, landing)
    return run_rows(raw, runs[0].day) if runs else raw.limit(0)


def staged_landing(
    spark: SparkSession,
    landing_dir: str,
    landing: str,
    start_date: _dt.date = DEFAULT_START,
    loaded_at: _dt.datetime | None = None,
) -> DataFrame:
    """The staged rows of one landing under full refresh, not yet written."""
    contract = ENTITIES[landing]
    if landing in LEDGER_LANDINGS:
        raw = spread_thin_scan(full_dump(spark, landing_dir, landing))
    else:
        raw = read_landing(spark, landing_dir, landing)
    if loaded_at is None:
        loaded_at = default_loaded_at(spark, landing_dir)
    return stage_entity(raw, contract, start_date, loaded_at)


def full_refresh(table: VersionedTable, df: DataFrame, meta: dict | None = None) -> Manifest:
    """Replace a staging table's contents; an empty batch leaves it empty."""
    return table.overwrite(df, meta)


def full_meta(spark: SparkSession, landing_dir: str, landing: str) -> dict:
    """What the manifest of a full refresh records; for ledgers also the landing's latest extraction date."""
    runs = landing_runs(spark, landing_dir, landing) if landing in LEDGER_LANDINGS else []
    return {"mode": "full", **({"as_of": runs[-1].day.isoformat()} if runs else {})}


def load_staging_full(
    spark: SparkSession,
    landing_dir: str,
    warehouse: Warehouse,
    start_date: _dt.date = DEFAULT_START,
    loaded_at: _dt.datetime | None = None,
) -> dict[str, int]:
    """Full load of all nine staging tables with one ``loaded_at``; rows per table."""
    from ledgermart.plans.concurrency import run_together

    loaded_at = loaded_at or default_loaded_at(spark, landing_dir)

    def load(landing: str, table: str):
        def run() -> int:
            df = staged_landing(spark, landing_dir, landing, start_date, loaded_at)
            return full_refresh(warehouse.staging(table), df, full_meta(spark, landing_dir, landing)).rows
        return run

    return run_together({c.table: load(landing, c.table) for landing, c in ENTITIES.items()})


@dataclass
class RunStats:
    extraction_date: str
    rows_landed: int
    rows_loaded: int
    rows_deleted: int
    rows_after: int


def replace_from_date(table: VersionedTable, batch: DataFrame, start: _dt.date, prev: Manifest | None) -> tuple[dict, dict]:
    """Delete staged rows dated ``>= start`` and append ``batch`` rows in that window.

    Only the months from ``start`` on are rewritten: the boundary month keeps
    its rows before ``start``, later months are replaced by the batch alone
    and vanish when it has none. NULL-dated rows are never touched. Writes
    the new month directories and returns the next version's parts with the
    run's statistics; the caller makes it visible with one manifest commit.
    """
    parts = dict(prev.parts) if prev else {}
    date_col = table.partition_date
    boundary = start.strftime("%Y-%m")
    month = {k: k.split("#")[0] for k in parts}
    affected = [k for k in parts if month[k] != NULL_PART and month[k] >= boundary]
    kept_old = table.read_parts([k for k in parts if month[k] == boundary], prev).where(F.col(date_col) < F.lit(start))
    incoming = posting_window(batch, start, date_col)
    kept_rows = kept_old.count() if boundary in month.values() else 0
    new_parts = table.write_parts(kept_old.unionByName(incoming))
    removed = sum(int(parts[k]["rows"]) for k in affected)
    for k in affected:
        parts.pop(k)
    parts.update(new_parts)
    new_rows = sum(int(p["rows"]) for p in new_parts.values())
    return parts, {"rows_loaded": new_rows - kept_rows, "rows_deleted": removed - kept_rows}


def refresh_ledger_incremental(
    spark: SparkSession,
    landing_dir: str,
    warehouse: Warehouse,
    landing: str,
    start_date: _dt.date = DEFAULT_START,
    lookback_days: int = DEFAULT_LOOKBACK,
    loaded_at: _dt.datetime | None = None,
    stop_after_runs: int | None = None,
) -> list[RunStats]:
    """Replay every extraction run of a ledger landing into its staging table.

    The earliest run is a full refresh windowed at ``start_date``; each
    later run on date d replaces the window from d - ``lookback_days``.
    Rows appended by a run carry the run's latest ``extracted_at`` (or, when
    ``loaded_at`` is given, ``loaded_at`` plus the run's index in seconds), so
    later runs always carry later values. Every run is
    one committed version whose manifest records the run and its load
    statistics, so calling this again resumes after the last applied run
    (and changes nothing once all are applied). ``stop_after_runs`` stops
    after that many newly applied runs.
    """
    contract = ENTITIES[landing]
    table = warehouse.staging(contract.table)
    raw = read_landing(spark, landing_dir, landing)
    return replay_runs(table, contract, raw, landing_runs(spark, landing_dir, landing), start_date, lookback_days,
                       loaded_at, stop_after_runs)


def replay_runs(table: VersionedTable, contract: Contract, raw: DataFrame, runs: list[Run],
                start_date: _dt.date = DEFAULT_START, lookback_days: int = DEFAULT_LOOKBACK,
                loaded_at: _dt.datetime | None = None, stop_after_runs: int | None = None) -> list[RunStats]:
    """Apply the runs of ``raw`` that the table doesn't hold whole yet.

    A run counts as applied with the number of rows it had then. If more of its rows land later, the table goes
    back to its state before that run and applies it and all later runs again. A run that has fewer rows now,
    since landed files were archived, changes nothing. If later runs would have to be applied again with fewer
    rows than before, nothing is changed and an error says so.
    """
    current = table.manifest()
    held = {h["extraction_date"]: h["rows_landed"] for h in (current.meta.get("history", []) if current else [])}
    landed = {run.day.isoformat(): run.rows for run in runs}
    first = min((day for day, rows in landed.items() if rows > held.get(day, 0)), default=None)
    if first is not None:
        archived = [day for day, rows in held.items() if day > first and landed.get(day, 0) < rows]
        if archived:
            raise RuntimeError(f"{table.path}: rows of the run of {first} landed late, and the landing no longer holds "
                               f"all rows of the runs after it that must follow again: {', '.join(archived)}")
        todo = [(i, run) for i, run in enumerate(runs) if run.day.isoformat() >= first][:stop_after_runs]
        later = [run.day for _, run in todo if run != runs[0]]
        followed = split_runs(table, raw, later) if len(later) > 1 else {}
        for i, run in todo:
            stamp = None if loaded_at is None else loaded_at + _dt.timedelta(seconds=i)
            rows = followed[run.day] if run.day in followed else run_rows(raw, run.day)
            apply_run(table, contract, rows, run, start_date, lookback_days, stamp)
    current = table.manifest()
    return [RunStats(**h) for h in (current.meta.get("history", []) if current else [])]


def split_runs(table: VersionedTable, raw: DataFrame, days: list[_dt.date]) -> dict[_dt.date, DataFrame]:
    """The rows of several extraction runs, each from a folder of its own beside the table.

    Runs after the full dump are small, but a scan for one of them reads the whole landing. Here one scan serves all.
    """
    folder = f"{table.path}/runs/{uuid.uuid4().hex}"
    day = extraction_date()
    raw.where(day.isin(days)).withColumn("run", day.cast("string")).write.partitionBy("run").parquet(folder)
    return {d: table.spark.read.schema(raw.schema).parquet(f"{folder}/run={d.isoformat()}") for d in days}


def state_before(table: VersionedTable, day: _dt.date) -> Manifest:
    """The table's newest version without the runs of ``day`` and later, rebuilt from its undo records.

    Each applied run leaves a record of the parts that it added and of those that it removed. Taking back the
    runs from the last one on needs no older manifest, only the folders that the newest one names.
    """
    current = table.manifest() or Manifest(0)
    parts, history = dict(current.parts), list(current.meta.get("history", []))
    undo = dict(current.meta.get("undo", {}))
    while history and history[-1]["extraction_date"] >= day.isoformat():
        run = history.pop()["extraction_date"]
        if run not in undo:
            raise RuntimeError(f"{table.path}: the run of {run} has no undo record; load the table anew")
        step = undo.pop(run)
        parts = {key: part for key, part in parts.items() if key not in step["added"]} | step["removed"]
    meta = {"mode": "incremental", "history": history, "undo": undo}
    if history:
        meta |= {"applied": history[-1]["extraction_date"], "as_of": history[-1]["extraction_date"]}
    return Manifest(current.version, parts, meta)


def apply_run(table: VersionedTable, contract: Contract, rows: DataFrame, run: Run,
              start_date: _dt.date = DEFAULT_START, lookback_days: int = DEFAULT_LOOKBACK,
              loaded_at: _dt.datetime | None = None) -> Manifest:
    """Apply one extraction run's landed rows to the ledger staging table as it was before that run.

    The first run is a full refresh windowed at ``start_date``; later runs replace the look-back window. The run,
    its statistics and its undo record are committed with the data in one manifest.
    """
    day, before = run.day.isoformat(), state_before(table, run.day)
    batch = conform(spread_thin_scan(rows), contract, loaded_at if loaded_at is not None else run.last)
    if "applied" not in before.meta:
        parts = table.write_parts(posting_window(batch, start_date, contract.date_column))
        stats = {"rows_loaded": sum(int(p["rows"]) for p in parts.values()), "rows_deleted": 0}
    else:
        parts, stats = replace_from_date(table, batch, incremental_start(run.day, lookback_days), before)
    after = sum(int(p["rows"]) for p in parts.values())
    loaded = RunStats(day, run.rows, int(stats["rows_loaded"]), int(stats["rows_deleted"]), after)
    record = {"removed": {key: part for key, part in before.parts.items() if parts.get(key) != part},
              "added": [key for key, part in parts.items() if before.parts.get(key) != part]}
    meta = {"mode": "incremental", "applied": day, "as_of": day, "history": [*before.meta["history"], loaded.__dict__],
            "undo": {**before.meta["undo"], day: record}}
    return table.commit(Manifest(before.version + 1, parts, meta))


def undo_runs(table: VersionedTable, keep: _dt.date) -> Manifest | None:
    """Take back all runs after ``keep``; the next load applies them again."""
    current = table.manifest()
    before = state_before(table, keep + _dt.timedelta(days=1))
    if current is None or before.meta["history"] == current.meta.get("history", []):
        return current
    return table.commit(Manifest(current.version + 1, before.parts, before.meta))
