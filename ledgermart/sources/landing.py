"""Landed ERP and workbook tables: declared schemas, runs and windows.

Every landing is read with a declared schema, never inferred. Ledger
landings carry ``extracted_at``; its calendar date is the extraction run.
The earliest run is the full dump, later ones are incremental look-backs.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_S = "string"


def _ddl(cols: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{c}` {t}" for c, t in cols)


LANDING_SCHEMAS = {
    "gl_entries_raw": _ddl(
        [("entry_no", "bigint")]
        + [(c, _S) for c in (
            "odata_etag", "posting_date", "document_no", "document_type", "g_l_account_no",
            "g_l_account_name", "description", "amount", "job_no", "global_dimension_1_code",
            "global_dimension_2_code", "dimension_set_id", "source_code", "reason_code",
            "gen_posting_type", "gen_bus_posting_group", "gen_prod_posting_group",
            "external_document_no", "user_id", "reversed", "reversed_by_entry_no", "reversed_entry_no",
        )]
        + [("extracted_at", "timestamp_ntz")]
    ),
    "vendor_applications_raw": _ddl(
        [("entry_no", "bigint"), ("odata_etag", _S), ("vendor_ledger_entry_no", "bigint"),
         ("applied_vend_ledger_entry_no", "bigint")]
        + [(c, _S) for c in ("posting_date", "document_no", "amount", "amount_lcy", "unapplied")]
        + [("extracted_at", "timestamp_ntz")]
    ),
    "vendor_entries_raw": _ddl(
        [("entry_no", "bigint")]
        + [(c, _S) for c in (
            "odata_etag", "vendor_no", "vendor_name", "posting_date", "document_no",
            "external_document_no", "description", "amount", "amount_lcy", "remaining_amount",
            "remaining_amt_lcy", "global_dimension_1_code", "global_dimension_2_code",
            "dimension_set_id", "document_type", "currency_code", "due_date", "open",
        )]
        + [("extracted_at", "timestamp_ntz")]
    ),
    "customer_entries_raw": _ddl(
        [("entry_no", "bigint")]
        + [(c, _S) for c in (
            "odata_etag", "customer_no", "customer_name", "posting_date", "document_no",
            "external_document_no", "description", "amount", "amount_lcy", "remaining_amount",
            "remaining_amt_lcy", "sales_lcy", "remaining_amt", "global_dimension_1_code",
            "global_dimension_2_code", "dimension_set_id", "document_type", "currency_code",
            "due_date", "open",
        )]
        + [("extracted_at", "timestamp_ntz")]
    ),
    "vendor_master": _ddl(
        [(c, _S) for c in (
            "no", "odata_etag", "name", "search_name", "post_code", "country_region_code",
            "phone_no", "blocked",
        )]
        + [("extracted_at", "timestamp_ntz")]
    ),
    "customer_master": _ddl(
        [(c, _S) for c in ("no", "odata_etag", "name", "phone_no")] + [("extracted_at", "timestamp_ntz")]
    ),
    "project_master": _ddl(
        [(c, _S) for c in (
            "no", "odata_etag", "description", "status", "person_responsible", "project_manager",
            "kvsresponsible_name", "kvs_responsible_name", "bill_to_customer_no",
            "kvspsa_starting_date", "kvspsa_ending_date",
        )]
        + [("extracted_at", "timestamp_ntz")]
    ),
    "cost_center_master": _ddl(
        [(c, _S) for c in (
            "code", "odata_etag", "name", "name_2", "line_type", "totaling", "sorting_order",
            "net_change", "balance_at_date", "balance_to_allocate", "cost_subtype",
            "responsible_person", "blocked", "new_page", "blank_line", "comment",
            "cost_type_filter", "date_filter",
        )]
        + [("extracted_at", "timestamp_ntz")]
    ),
    "pnl_layout": _ddl(
        [("sheet_row", "bigint")]
        + [(c, _S) for c in (
            "sachkonto", "kontoname", "guv_level_00", "guv_level_0", "guv_level_1",
            "guv_level_2", "guv_level_3",
        )]
    ),
    "plan_lines": _ddl(
        [("workbook", _S), ("sheet_row", "bigint")]
        + [(c, _S) for c in (
            "guv_level_1", "guv_level_2", "guv_level_3", "kreditor_nr", "kreditor_name",
            "frequenz", "datum", "jahr", "monat", "betrag",
        )]
    ),
}


def read_landing(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    path = f"{landing_dir.rstrip('/')}/{name}.parquet"
    return spark.read.schema(LANDING_SCHEMAS[name]).parquet(path)


def extraction_date(col: str = "extracted_at"):
    return F.to_date(F.col(col))


def extraction_dates(raw: DataFrame) -> list[_dt.date]:
    """Distinct extraction run dates, ascending (one small aggregate)."""
    rows = raw.select(extraction_date().alias("d")).where(F.col("d").isNotNull()).distinct().collect()
    return sorted(r["d"] for r in rows)


def run_rows(raw: DataFrame, day: _dt.date) -> DataFrame:
    """Rows landed on one extraction date, as a range predicate the scan can push down."""
    lo = _dt.datetime.combine(day, _dt.time())
    hi = lo + _dt.timedelta(days=1)
    return raw.where((F.col("extracted_at") >= F.lit(lo).cast("timestamp_ntz")) & (F.col("extracted_at") < F.lit(hi).cast("timestamp_ntz")))


def posting_window(df: DataFrame, start: _dt.date, column: str = "posting_date") -> DataFrame:
    """Keep rows dated on or after ``start``; NULL dates drop out."""
    return df.where(F.col(column) >= F.lit(start))


def incremental_start(as_of: _dt.date, lookback_days: int = 14) -> _dt.date:
    """Start of the look-back window of a run on ``as_of``."""
    return as_of - _dt.timedelta(days=lookback_days)


def source_limit(df: DataFrame, n: int | None, key: str = "entry_no") -> DataFrame:
    """Cap an extract at its first ``n`` rows by ``key`` (NULL keys last).

    ``None`` means no cap; ``n <= 0`` is an error. Planned as a top-n
    (``TakeOrderedAndProject``), so no full sort is materialised.
    """
    if n is None:
        return df
    if isinstance(n, bool) or not isinstance(n, int) or n <= 0:
        raise ValueError(f"row cap must be a positive integer, got {n!r}")
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n)


def spread_thin_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that has fewer splits than the cluster has task slots.

    Conforming is CPU-bound, so a landing that arrives as a few large row
    groups would keep most cores idle; it is then spread round-robin over
    the default parallelism. Scans of many files (the normal case at scale)
    are left untouched and never shuffled.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df


@dataclass(frozen=True)
class Run:
    """One extraction run of a landing: its date, landed rows and extraction time span."""

    day: _dt.date
    rows: int
    first: _dt.datetime
    last: _dt.datetime


_RUNS: dict[tuple, list[Run]] = {}


def _file_fingerprint(spark: SparkSession, path: str) -> tuple:
    """Paths, sizes and modification times of all files under ``path``, nested folders included."""
    from ledgermart.sources.tables import _fs

    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return ()
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        s = files.next()
        found.append((s.getPath().toString(), int(s.getLen()), int(s.getModificationTime())))
    return tuple(sorted(found))


def landing_runs(spark: SparkSession, landing_dir: str, name: str) -> list[Run]:
    """The extraction runs of a landing, ascending, from one small aggregate.

    One pass over ``extracted_at`` gives every run's row count and time span;
    the result is kept for the session while the landing's files are
    unchanged, so the full dump, the default load time and an incremental
    replay all share it instead of scanning the column again.
    """
    path = f"{landing_dir.rstrip('/')}/{name}.parquet"
    key = (spark.sparkContext.applicationId, path, _file_fingerprint(spark, path))
    if key not in _RUNS:
        _RUNS[key] = runs_of(read_landing(spark, landing_dir, name))
    return _RUNS[key]


def runs_of(raw: DataFrame) -> list[Run]:
    """The extraction runs in landed rows, ascending."""
    rows = (
        raw.where(F.col("extracted_at").isNotNull())
        .groupBy(extraction_date().alias("d"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("extracted_at").alias("lo"), F.max("extracted_at").alias("hi"))
        .collect()
    )
    return sorted((Run(r["d"], int(r["n"]), r["lo"], r["hi"]) for r in rows), key=lambda r: r.day)
