"""The four reporting views over a published mart.

Each view is a function of the mart tables returning a DataFrame; the
pipeline registers them as temporary views. Lookups are left joins, so no
fact row is ever dropped; dimensions are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.calendar import month_name_de, quarter_of_month, split_year_month
from ledgermart.functions.measures import SUM_MONEY, comparison_status, open_status, variance_amount, variance_percent
from ledgermart.operators.joins import broadcast_if_small, lookup

LEVELS = ["pnl_level_00", "pnl_level_0", "pnl_level_1", "pnl_level_2", "pnl_level_3"]


class MartTables:
    """Mart tables by name, with known row counts for broadcast decisions."""

    def __init__(self, frames: dict[str, DataFrame], rows: dict[str, int] | None = None):
        self.frames = frames
        self.rows = rows or {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.frames[name]

    def lookup(self, fact: DataFrame, dim: str, key: str, dim_key: str, take: dict[str, str]) -> DataFrame:
        return lookup(fact, self.frames[dim], key, dim_key, take, self.rows.get(dim))


def _calendar(m: MartTables, fact: DataFrame, key: str, take: dict[str, str]) -> DataFrame:
    return m.lookup(fact, "dim_date", key, "date_id", take)


def v_gl_entries(m: MartTables) -> DataFrame:
    """Every G/L fact with calendar, account, P&L path, partners, project and cost centre."""
    f = m["fact_gl_entries"]
    f = _calendar(m, f, "posting_date_id", {"date_value": "posting_date", "year": "posting_year",
                                            "quarter": "posting_quarter", "month": "posting_month",
                                            "month_name": "posting_month_name"})
    f = m.lookup(f, "dim_gl_account", "gl_account_id", "gl_account_id",
                 {"gl_account_no": "gl_account_no", "gl_account_name": "gl_account_name"})
    f = m.lookup(f, "dim_pnl_structure", "pnl_structure_id", "pnl_structure_id", {c: c for c in LEVELS})
    f = m.lookup(f, "dim_vendor", "vendor_id", "vendor_id", {"vendor_no": "vendor_no", "vendor_name": "vendor_name"})
    f = m.lookup(f, "dim_customer", "customer_id", "customer_id",
                 {"customer_no": "customer_no", "customer_name": "customer_name"})
    f = m.lookup(f, "dim_project", "project_id", "project_id", {
        "project_no": "project_no", "project_name": "project_name", "status": "project_status",
        "project_manager_name": "project_manager_name", "starting_date": "project_starting_date",
        "ending_date": "project_ending_date"})
    f = m.lookup(f, "dim_cost_center", "cost_center_id", "cost_center_id",
                 {"cost_center_code": "cost_center_code", "cost_center_name": "cost_center_name"})
    return f.select(
        "posting_date", "posting_year", "posting_quarter", "posting_month", "posting_month_name",
        "gl_account_no", "gl_account_name", *LEVELS, "vendor_no", "vendor_name", "customer_no", "customer_name",
        "project_no", "project_name", "project_status", "project_manager_name", "project_starting_date",
        "project_ending_date", "cost_center_code", "cost_center_name", "document_no", "external_document_no",
        "document_type", "description", "amount",
    )


def v_vendor_ledger_entries(m: MartTables) -> DataFrame:
    """Every payables fact with posting calendar, due date, vendor, project, cost centre, open status."""
    f = m["fact_vendor_ledger_entries"]
    f = _calendar(m, f, "posting_date_id", {"date_value": "posting_date", "year": "posting_year",
                                            "quarter": "posting_quarter", "month": "posting_month",
                                            "month_name": "posting_month_name"})
    f = _calendar(m, f, "due_date_id", {"date_value": "due_date"})
    f = m.lookup(f, "dim_vendor", "vendor_id", "vendor_id", {"vendor_no": "vendor_no", "vendor_name": "vendor_name"})
    f = m.lookup(f, "dim_project", "project_id", "project_id",
                 {"project_no": "project_no", "project_name": "project_name", "status": "project_status"})
    f = m.lookup(f, "dim_cost_center", "cost_center_id", "cost_center_id",
                 {"cost_center_code": "cost_center_code", "cost_center_name": "cost_center_name"})
    return f.select(
        "posting_date", "posting_year", "posting_quarter", "posting_month", "posting_month_name", "due_date",
        "vendor_no", "vendor_name", "project_no", "project_name", "project_status", "cost_center_code",
        "cost_center_name", "document_no", "external_document_no", "document_type", "description",
        "currency_code", "amount", "amount_lcy", "remaining_amount", "remaining_amount_lcy", "open",
        open_status("open").alias("open_status"),
    )


def v_customer_ledger_entries(m: MartTables) -> DataFrame:
    """Every receivables fact with both calendars, ids, customer, project, cost centre, open status."""
    f = m["fact_customer_ledger_entries"]
    f = _calendar(m, f, "posting_date_id", {"date_value": "posting_date", "year": "posting_year",
                                            "quarter": "posting_quarter", "month": "posting_month",
                                            "month_name": "posting_month_name", "year_month": "posting_year_month"})
    f = _calendar(m, f, "due_date_id", {"date_value": "due_date", "year": "due_year", "month": "due_month",
                                        "month_name": "due_month_name", "year_month": "due_year_month"})
    f = m.lookup(f, "dim_customer", "customer_id", "customer_id", {
        "customer_no": "customer_no", "customer_name": "customer_name", "phone_no": "customer_phone_no"})
    f = m.lookup(f, "dim_project", "project_id", "project_id",
                 {"project_no": "project_no", "project_name": "project_name", "status": "project_status"})
    f = m.lookup(f, "dim_cost_center", "cost_center_id", "cost_center_id",
                 {"cost_center_code": "cost_center_code", "cost_center_name": "cost_center_name"})
    return f.select(
        "customer_ledger_entry_id", "posting_date_id", "posting_date", "posting_year", "posting_quarter",
        "posting_month", "posting_month_name", "posting_year_month", "due_date_id", "due_date", "due_year",
        "due_month", "due_month_name", "due_year_month", "customer_id", "customer_no", "customer_name",
        "customer_phone_no", "project_id", "project_no", "project_name", "project_status", "cost_center_id",
        "cost_center_code", "cost_center_name", "source_entry_no", "document_no", "external_document_no",
        "document_type", "description", "currency_code", "amount", "amount_lcy", "remaining_amount",
        "remaining_amount_lcy", "sales_lcy", "open", open_status("open").alias("open_status"), "loaded_at",
    )


def monthly_actuals(m: MartTables) -> DataFrame:
    """Actual cost per month, structure and vendor: lines with both a vendor and a structure."""
    cal = broadcast_if_small(m["dim_date"].select(F.col("date_id").alias("_d"), "year_month"), m.rows.get("dim_date"))
    f = m["fact_gl_entries"].where(F.col("vendor_id").isNotNull() & F.col("pnl_structure_id").isNotNull())
    return (
        f.join(cal, F.col("posting_date_id") == F.col("_d"), "inner")
        .groupBy("year_month", "pnl_structure_id", "vendor_id")
        .agg(F.sum("amount").alias("actual_amount"))
    )


def monthly_plan(m: MartTables) -> DataFrame:
    """Planned cost and greatest frequency label per month, structure and vendor (NULL ids kept)."""
    cal = broadcast_if_small(m["dim_date"].select(F.col("date_id").alias("_d"), "year_month"), m.rows.get("dim_date"))
    return (
        m["fact_plan_costs"].join(cal, F.col("plan_date_id") == F.col("_d"), "inner")
        .groupBy("year_month", "pnl_structure_id", "vendor_id")
        .agg(F.sum("plan_amount").alias("plan_amount"), F.max("frequency").alias("frequency"))
    )


def v_plan_actual_vendor(m: MartTables) -> DataFrame:
    """Plan versus actual per month, P&L path and vendor with variance and status.

    Both sides are aggregated before the full join (no fan-out); NULL ids
    match NULL ids; a missing side counts as 0.
    """
    a = monthly_actuals(m).select(
        F.col("year_month").alias("a_ym"), F.col("pnl_structure_id").alias("a_s"), F.col("vendor_id").alias("a_v"),
        "actual_amount")
    p = monthly_plan(m).select(
        F.col("year_month").alias("p_ym"), F.col("pnl_structure_id").alias("p_s"), F.col("vendor_id").alias("p_v"),
        "plan_amount", "frequency")
    cond = (a["a_ym"] == p["p_ym"]) & a["a_s"].eqNullSafe(p["p_s"]) & a["a_v"].eqNullSafe(p["p_v"])
    j = a.join(p, cond, "full").select(
        F.coalesce("a_ym", "p_ym").alias("year_month"),
        F.when(F.col("a_ym").isNotNull(), F.col("a_s")).otherwise(F.col("p_s")).alias("pnl_structure_id"),
        F.when(F.col("a_ym").isNotNull(), F.col("a_v")).otherwise(F.col("p_v")).alias("vendor_id"),
        F.coalesce(F.col("actual_amount"), F.lit(0)).cast(SUM_MONEY).alias("actual_amount"),
        F.coalesce(F.col("plan_amount"), F.lit(0)).cast(SUM_MONEY).alias("plan_amount"),
        "frequency",
    )
    j = m.lookup(j, "dim_pnl_structure", "pnl_structure_id", "pnl_structure_id", {c: c for c in LEVELS})
    j = m.lookup(j, "dim_vendor", "vendor_id", "vendor_id", {"vendor_no": "vendor_no", "vendor_name": "vendor_name"})
    year, month = split_year_month("year_month")
    return j.select(
        year.alias("analysis_year"),
        month.alias("analysis_month"),
        month_name_de(month).alias("analysis_month_name"),
        quarter_of_month(month).alias("analysis_quarter"),
        *LEVELS, "vendor_no", "vendor_name", "frequency",
        "actual_amount", "plan_amount",
        variance_amount("actual_amount", "plan_amount").alias("variance_amount"),
        variance_percent("actual_amount", "plan_amount").alias("variance_percent"),
        comparison_status("actual_amount", "plan_amount").alias("comparison_status"),
    )


VIEWS = {
    "v_gl_entries": v_gl_entries,
    "v_vendor_ledger_entries": v_vendor_ledger_entries,
    "v_customer_ledger_entries": v_customer_ledger_entries,
    "v_plan_actual_vendor": v_plan_actual_vendor,
}


def register_views(m: MartTables) -> list[str]:
    """(Re)create the four reporting views as temporary views of the session."""
    for name, fn in VIEWS.items():
        fn(m).createOrReplaceTempView(name)
    return list(VIEWS)


def register_warehouse(loaded) -> list[str]:
    """Expose a loaded warehouse to SQL: ``staging_<table>``, ``mart_<table>`` and the four views.

    Each name is a temporary view over the currently published version, so
    SQL users and BI tools query the same snapshot the report functions use;
    calling it again after a new load re-points every name at once.
    """
    from ledgermart.plans.contracts import ENTITIES

    names = []
    for contract in ENTITIES.values():
        loaded.staging(contract.table).createOrReplaceTempView(f"staging_{contract.table}")
        names.append(f"staging_{contract.table}")
    for table, df in loaded.tables.frames.items():
        df.createOrReplaceTempView(f"mart_{table}")
        names.append(f"mart_{table}")
    return names + register_views(loaded.tables)
