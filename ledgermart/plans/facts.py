"""The four facts: one row per entry (or plan line), keyed to the dimensions.

Entries are deduplicated before any join (earliest load first), so no
lookup can fan out. Date keys come from a range test against the calendar
bounds instead of a join, since the calendar is gap-free. Unresolved
lookups give NULL keys and keep the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.calendar import date_key
from ledgermart.operators.joins import broadcast_if_small, left_join_spread_nulls, lookup
from ledgermart.operators.ranking import dedupe_entries, first_per_key
from ledgermart.plans.dimensions import PLAN_LEVELS


class Dims:
    """The dimension tables of one mart version, with their row counts."""

    def __init__(self, frames: dict[str, DataFrame], rows: dict[str, int]):
        self.frames = frames
        self.rows = rows
        self._bounds: tuple | None = None

    def __getitem__(self, name: str) -> DataFrame:
        return self.frames[name]

    def lookup(self, fact: DataFrame, name: str, fact_key: str | Column, dim_key: str, take: dict[str, str]) -> DataFrame:
        return lookup(fact, self.frames[name], fact_key, dim_key, take, self.rows.get(name))

    def calendar_bounds(self) -> tuple:
        """First and last calendar day (one scalar aggregate, computed once)."""
        if self._bounds is None:
            r = self.frames["dim_date"].agg(F.min("date_value").alias("lo"), F.max("date_value").alias("hi")).collect()[0]
            self._bounds = (r["lo"], r["hi"])
        return self._bounds


def date_id_within(c: str | Column, bounds: tuple) -> Column:
    """The calendar key of a date, NULL when the date is NULL or outside the calendar."""
    d = F.col(c) if isinstance(c, str) else c
    lo, hi = bounds
    if lo is None:
        return F.lit(None).cast("int")
    return F.when(d.between(F.lit(lo), F.lit(hi)), date_key(d)).cast("int")


def document_rows(ledger: DataFrame, partner: str, prefix: str) -> DataFrame:
    """Per document number, the lowest-entry row's partner, project and cost centre."""
    cols = ["entry_no", partner, "global_dimension_1_code", "global_dimension_2_code"]
    docs = first_per_key(ledger.where(F.col("document_no").isNotNull()).select("document_no", *cols), ["document_no"], cols)
    return docs.select(
        "document_no",
        F.col(partner).alias(f"{prefix}_{partner}"),
        F.col("global_dimension_1_code").alias(f"{prefix}_gd1"),
        F.col("global_dimension_2_code").alias(f"{prefix}_gd2"),
    )


def with_documents(entries: DataFrame, vendor_ledger: DataFrame, customer_ledger: DataFrame) -> DataFrame:
    """Entries with the partners, projects and cost centres of their document in both sub-ledgers.

    The sub-ledgers are combined first: of several joins in a row on one key, Spark splits no skewed document.
    They hold each document once, so they are hashed, and the far more numerous entries need no sorting.
    """
    documents = document_rows(vendor_ledger, "vendor_no", "v").join(
        document_rows(customer_ledger, "customer_no", "c"), "document_no", "full")
    return left_join_spread_nulls(entries, documents.hint("shuffle_hash"), "document_no", "entry_no")


def fact_gl_entries(gl: DataFrame, vendor_ledger: DataFrame, customer_ledger: DataFrame, dims: Dims) -> DataFrame:
    """G/L fact: account and P&L line by account, partners by document, project and cost centre by fallback."""
    entries = dedupe_entries(gl)
    bounds = dims.calendar_bounds()
    f = with_documents(entries, vendor_ledger, customer_ledger)
    f = f.withColumn("posting_date_id", date_id_within("posting_date", bounds))
    f = dims.lookup(f, "dim_gl_account", "gl_account_no", "gl_account_no",
                    {"gl_account_id": "gl_account_id", "pnl_structure_id": "pnl_structure_id"})
    f = dims.lookup(f, "dim_vendor", "v_vendor_no", "vendor_no", {"vendor_id": "vendor_id"})
    f = dims.lookup(f, "dim_customer", "c_customer_no", "customer_no", {"customer_id": "customer_id"})
    project_key = F.coalesce("job_no", "global_dimension_2_code", "v_gd2", "c_gd2")
    f = dims.lookup(f, "dim_project", project_key, "project_no", {"project_id": "project_id"})
    cost_key = F.coalesce("global_dimension_1_code", "v_gd1", "c_gd1")
    f = dims.lookup(f, "dim_cost_center", cost_key, "cost_center_code", {"cost_center_id": "cost_center_id"})
    return f.select(
        F.col("entry_no").cast("bigint").alias("gl_entry_id"),
        "posting_date_id",
        F.col("pnl_structure_id").cast("int"),
        F.col("gl_account_id").cast("int"),
        F.col("vendor_id").cast("int"),
        F.col("customer_id").cast("int"),
        F.col("project_id").cast("int"),
        F.col("cost_center_id").cast("int"),
        F.col("entry_no").cast("bigint").alias("source_entry_no"),
        "document_no", "external_document_no", "document_type", "description", "source_code",
        "amount", "loaded_at",
    )


def _partner_ledger_fact(ledger: DataFrame, dims: Dims, partner: str, id_name: str, measures: list[str]) -> DataFrame:
    entries = dedupe_entries(ledger)
    bounds = dims.calendar_bounds()
    f = entries.withColumn("posting_date_id", date_id_within("posting_date", bounds)).withColumn(
        "due_date_id", date_id_within("due_date", bounds)
    )
    dim = "dim_vendor" if partner == "vendor" else "dim_customer"
    f = dims.lookup(f, dim, f"{partner}_no", f"{partner}_no", {f"{partner}_id": f"{partner}_id"})
    f = dims.lookup(f, "dim_project", "global_dimension_2_code", "project_no", {"project_id": "project_id"})
    f = dims.lookup(f, "dim_cost_center", "global_dimension_1_code", "cost_center_code", {"cost_center_id": "cost_center_id"})
    return f.select(
        F.col("entry_no").cast("bigint").alias(id_name),
        "posting_date_id", "due_date_id",
        F.col(f"{partner}_id").cast("int"),
        F.col("project_id").cast("int"),
        F.col("cost_center_id").cast("int"),
        F.col("entry_no").cast("bigint").alias("source_entry_no"),
        "document_no", "external_document_no", "document_type", "description", "currency_code",
        *measures, "open", "loaded_at",
    )


def fact_vendor_ledger(vendor_ledger: DataFrame, dims: Dims) -> DataFrame:
    """Payables fact: both date keys, vendor, project (GD2) and cost centre (GD1)."""
    return _partner_ledger_fact(vendor_ledger, dims, "vendor", "vendor_ledger_entry_id",
                                ["amount", "amount_lcy", "remaining_amount", "remaining_amount_lcy"])


def fact_customer_ledger(customer_ledger: DataFrame, dims: Dims) -> DataFrame:
    """Receivables fact: as payables, with the sales amount."""
    return _partner_ledger_fact(customer_ledger, dims, "customer", "customer_ledger_entry_id",
                                ["amount", "amount_lcy", "remaining_amount", "remaining_amount_lcy", "sales_lcy"])


def fact_plan_costs(plan: DataFrame, dims: Dims) -> DataFrame:
    """Plan fact: lines with an amount, keyed to month, lowest matching structure and vendor."""
    bounds = dims.calendar_bounds()
    lines = plan.where(F.col("plan_amount").isNotNull())
    structure = (
        dims["dim_pnl_structure"].groupBy(*PLAN_LEVELS).agg(F.min("pnl_structure_id").alias("pnl_structure_id"))
    )
    s = broadcast_if_small(structure.select(*[F.col(c).alias(f"_s{c}") for c in PLAN_LEVELS], "pnl_structure_id"),
                           dims.rows.get("dim_pnl_structure"))
    cond = None
    for c in PLAN_LEVELS:
        e = lines[c].eqNullSafe(s[f"_s{c}"])
        cond = e if cond is None else cond & e
    f = lines.join(s, cond, "left")
    f = f.withColumn("plan_date_id", date_id_within("plan_date", bounds))
    f = dims.lookup(f, "dim_vendor", "vendor_no", "vendor_no", {"vendor_id": "vendor_id"})
    return f.select(
        (F.monotonically_increasing_id() + 1).cast("bigint").alias("plan_cost_id"),
        "plan_date_id",
        F.col("pnl_structure_id").cast("int"),
        F.col("vendor_id").cast("int"),
        "frequency", "plan_amount", "loaded_at",
    )
