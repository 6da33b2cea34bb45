"""The seven dimensions, each a pure function of staged DataFrames.

Master data supplies attributes; transactions add the keys masters lack.
Survivorship is deterministic (see :func:`first_per_key`), text order is
binary, and surrogate ids number members from 1 in business-key order.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.functions.calendar import date_key, month_name_de, year_month
from ledgermart.operators.joins import broadcast_if_small
from ledgermart.operators.members import harvest_members, insert_missing_keys, upsert_fill_gaps
from ledgermart.operators.ranking import first_per_key, number_rows

LEVELS = ["pnl_level_00", "pnl_level_0", "pnl_level_1", "pnl_level_2", "pnl_level_3"]
PLAN_LEVELS = ["pnl_level_1", "pnl_level_2", "pnl_level_3"]


# -- members mentioned by transactions -----------------------------------------
_PARTNER_KEYS = [("date", "posting_date", None), ("date", "due_date", None),
                 ("project", "global_dimension_2_code", None), ("cost_center", "global_dimension_1_code", None)]


def register_members(gl: DataFrame, vendor_ledger: DataFrame, customer_ledger: DataFrame, plan: DataFrame,
                     kinds: tuple[str, ...] | None = None) -> DataFrame:
    """``kind, member, label``: every date, account, vendor, customer, project and cost centre that occurs.

    Each table is scanned once, and all dimensions are built from this register. With ``kinds``, it holds only
    members of these kinds, and tables that mention none of them are not read.
    """
    found = None
    for df, keys in (
            (gl, [("date", "posting_date", None), ("account", "gl_account_no", "gl_account_name"), ("project", "job_no", None),
                  ("project", "global_dimension_2_code", None), ("cost_center", "global_dimension_1_code", None)]),
            (vendor_ledger, [*_PARTNER_KEYS, ("vendor", "vendor_no", "vendor_name")]),
            (customer_ledger, [*_PARTNER_KEYS, ("customer", "customer_no", "customer_name")]),
            (plan, [("date", "plan_date", None), ("vendor", "vendor_no", "vendor_name")])):
        keys = [key for key in keys if kinds is None or key[0] in kinds]
        if keys:
            members = harvest_members(df, keys)
            found = members if found is None else found.unionByName(members)
    return found.groupBy("kind", "member").agg(F.max("label").alias("label"))


def members_of(members: DataFrame, kind: str, key: str, name: str | None = None) -> DataFrame:
    """The register's members of one kind as column ``key``, with their label as ``name``."""
    own = members.where(F.col("kind") == kind)
    return own.select(F.col("member").alias(key), *([F.col("label").alias(name)] if name else []))


# -- calendar ---------------------------------------------------------------
def date_bounds(members: DataFrame, floor: _dt.date | None) -> tuple[_dt.date | None, _dt.date | None]:
    """Earliest and latest date of the register; the earliest is raised to ``floor``."""
    day = F.col("day").cast("date")
    lo, hi = members_of(members, "date", "day").agg(F.min(day), F.max(day)).first()
    if lo is not None and floor is not None:
        lo = max(lo, floor)
    return lo, hi


def date_spine(spark: SparkSession, lo: _dt.date | None, hi: _dt.date | None) -> DataFrame:
    """One row per day from ``lo`` to ``hi`` inclusive; empty when either is missing or hi < lo."""
    days = 0 if lo is None or hi is None or hi < lo else (hi - lo).days + 1
    return spark.range(0, days).select(F.date_add(F.lit(lo), F.col("id").cast("int")).alias("date_value"))


def dim_date(spark: SparkSession, members: DataFrame, start_date: _dt.date | None) -> DataFrame:
    """Gap-free calendar over posting, due and plan dates, floored at ``start_date``."""
    lo, hi = date_bounds(members, start_date)
    d = F.col("date_value")
    return date_spine(spark, lo, hi).select(
        date_key(d).alias("date_id"),
        d.alias("date_value"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        month_name_de(F.month(d)).alias("month_name"),
        F.dayofmonth(d).cast("int").alias("day"),
        year_month(d).alias("year_month"),
    )


# -- P&L structure and accounts ----------------------------------------------
def dim_pnl_structure(layout: DataFrame, plan: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Distinct layout paths plus plan paths unknown to the layout on levels 1-3.

    ``max_rows`` (here and below) is a proven bound of the member count,
    used to pick the numbering strategy.
    """
    layout_paths = layout.select(*LEVELS).distinct()
    known = broadcast_if_small(layout_paths.select(*[F.col(c).alias(f"_k{c}") for c in PLAN_LEVELS]).distinct())
    plan_paths = plan.select(*PLAN_LEVELS).distinct()
    cond = None
    for c in PLAN_LEVELS:
        e = plan_paths[c].eqNullSafe(known[f"_k{c}"])
        cond = e if cond is None else cond & e
    plan_only = plan_paths.join(known, cond, "left_anti").select(
        F.lit(None).cast("string").alias("pnl_level_00"), F.lit(None).cast("string").alias("pnl_level_0"), *PLAN_LEVELS
    )
    paths = layout_paths.unionByName(plan_only).distinct()
    paths = paths.where(F.coalesce(*[F.col(c) for c in LEVELS]).isNotNull())
    return number_rows(paths, LEVELS, "pnl_structure_id", max_rows=max_rows)


def dim_gl_account(layout: DataFrame, members: DataFrame, pnl: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Layout accounts with greatest name and lowest structure id, plus ledger-only accounts."""
    rows = layout.where(F.col("gl_account_no").isNotNull())
    struct = broadcast_if_small(pnl.select("pnl_structure_id", *[F.col(c).alias(f"_s{c}") for c in LEVELS]))
    cond = None
    for c in LEVELS:
        e = rows[c].eqNullSafe(struct[f"_s{c}"])
        cond = e if cond is None else cond & e
    from_layout = (
        rows.join(struct, cond, "left")
        .groupBy("gl_account_no")
        .agg(F.max("gl_account_name").alias("gl_account_name"), F.min("pnl_structure_id").alias("pnl_structure_id"))
    )
    booked = members_of(members, "account", "gl_account_no", "gl_account_name")
    ledger_only = booked.join(from_layout.select("gl_account_no"), "gl_account_no", "left_anti").select(
        "gl_account_no", "gl_account_name", F.lit(None).cast("int").alias("pnl_structure_id")
    )
    accounts = from_layout.unionByName(ledger_only)
    return number_rows(accounts, ["gl_account_no"], "gl_account_id", max_rows=max_rows).select(
        "gl_account_id", "gl_account_no", "gl_account_name", F.col("pnl_structure_id").cast("int")
    )


# -- business partners, projects, cost centres --------------------------------
VENDOR_ATTRS = ["vendor_name", "search_name", "post_code", "country_region_code", "phone_no", "blocked"]


def vendor_master_members(vendors: DataFrame) -> DataFrame:
    """Best master row per vendor: named first, then smallest name, then other columns."""
    staged = vendors.where(F.col("vendor_no").isNotNull()).select("vendor_no", *VENDOR_ATTRS)
    return first_per_key(staged, ["vendor_no"], VENDOR_ATTRS)


def dim_vendor(vendors: DataFrame, members: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Master vendors plus vendors seen only in the ledger or plan, names filled from them."""
    master = vendor_master_members(vendors)
    seen = members_of(members, "vendor", "vendor_no", "vendor_name")
    merged = upsert_fill_gaps(master, seen, "vendor_no", ["vendor_name"]).join(
        master.select("vendor_no", *VENDOR_ATTRS[1:]), "vendor_no", "left"
    )
    return number_rows(merged, ["vendor_no"], "vendor_id", max_rows=max_rows).select("vendor_id", "vendor_no", *VENDOR_ATTRS)


def dim_customer(customers: DataFrame, members: DataFrame, max_rows: int | None = None) -> DataFrame:
    """One master row per customer plus ledger-only customers; the ledger fills missing names."""
    master = first_per_key(
        customers.where(F.col("customer_no").isNotNull()).select("customer_no", "customer_name", "phone_no"),
        ["customer_no"],
        ["customer_name", "phone_no"],
    )
    seen = members_of(members, "customer", "customer_no", "customer_name")
    merged = upsert_fill_gaps(master.select("customer_no", "customer_name"), seen, "customer_no", ["customer_name"])
    merged = merged.join(master.select("customer_no", "phone_no"), "customer_no", "left")
    return number_rows(merged, ["customer_no"], "customer_id", max_rows=max_rows).select(
        "customer_id", "customer_no", "customer_name", "phone_no"
    )


PROJECT_ATTRS = ["description", "status", "project_manager_resource_no", "project_manager_name", "customer_no",
                 "starting_date", "ending_date"]


def dim_project(projects: DataFrame, members: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Master projects plus key-only projects referenced by the ledgers."""
    master = first_per_key(
        projects.where(F.col("project_no").isNotNull()).select("project_no", *PROJECT_ATTRS),
        ["project_no"],
        PROJECT_ATTRS,
    )
    members = insert_missing_keys(master, members_of(members, "project", "project_no"), "project_no")
    return number_rows(members, ["project_no"], "project_id", max_rows=max_rows).select(
        "project_id", "project_no", F.col("description").alias("project_name"), *PROJECT_ATTRS[1:]
    )


def dim_cost_center(cost_centers: DataFrame, members: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Master codes with their smallest name plus key-only codes used by the ledgers."""
    master = (
        cost_centers.where(F.col("cost_center_code").isNotNull())
        .groupBy("cost_center_code")
        .agg(F.min("cost_center_name").alias("cost_center_name"))
    )
    members = insert_missing_keys(master, members_of(members, "cost_center", "cost_center_code"), "cost_center_code")
    return number_rows(members, ["cost_center_code"], "cost_center_id", max_rows=max_rows).select(
        "cost_center_id", "cost_center_code", "cost_center_name"
    )
