"""A small hand-checked ledger through the whole mart: counts, plan versus actual, KPIs, payables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgermart.plans import contracts as C
from ledgermart.plans import reports as R
from ledgermart.plans.jobs import Loaded
from ledgermart.plans.mart import build_mart
from ledgermart.plans.staging import Warehouse, full_refresh
from ledgermart.sources.tables import new_warehouse

START = dt.date(2026, 1, 1)
LOADED = dt.datetime(2026, 3, 1, 8, 0)
D = dt.date.fromisoformat


def _stage(spark, wh, contract, rows):
    cols = contract.staged_columns()
    full = [tuple({**{"source_system": contract.source_system, "loaded_at": LOADED}, **r}.get(c) for c in cols)
            for r in rows]
    full_refresh(wh.staging(contract.table), spark.createDataFrame(full, contract.ddl()))


def _gl(entry, doc, day, account, amount, job=None):
    return {"entry_no": entry, "document_no": doc, "posting_date": D(day), "gl_account_no": account,
            "amount": Decimal(amount), "job_no": job, "document_type": "Invoice"}


def _vl(entry, vendor, name, doc, day, due, amount, remaining, is_open, gd1=None, gd2=None):
    return {"entry_no": entry, "vendor_no": vendor, "vendor_name": name, "document_no": doc, "posting_date": D(day),
            "due_date": D(due), "amount": Decimal(amount), "amount_lcy": Decimal(amount),
            "remaining_amount": Decimal(remaining), "remaining_amount_lcy": Decimal(remaining), "open": is_open,
            "document_type": "Invoice", "global_dimension_1_code": gd1, "global_dimension_2_code": gd2}


@pytest.fixture(scope="module")
def golden(spark):
    wh = Warehouse(spark, new_warehouse(spark, "golden"))
    path = {"4000": ("Result", "Operating", "Output", "Revenue", "Sales"),
            "5000": ("Result", "Operating", "Opex", "Premises", "Rent"),
            "6000": ("Result", "Operating", "Personnel", "Pay", "Wages")}
    _stage(spark, wh, C.PNL_LAYOUT, [
        {"gl_account_no": a, **dict(zip(["pnl_level_00", "pnl_level_0", "pnl_level_1", "pnl_level_2", "pnl_level_3"], p))}
        for a, p in path.items()])
    _stage(spark, wh, C.GL_ENTRIES, [
        _gl(1, "D1", "2026-01-10", "5000", "120"), _gl(2, "D1", "2026-01-10", "1600", "-120"),
        _gl(3, "D2", "2026-02-05", "5000", "50", job="P9"), _gl(4, "D2", "2026-02-05", "1600", "-50"),
        _gl(5, "D3", "2026-01-20", "4000", "-500"), _gl(6, "D3", "2026-01-20", "1400", "500"),
        _gl(7, "D4", "2026-01-31", "6000", "200"), _gl(8, "D4", "2026-01-31", "1200", "-200"),
        _gl(9, "D0", "2025-12-20", "5000", "30"), _gl(10, "D0", "2025-12-20", "1600", "-30")])
    _stage(spark, wh, C.VENDOR_LEDGER, [
        _vl(1, "V1", "Alpha", "D1", "2026-01-10", "2026-02-09", "-100", "-100", True, "K1", "P1"),
        _vl(2, "V2", "Beta", "D1", "2026-01-10", "2026-02-09", "-20", "0", False),
        _vl(3, "V2", "Beta", "D2", "2026-02-05", "2026-03-07", "-50", "-50", True),
        _vl(4, "V1", "Alpha", "D0", "2025-12-20", "2025-12-30", "-30", "0", False)])
    _stage(spark, wh, C.CUSTOMER_LEDGER, [
        {"entry_no": 1, "customer_no": "C1", "customer_name": "Gamma", "document_no": "D3",
         "posting_date": D("2026-01-20"), "due_date": D("2026-02-19"), "amount": Decimal(500),
         "amount_lcy": Decimal(500), "remaining_amount": Decimal(500), "remaining_amount_lcy": Decimal(500),
         "open": True, "document_type": "Invoice"}])
    _stage(spark, wh, C.PLAN_VALUES, [
        {"pnl_level_1": "Opex", "pnl_level_2": "Premises", "pnl_level_3": "Rent", "vendor_no": "V1",
         "plan_date": D("2026-01-01"), "plan_amount": Decimal(100)},
        {"pnl_level_1": "Opex", "pnl_level_2": "Premises", "pnl_level_3": "Rent", "vendor_no": "V1",
         "plan_date": D("2026-02-01"), "plan_amount": Decimal(100)},
        {"pnl_level_1": "Opex", "pnl_level_2": "Premises", "pnl_level_3": "Rent", "vendor_no": None,
         "plan_date": D("2026-01-01"), "plan_amount": Decimal(40)},
        {"pnl_level_1": "Opex", "pnl_level_2": "IT", "pnl_level_3": "Cloud", "vendor_no": "V3",
         "vendor_name": "Delta", "plan_date": D("2026-01-01"), "plan_amount": Decimal(0)},
        {"pnl_level_1": "Opex", "pnl_level_2": "IT", "pnl_level_3": "Cloud", "vendor_no": "V3",
         "vendor_name": "Delta", "plan_date": D("2026-02-01"), "plan_amount": None}])
    _stage(spark, wh, C.VENDORS, [{"vendor_no": "V1", "vendor_name": "Alpha", "blocked": False},
                                  {"vendor_no": "V2", "blocked": False}])
    for contract in (C.CUSTOMERS, C.PROJECTS, C.COST_CENTERS):
        _stage(spark, wh, contract, [])
    build_mart(spark, wh, START)
    return Loaded(spark, wh)


def test_member_and_fact_counts(golden):
    rows = golden.store.rows(golden.manifest)
    assert rows == {"dim_date": 66, "dim_pnl_structure": 4, "dim_gl_account": 6, "dim_vendor": 3, "dim_customer": 1,
                    "dim_project": 2, "dim_cost_center": 1, "fact_gl_entries": 10, "fact_vendor_ledger_entries": 4,
                    "fact_customer_ledger_entries": 1, "fact_plan_costs": 4}
    names = {r["vendor_no"]: r["vendor_name"] for r in golden.mart("dim_vendor").collect()}
    assert names == {"V1": "Alpha", "V2": "Beta", "V3": "Delta"}


def test_document_attribution_and_calendar_floor(golden):
    v = golden.view("v_gl_entries")
    d1 = v.where(F.col("document_no") == "D1").select("vendor_no", "cost_center_code", "project_no").distinct().collect()
    assert [tuple(r) for r in d1] == [("V1", "K1", "P1")]
    assert v.where(F.col("document_no") == "D0").where(F.col("posting_date").isNull()).count() == 2
    assert golden.mart("fact_gl_entries").agg(F.sum("amount")).collect()[0][0] == 0


def test_plan_versus_actual(golden):
    got = {(r["analysis_month"], r["pnl_level_3"], r["vendor_no"]):
           (r["actual_amount"], r["plan_amount"], r["variance_amount"], r["variance_percent"], r["comparison_status"])
           for r in golden.view("v_plan_actual_vendor").collect()}
    dec = Decimal
    assert got == {
        (1, "Rent", "V1"): (dec("120.00"), dec("100.00"), dec("20.00"), dec("20.00"), "Plan and actual"),
        (1, "Rent", None): (dec("0.00"), dec("40.00"), dec("-40.00"), dec("-100.00"), "Plan without actual"),
        (1, "Cloud", "V3"): (dec("0.00"), dec("0.00"), dec("0.00"), None, "No values"),
        (2, "Rent", "V1"): (dec("0.00"), dec("100.00"), dec("-100.00"), dec("-100.00"), "Plan without actual"),
        (2, "Rent", "V2"): (dec("50.00"), dec("0.00"), dec("50.00"), None, "Actual without plan"),
    }


def test_kpis_for_january(golden):
    cats = {"Output": "output", "Material": "material", "Personnel": "personnel", "Opex": "operating"}
    jan = R.pnl_kpis(golden.view("v_gl_entries"), cats).where("posting_month = 1").collect()[0]
    assert (jan["total_output"], jan["ebitda"], jan["ebitda_margin_pct"], jan["personnel_cost_ratio_pct"],
            jan["operating_cost_ratio_pct"]) == (Decimal("500.00"), Decimal("180.00"), Decimal("36.00"),
                                                 Decimal("40.00"), Decimal("24.00"))


def test_open_payables_as_of(golden):
    got = {r["vendor_no"]: (r["open_amount"], r["overdue_amount"], r["invoice_count"])
           for r in R.open_payables(golden.view("v_vendor_ledger_entries"), dt.date(2026, 2, 15)).collect()}
    assert got == {"V1": (Decimal("-100.00"), Decimal("-100.00"), 2), "V2": (Decimal("-50.00"), Decimal("0.00"), 2)}


def test_failed_build_keeps_previous_mart(golden, spark, monkeypatch):
    from ledgermart.plans import mart as M

    before = golden.store.manifest().version

    def broken(*args, **kwargs):
        raise RuntimeError("made-up failure while writing a fact")

    monkeypatch.setattr(M.MartBuild, "build_facts", broken)
    with pytest.raises(RuntimeError):
        build_mart(spark, golden.wh, START)
    assert golden.store.manifest().version == before
    assert golden.store.read("fact_gl_entries").count() == 10
