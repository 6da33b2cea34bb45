"""Query plans: JVM-only operators, no nested-loop joins, pushed filters and pruned scans."""

from __future__ import annotations

import pytest

from ledgermart.operators.members import harvest_members
from ledgermart.plans import facts as M
from ledgermart.plans import jobs
from ledgermart.plans import views as V
from ledgermart.plans.quality import id_counts
from ledgermart.plans.staging import staged_landing
from ledgermart.sources.landing import read_landing, run_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
BAD_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def loaded(spark, small_dir):
    return jobs.full_load(spark, small_dir)


@pytest.fixture(scope="module")
def fact_plans(loaded):
    dims = M.Dims({k: loaded.mart(k) for k in loaded.tables.frames}, loaded.tables.rows)
    gl, vl, cl = (loaded.staging("stg_gl_ledger_entries"), loaded.staging("stg_vendor_ledger_entries"),
                  loaded.staging("stg_customer_ledger_entries"))
    return {
        "fact_gl_entries": M.fact_gl_entries(gl, vl, cl, dims),
        "fact_vendor_ledger": M.fact_vendor_ledger(vl, dims),
        "fact_customer_ledger": M.fact_customer_ledger(cl, dims),
        "fact_plan_costs": M.fact_plan_costs(loaded.staging("stg_plan_values"), dims),
    }


def test_facts_stay_in_the_jvm_without_windows(fact_plans):
    for name, df in fact_plans.items():
        text = plan_text(df)
        assert not any(n in text for n in PYTHON_NODES), name
        assert not any(n in text for n in BAD_JOINS), name
        assert "Window" not in text, name


def test_entries_find_their_documents_without_being_sorted(spark):
    entries = spark.createDataFrame([(1, "D1"), (2, "D2"), (3, None)], "entry_no bigint, document_no string")
    partner = "entry_no bigint, document_no string, {} string, global_dimension_1_code string, global_dimension_2_code string"
    vendors = spark.createDataFrame([(7, "D1", "V2", None, None), (6, "D1", "V1", "K", None)], partner.format("vendor_no"))
    customers = spark.createDataFrame([(8, "D2", "C1", None, "P")], partner.format("customer_no"))
    found = M.with_documents(entries, vendors, customers)
    joins = [line for line in plan_text(found).split("\n") if "Join " in line]
    assert "ShuffledHashJoin" in joins[0]
    assert {(r["entry_no"], r["v_vendor_no"], r["c_customer_no"]) for r in found.collect()} == {
        (1, "V1", None), (2, None, "C1"), (3, None, None)}


def test_views_and_reports_stay_in_the_jvm(loaded):
    for name in V.VIEWS:
        text = plan_text(loaded.view(name))
        assert not any(n in text for n in PYTHON_NODES + BAD_JOINS), name


def test_dimensions_are_broadcast_after_the_size_check(fact_plans):
    text = plan_text(fact_plans["fact_gl_entries"])
    assert "BroadcastHashJoin" in text


def test_plan_actual_reads_only_needed_fact_columns(loaded):
    text = plan_text(loaded.view("v_plan_actual_vendor"))
    assert "description" not in text.split("fact_gl_entries")[-1].split("\n")[0]
    assert "ReadSchema" in text


def test_run_filter_is_pushed_into_the_landing_scan(spark, small_dir):
    import datetime as dt

    raw = read_landing(spark, small_dir, "gl_entries_raw")
    text = plan_text(run_rows(raw, dt.date(2026, 6, 8)))
    assert "PushedFilters: [IsNotNull(extracted_at), GreaterThanOrEqual(extracted_at" in text


def test_conforming_is_one_narrow_stage(spark, small_dir):
    import datetime as dt

    text = plan_text(staged_landing(spark, small_dir, "vendor_master", loaded_at=dt.datetime(2026, 1, 1)))
    assert "Exchange" not in text
    assert not any(n in text for n in PYTHON_NODES)


def first_aggregate(df) -> str:
    """The aggregate next to the scan, which sees every row."""
    return [line for line in plan_text(df).split("\n") if "Aggregate(" in line][-1]


def test_members_are_harvested_without_sorting_the_ledger(loaded):
    gl = loaded.staging("stg_gl_ledger_entries")
    found = harvest_members(gl, [("account", "gl_account_no", "gl_account_name"), ("project", "job_no", None)])
    assert "HashAggregate(" in first_aggregate(found)


def test_ids_are_counted_by_number_and_not_by_name(loaded):
    counts = id_counts(loaded.mart("fact_gl_entries"), ["vendor_id", "project_id"])
    assert "keys=[place#" in first_aggregate(counts)
    assert {r["name"] for r in counts.select("name").distinct().collect()} == {"vendor_id", "project_id"}
