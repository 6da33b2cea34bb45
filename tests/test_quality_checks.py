"""Planted violations, differences and repeats: the checks find exactly those. The rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgermart.operators.ranking import dedupe_entries, first_per_key
from ledgermart.plans import jobs
from ledgermart.plans import quality as Q


@pytest.fixture(scope="module")
def loaded(spark, small_dir):
    return jobs.full_load(spark, small_dir)


def violations(tables, rows=None):
    found = Q.check_constraints(tables, rows).collect()
    assert len(found) == 42 == len({(r.table_name, r.rule) for r in found})
    return {(r.table_name, r.rule): r.violations for r in found if r.violations}


def test_each_kind_of_violation_is_counted(loaded):
    tables = loaded.tables.frames
    assert violations(tables, loaded.tables.rows) == {}
    fact, dim = tables["fact_gl_entries"], tables["dim_vendor"]
    some = fact.where("vendor_id IS NOT NULL").orderBy("gl_entry_id").limit(2)
    no_vendor = some.limit(1).select(*[F.lit(-5).cast("int").alias(c) if c == "vendor_id" else
                                       F.lit(None).cast("bigint").alias(c) if c == "gl_entry_id" else
                                       F.lit(-1).cast("bigint").alias(c) if c == "source_entry_no" else c
                                       for c in fact.columns])
    twice = dim.orderBy("vendor_id").limit(1)
    wrong = {**tables, "fact_gl_entries": fact.unionByName(some).unionByName(no_vendor),
             "dim_vendor": dim.unionByName(twice.withColumn("vendor_id", F.lit(-7)))}
    assert violations(wrong) == {
        ("fact_gl_entries", "primary_key"): 5, ("fact_gl_entries", "business_key"): 4,
        ("fact_gl_entries", "fk_vendor_id"): 1, ("dim_vendor", "business_key"): 2}
    orphans = {**tables, "dim_pnl_structure": tables["dim_pnl_structure"].limit(0)}
    expected = tables["dim_gl_account"].where("pnl_structure_id IS NOT NULL").count()
    assert violations(orphans)["dim_gl_account", "fk_pnl_structure_id"] == expected > 0


def test_comparison_finds_exactly_the_planted_differences(spark):
    columns = ["a", "b"]
    one = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (None, None), (3, "z")], "a int, b string")
    two = spark.createDataFrame([(1, "x"), (2, None), (None, None), (4, "z"), (4, "z")], "a int, b string")
    found = {tuple(r) for r in Q.compare_tables(one, two, columns).collect()}
    assert found == {("full_only", 1, 1, "x"), ("full_only", 1, 3, "z"), ("incremental_only", 2, 4, "z")}
    assert Q.compare_tables(one, one, columns).isEmpty()


def test_only_repeated_entries_are_ranked(spark, loaded):
    staged = loaded.staging("stg_gl_ledger_entries")
    again = staged.where("entry_no % 50 = 0").withColumn("loaded_at", F.expr("loaded_at - INTERVAL 1 DAY"))
    rows = staged.unionByName(again)
    others = [c for c in rows.columns if c not in ("entry_no", "loaded_at")]
    expected = first_per_key(rows.where("entry_no IS NOT NULL"), ["entry_no"], ["loaded_at", *others])
    found = dedupe_entries(rows)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
    once = spark.range(100).selectExpr("id AS entry_no", "current_timestamp() AS loaded_at")
    plan = dedupe_entries(once)._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "Exchange" not in plan


def test_reconciled_months_equal_plain_sums(loaded, spark, small_dir):
    rows = {r.year_month: r for r in jobs.reconcile_totals(spark, small_dir).collect()}
    assert all(r.agree for r in rows.values())
    view = loaded.view("v_gl_entries").groupBy(F.date_format("posting_date", "yyyy-MM").alias("m")).agg(
        F.sum("amount").alias("s")).collect()
    assert {r.m: r.s for r in view} == {m: rows[m].view_amount for m in (r.m for r in view)}
    actual = loaded.view("v_plan_actual_vendor").agg(F.sum("actual_amount")).first()[0]
    assert sum(r.plan_view_actual for r in rows.values()) == actual
