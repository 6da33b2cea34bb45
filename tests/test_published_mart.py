"""Reports read a mart that an earlier load published; merges never undo another build."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgermart.plans import jobs
from ledgermart.plans.facts import with_documents
from ledgermart.plans.mart import MartStore
from ledgermart.plans.merge import merge_vendor_batch

AS_OF = dt.date(2026, 6, 30)


@pytest.fixture(scope="module")
def warehouse(spark, small_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("published"))
    jobs.run_incremental_load(spark, small_dir, warehouse=root)
    return root


def test_reports_read_a_published_mart_without_its_landings(spark, warehouse):
    before = MartStore(spark, warehouse).manifest().version
    found = {r["year"]: r for r in jobs.report_published_mart(spark, "/no/landings", warehouse=warehouse).collect()}
    view = jobs.v_vendor_ledger_entries(spark, "/no/landings", published=warehouse)
    expected: dict = {}
    for r in view.where("open").select("posting_year", "due_date", "remaining_amount_lcy").collect():
        whole, late = expected.get(r[0], (0, 0))
        amount = r[2] or 0
        expected[r[0]] = (whole + amount, late + (amount if r[1] and r[1] < AS_OF else 0))
    assert expected and {y: (found[y]["open_payables"], found[y]["overdue_payables"]) for y in expected} == expected
    planned = jobs.v_plan_actual_vendor(spark, "/no/landings", published=warehouse).agg({"plan_amount": "sum"}).collect()
    assert sum(r["plan_cost"] for r in found.values()) == planned[0][0]
    assert MartStore(spark, warehouse).manifest().version == before


def test_a_missing_mart_is_an_error(spark, tmp_path):
    with pytest.raises(LookupError):
        jobs.pnl_kpis(spark, "/no/landings", published=str(tmp_path))


def test_a_merge_fails_when_another_build_was_published_since(spark, warehouse):
    opened = jobs.opened(spark, "/no/landings", published=warehouse)
    store = MartStore(spark, warehouse)
    store.publish(opened.manifest.parts, {"by": "another build"})
    with pytest.raises(RuntimeError):
        merge_vendor_batch(opened, opened.mart("dim_vendor"), opened.mart("dim_vendor"))
    merged = jobs.upsert_vendor_batch(spark, "/no/landings", published=warehouse)
    assert merged.count() == opened.mart("dim_vendor").count()


def test_a_document_with_half_of_all_entries_is_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    old = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        entries = spark.range(0, 400_000, 1, 8).selectExpr(
            "id AS entry_no", "IF(id % 2 = 0, 'hot', CAST(id % 5000 AS STRING)) AS document_no", "uuid() AS description")
        ledger = spark.range(5000).selectExpr(
            "id AS entry_no", "IF(id = 0, 'hot', CAST(id AS STRING)) AS document_no", "CONCAT('P', id) AS vendor_no",
            "CONCAT('P', id) AS customer_no", "'1' AS global_dimension_1_code", "'2' AS global_dimension_2_code")
        joined = with_documents(entries, ledger, ledger)
        joined.write.format("noop").mode("overwrite").save()
        rows = joined.groupBy("v_vendor_no").count().where("v_vendor_no = 'P0'").collect()
        assert rows[0]["count"] == 200_000
        kept = joined.select("entry_no", "description", "v_vendor_no", "c_customer_no")
        assert len(kept.collect()) == 400_000
        assert "skew=true" in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in old.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
