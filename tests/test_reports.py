"""Report figures without exact SQL: approximate counts against the exact ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgermart.plans import jobs


def test_approximate_open_invoices_within_five_percent(spark, small_dir):
    view = jobs.v_vendor_ledger_entries(spark, small_dir)
    approx = {r["vendor_no"]: r["approx_open_invoices"] for r in jobs.approx_open_invoice_counts(spark, small_dir).collect()}
    exact_df = view.groupBy("vendor_no").agg(F.count_distinct(F.when(
        (F.col("open") == F.lit(True)) & (F.col("document_type") == "Invoice"), F.col("document_no"))).alias("n"))
    exact = {r["vendor_no"]: r["n"] for r in exact_df.collect()}
    assert set(approx) == set(exact)
    for vendor, n in exact.items():
        assert (approx[vendor] == 0) if n == 0 else abs(approx[vendor] - n) <= 0.05 * n
