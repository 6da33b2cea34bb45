"""Totals over the latest states of entries: landed again, replayed and rewritten, each entry counts once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgermart.sources.landing import landing_runs, read_landing, run_rows
from ledgermart.streaming import ledger_streams as streams

LEDGER = "vendor_entries_raw"


@pytest.mark.parametrize("most_batches", [2, 50])
def test_each_entry_counts_once(spark, small_dir, tmp_path, most_batches):
    landed, table = f"{tmp_path}/landed", f"{tmp_path}/states"
    raw = read_landing(spark, small_dir, LEDGER)
    runs = [run_rows(raw, run.day) for run in landing_runs(spark, small_dir, LEDGER)]
    for number, rows in enumerate([*runs[:2], runs[0], *runs[2:]]):  # the first run lands twice
        rows.write.mode("append").parquet(landed)
        # The third start has lost its checkpoint and takes everything anew.
        streams.start_totals_stream(spark, landed, LEDGER, table, f"{tmp_path}/state-{number >= 2}",
                                    most_batches=most_batches).awaitTermination()
    expected = streams.entry_states(raw, LEDGER).groupBy("vendor_no").agg(
        F.sum("open_amount").alias("open_amount"), F.sum("open_entries").alias("open_entries"),
        F.count("*").alias("entries"))
    found = streams.read_totals(spark, table, LEDGER)
    assert found.exceptAll(expected).isEmpty() and found.count() == expected.count() > 1
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
