"""Command line: run a load or a report against a landing folder.

    python -m ledgermart full-load /landing
    python -m ledgermart incremental-load /landing --lookback-days 14
    python -m ledgermart undo-load /landing --warehouse /warehouse --to 2026-06-22
    python -m ledgermart report v_plan_actual_vendor /landing --out /reports/plan_actual
    python -m ledgermart pages /landing --warehouse /warehouse --as-of 2026-06-30 --vendor K0000042

Loads print the row count of every written table. Reports are written as
Parquet to ``--out`` (or shown when omitted). The session comes from
``SparkSession.builder.getOrCreate()``, so cluster settings such as the
master and ``spark.checkpoint.dir`` come from ``spark-defaults.conf`` or
``PYSPARK_SUBMIT_ARGS``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

REPORTS = (
    "v_gl_entries", "v_vendor_ledger_entries", "v_customer_ledger_entries", "v_plan_actual_vendor", "pnl_matrix",
    "pnl_kpis", "plan_actual_by_vendor", "plan_actual_by_cost_type", "vendors_over_budget", "open_payables",
    "open_receivables", "payables_detail", "overdue_payables_detail", "overdue_receivables_detail", "aged_payables",
    "project_pnl", "cost_center_pnl", "check_double_entry", "reconcile_totals", "check_constraints",
    "unmapped_accounts", "document_vendor_conflicts", "unmatched_plan_lines", "inferred_members",
    "cash_forecast", "duplicate_invoices", "reconcile_subledgers",
)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgermart", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("full-load", "incremental-load"):
        p = sub.add_parser(name)
        p.add_argument("landing_dir")
        p.add_argument("--warehouse", help="warehouse folder (default: a new one under spark.checkpoint.dir)")
        p.add_argument("--start-date", type=dt.date.fromisoformat, default=dt.date(2024, 1, 1))
        if name == "incremental-load":
            p.add_argument("--lookback-days", type=int, default=14)
    r = sub.add_parser("report")
    r.add_argument("name", choices=REPORTS)
    r.add_argument("landing_dir")
    r.add_argument("--warehouse", help="report on the mart published there, without loading (default: load first)")
    r.add_argument("--out", help="write the report as Parquet here instead of showing it")
    u = sub.add_parser("undo-load")
    u.add_argument("landing_dir")
    u.add_argument("--warehouse", required=True, help="warehouse of the incremental load")
    u.add_argument("--to", type=dt.date.fromisoformat, help="last extraction date to keep (default: the second latest)")
    g = sub.add_parser("pages")
    g.add_argument("landing_dir")
    g.add_argument("--warehouse", required=True, help="warehouse of the published mart")
    g.add_argument("--as-of", type=dt.date.fromisoformat, help="report date (default: the date of the mart's data)")
    g.add_argument("--year", type=int, help="report year (default: that of the report date)")
    for name in ("customer", "vendor", "project"):
        g.add_argument(f"--{name}", action="append", metavar="NO", help=f"only this {name} number; may be repeated")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from ledgermart.plans import jobs

    spark = SparkSession.builder.appName(f"ledgermart {args.command}").getOrCreate()
    if args.command == "full-load":
        result = jobs.run_full_load(spark, args.landing_dir, start_date=args.start_date, warehouse=args.warehouse)
    elif args.command == "incremental-load":
        result = jobs.run_incremental_load(spark, args.landing_dir, start_date=args.start_date,
                                           lookback_days=args.lookback_days, warehouse=args.warehouse)
    elif args.command == "undo-load":
        result = jobs.undo_incremental_load(spark, args.landing_dir, args.warehouse, args.to)
    elif args.command == "pages":
        result = jobs.publish_report_pages(spark, args.landing_dir, args.warehouse, args.as_of, args.year, args.customer,
                                           args.vendor, args.project)
    else:
        result = getattr(jobs, args.name)(spark, args.landing_dir, published=args.warehouse)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
            return 0
    result.show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
