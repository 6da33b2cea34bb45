"""Cash and ledger control: expected cash flow, payment terms, double invoices and sub-ledger reconciliation.

Amounts keep the sign of their source: receivables positive, payables negative.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgermart.functions.calendar import year_month
from ledgermart.functions.measures import SUM_MONEY
from ledgermart.functions.parse import parse_boolean, parse_date
from ledgermart.functions.text import clean_text
from ledgermart.plans.reports import LEVELS

PAYABLES_ACCOUNTS = ("1600",)
RECEIVABLES_ACCOUNTS = ("1200",)

_NO_AMOUNT = "CAST(NULL AS DECIMAL(18,2))"


def _total(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(SUM_MONEY)


def cash_forecast(v_customer: DataFrame, v_vendor: DataFrame, as_of: _dt.date) -> DataFrame:
    """Open receivables and payables per week of their due date, with the running total.

    Items due before ``as_of`` are expected in its week. Items without a due date form a row without a week, which
    enters no running total.
    """
    is_open, amount = F.col("open") == F.lit(True), F.col("remaining_amount_lcy")
    items = v_customer.where(is_open).select("due_date", amount.alias("receivable"), F.expr(_NO_AMOUNT).alias("payable"))
    items = items.unionAll(v_vendor.where(is_open).select("due_date", F.expr(_NO_AMOUNT), amount))
    expected = F.when(F.col("due_date") < F.lit(as_of), F.lit(as_of)).otherwise(F.col("due_date"))
    weeks = items.groupBy(F.trunc(expected, "week").alias("due_week")).agg(
        _total("receivable").alias("receivables"), _total("payable").alias("payables"))
    dated = F.col("due_week").isNotNull()
    so_far = Window.partitionBy(dated).orderBy("due_week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return weeks.withColumn("net", (F.col("receivables") + F.col("payables")).cast(SUM_MONEY)).withColumn(
        "cumulative_net", F.when(dated, F.sum("net").over(so_far)).cast(SUM_MONEY))


def duplicate_invoices(v_vendor: DataFrame) -> DataFrame:
    """Invoice numbers of one vendor, ignoring case, that are booked under several documents."""
    keys = ("vendor_no", "external_document_no", "document_no")
    invoices = v_vendor.where((F.col("document_type") == "Invoice") & F.expr(" AND ".join(f"{k} IS NOT NULL" for k in keys)))
    return invoices.groupBy("vendor_no", F.lower("external_document_no").alias("external_document_no")).agg(
        F.array_sort(F.collect_set("document_no")).alias("documents"),
        _total("amount_lcy").alias("amount_lcy"),
        _total(F.when(F.col("open"), F.col("remaining_amount_lcy"))).alias("open_amount"),
    ).where(F.size("documents") > 1)


def reconcile_subledgers(v_gl: DataFrame, v_vendor: DataFrame, v_customer: DataFrame,
                         payables_accounts: tuple[str, ...] = PAYABLES_ACCOUNTS,
                         receivables_accounts: tuple[str, ...] = RECEIVABLES_ACCOUNTS) -> DataFrame:
    """Documents whose amount in a sub-ledger differs from the one booked on its control accounts.

    Entries of all sides are stacked and summed once, so the G/L is read once and sums are formed before the shuffle.
    """
    account = F.col("gl_account_no")
    ledgers = F.array_compact(F.array(
        F.when(account.isin(*payables_accounts), F.lit("payables")),
        F.when(account.isin(*receivables_accounts), F.lit("receivables"))))
    entries = v_gl.where(account.isin(*payables_accounts, *receivables_accounts)).select(
        F.explode(ledgers).alias("ledger"), "document_no", F.col("amount").alias("booked"), F.expr(_NO_AMOUNT).alias("own"))
    for name, view in (("payables", v_vendor), ("receivables", v_customer)):
        entries = entries.unionAll(view.select(F.lit(name), "document_no", F.expr(_NO_AMOUNT), "amount_lcy"))
    sums = entries.groupBy("ledger", "document_no").agg(
        _total("booked").alias("gl_amount"), _total("own").alias("ledger_amount"))
    return sums.withColumn("difference", (F.col("ledger_amount") - F.col("gl_amount")).cast(SUM_MONEY)).where(
        F.col("difference") != 0)


def yearly_headlines(v_gl: DataFrame, v_vendor: DataFrame, v_plan_actual: DataFrame, as_of: _dt.date) -> DataFrame:
    """Per year: P&L result, actual and planned cost, open and overdue payables."""
    in_layout = F.coalesce(*[F.col(c) for c in LEVELS]).isNotNull()
    is_open, remaining = F.col("open") == F.lit(True), F.col("remaining_amount_lcy")
    names = ("pnl_result", "actual_cost", "plan_cost", "open_payables", "overdue_payables")

    def part(view: DataFrame, year: str, **figures) -> DataFrame:
        return view.groupBy(F.col(year).cast("int").alias("year")).agg(
            *[_total(figures.get(name, F.expr(_NO_AMOUNT))).alias(name) for name in names])

    parts = part(v_gl, "posting_year", pnl_result=F.when(in_layout, -F.col("amount")))
    parts = parts.unionAll(part(v_vendor, "posting_year", open_payables=F.when(is_open, remaining),
                                overdue_payables=F.when(is_open & (F.col("due_date") < F.lit(as_of)), remaining)))
    parts = parts.unionAll(part(v_plan_actual, "analysis_year", actual_cost=F.col("actual_amount"),
                                plan_cost=F.col("plan_amount")))
    return parts.groupBy("year").agg(*[_total(name).alias(name) for name in names])


def _latest_versions(landed: DataFrame, columns: list[str]) -> DataFrame:
    """Per entry number, the row landed last; of several in one run, the one with the greatest version."""
    newest = F.max(F.struct("extracted_at", "odata_etag", *columns)).alias("_row")
    return landed.where(F.col("entry_no").isNotNull()).groupBy("entry_no").agg(newest).select(
        "entry_no", *[F.col(f"_row.{c}").alias(c) for c in columns])


def days_to_pay(landed_entries: DataFrame, landed_applications: DataFrame) -> DataFrame:
    """Average and longest days from posting an invoice to its last payment, per vendor and month of payment.

    Only applications that link an invoice with a payment and weren't taken back count.
    """
    kind = F.col("document_type")
    entries = _latest_versions(landed_entries, ["vendor_no", "posting_date", "document_type"]).select(
        "entry_no", clean_text("vendor_no").alias("vendor_no"),
        parse_date(clean_text("posting_date")).alias("posting_date"), clean_text("document_type").alias("document_type"))
    invoice, payment = "vendor_ledger_entry_no", "applied_vend_ledger_entry_no"
    links = _latest_versions(landed_applications, [invoice, payment, "unapplied"]).where(
        ~F.coalesce(parse_boolean(clean_text("unapplied")), F.lit(False))).select(invoice, payment)
    payments = entries.where(kind == "Payment").select(
        F.col("entry_no").alias(payment), F.col("posting_date").alias("paid_on"))
    paid = links.join(payments, payment).groupBy(F.col(invoice).alias("entry_no")).agg(F.max("paid_on").alias("paid_on"))
    settled = entries.where(kind == "Invoice").join(paid, "entry_no").select(
        "vendor_no", year_month("paid_on").alias("year_month"), F.datediff("paid_on", "posting_date").alias("days"))
    return settled.where(F.col("days").isNotNull()).groupBy("vendor_no", "year_month").agg(
        F.count("days").alias("paid_invoices"),
        F.round(F.sum("days").cast("decimal(20,0)") / F.count("days"), 2).cast(SUM_MONEY).alias("average_days"),
        F.max("days").cast("int").alias("longest_days"))
