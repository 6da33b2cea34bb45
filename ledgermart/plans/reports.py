"""Report figures over the reporting views: P&L, plan versus actual, payables.

Costs are positive and revenue negative in the mart; P&L figures flip the
sign so that revenue shows positive. Percentages are exact (integer-cent
arithmetic) and rounded half away from zero.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.measures import SUM_MONEY, comparison_status, ratio_percent, variance_amount, variance_percent

LEVELS = ["pnl_level_00", "pnl_level_0", "pnl_level_1", "pnl_level_2", "pnl_level_3"]

#: The category of each top-level P&L label that counts towards the key figures.
DEFAULT_CATEGORIES = {
    "Gesamtleistung": "output",
    "Materialaufwand": "material",
    "Personalaufwand": "personnel",
    "Sonstige Aufwendungen": "operating",
}


def _zero(c) -> F.Column:
    return F.coalesce(c, F.lit(0)).cast(SUM_MONEY)


def pnl_matrix(v_gl: DataFrame, year: int) -> DataFrame:
    """Result per P&L node (every level of the hierarchy) with months as columns.

    ``rollup`` over the five levels gives every prefix node; ``grouping``
    tells a subtotal from a genuine NULL level, so depth is exact.
    """
    lines = v_gl.where((F.col("posting_year") == F.lit(year)) & F.coalesce(*[F.col(c) for c in LEVELS]).isNotNull())
    months = [
        _zero(-F.sum(F.when(F.col("posting_month") == m, F.col("amount")))).alias(f"month_{m:02d}")
        for m in range(1, 13)
    ]
    agg = lines.rollup(*LEVELS).agg(
        *months,
        _zero(-F.sum("amount")).alias("year_total"),
        *[F.grouping(c).alias(f"_g{i}") for i, c in enumerate(LEVELS)],
    )
    depth = sum((1 - F.col(f"_g{i}")) for i in range(len(LEVELS)))
    return agg.select(depth.cast("int").alias("depth"), *LEVELS, *[f"month_{m:02d}" for m in range(1, 13)], "year_total")


def pnl_kpis(v_gl: DataFrame, categories: dict[str, str] | None = None) -> DataFrame:
    """Monthly total output, costs by category, EBITDA, margin and cost ratios.

    ``categories`` maps labels of the first P&L level to output, material, personnel or operating; a category may
    have several labels.
    """
    known = DEFAULT_CATEGORIES if categories is None else categories
    if unknown := set(known.values()) - set(DEFAULT_CATEGORIES.values()):
        raise ValueError(f"unknown categories {sorted(unknown)}")
    l1 = F.col("pnl_level_1")

    def total(category: str):
        labels = [label for label, own in known.items() if own == category]
        return _zero(F.sum(F.when(l1.isin(*labels), F.col("amount"))))

    included = l1.isin(*known)
    g = v_gl.where(F.col("posting_year").isNotNull()).groupBy("posting_year", "posting_month").agg(
        (-total("output")).cast(SUM_MONEY).alias("total_output"),
        total("material").alias("material_cost"),
        total("personnel").alias("personnel_cost"),
        total("operating").alias("operating_cost"),
        (-_zero(F.sum(F.when(included, F.col("amount"))))).cast(SUM_MONEY).alias("ebitda"),
    )
    return g.select(
        F.col("posting_year").cast("int"), F.col("posting_month").cast("int"),
        "total_output", "material_cost", "personnel_cost", "operating_cost", "ebitda",
        ratio_percent("ebitda", "total_output").alias("ebitda_margin_pct"),
        ratio_percent("material_cost", "total_output").alias("material_cost_ratio_pct"),
        ratio_percent("personnel_cost", "total_output").alias("personnel_cost_ratio_pct"),
        ratio_percent("operating_cost", "total_output").alias("operating_cost_ratio_pct"),
    )


def _plan_actual_summary(v_pa: DataFrame, keys: list[str], labels: list[str]) -> DataFrame:
    g = v_pa.groupBy(*keys).agg(
        *[F.max(c).alias(c) for c in labels],
        F.sum("actual_amount").cast(SUM_MONEY).alias("actual_amount"),
        F.sum("plan_amount").cast(SUM_MONEY).alias("plan_amount"),
    )
    return g.select(
        *keys, *labels, "actual_amount", "plan_amount",
        variance_amount("actual_amount", "plan_amount").alias("variance_amount"),
        variance_percent("actual_amount", "plan_amount").alias("variance_percent"),
        comparison_status("actual_amount", "plan_amount").alias("comparison_status"),
    )


def plan_actual_by_vendor(v_pa: DataFrame) -> DataFrame:
    """Yearly plan versus actual per vendor; percent and status from the sums."""
    return _plan_actual_summary(v_pa, ["analysis_year", "vendor_no"], ["vendor_name"])


def plan_actual_by_cost_type(v_pa: DataFrame) -> DataFrame:
    """Yearly plan versus actual per cost type (levels 1-3); percent and status from the sums."""
    return _plan_actual_summary(v_pa, ["analysis_year", "pnl_level_1", "pnl_level_2", "pnl_level_3"], [])


def vendors_over_budget(v_pa: DataFrame) -> DataFrame:
    """Rows whose actual cost exceeds a non-zero plan."""
    return v_pa.where((F.col("plan_amount") != 0) & (F.col("actual_amount") > F.col("plan_amount"))).select(
        "analysis_year", "analysis_month", *LEVELS, "vendor_no", "vendor_name", "actual_amount", "plan_amount",
        "variance_amount", "variance_percent",
    )


def open_items(view: DataFrame, partner: str, as_of: _dt.date, invoice_type: str = "Invoice") -> DataFrame:
    """Open and overdue amounts and invoice count per partner (``vendor`` or ``customer``)."""
    is_open = F.col("open") == F.lit(True)
    overdue = is_open & F.col("due_date").isNotNull() & (F.col("due_date") < F.lit(as_of))
    amt = F.col("remaining_amount_lcy")
    return view.groupBy(f"{partner}_no", f"{partner}_name").agg(
        _zero(F.sum(F.when(is_open, amt))).alias("open_amount"),
        _zero(F.sum(F.when(overdue, amt))).alias("overdue_amount"),
        F.count_distinct(F.when(F.col("document_type") == F.lit(invoice_type), F.col("document_no")))
        .cast("bigint").alias("invoice_count"),
    )


def open_payables(v_vendor: DataFrame, as_of: _dt.date, invoice_type: str = "Invoice") -> DataFrame:
    """Open and overdue payables per vendor as of a date, with the number of invoices."""
    return open_items(v_vendor, "vendor", as_of, invoice_type)


def open_receivables(v_customer: DataFrame, as_of: _dt.date, invoice_type: str = "Invoice") -> DataFrame:
    """Open and overdue receivables per customer as of a date, with the number of invoices."""
    return open_items(v_customer, "customer", as_of, invoice_type)


DETAIL_COLUMNS = ["vendor_no", "vendor_name", "document_no", "document_type", "posting_date", "due_date",
                  "amount_lcy", "remaining_amount_lcy"]


def payables_detail(v_vendor: DataFrame, status: str) -> DataFrame:
    """Payables documents of one payment status, ordered for the report page."""
    rows = v_vendor.where(F.col("open_status") == F.lit(status)).select(*DETAIL_COLUMNS, "open_status")
    return rows.orderBy(*[F.col(c).asc_nulls_last() for c in ("vendor_no", "due_date", "posting_date", "document_no")])


def overdue_payables_detail(v_vendor: DataFrame, as_of: _dt.date) -> DataFrame:
    """Open payables past their due date as of ``as_of``, with days overdue."""
    due = F.col("due_date")
    rows = v_vendor.where((F.col("open") == F.lit(True)) & due.isNotNull() & (due < F.lit(as_of)))
    return rows.select(*DETAIL_COLUMNS, F.datediff(F.lit(as_of), due).cast("int").alias("days_overdue"))


GL_FILTERS = ("customer_no", "vendor_no", "project_no", "posting_year", "posting_month", "pnl_level_3")
PAYABLES_FILTERS = ("vendor_no", "project_no", "posting_year", "open_status")
PLAN_ACTUAL_FILTERS = ("analysis_year", "analysis_month", "pnl_level_3", "vendor_no")


def sliced(view: DataFrame, allowed: tuple[str, ...], filters: dict[str, list] | None) -> DataFrame:
    """The rows of a view whose values are in every given list (exact match).

    An absent list filters nothing; an empty list keeps no rows; NULL never matches.
    """
    for name, values in (filters or {}).items():
        if name not in allowed:
            raise ValueError(f"unknown report filter {name!r}")
        if values is not None:
            view = view.where(F.col(name).isin(*values) if values else F.lit(False))
    return view


def project_pnl(v_gl: DataFrame) -> DataFrame:
    """Result by project, year and top P&L level; revenue positive."""
    lines = v_gl.where(F.col("project_no").isNotNull() & F.coalesce(*[F.col(c) for c in LEVELS]).isNotNull())
    return lines.groupBy("project_no", "posting_year", "pnl_level_1").agg(
        (-F.sum("amount")).cast(SUM_MONEY).alias("result"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )


def approx_open_invoice_counts(v_vendor: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct open invoices per vendor (HyperLogLog++, ``rsd`` relative error).

    Every vendor of the view appears; vendors without open invoices get 0.
    """
    open_inv = (F.col("open") == F.lit(True)) & (F.col("document_type") == F.lit("Invoice"))
    return v_vendor.groupBy("vendor_no").agg(
        F.approx_count_distinct(F.when(open_inv, F.col("document_no")), rsd).cast("double").alias("approx_open_invoices")
    )


def overdue_receivables_detail(v_customer: DataFrame, as_of: _dt.date) -> DataFrame:
    """Open receivables past their due date as of ``as_of``, with days overdue."""
    due = F.col("due_date")
    rows = v_customer.where((F.col("open") == F.lit(True)) & due.isNotNull() & (due < F.lit(as_of)))
    return rows.select("customer_no", "customer_name", "document_no", "document_type", "posting_date", "due_date",
                       "amount_lcy", "remaining_amount_lcy",
                       F.datediff(F.lit(as_of), due).cast("int").alias("days_overdue"))


# Upper bounds (in days past due) of the ageing buckets after "not due".
AGE_BUCKETS = ((30, "overdue_1_30"), (60, "overdue_31_60"), (90, "overdue_61_90"))


def aged_payables(v_vendor: DataFrame, as_of: _dt.date) -> DataFrame:
    """Open payables per vendor split by days past due as of ``as_of`` (source sign).

    Buckets: not yet due (due on or after ``as_of``), 1-30, 31-60, 61-90 and
    over 90 days past due, and open items without a due date; their sum is
    the open amount.
    """
    is_open = F.col("open") == F.lit(True)
    late = F.datediff(F.lit(as_of), F.col("due_date"))
    amt = F.col("remaining_amount_lcy")
    buckets = [_zero(F.sum(F.when(is_open & (late <= 0), amt))).alias("not_due")]
    low = 0
    for high, name in AGE_BUCKETS:
        buckets.append(_zero(F.sum(F.when(is_open & (late > low) & (late <= high), amt))).alias(name))
        low = high
    buckets.append(_zero(F.sum(F.when(is_open & (late > low), amt))).alias(f"overdue_over_{low}"))
    buckets.append(_zero(F.sum(F.when(is_open & F.col("due_date").isNull(), amt))).alias("no_due_date"))
    buckets.append(_zero(F.sum(F.when(is_open, amt))).alias("open_amount"))
    return v_vendor.groupBy("vendor_no", "vendor_name").agg(*buckets)


def cost_center_pnl(v_gl: DataFrame) -> DataFrame:
    """Result by cost centre, year and top P&L level; revenue positive."""
    lines = v_gl.where(F.col("cost_center_code").isNotNull() & F.coalesce(*[F.col(c) for c in LEVELS]).isNotNull())
    return lines.groupBy("cost_center_code", "posting_year", "pnl_level_1").agg(
        (-F.sum("amount")).cast(SUM_MONEY).alias("result"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )


def plan_actual_by_month(v_pa: DataFrame) -> DataFrame:
    """Monthly plan versus actual over all vendors and P&L lines; percent and status from the sums."""
    return _plan_actual_summary(v_pa, ["analysis_year", "analysis_month"], [])
