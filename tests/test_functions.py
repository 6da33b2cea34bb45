"""Edge cases of the cleaning, parsing and measure expressions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgermart.functions.calendar import month_name_de, quarter_of_month
from ledgermart.functions.measures import comparison_status, open_status, variance_percent
from ledgermart.functions.parse import option_flag, parse_boolean, parse_date, parse_integer, parse_money
from ledgermart.functions.text import clean_text, normalize_header
from ledgermart.operators.conform import conform
from ledgermart.plans.contracts import COST_CENTERS, PROJECTS


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_headers_are_normalised():
    assert normalize_header(" No. ") == "no_"
    assert normalize_header("G/L Account No") == "g_l_account_no"
    assert normalize_header("@odata.etag") == "odata_etag"


def test_clean_text_strips_unicode_space(spark):
    got = _one_col(spark, ["\ta ", "   ", "　x y\n", None, "\x1cz"], clean_text)
    assert got == ["a", None, "x y", None, "z"]


def test_clean_text_searches_white_space_only_where_it_can_be(spark):
    values = ["a b", "\u3000a", "a\u3000", "é ", "é", "a\t", "\x7fa\x85", "~", "!", ""]
    assert _one_col(spark, values, clean_text) == [v.strip() or None for v in values]
    plan = spark.range(1).select(clean_text(F.lit("a").cast("string")))._jdf.queryExecution().analyzed().toString()
    assert "CASE WHEN" in plan and plan.index(">= !") < plan.index("btrim")


def test_text_that_only_resembles_a_plain_date_is_none(spark):
    assert _one_col(spark, ["2026-1-1T0", "2026-10-1T", "2026-10- 1", "2026-10--1", "12026-1-12", "+202-10-12", "2023-02-29"],
                    parse_date) == [None] * 7


def test_dates_iso_then_month_first_then_day_first(spark):
    got = _one_col(spark, ["03.04.2024", "13.04.2024", "0001-01-01", "2024-02-30", "2026-06-16T00:00:00Z",
                           "01/31/2024", "n/a", "31.02.2025"], lambda c: parse_date(clean_text(c)))
    assert got == [dt.date(2024, 3, 4), dt.date(2024, 4, 13), None, None, dt.date(2026, 6, 16),
                   dt.date(2024, 1, 31), None, None]


def test_day_first_option(spark):
    got = _one_col(spark, ["03.04.2024"], lambda c: parse_date(c, day_first=True))
    assert got == [dt.date(2024, 4, 3)]


def test_money_rounds_half_away_and_rejects_junk(spark):
    got = _one_col(spark, ["1.005", "-1.005", "1e3", "1.234,56", "1e17", "NaN", "-", " 7 "],
                   lambda c: parse_money(clean_text(c)))
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("1000.00"), None, None, None, None, Decimal("7.00")]


def test_integers_truncate_toward_zero(spark):
    got = _one_col(spark, ["2026.0", "7.9", "-7.9", "1d", "", None], lambda c: parse_integer(clean_text(c)))
    assert got == [2026, 7, -7, None, None, None]


def test_flags_and_options(spark):
    assert _one_col(spark, ["JA", "1", "t", "nein", None, "Y"], parse_boolean) == [True, True, False, False, None, True]
    assert _one_col(spark, [" ", "Payment", "false"], lambda c: option_flag(clean_text(c))) == [False, True, True]


def test_duplicate_columns_merge_before_cleaning(spark):
    # made-up cost-centre rows: name blank or NULL, name_2 filled
    raw = spark.createDataFrame([("K1", None, "R1"), ("K2", "", "R1")], "code string, name string, name_2 string")
    names = [r["cost_center_name"] for r in conform(raw, COST_CENTERS).orderBy("cost_center_code").collect()]
    assert names == ["R1", None]
    skip = [r["cost_center_name"] for r in conform(raw, COST_CENTERS, skip_blank=True).orderBy("cost_center_code").collect()]
    assert skip == ["R1", "R1"]


def test_conform_keeps_rows_and_fills_missing_columns(spark):
    raw = spark.createDataFrame([("P1", "x"), (" ", None)], "No_ string, extra string")
    out = conform(raw, PROJECTS)
    assert out.count() == 2
    assert out.columns[:8] == PROJECTS.columns
    assert {r["project_no"] for r in out.collect()} == {"P1", None}


def test_variance_percent_is_exact(spark):
    df = spark.createDataFrame(
        [(Decimal("1000049999.99"), Decimal("1000000000.00")), (Decimal("200.01"), Decimal("200.00")),
         (Decimal("-50.00"), Decimal("-100.00")), (Decimal("5.00"), Decimal("0.00"))],
        "a decimal(28,2), p decimal(28,2)")
    got = [r[0] for r in df.select(variance_percent("a", "p")).collect()]
    assert got == [Decimal("0.00"), Decimal("0.01"), Decimal("50.00"), None]


def test_status_and_labels(spark):
    df = spark.createDataFrame([(0, 0), (5, 0), (0, 5), (5, 5)], "a int, p int")
    got = [r[0] for r in df.select(comparison_status("a", "p")).collect()]
    assert got == ["No values", "Actual without plan", "Plan without actual", "Plan and actual"]
    assert _one_col(spark, [True, False, None], open_status, "boolean") == ["Open", "Closed", "Unknown"]
    assert _one_col(spark, [3, 12, 13], month_name_de, "int") == ["März", "Dezember", None]
    assert _one_col(spark, [1, 3, 4, 12], quarter_of_month, "int") == [1, 1, 2, 4]
