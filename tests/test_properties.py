"""Property tests: parsers against plain-Python rules, order independence of survivorship and ids."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgermart.functions.parse import parse_date, parse_money
from ledgermart.functions.text import WHITESPACE, clean_text
from ledgermart.operators.ranking import first_per_key, number_rows

SPACES = st.text(alphabet=WHITESPACE, max_size=3)


def python_money(s: str | None):
    if s is None:
        return None
    t = s.strip()
    if "_" in t:
        return None
    try:
        d = Decimal(t)
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    q = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return q if abs(q) < Decimal(10) ** 16 else None


def python_date(s: str | None):
    if s is None or not s.strip():
        return None
    t = s.strip()
    found = None
    if len(t) >= 10 and t[4] == "-" and t[7] == "-" and (len(t) == 10 or t[10] in "T "):
        try:
            found = dt.date(int(t[:4]), int(t[5:7]), int(t[8:10])) if t[:4].isdigit() and t[5:7].isdigit() \
                and t[8:10].isdigit() else None
        except ValueError:
            found = None
    for sep, month_first in ((".", True), ("/", True), (".", False)):
        if found is not None:
            break
        parts = t.split(sep)
        if len(parts) == 3 and all(p.isdigit() for p in parts) and [len(p) for p in parts] == [2, 2, 4]:
            m, d = (parts[0], parts[1]) if month_first else (parts[1], parts[0])
            try:
                found = dt.date(int(parts[2]), int(m), int(d))
            except ValueError:
                found = None
    if found is None or not dt.date(1677, 9, 22) <= found <= dt.date(2262, 4, 11):
        return None
    return found


amounts = st.one_of(
    st.decimals(min_value=-10**17, max_value=10**17, places=3, allow_nan=False).map(str),
    st.builds(lambda a, b: f"{a}e{b}", st.integers(-9999, 9999), st.integers(-3, 18)),
    st.sampled_from(["NaN", "-", "", "1.234,56", "12,5", "Infinity", "1_000"]),
)
dates = st.one_of(
    st.dates(min_value=dt.date(1600, 1, 1), max_value=dt.date(2300, 1, 1)).flatmap(lambda d: st.sampled_from([
        d.isoformat(), d.strftime("%d.%m.%Y"), d.strftime("%m/%d/%Y"), d.strftime("%m.%d.%Y"),
        d.isoformat() + "T00:00:00Z"])),
    st.sampled_from(["31.02.2025", "00.00.0000", "n/a", "2024-13-01", "0001-01-01"]),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(SPACES, amounts, SPACES), min_size=1, max_size=40))
def test_money_matches_decimal_rounding(spark, values):
    raw = [a + v + b for a, v, b in values]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in raw], "v string")
           .select(parse_money(clean_text("v"))).collect()]
    assert got == [python_money(v) for v in raw]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(SPACES, dates), min_size=1, max_size=40))
def test_dates_match_the_written_rule(spark, values):
    raw = [a + v for a, v in values]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in raw], "v string")
           .select(parse_date(clean_text("v"))).collect()]
    assert got == [python_date(v) for v in raw]


rows = st.lists(st.tuples(st.sampled_from(["A", "B", "C", None]), st.one_of(st.none(), st.sampled_from(["x", "y", "z"])),
                          st.integers(0, 3)), min_size=1, max_size=30)


@settings(max_examples=15, deadline=None)
@given(rows, st.randoms(use_true_random=False), st.integers(1, 5))
def test_survivor_ignores_order_and_partitioning(spark, data, rnd, parts):
    shuffled = list(data)
    rnd.shuffle(shuffled)
    a = spark.createDataFrame(data, "k string, name string, n int")
    b = spark.createDataFrame(shuffled, "k string, name string, n int").repartition(parts)
    def pick(df):
        return sorted(map(tuple, first_per_key(df.where(F.col("k").isNotNull()), ["k"], ["name", "n"]).collect()))

    expected = {}
    for k, name, n in data:
        if k is None:
            continue
        key = (name is None, name or "", n)
        if k not in expected or key < expected[k][0]:
            expected[k] = (key, (k, name, n))
    assert pick(a) == pick(b) == sorted(v for _, v in expected.values())


@settings(max_examples=10, deadline=None)
@given(st.sets(st.text(alphabet="abcXYZ09", min_size=1, max_size=4), min_size=1, max_size=40), st.integers(1, 6))
def test_ids_follow_key_order_on_both_paths(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(parts)
    small = sorted(map(tuple, number_rows(df, ["k"], "id", max_rows=100).collect()))
    large = sorted(map(tuple, number_rows(df, ["k"], "id").collect()))
    expected = sorted((i + 1, k) for i, k in enumerate(sorted(keys)))
    assert small == large == expected
