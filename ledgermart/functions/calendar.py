"""Calendar expressions: date keys, parts and German month names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermart.functions.text import as_column

# German month names, January to December, as shown in the reports.
MONTH_NAMES_DE = (
    "Januar", "Februar", "März", "April", "Mai", "Juni",
    "Juli", "August", "September", "Oktober", "November", "Dezember",
)


def date_key(c: str | Column) -> Column:
    """Integer ``yyyyMMdd`` key of a date."""
    d = as_column(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_name_de(month: str | Column) -> Column:
    """German month name for a month number 1-12, NULL otherwise."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES_DE])
    return F.try_element_at(names, as_column(month).cast("int"))


def year_month(c: str | Column) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(as_column(c), "yyyy-MM")


def quarter_of_month(month: str | Column) -> Column:
    """Quarter 1-4 of a month number, by integer division."""
    m = as_column(month).cast("int")
    return (F.floor((m - 1) / 3) + 1).cast("int")


def split_year_month(c: str | Column) -> tuple[Column, Column]:
    """Year and month integers of a ``yyyy-MM`` text."""
    s = as_column(c)
    return F.substring(s, 1, 4).cast("int"), F.substring(s, 6, 2).cast("int")
