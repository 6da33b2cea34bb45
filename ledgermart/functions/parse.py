"""Lenient parsers for values landed as text.

Every parser takes already-cleaned text (see :func:`clean_text`) and yields
NULL for anything it cannot read, using the ``try_*`` family so that ANSI
mode never raises. Numbers go through exact decimals, never doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermart.functions.text import as_column as _col

MONEY = "decimal(18,2)"

# Earliest and latest dates a nanosecond timestamp can hold; dates outside
# this window are treated as invalid, like the sentinel 0001-01-01.
DATE_MIN = "1677-09-22"
DATE_MAX = "2262-04-11"

# True spellings of a flag, compared in lower case; other text is false.
TRUE_WORDS = ("true", "1", "yes", "ja", "y")

_ISO_PREFIX = r"^(\d{4}-\d{2}-\d{2})(?:[T ].*)?$"


def parse_date(c: str | Column, day_first: bool = False) -> Column:
    """Parse a landed date.

    Order of attempts: ISO ``yyyy-MM-dd`` (a trailing time after 'T' or a
    space is ignored, keeping the written date), then month first
    (``MM.dd.yyyy``, ``MM/dd/yyyy``), then day first (``dd.MM.yyyy``).
    ``day_first=True`` swaps the last two. Invalid dates and dates outside
    1677-09-22..2262-04-11 (which covers 0001-01-01) give NULL. Plain ISO
    dates, the usual case, are cast without a pattern.
    """
    s = _col(c).cast("string")
    iso = F.regexp_extract(s, _ISO_PREFIX, 1)
    iso_date = F.when(iso != "", F.try_to_date(iso, "yyyy-MM-dd"))
    month_first = [
        F.try_to_date(s, "MM.dd.yyyy"),
        F.try_to_date(s, "MM/dd/yyyy"),
    ]
    day_first_forms = [F.try_to_date(s, "dd.MM.yyyy")]
    ordered = [iso_date] + (day_first_forms + month_first if day_first else month_first + day_first_forms)
    d = F.when(_plain_iso(s), s.try_cast("date")).otherwise(F.coalesce(*ordered))
    in_range = d.between(F.lit(DATE_MIN).cast("date"), F.lit(DATE_MAX).cast("date"))
    return F.when(in_range, d)


def _plain_iso(s: Column) -> Column:
    """Whether text has the shape of ``yyyy-MM-dd``; of such text, a cast to date reads only four, two and two digits."""
    return ((F.length(s) == 10) & (F.substring(s, 5, 1) == "-") & (F.substring(s, 8, 1) == "-")
            & F.substring(s, 10, 1).between("0", "9"))


def parse_money(c: str | Column) -> Column:
    """Parse an amount as ``decimal(18,2)``.

    Plain or exponent notation; rounded half away from zero to two places.
    ``NaN``, infinities, decimal commas, junk and values too large for
    ``decimal(18,2)`` give NULL.
    """
    return _try_cast(_col(c), MONEY)


NUMBER = r"^\s*([+-]?)(\d*)(?:\.(\d*))?(?:[eE]([+-]?\d{1,3}))?\s*$"


def parse_integer(c: str | Column, to: str = "bigint") -> Column:
    """Parse an integer, truncating numeric text toward zero.

    ``2026.0`` gives 2026, ``7.9`` gives 7, ``-7.9`` gives -7 and ``79e-1`` gives 7; ``1d`` and other junk give
    NULL, as does a value outside the target type. Text that isn't a plain integer is cut digit by digit, so no
    number of decimals rounds it up.
    """
    text = _col(c).cast("string")
    sign, whole, decimals, exponent = (F.regexp_extract(text, NUMBER, k) for k in range(1, 5))
    digits = F.concat(whole, decimals)
    kept = F.length(whole) + F.coalesce(exponent.try_cast("int"), F.lit(0))
    cut = F.when(digits != "", F.when(kept > 0, F.rpad(digits, kept, "0")).otherwise("0"))
    return F.coalesce(_try_cast(text, to), _try_cast(_try_cast(F.concat(sign, cut), "decimal(38,0)"), to))


def parse_boolean(c: str | Column) -> Column:
    """Parse a flag: NULL stays NULL, the true spellings are true, all else false."""
    s = _col(c).cast("string")
    return F.when(s.isNull(), F.lit(None).cast("boolean")).otherwise(F.lower(s).isin(*TRUE_WORDS))


def option_flag(c: str | Column) -> Column:
    """Option fields such as a vendor's ``blocked``: NULL is false, any value true."""
    return _col(c).isNotNull()


def _try_cast(c: Column, to: str) -> Column:
    return c.try_cast(to)
