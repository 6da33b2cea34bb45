"""Text cleaning expressions.

All functions build Catalyst expressions, so they run inside whole-stage
codegen on the executors and never call back into Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that counts as white space when stripping text: Unicode
# white space plus the ASCII information separators 0x1c-0x1f, i.e. exactly
# the characters for which Python's str.isspace() is true.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def as_column(c: str | Column) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Strip Unicode white space at both ends; blank or empty becomes NULL.

    Case and inner text are kept. NULL stays NULL. Text that begins and ends with visible ASCII, as most does, has
    nothing to strip and is taken as it is: a search for every kind of white space would cost several times more.
    """
    text = as_column(c).cast("string")
    stripped = F.btrim(text, F.lit(WHITESPACE))
    cleaned = F.when(stripped == "", F.lit(None).cast("string")).otherwise(stripped)
    return F.when(_starts_visible(text) & _starts_visible(F.substring(text, -1, 1)), text).otherwise(cleaned)


def _starts_visible(text: Column) -> Column:
    """Whether the first character is one of ``!`` to ``~``."""
    return (text >= "!") & (text < "\x7f")


def clean_key(c: str | Column) -> Column:
    """Business-key cleaning used when keys are harvested from staged tables.

    Cast to text, trim plain spaces, empty becomes NULL; case is kept.
    """
    trimmed = F.trim(as_column(c).cast("string"))
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)


def normalize_header(name: str) -> str:
    """Normalise a source header to a lower-case identifier.

    ``@odata.etag`` becomes ``odata_etag``; every space, '-', '.' and '/'
    becomes '_'. Underscores are not collapsed, so ``No.`` gives ``no_``.
    """
    h = name.strip()
    if h == "@odata.etag":
        return "odata_etag"
    return re.sub(r"[ \-./]", "_", h).lower()
