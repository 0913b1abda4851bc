"""Strict parsing of text feeds.

Raw feeds deliver every value as text, with junk such as ``n/a``, ``5.5M`` or
`` 6,1``.  These expressions turn text into typed values and map anything that
does not have the exact expected shape to NULL, so that a bad value never fails
a job and never slips through as a wrong number.  All of them are built-in
Column expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional point and digits, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove surrounding white space of any kind (tabs and line breaks too)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_decimal(c: str | Column) -> Column:
    """Double value of text that is exactly a decimal number once trimmed, else NULL."""
    s = strip_space(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def parse_date_strict(c: str | Column, pattern: str, shape: str) -> Column:
    """Date of text with the given regex ``shape`` and datetime ``pattern``, else NULL.

    The shape check rejects forms the datetime parser would accept leniently;
    the parser then rejects impossible calendar dates such as 31/02.
    """
    s = _col(c)
    return F.when(s.rlike(shape), F.try_to_date(s, pattern))


def parse_ddmmyyyy(c: str | Column, sep: str = "/") -> Column:
    """Two-digit day and month and a four-digit year, e.g. ``05/11/1998``."""
    return parse_date_strict(c, f"dd{sep}MM{sep}yyyy", rf"^\d{{2}}{sep}\d{{2}}{sep}\d{{4}}$")


def parse_mdy(c: str | Column) -> Column:
    """Month/day/year with one or two digits for month and day, four-digit year."""
    return parse_date_strict(c, "M/d/yyyy", r"^\d{1,2}/\d{1,2}/\d{4}$")


def parse_dmy(c: str | Column) -> Column:
    """Day/month/year with one or two digits for day and month, four-digit year."""
    return parse_date_strict(c, "d/M/yyyy", r"^\d{1,2}/\d{1,2}/\d{4}$")


def parse_iso_date(c: str | Column) -> Column:
    """``yyyy-MM-dd``, a real calendar date, else NULL."""
    return parse_date_strict(c, "yyyy-MM-dd", r"^\d{4}-\d{2}-\d{2}$")


def format_dmy(d: Column) -> Column:
    """Date written as ``dd/MM/yyyy``."""
    return F.date_format(d, "dd/MM/yyyy")
