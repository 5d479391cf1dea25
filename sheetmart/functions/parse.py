"""Parsing of integer text written by people into spreadsheets.

A value is an integer when, trimmed of white space at both ends, it is an
optional sign followed by ASCII digits and fits the target type.  '2022.0',
'1.234', '12,5' and notes are not integers.  Everything stays in JVM
expressions (regex + try_cast), so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"


def int_text(col: Column | str, type_name: str = "int") -> Column:
    """The integer value of the text, or null when it is not a valid integer.

    The pattern guards the form; the cast then trims the same white space
    (it strips every character up to U+0020) and gives null on overflow.  A
    match test is cheaper than extracting the digits as a new string.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_name))


def blank_text(col: Column | str) -> Column:
    """True for null or white-space-only text."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.rlike(r"^\s*$")
