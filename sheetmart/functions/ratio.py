"""The guarded ratio: divide only when the denominator is positive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def guarded_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double when den > 0 and num is not null, else null.

    ``try_divide`` is not the same: it accepts a negative divisor.
    """
    n, d = _col(num), _col(den)
    return F.when((d > 0) & n.isNotNull(), n.cast("double") / d.cast("double"))


def guarded_ratio_decimal(num: Column | str, den: Column | str) -> Column:
    """Exact quotient as DECIMAL(38,19), rounded half away from zero.

    Both sides are cast to DECIMAL(19,0); Spark's decimal division then yields
    DECIMAL(38,19) with HALF_UP rounding.
    """
    n, d = _col(num), _col(den)
    q = n.cast("decimal(19,0)") / d.cast("decimal(19,0)")
    return F.when((d > 0) & n.isNotNull(), q.cast("decimal(38,19)"))
