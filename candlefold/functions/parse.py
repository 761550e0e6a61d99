"""Column expressions that parse vendor text into numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OUTER_SPACE = r"^\s+|\s+$"


def strip_text(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs included)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _OUTER_SPACE, "")


def decimal_text(col: Column | str) -> Column:
    """Decimal text (plain or scientific, padded) as DOUBLE; codes and junk give NULL.

    Letter codes such as 'A', 'B', 'C', '.', 'NA', '--' and empty text are not
    numbers and come back NULL.  Non-finite spellings are rejected as well.
    """
    s = strip_text(col)
    v = s.try_cast("double")
    return F.when(F.lower(s).rlike("^[+-]?[0-9.]") & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def percent_text(col: Column | str) -> Column:
    """Percent text such as '1.15%' or ' 1.15 %' as a fraction (0.0115); junk gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    s = F.regexp_replace(F.regexp_replace(c, r"\s+", ""), "%$", "")
    return decimal_text(s) / F.lit(100.0)
