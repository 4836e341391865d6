"""Date predicates written so that Parquet and ORC scans can push them down."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_year(col: Column | str, year: int) -> Column:
    """``col`` falls in calendar ``year``, as a half-open date range.

    ``year(col) = y`` only pushes ``IsNotNull`` to the scan; a range on the
    raw column is pushed whole and lets row groups be skipped.
    """
    c = F.col(col) if isinstance(col, str) else col
    start = F.lit(dt.date(year, 1, 1))
    end = F.lit(dt.date(year + 1, 1, 1))
    return (c >= start) & (c < end)


def in_years(col: Column | str, years) -> Column:
    """``col`` falls in any of the calendar ``years``."""
    out = None
    for y in years:
        cond = in_year(col, y)
        out = cond if out is None else (out | cond)
    return out
