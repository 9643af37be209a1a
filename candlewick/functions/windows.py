"""Window specifications and rolling aggregates over each ticker's bar sequence.

Every lookback counts rows, not calendar time, so frames are always
``rowsBetween``. All windows share one partitioning (the key column) and one
ordering (the time column); Catalyst then plans the whole feature table with a
single exchange on the key.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from candlewick.functions.columns import col_

KEY = "ticker"
TIME = "date"


def series_window(key: str = KEY, time: str = TIME) -> WindowSpec:
    """Each ticker's bars in time order."""
    return Window.partitionBy(key).orderBy(time)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The n rows ending at the current one."""
    return w.rowsBetween(-(n - 1), 0)


def running_total(x: str | Column, w: WindowSpec) -> Column:
    """Sum from the first row to the current one (NULL while all inputs are NULL)."""
    return F.sum(col_(x)).over(w.rowsBetween(Window.unboundedPreceding, 0))
