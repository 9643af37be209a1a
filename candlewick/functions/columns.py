"""Column expressions shared by every operator.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Division never raises: a zero or missing divisor, or a
non-finite quotient, gives NULL, which is how the feature tables represent
"no value".
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRICE_COLUMNS = ("open", "high", "low", "close", "volume", "adj_close")

POS_INF = float("inf")
NEG_INF = float("-inf")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise an error that names the columns a table lacks; letter case does not matter."""
    present = {c.lower() for c in df.columns}
    missing = [name for name in names if name.lower() not in present]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def finite(c: str | Column) -> Column:
    """The value if it is a finite double, else NULL (NaN and +-inf become NULL)."""
    c = col_(c)
    return F.when(~F.isnan(c) & (c != F.lit(POS_INF)) & (c != F.lit(NEG_INF)), c)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, infinities included, is kept."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def safe_div(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL for a zero or NULL divisor and for a non-finite quotient."""
    return finite(F.try_divide(col_(a), col_(b)))


def ratio_minus_one(a: str | Column, b: str | Column) -> Column:
    """a / b - 1 with the NULL rules of :func:`safe_div`."""
    return safe_div(a, b) - F.lit(1.0)


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Limit to [lo, hi] and keep NULL (``least``/``greatest`` would drop it)."""
    c = col_(c)
    return F.when(c < F.lit(lo), F.lit(lo)).when(c > F.lit(hi), F.lit(hi)).otherwise(c)


def ticker_from_file(c: str | Column) -> Column:
    """Ticker of a bar file: the name without a final '.csv' (any case), upper-cased.

    ``abcd.b.csv`` gives ``ABCD.B``.
    """
    return F.upper(F.regexp_replace(col_(c), r"(?i)\.csv$", ""))


def parse_bar_date(c: str | Column) -> Column:
    """Date text of a bar file as a midnight ``timestamp_ntz``.

    Only the first ten characters count and they must read ``YYYY-MM-DD`` as a
    real calendar date; vendor exports append a time and UTC offset that are
    dropped. Anything else gives NULL.
    """
    head = F.substring(col_(c), 1, 10)
    parsed = F.try_to_date(head, "yyyy-MM-dd")
    well_formed = head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(well_formed, parsed.cast("timestamp_ntz"))


def ntz_literal(t) -> Column:
    """A wall-clock ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")
