"""Bar tables: validating raw daily bar rows and keeping the current version of each bar.

Raw bar rows arrive from per-ticker CSV files in load order, with repeats,
late rows, corrections (a later load of the same date) and junk dates. The
bars table every feature builder reads has exactly one row per
``(ticker, date)``: the latest load, ties broken by the larger close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import (
    PRICE_COLUMNS,
    finite,
    nan_to_null,
    parse_bar_date,
    ticker_from_file,
)
from candlewick.functions.windows import series_window

BAR_COLUMNS = ("ticker", "date", "open", "high", "low", "close", "volume", "adj_close", "loaded_at")


def prepare_bar_rows(file_bars: DataFrame) -> DataFrame:
    """Raw rows with ticker, parsed date (NULL when unparsable) and NaN prices as NULL.

    ``date_text`` keeps the date as written, for the quarantine table.
    """
    return file_bars.select(
        ticker_from_file("source_file").alias("ticker"),
        parse_bar_date("date").alias("date"),
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
        F.col("source_file"),
        F.col("date").alias("date_text"),
    )


def rejected_rows(prepared: DataFrame) -> DataFrame:
    """Rows whose date text is not a real ``YYYY-MM-DD`` date: the quarantine table."""
    return prepared.where(F.col("date").isNull()).select(
        "source_file",
        "date_text",
        *PRICE_COLUMNS,
        "loaded_at",
        F.lit("unparsable date").alias("reason"),
    )


def keep_current(rows: DataFrame, keys: list[str], stamp: str, values: list[str]) -> DataFrame:
    """One row per key: the row with the largest ``(stamp, close, ...)``.

    ``max`` over a struct compares field by field and treats NULL as the
    smallest value, so a NULL close loses to any close. The aggregate combines
    partially before the shuffle, so repeated rows collapse map-side.
    """
    ordering = [c for c in ("close", "open", "high", "low", "volume", "adj_close") if c in values]
    rest = [c for c in values if c not in ordering and c != stamp]
    best = F.max(F.struct(F.col(stamp), *[F.col(c) for c in ordering], *[F.col(c) for c in rest]))
    return rows.groupBy(*keys).agg(best.alias("_v")).select(
        *keys, *[F.col(f"_v.{c}").alias(c) for c in values]
    )


def clean_daily_bars(file_bars: DataFrame, cluster_by_ticker: bool = True) -> DataFrame:
    """Current daily bars, one row per ``(ticker, date)``.

    The de-duplication groups by ``(ticker, date)`` and combines map-side
    before its shuffle, so however many loads, repeats or corrections one
    ticker accumulates, each task receives at most one partial row per bar.
    With ``cluster_by_ticker`` the resulting bars, one per ticker and day and
    so bounded by the calendar (about 260 a year per ticker), are then
    hash-partitioned by ticker; every per-ticker window downstream reuses
    that partitioning.
    """
    prepared = prepare_bar_rows(file_bars).where(F.col("date").isNotNull())
    values = ["open", "high", "low", "close", "volume", "adj_close", "loaded_at"]
    bars = keep_current(prepared, ["ticker", "date"], "loaded_at", values).select(*BAR_COLUMNS)
    return bars.repartition("ticker") if cluster_by_ticker else bars


def priced_bars(bars: DataFrame) -> DataFrame:
    """The bars the feature builders use: those with a close."""
    return bars.where(F.col("close").isNotNull())


def null_non_finite(df: DataFrame, columns=PRICE_COLUMNS) -> DataFrame:
    """NaN, +inf and -inf become NULL in the given numeric columns; nothing else changes."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: finite(c) for c in present})


def close_series(file_bars: DataFrame) -> DataFrame:
    """The close-price series behind a price chart.

    Every raw row with a close, repeats kept; dates parsed leniently (junk
    becomes NULL and the row stays); ordered by ticker, then date, NULL dates
    last.
    """
    return (
        file_bars.where(nan_to_null("close").isNotNull())
        .select(
            ticker_from_file("source_file").alias("ticker"),
            parse_bar_date("date").alias("date"),
            F.col("close"),
        )
        .orderBy(F.col("ticker").asc(), F.col("date").asc_nulls_last())
    )


def sequence_bars(bars: DataFrame, key: str = "ticker", time: str = "date") -> DataFrame:
    """Position of each bar within its ticker, from 0 in time order."""
    return bars.select(
        key, time, (F.row_number().over(series_window(key, time)) - 1).cast("int").alias("seq")
    )


def ticker_counts(file_bars: DataFrame) -> DataFrame:
    """Raw rows per ticker plus a total row whose ticker is NULL."""
    return (
        file_bars.select(ticker_from_file("source_file").alias("ticker"))
        .rollup("ticker")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def union_bars(file_side: DataFrame, vendor_side: DataFrame) -> DataFrame:
    """Stack file bars and vendor bars by column name, absent columns NULL, duplicates kept."""
    columns = [
        "ticker", "date", "open", "high", "low", "close", "volume",
        "adj_close", "loaded_at", "bar_interval", "fetched_at",
    ]
    stacked = file_side.unionByName(vendor_side, allowMissingColumns=True)
    return stacked.select(*columns)


# DuckDB statement of the current-bar rule, over a view named file_bars.
CLEAN_DAILY_BARS_SQL = """
WITH prepared AS (
  SELECT upper(regexp_replace(source_file, '\\.[cC][sS][vV]$', '')) AS ticker,
         CASE WHEN regexp_matches(substr(date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS TIMESTAMP) END AS date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
         CAST(loaded_at AS TIMESTAMP) AS loaded_at
  FROM file_bars
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY ticker, date
      ORDER BY loaded_at DESC, close DESC NULLS LAST, open DESC NULLS LAST,
               high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST,
               adj_close DESC NULLS LAST) AS rn
  FROM prepared WHERE date IS NOT NULL
)
SELECT ticker, date, open, high, low, close, volume, adj_close, loaded_at
FROM ranked WHERE rn = 1
"""

TICKER_COUNTS_SQL = """
SELECT upper(regexp_replace(source_file, '\\.[cC][sS][vV]$', '')) AS ticker, count(*) AS row_count
FROM file_bars GROUP BY ROLLUP (1)
"""

CLOSE_SERIES_SQL = """
SELECT upper(regexp_replace(source_file, '\\.[cC][sS][vV]$', '')) AS ticker,
       CASE WHEN regexp_matches(substr(date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS TIMESTAMP) END AS date,
       close
FROM file_bars WHERE close IS NOT NULL AND NOT isnan(close)
"""

NULL_NON_FINITE_SQL = """
SELECT source_file, date,
       CASE WHEN isfinite(open) THEN open END AS open,
       CASE WHEN isfinite(high) THEN high END AS high,
       CASE WHEN isfinite(low) THEN low END AS low,
       CASE WHEN isfinite(close) THEN close END AS close,
       CASE WHEN isfinite(volume) THEN volume END AS volume,
       CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close,
       CAST(loaded_at AS TIMESTAMP) AS loaded_at
FROM file_bars
"""

REJECTED_BAR_ROWS_SQL = """
SELECT source_file, date AS date_text,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
       CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
       CAST(loaded_at AS TIMESTAMP) AS loaded_at, 'unparsable date' AS reason
FROM file_bars
WHERE NOT coalesce(regexp_matches(substr(date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                   AND try_strptime(substr(date, 1, 10), '%Y-%m-%d') IS NOT NULL, false)
"""
