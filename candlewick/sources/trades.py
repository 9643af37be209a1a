"""Bars and counts from the trade feed (individual executions, redelivered at times).

A redelivered trade is an exact copy sharing ``trade_id``. Bars are built in
two steps that stay balanced however hot one ticker or hour is: copies are
removed by a shuffle on ``trade_id`` (spread evenly, whatever the ticker),
and the unique trades are then aggregated per ``(ticker, bar)`` with
map-side partial aggregation, so a hot bar reaches its final task as one
partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRADE_COLUMNS = ("trade_id", "ticker", "ts", "price", "size", "received_at")


def bar_start(ts: str | Column, interval: str) -> Column:
    """Start of the minute, hour or day holding ``ts``, as ``timestamp_ntz``, independent of the session zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    if interval in ("1m", "1h"):
        minute = F.minute(t) if interval == "1m" else F.lit(0)
        return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), minute, F.lit(0))
    if interval == "1d":
        return t.cast("date").cast("timestamp_ntz")
    raise ValueError(f"unsupported bar interval {interval!r}; expected '1m', '1h' or '1d'")


def bars_from_trades(trades: DataFrame, interval: str = "1h") -> DataFrame:
    """OHLCV bars per ``(ticker, bar start)`` from raw trades.

    Trades priced at or below 0 are dropped; every other trade counts once,
    in or out of regular hours. Open is the earliest trade (smallest
    ``trade_id`` on a tie), close the latest (largest ``trade_id``), volume the
    summed size with NULL as 0, and ``trade_count`` the distinct trades.
    Arrival order does not matter.
    """
    rows = trades.where(F.col("price") > 0).select(
        "ticker",
        bar_start("ts", interval).alias("date"),
        "trade_id",
        F.col("ts").cast("timestamp_ntz").alias("ts"),
        "price",
        "size",
    )
    unique = rows.dropDuplicates(["trade_id"])
    order = F.struct(F.col("ts"), F.col("trade_id"))
    return unique.groupBy("ticker", "date").agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum(F.coalesce(F.col("size"), F.lit(0))).cast("double").alias("volume"),
        F.count(F.lit(1)).alias("trade_count"),
    )


def unique_trades(trades: DataFrame) -> DataFrame:
    """Each ``trade_id`` once (its copies are identical)."""
    return trades.dropDuplicates(["trade_id"]).select(*TRADE_COLUMNS)


def approx_trade_counts(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tickers and trades (HyperLogLog++), plus the exact row count.

    One pass of mergeable sketches; no shuffle of the rows themselves. The
    default relative standard deviation of 1% keeps estimates well within 5%.
    """
    return trades.agg(
        F.approx_count_distinct("ticker", rsd).alias("tickers_est"),
        F.approx_count_distinct("trade_id", rsd).alias("trades_est"),
        F.count(F.lit(1)).alias("rows"),
    )


RESAMPLE_TRADES_SQL = """
WITH t AS (
  SELECT DISTINCT trade_id, ticker, ts, price, size FROM trades WHERE price > 0
), b AS (
  SELECT ticker, date_trunc('hour', CAST(ts AS TIMESTAMP)) AS date, trade_id, ts, price, size FROM t
)
SELECT ticker, date,
       arg_min(price, (ts, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, trade_id)) AS close,
       CAST(sum(coalesce(size, 0)) AS DOUBLE) AS volume, count(*) AS trade_count
FROM b GROUP BY ticker, date
"""


def _trade_bars_cte() -> str:
    return f"WITH bars AS ({RESAMPLE_TRADES_SQL})"


def trade_bar_features_sql() -> str:
    """Latest complete core features over hourly trade bars, as a DuckDB statement over ``trades``."""
    from candlewick.operators.indicators import core_features_sql, latest_features_sql

    return latest_features_sql(core_features_sql(_trade_bars_cte()))


TRADE_BAR_FEATURES_SQL = trade_bar_features_sql()
