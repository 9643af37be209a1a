"""Jobs over raw bar sources: cleaning, counting, vendor downloads, trades, reconciliation.

Each function takes a Spark session and the folder holding the input tables,
and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.columns import safe_div, ticker_from_file
from candlewick.operators import bars as B
from candlewick.operators import prints
from candlewick.operators.features import CORE_FEATURES, core_features, latest_features
from candlewick.plans.common import daily_bars, materialize
from candlewick.session import read_table, run_folder
from candlewick.sources import trades as T
from candlewick.sources import vendor as V
from candlewick.sources.bar_files import publish_bar_files, read_published_files


def clean_daily_bars_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current daily bars: one row per ticker and date, latest load wins."""
    return daily_bars(spark, tables_dir)


def clean_daily_bars_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current bars and the quarantine of unparsable dates; return the written bars."""
    paths = write_daily_bars(spark, tables_dir, out_dir or run_folder(spark, "daily_bars"))
    return spark.read.parquet(paths["bars"])


def rejected_bar_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw bar rows quarantined for an unparsable date."""
    return B.rejected_rows(B.prepare_bar_rows(read_table(spark, tables_dir, "file_bars")))


def write_daily_bars(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """Write the current bars (partitioned by nothing, sorted by key) and the quarantine table.

    Returns the paths written. The bars table is keyed by ``(ticker, date)``.
    """
    bars_path, quarantine_path = f"{out_dir}/bars", f"{out_dir}/quarantine"
    daily_bars(spark, tables_dir, cluster_by_ticker=False).sortWithinPartitions("ticker", "date").write.parquet(bars_path)
    rejected_bar_rows(spark, tables_dir).write.parquet(quarantine_path)
    return {"bars": bars_path, "quarantine": quarantine_path}


def close_series_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close-price series for charts: every raw row with a close, ordered by ticker and date."""
    return B.close_series(read_table(spark, tables_dir, "file_bars"))


def null_non_finite_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw bar rows with NaN and infinite prices turned into NULL."""
    fb = read_table(spark, tables_dir, "file_bars")
    out = B.null_non_finite(fb)
    return out.select(
        "source_file", "date", "open", "high", "low", "close", "volume", "adj_close",
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
    )


def ticker_counts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw bar rows per ticker, plus a total row with a NULL ticker."""
    return B.ticker_counts(read_table(spark, tables_dir, "file_bars"))


def sequence_bars_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker's bars numbered from 0 in date order."""
    from candlewick.plans.common import feature_bars

    return B.sequence_bars(feature_bars(spark, tables_dir))


def read_bars_ticker(spark: SparkSession, tables_dir: str, tickers: Sequence[str] = ("QVX",)) -> DataFrame:
    """Raw bar rows of the chosen tickers, date as text; an unknown ticker is an error naming it.

    The names of the files wanted are looked up first, in that column alone. Filtering
    on them lets the Parquet scan skip row groups without any of these files.
    """
    wanted = sorted({t.strip().upper() for t in tickers})
    fb = read_table(spark, tables_dir, "file_bars")
    ticker = ticker_from_file("source_file").alias("ticker")
    files = fb.select("source_file", ticker).where(F.col("ticker").isin(wanted)).distinct().collect()
    missing = sorted(set(wanted) - {r["ticker"] for r in files})
    if missing:
        raise FileNotFoundError(f"no bar file for ticker(s): {', '.join(missing)}")
    return fb.where(F.col("source_file").isin([r["source_file"] for r in files])).select(
        ticker, "date", "open", "high", "low", "close", "volume", "adj_close",
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
    )


def vendor_bars_latest_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current bar per ticker, interval and bar start from repeated vendor downloads."""
    return V.vendor_bars_latest(read_table(spark, tables_dir, "vendor_bars"))


def publish_vendor_bars(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the vendor's current daily bars as one CSV file per ticker; return the files' rows.

    Of several bars on one day, the one that starts last is written.
    """
    downloads = read_table(spark, tables_dir, "vendor_bars").where("bar_interval = '1d'")
    latest = V.vendor_bars_latest(downloads).withColumns(
        {"start": F.col("date"), "date": F.date_format("date", "yyyy-MM-dd")}
    )
    prices = ["open", "high", "low", "close", "volume"]
    bars = B.keep_current(latest, ["ticker", "date"], "start", ["start", *prices])
    folder = out_dir or f"{run_folder(spark, 'bar_files')}/bars"
    return read_published_files(spark, publish_bar_files(bars, folder))


def vendor_bars_as_of_table(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = dt.datetime(2024, 12, 20),
    period: str = "2y",
    bar_interval: str = "1d",
) -> DataFrame:
    """The bars a vendor download at ``as_of`` would have returned for the period."""
    return V.vendor_bars_as_of(read_table(spark, tables_dir, "vendor_bars"), as_of, period, bar_interval)


def union_bars_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars from the files and from the vendor, stacked by column name."""
    vendor = V.vendor_bars_latest(read_table(spark, tables_dir, "vendor_bars").where(F.col("bar_interval") == "1d"))
    return B.union_bars(daily_bars(spark, tables_dir, cluster_by_ticker=False), vendor)


def vendor_file_reconciliation_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File close against the vendor's latest daily close, per ticker and date present on both sides."""
    file_side = daily_bars(spark, tables_dir, cluster_by_ticker=False).select(
        "ticker", "date", F.col("close").alias("file_close"))
    vendor = V.vendor_bars_latest(
        read_table(spark, tables_dir, "vendor_bars").where(F.col("bar_interval") == "1d")
    ).select("ticker", "date", F.col("close").alias("vendor_close"))
    both = file_side.join(vendor, ["ticker", "date"])
    diff = F.col("vendor_close") - F.col("file_close")
    return both.select(
        "ticker", "date", "file_close", "vendor_close",
        diff.alias("diff"),
        safe_div(diff, "file_close").alias("rel_diff"),
    )


def resample_trades_to_bars_table(spark: SparkSession, tables_dir: str, interval: str = "1h") -> DataFrame:
    """Hourly (or daily) OHLCV bars per ticker from raw trades."""
    return T.bars_from_trades(read_table(spark, tables_dir, "trades"), interval)


def trade_bar_features_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest complete core features of each traded ticker, over hourly trade bars."""
    bars = T.bars_from_trades(read_table(spark, tables_dir, "trades"), "1h")
    return latest_features(core_features(bars)).select("ticker", "date", *CORE_FEATURES)


def approx_ticker_counts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tickers and trades in the feed, with the exact row count."""
    return T.approx_trade_counts(read_table(spark, tables_dir, "trades"))


# DuckDB statements over views named file_bars and vendor_bars.
def _with_clean_and_vendor(select: str) -> str:
    clean = B.CLEAN_DAILY_BARS_SQL
    vendor = V.VENDOR_BARS_LATEST_SQL
    return f"WITH clean AS ({clean}), vend AS ({vendor}) {select}"


UNION_BARS_SQL = _with_clean_and_vendor(
    "SELECT ticker, date, open, high, low, close, volume, adj_close, loaded_at, "
    "CAST(NULL AS VARCHAR) AS bar_interval, CAST(NULL AS TIMESTAMP) AS fetched_at FROM clean "
    "UNION ALL SELECT ticker, date, open, high, low, close, volume, adj_close, CAST(NULL AS TIMESTAMP), "
    "bar_interval, fetched_at FROM vend WHERE bar_interval = '1d'")

VENDOR_FILE_RECONCILIATION_SQL = _with_clean_and_vendor(
    "SELECT c.ticker, c.date, c.close AS file_close, v.close AS vendor_close, v.close - c.close AS diff, "
    "CASE WHEN c.close = 0 THEN NULL ELSE (v.close - c.close) / c.close END AS rel_diff "
    "FROM clean c JOIN vend v ON c.ticker = v.ticker AND c.date = v.date AND v.bar_interval = '1d'")

READ_BARS_TICKER_SQL = """
SELECT * FROM (
  SELECT upper(regexp_replace(source_file, '\\.[cC][sS][vV]$', '')) AS ticker, date, open, high, low, close,
         volume, adj_close, CAST(loaded_at AS TIMESTAMP) AS loaded_at
  FROM file_bars) r
WHERE ticker = 'QVX'
"""


def bad_trade_prints(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trades with impossible prices; the others are written to ``out_dir/trades``, once each."""
    judged = materialize(prints.judge_prints(read_table(spark, tables_dir, "trades")))
    good = judged.where("reason is null").select(*T.TRADE_COLUMNS)
    good.write.parquet(f"{out_dir or run_folder(spark, 'trade_prints')}/trades")
    return judged.where("reason is not null").select("trade_id", "ticker", "ts", "price", "typical_price", "reason")
