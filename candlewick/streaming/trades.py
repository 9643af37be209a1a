"""Streaming jobs over the trade feed: exactly-once trades and continuously updated hourly bars.

The feed arrives as files in a landing folder, oldest first. Redelivered
trades are exact copies of an earlier delivery and arrive within an hour of
it; late trades arrive up to three days after they happened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.sources.trades import TRADE_COLUMNS, bar_start
from candlewick.streaming.sinks import batch_writer, consume, current_rows

TRADE_SCHEMA = "trade_id bigint, ticker string, ts timestamp_ntz, price double, size bigint, received_at timestamp_ntz"
BAR_SCHEMA = (
    "ticker string, date timestamp_ntz, open double, high double, low double, close double, "
    "volume double, trade_count bigint"
)

# How long after a delivery its copies can still arrive, and how late a trade can be, unless the caller knows better.
REDELIVERY_DELAY = "2 hours"
LATE_TRADE_DELAY = "4 days"


def trade_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The landing folder as a stream of trades, oldest files first."""
    return (
        spark.readStream.schema(TRADE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
        .select(*TRADE_COLUMNS)
    )


def unique_trade_stream(trades: DataFrame, redelivery_delay: str = REDELIVERY_DELAY) -> DataFrame:
    """Each ``trade_id`` once: state keeps seen ids until the redelivery window has passed.

    Watermarks need a session-zone ``timestamp``; the wall-clock
    ``received_at`` is viewed as one in a helper column, dropped downstream.
    """
    return (
        trades.withColumn("_received", F.col("received_at").cast("timestamp"))
        .withWatermark("_received", redelivery_delay)
        .dropDuplicatesWithinWatermark(["trade_id"])
    )


def stream_trade_dedup(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                       files_per_batch: int = 1, every: str | None = None,
                       redelivery_delay: str = REDELIVERY_DELAY) -> DataFrame:
    """Append each trade once to ``out_dir/trades``; returns that table after the feed is consumed.

    A copy that arrives more than ``redelivery_delay`` after the first delivery may pass again.
    """
    feed = trade_stream(spark, landing_dir, files_per_batch)
    unique = unique_trade_stream(feed, redelivery_delay).select(*TRADE_COLUMNS)
    writer = (
        unique.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out_dir}/trades")
        .option("checkpointLocation", f"{checkpoint_dir}/trades")
    )
    consume(writer, every=every)
    return spark.read.schema(TRADE_SCHEMA).parquet(f"{out_dir}/trades")


def stream_trade_bars(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                      files_per_batch: int = 1, every: str | None = None,
                      late_trade_delay: str = LATE_TRADE_DELAY) -> DataFrame:
    """Hourly bars kept current from the feed; late trades update their own hour.

    Trades are de-duplicated first, then aggregated per ``(ticker, hour)``;
    the state of both steps is kept until trades for that hour can no longer
    arrive. Trades whose hour is more than ``late_trade_delay`` behind the feed are left out.
    Changed bars of each micro-batch go to ``out_dir/bar_updates``; the
    returned table is the latest version of every bar.
    """
    order = F.struct(F.col("ts"), F.col("trade_id"))
    # One watermark serves both stateful steps: a trade's copies and late
    # arrivals all come before its hour is late_trade_delay behind the feed.
    unique = (
        trade_stream(spark, landing_dir, files_per_batch)
        .withColumn("date", bar_start("ts", "1h"))
        .withColumn("_hour", F.col("date").cast("timestamp"))
        .withWatermark("_hour", late_trade_delay)
        .dropDuplicatesWithinWatermark(["trade_id"])
    )
    bars = (
        unique.where(F.col("price") > 0)
        .groupBy("ticker", "date", "_hour")
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.sum(F.coalesce(F.col("size"), F.lit(0))).cast("double").alias("volume"),
            F.count(F.lit(1)).alias("trade_count"),
        )
        .drop("_hour")
    )
    folder = f"{out_dir}/bar_updates"
    writer = (
        bars.writeStream.outputMode("update")
        .foreachBatch(batch_writer(folder))
        .option("checkpointLocation", f"{checkpoint_dir}/bars")
    )
    consume(writer, every=every)
    return current_rows(spark, folder, ["ticker", "date"], BAR_SCHEMA)
