"""Request text normalisation, vendor periods, bar-file reading and ticker lookups."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from candlewick.plans import bar_tables as bt


def test_read_bars_ticker_is_case_and_space_blind(spark, sf001):
    a = bt.read_bars_ticker(spark, sf001, ["qvx "]).count()
    b = bt.read_bars_ticker(spark, sf001, ["QVX"]).count()
    assert a == b > 0
    with pytest.raises(FileNotFoundError, match="NOSUCH"):
        bt.read_bars_ticker(spark, sf001, ["nosuch"])


def test_vendor_latest_takes_whole_rows(spark, sf01):
    latest = bt.vendor_bars_latest_table(spark, sf01)
    assert latest.count() == latest.select("ticker", "bar_interval", "date").distinct().count()
    raw = spark.read.parquet(os.path.join(sf01, "vendor_bars.parquet"))
    newest = raw.groupBy("ticker", "bar_interval", F.col("bar_start").alias("date")).agg(
        F.max("fetched_at").alias("newest"))
    joined = latest.join(newest, ["ticker", "bar_interval", "date"])
    assert joined.where(F.col("fetched_at") != F.col("newest").cast("timestamp_ntz")).count() == 0
