"""Keeping the bars table and the feature table current as bar rows are loaded.

Both are logs of plain Parquet rows. A run appends what changed since the last one, and
reading a table picks the latest version of each ``(ticker, date)``. Merging a row twice
changes nothing, so a run may always start again from the day of the last merged load:
that day can still be going on. Each run writes to a folder of its own, and one row in the
table ``runs`` then makes it count. A run that stops before that leaves files that no one
reads, and the next run does its work again.

All features of a bar follow from that and earlier bars of its ticker. A refresh therefore
computes the tickers that have new rows, and appends their features from the first changed
date on.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.columns import ntz_literal
from candlewick.operators.bars import BAR_COLUMNS, keep_current, prepare_bar_rows, priced_bars, rejected_rows
from candlewick.operators.features import ENHANCED_FEATURES, enhanced_features
from candlewick.plans.common import materialize
from candlewick.session import path_exists, read_table, run_folder

LOADS = (
    "ticker string, date timestamp_ntz, open double, high double, low double, close double, volume double, "
    "adj_close double, loaded_at timestamp_ntz, source_file string, date_text string"
)
FEATURES = "ticker string, date timestamp_ntz, " + ", ".join(f"{f} double" for f in ENHANCED_FEATURES)
RUNS = "log string, run string, number int, last_load timestamp_ntz"


def finished_runs(spark: SparkSession, state_dir: str, log: str) -> DataFrame:
    """``run``, ``number`` (from 1) and ``last_load`` of the runs that count, one row each."""
    folder = f"{state_dir}/runs"
    runs = spark.read.schema(RUNS).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], RUNS)
    return runs.where(F.col("log") == log).drop("log")


def read_log(spark: SparkSession, state_dir: str, log: str, schema: str, after: int = 0) -> DataFrame:
    """The rows of the finished runs after a given one, each with the ``number`` of its run."""
    folder = f"{state_dir}/{log}"
    runs = finished_runs(spark, state_dir, log).where(F.col("number") > after).select("run", "number")
    if not path_exists(spark, folder):
        return spark.createDataFrame([], f"{schema}, number int")
    return spark.read.schema(f"{schema}, run string").parquet(folder).join(runs, "run").drop("run")


def append_run(rows: DataFrame, state_dir: str, log: str, number: int, last_load: dt.datetime | None) -> None:
    """Write the rows of a run to a new folder, then the one row that makes it count."""
    run = uuid.uuid4().hex
    rows.write.parquet(f"{state_dir}/{log}/run={run}")
    done = rows.sparkSession.createDataFrame([(log, run, number, last_load)], RUNS)
    done.coalesce(1).write.mode("append").parquet(f"{state_dir}/runs")


def merge_loads(spark: SparkSession, tables_dir: str, state_dir: str, until: dt.date | None = None) -> None:
    """Append the bar rows that have come since the last run, those of its last load day included.

    ``until`` leaves out what was loaded after that day. Rows without a load time are
    compared with the log in every run. Without new rows there is no run.
    """
    last, number = finished_runs(spark, state_dir, "loads").agg(F.max("last_load"), F.max("number")).first()
    time = F.col("loaded_at")
    raw = read_table(spark, tables_dir, "file_bars")
    known = read_log(spark, state_dir, "loads", LOADS).drop("number")
    if until is not None:
        raw = raw.where(time.isNull() | (time < ntz_literal(dt.datetime.combine(until, dt.time()) + dt.timedelta(days=1))))
    if last is not None:
        recent = time.isNull() | (time >= ntz_literal(dt.datetime.combine(last.date(), dt.time())))
        raw, known = raw.where(recent), known.where(recent)
    fresh = materialize(prepare_bar_rows(raw).subtract(known))
    n, newest = fresh.agg(F.count("*"), F.max("loaded_at")).first()
    if n:
        append_run(fresh, state_dir, "loads", (number or 0) + 1, max(filter(None, (last, newest)), default=None))


def current_bars(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest load of every bar; of equally late ones, that with the larger close."""
    dated = read_log(spark, state_dir, "loads", LOADS).where(F.col("date").isNotNull())
    return keep_current(dated, ["ticker", "date"], "loaded_at", list(BAR_COLUMNS[2:])).select(*BAR_COLUMNS)


def quarantined_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """Loaded rows whose date is none."""
    return rejected_rows(read_log(spark, state_dir, "loads", LOADS))


def upsert_bar_corrections(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, until: dt.date | None = None
) -> DataFrame:
    """Merge what has been loaded since the last run into the bars kept in ``state_dir``; returns the table."""
    state_dir = state_dir or run_folder(spark, "bars_upsert")
    merge_loads(spark, tables_dir, state_dir, until)
    return current_bars(spark, state_dir)


def current_features(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest features of every bar that has a close now."""
    latest = F.max(F.struct("number", *ENHANCED_FEATURES)).alias("latest")
    rows = read_log(spark, state_dir, "features", FEATURES).groupBy("ticker", "date").agg(latest)
    priced = priced_bars(current_bars(spark, state_dir)).select("ticker", "date")
    return rows.join(priced, ["ticker", "date"], "left_semi").select("ticker", "date", *[f"latest.{f}" for f in ENHANCED_FEATURES])


def refresh_feature_table(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, until: dt.date | None = None
) -> DataFrame:
    """Merge new loads, then bring the features of the bars they change up to date; returns the feature table.

    After every run the table equals one built anew from all bars merged so far.
    """
    state_dir = state_dir or run_folder(spark, "feature_refresh")
    merge_loads(spark, tables_dir, state_dir, until)
    done = finished_runs(spark, state_dir, "features").agg(F.max("number")).first()[0] or 0
    merged = finished_runs(spark, state_dir, "loads").agg(F.max("number")).first()[0] or 0
    if merged > done:
        new_rows = read_log(spark, state_dir, "loads", LOADS, after=done).where(F.col("date").isNotNull())
        changed = materialize(new_rows.groupBy("ticker").agg(F.min("date").alias("since")))
        bars = priced_bars(current_bars(spark, state_dir)).join(changed, "ticker", "left_semi")
        features = enhanced_features(bars.select("ticker", "date", "open", "high", "low", "close", "volume"))
        later = features.join(changed, "ticker").where(F.col("date") >= F.col("since"))
        append_run(later.select("ticker", "date", *ENHANCED_FEATURES), state_dir, "features", merged, None)
    return current_features(spark, state_dir)
