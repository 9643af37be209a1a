"""Bars and features kept current load by load, on made-up bars of two tickers."""

import datetime as dt

from candlewick.operators.bars import clean_daily_bars, priced_bars
from candlewick.operators.features import enhanced_features
from candlewick.plans import maintenance
from candlewick.session import run_folder

SCHEMA = "source_file string, date string, open double, high double, low double, close double, volume double, adj_close double, loaded_at timestamp_ntz"


def row(ticker, day, close, loaded):
    date = str((dt.datetime(2024, 1, 1) + dt.timedelta(days=day)).date())
    return f"{ticker}.csv", date, close, 101.0, 99.0, close, 10.0 + day, None, loaded


def as_set(df):
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()}


def check(spark, tables, state, so_far):
    want = clean_daily_bars(so_far)
    features = maintenance.refresh_feature_table(spark, tables, state)
    assert as_set(maintenance.current_bars(spark, state)) == as_set(want)
    assert as_set(features) == as_set(enhanced_features(priced_bars(want)).select(features.columns))


def test_tables_equal_a_rebuild_after_every_load_also_twice_a_day(spark):
    at = lambda day, hour: dt.datetime(2024, 6, day, hour)
    history = [row(t, i, 100.0 + i * (i % 4), at(1, 9)) for t in ("a", "b") for i in range(35) if i != 30]
    loads = [
        history,
        [row("a", 30, 77.0, at(1, 15)), row("b", 35, 110.0, at(1, 15))],
        [row("b", 5, 90.0, at(2, 9)), row("b", 5, 91.0, at(2, 9)), row("b", 6, 95.0, None)],
        [("a.csv", "N/A", 1.0, 1.0, 1.0, 1.0, 1.0, None, at(2, 9)), row("a", 33, None, at(2, 20))],
        [],
    ]
    tables, state = run_folder(spark, "loads"), run_folder(spark, "load_state")
    for rows in loads:
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(f"{tables}/file_bars.parquet")
        check(spark, tables, state, spark.read.parquet(f"{tables}/file_bars.parquet"))
    assert [r.date_text for r in maintenance.quarantined_rows(spark, state).collect()] == ["N/A"]
    assert maintenance.finished_runs(spark, state, "loads").count() == 4


def test_a_stop_between_the_tables_or_before_a_run_counts_loses_nothing(spark):
    tables, state = run_folder(spark, "loads"), run_folder(spark, "load_state")
    rows = [row("a", i, 100.0 + i, dt.datetime(2024, 6, 1 + i // 20, 9)) for i in range(40)]
    raw = spark.createDataFrame(rows, SCHEMA)
    raw.write.parquet(f"{tables}/file_bars.parquet")
    # a run that stopped after its files were written, and one that merged bars but no features
    raw.selectExpr("'z' AS ticker", "CAST(NULL AS timestamp_ntz) AS date").write.parquet(f"{state}/loads/run=stopped")
    maintenance.merge_loads(spark, tables, state, until=dt.date(2024, 6, 1))
    assert maintenance.current_bars(spark, state).count() == 20
    check(spark, tables, state, raw)
