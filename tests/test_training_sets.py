"""Labelled training sets, feature tables and their input checks, on made-up bars."""

import datetime as dt
import random

import pytest

from candlewick.operators import datasets as ds
from candlewick.operators import features as feat
from candlewick.operators.recurrences import RecurrencePeriods, add_recurrences
from candlewick.plans import feature_tables as ft
from candlewick.plans import training_tables as tt
from candlewick.plans.common import train_test
from candlewick.session import run_folder


def walk(ticker, n):
    """A made-up random walk of ``n`` daily bars."""
    rnd = random.Random(ticker)
    close, rows = 100.0, []
    for i in range(n):
        close += rnd.gauss(0, 1)
        rows.append((ticker, dt.datetime(2023, 1, 1) + dt.timedelta(days=i), close, close + 1 + rnd.random(),
                     close - 1 - rnd.random(), close, 1000.0 + 100 * rnd.random()))
    return rows


SCHEMA = "ticker string, date timestamp_ntz, open double, high double, low double, close double, volume double"


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(f"{t}.csv", str(d.date()), *prices, None, dt.datetime(2024, 1, 1))
            for t, n in (("short", 70), ("long", 71)) for _, d, *prices in walk(t, n)]
    folder = run_folder(spark, "training_tables")
    spark.createDataFrame(rows, "source_file string, date string, open double, high double, low double, close double, "
                                "volume double, adj_close double, loaded_at timestamp_ntz").write.parquet(
        f"{folder}/file_bars.parquet")
    return folder


def test_hundred_bars_give_eighty_labelled_rows(spark):
    bars = spark.createDataFrame(walk("T", 100), SCHEMA)
    rows = {r["date"]: r["target"] for r in feat.labeled_features(bars).collect()}
    closes = [r[5] for r in walk("T", 100)]
    start = dt.datetime(2023, 1, 1)
    want = {start + dt.timedelta(days=i): int(i < 99 and closes[i + 1] > closes[i]) for i in range(20, 100)}
    assert rows == want
    assert feat.drop_incomplete(feat.core_features(bars)).count() == 46


def test_only_tickers_with_enough_rows_train(spark, tables):
    rows = tt.build_training_set_job(spark, tables).collect()
    assert len(rows) == 51 and {r["ticker"] for r in rows} == {"LONG"}
    kept = tt.min_history_table(spark, tables).collect()
    assert len(kept) == 51 and {r["row_count"] for r in kept} == {51}
    balance = {r["target"]: r["row_count"] for r in tt.class_balance_table(spark, tables).collect()}
    assert balance == {t: sum(r["target"] == t for r in rows) for t in balance} and sum(balance.values()) == 51
    parts = {}
    for r in tt.class_balance_by_split_table(spark, tables).collect():
        parts[r["split"]] = parts.get(r["split"], 0) + r["row_count"]
    assert parts == {"train": 40, "test": 11}
    assert ds.min_history(spark.createDataFrame([("a",), ("b",), ("b",)], "ticker string"), 2).count() == 2


def test_reading_training_rows_again_joins_and_shuffles_nothing(spark, tables):
    for rows, n in zip(train_test(spark, tables), (40, 11)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert rows.count() == n and "Join" not in plan and "Exchange" not in plan


def test_known_features_agree_with_the_separate_tables(spark, tables):
    known = {(r["ticker"], r["date"]): r for r in ft.known_features_table(spark, tables).collect()}
    for table, names in ((ft.core_features_table, feat.CORE_FEATURES), (ft.enhanced_features_table, feat.ENHANCED_FEATURES)):
        rows = table(spark, tables).collect()
        assert len(rows) == len(known) == 141
        for r in rows:
            both = known[(r["ticker"], r["date"])]
            assert [both[n] for n in names] == pytest.approx([r[n] for n in names], nan_ok=True)


def test_missing_columns_are_named_and_letter_case_is_free(spark):
    bars = spark.createDataFrame(walk("T", 30), SCHEMA)
    with pytest.raises(ValueError, match="missing columns: open, high, low, volume"):
        feat.enhanced_features(bars.select("ticker", "date", "close"))
    upper = bars.select("ticker", "date", *[bars[c].alias(c.upper()) for c in feat.INPUT_COLUMNS])
    assert feat.enhanced_features(upper).collect() == feat.enhanced_features(bars).collect()


def test_core_features_of_a_close_only_table(spark):
    bars = spark.createDataFrame(walk("T", 60), SCHEMA).select("ticker", "date", "close")
    rows = feat.core_features(bars).where("vol_5 is not null").collect()
    assert len(rows) == 55 and all(r["range_pct"] == 2 * r["vol_5"] for r in rows)


def test_recurrence_periods_are_free(spark):
    bars = spark.createDataFrame([("T", i, c, c, c) for i, c in enumerate([10.0, 12.0, 11.0])],
                                 "ticker string, date int, close double, high double, low double")
    rows = add_recurrences(bars, periods=RecurrencePeriods(fast=3, slow=5, adx=7)).orderBy("date").collect()
    assert [r["ema_3"] for r in rows] == [10.0, 11.0, 11.0]
    assert rows[0].asDict().keys() >= {"ema_5", "adx_7"}
