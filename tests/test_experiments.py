"""Backtests, indicator periods, feature sets and published bar files, on made-up prices."""

import datetime as dt
import os
import random

import pytest
from trend_data import trend_bars

from candlewick.operators import backtest as back
from candlewick.operators import recurrences as rec
from candlewick.operators.features import ENHANCED_FEATURES
from candlewick.operators.models import LOGISTIC, prepare_rows


def test_next_return_prefers_adjusted_closes_and_needs_positive_prices(spark):
    prices = [(10.0, None), (20.0, 5.0), (30.0, 6.0), (0.0, None), (8.0, 2.0)]
    bars = spark.createDataFrame([("T", i, c, a) for i, (c, a) in enumerate(prices)],
                                 "ticker string, date int, close double, adj_close double")
    rows = back.add_next_return(bars).orderBy("date").collect()
    assert [r.next_return for r in rows] == [pytest.approx(1.0), pytest.approx(0.2), None, None, None]
    assert [r.next_date for r in rows] == [1, 2, 3, 4, None]


def test_daily_returns_by_hand(spark):
    days = [dt.datetime(2024, 1, d) for d in (2, 3, 4)]
    rows = [(days[0], 0.1, "UP"), (days[0], -0.3, "DOWN"), (days[1], -0.5, "DOWN"), (days[2], 0.2, "UP"), (days[2], 0.4, "UP")]
    scored = spark.createDataFrame(rows, "date timestamp_ntz, next_return double, direction string")
    got = [tuple(r)[1:] for r in back.daily_returns(scored).orderBy("date").collect()]
    assert got == [pytest.approx(x) for x in (
        (2, 1, 0.1, -0.1, 1.1, 0.9), (1, 0, 0.0, -0.5, 1.1, 0.45), (2, 2, 0.3, 0.3, 1.43, 0.585))]


def test_each_year_is_scored_by_its_past_alone(spark):
    draw, rows = random.Random(4), []
    for i in range(900):
        day = dt.datetime(2020, 1, 1) + dt.timedelta(days=i)
        values = [draw.gauss(0, 1) for _ in ENHANCED_FEATURES]
        follows = day.year < 2022  # the rule turns round in the last year
        rows.append(("T", day, *values, int((values[0] > 0) == follows), day + dt.timedelta(days=1), 0.01))
    schema = "ticker string, date timestamp_ntz, " + "".join(f"{f} double, " for f in ENHANCED_FEATURES)
    df = spark.createDataFrame(rows, schema + "target int, next_date timestamp_ntz, next_return double").coalesce(1)
    called = {r.date: r.direction == "UP" for r in back.score_by_year(df).collect()}
    assert {d.year for d in called} == {2021, 2022}, "the first year has no past"
    assert sum(called[r[1]] == (r[2] > 0) for r in rows if r[1] in called) > 0.95 * len(called)
    assert back.score_by_year(df.limit(0)).count() == 0


def test_indicator_settings_agree_with_the_feature_pass(spark):
    bars = trend_bars(spark, 70)
    settings = [rec.IndicatorSetting(*s) for s in (("macd", (12, 26, 9)), ("ema_ratio", (12, 26)), ("adx", (14,)))]
    want = {(r.ticker, r.date): (r.macd_signal, r.ema_ratio, r.adx_14) for r in rec.add_recurrences(bars).collect()}
    upper = bars.toDF(*[c.upper() for c in bars.columns])
    for df in (bars, upper):
        assert {(r[0], r[1]): tuple(r)[2:] for r in rec.indicators_by_setting(df, settings).collect()} == want
    with pytest.raises(ValueError, match="missing columns: high, volume"):
        rec.indicators_by_setting(bars.drop("high", "volume"), settings)
    with pytest.raises(ValueError, match="macd"):
        rec.IndicatorSetting("macd", (12, 26))


def test_statistics_of_a_feature_do_not_depend_on_the_others(spark):
    rows = [(float(i), float(i * i), i % 2) for i in range(9)]
    df = spark.createDataFrame(rows, "a double, b double, target int")
    one, both = (prepare_rows(df, names).preprocessing for names in (["b"], ["a", "b"]))
    assert one.transform(df).select("b").collect() == both.only(["b"]).transform(df).select("b").collect()


def test_a_missing_bar_at_the_first_adx_value_is_left_out_of_the_mean():
    import numpy as np

    draw = np.random.default_rng(8)
    close = 50 + draw.normal(size=40).cumsum()
    high, low = close + 1, close - 1
    whole = rec._adx_loop(high, low, close, 5)
    high[9] = np.nan
    got = rec._adx_loop(high, low, close, 5)
    assert got[9] == 0 and (got[:9] == 0).all() and (got[10:] > 0).all() and np.abs(got[10:] - whole[10:]).max() < 0.5
