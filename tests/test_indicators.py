"""Hand-derived indicator values on made-up trending bars, and the indicator laws."""

import math

import pytest
from pyspark.sql import functions as F

from candlewick.operators import indicators as ind
from candlewick.operators.features import enhanced_columns, ENHANCED_FEATURES
from candlewick.operators.recurrences import adx, ema
from trend_data import BAR_SCHEMA, day, trend_bars

import numpy as np


@pytest.fixture(scope="module")
def last_rows(spark):
    bars = trend_bars(spark)
    df = (enhanced_columns(bars, horizon=1)
          .join(bars.transform(ind.add_sma).transform(ind.add_sma_slope).select("ticker", "date", "sma20", "slope_sma20"),
                ["ticker", "date"]))
    rows = df.where(F.col("date") == day(59)).collect()
    return {r["ticker"]: r.asDict() for r in rows}


EXPECTED = {
    "ret_1": (1 / 158, -1 / 142, 0.0),
    "sma20": (149.5, 150.5, 100.0),
    "slope_sma20": (5.0, -5.0, 0.0),
    "dd_20": (0.0, 141 / 160 - 1, 0.0),
    "range_pct": (2 / 159, 2 / 141, 0.0),
    "rsi_14": (0.0, -1.0, 0.0),
    "bb_position": (9.5 / (2 * math.sqrt(35)), -9.5 / (2 * math.sqrt(35)), 0.0),
    "momentum_10": (159 / 148 - 1, 141 / 152 - 1, 0.0),
    "atr_14": (2 / 159, 2 / 141, 0.0),
    "obv_change": (10 / 49, 10 / 49, 0.0),
    "volume_sma_ratio": (0.0, 0.0, 0.0),
    "stoch_k": (14 / 15, 1 / 15, 0.5),
    "adx_14": (1.0, 1.0, 0.0),
    "target": (0, 0, 0),
}


@pytest.mark.parametrize("column", sorted(EXPECTED))
def test_hand_derived_last_row(last_rows, column):
    for ticker, want in zip(("RISE", "FALL", "FLAT"), EXPECTED[column]):
        got = last_rows[ticker][column]
        assert got == pytest.approx(want, abs=1e-12), (ticker, column, got, want)


def test_ema_examples():
    assert list(ema(np.array([10.0, 12.0, 11.0]), 3)) == [10.0, 11.0, 11.0]
    gap = ema(np.array([1.0, np.nan, 2.0]), 12)
    assert gap[0] == 1.0 and gap[1] == 1.0 and gap[2] == pytest.approx(1.176871, abs=1e-6)


def test_adx_short_history_is_zero():
    x = np.arange(27, dtype=float)
    assert (adx(x + 1, x - 1, x) == 0).all()


def test_returns_over_zero_close(spark):
    rows = [("Z", day(i), c, c, c, c, 1.0) for i, c in enumerate([1.0, 2.0, 0.0, 0.0, 3.0])]
    df = spark.createDataFrame(rows, BAR_SCHEMA).transform(ind.add_returns, periods=(1,))
    got = [r["ret_1"] for r in df.orderBy("date").collect()]
    assert got == [None, 1.0, -1.0, None, None]


def test_infinite_close_is_no_rise(spark):
    closes = [1.0, math.inf, 2.0, 0.0, 3.0]
    bars = spark.createDataFrame([("T", day(i), c, c, c, c, 1.0) for i, c in enumerate(closes)], BAR_SCHEMA)
    alone = bars.transform(ind.add_direction_label).orderBy("date").collect()
    together = ind.add_window_features(bars, horizon=1).orderBy("date").collect()
    assert [r["target"] for r in alone] == [r["target"] for r in together] == [0, 0, 0, 1, 0]


def test_ranges_and_no_infinity(spark, sf01):
    from candlewick.plans.feature_tables import enhanced_features_table

    df = enhanced_features_table(spark, sf01)
    s = df.agg(*[F.min(c).alias(f"min_{c}") for c in ENHANCED_FEATURES],
               *[F.max(c).alias(f"max_{c}") for c in ENHANCED_FEATURES]).first()
    assert -1 <= s["min_rsi_14"] and s["max_rsi_14"] <= 1
    assert -1 <= s["min_bb_position"] and s["max_bb_position"] <= 1
    assert 0 <= s["min_stoch_k"] and s["max_stoch_k"] <= 1
    assert 0 <= s["min_adx_14"] and s["max_adx_14"] <= 1
    for c in ENHANCED_FEATURES:
        for v in (s[f"min_{c}"], s[f"max_{c}"]):
            assert v is None or math.isfinite(v)


def test_shuffled_input_and_appended_bars_change_nothing(spark):
    bars = trend_bars(spark, 80)
    full = enhanced_columns(bars.orderBy(F.rand(7)).repartition(5))
    short = enhanced_columns(bars.where(F.col("date") < day(60)))
    a = {(r["ticker"], r["date"]): r for r in full.where(F.col("date") < day(60)).collect()}
    b = {(r["ticker"], r["date"]): r for r in short.collect()}
    assert a.keys() == b.keys()
    for k in a:
        for c in ENHANCED_FEATURES:
            assert a[k][c] == pytest.approx(b[k][c], abs=1e-12, nan_ok=True)


def test_horizons_differ(spark, sf01):
    from candlewick.plans.common import feature_bars

    bars = feature_bars(spark, sf01)
    h1 = bars.transform(ind.add_direction_label, horizon=1).select("ticker", "date", F.col("target").alias("a"))
    h5 = bars.transform(ind.add_direction_label, horizon=5).select("ticker", "date", F.col("target").alias("b"))
    assert h1.join(h5, ["ticker", "date"]).where("a != b").count() > 0


def test_grouped_builder_equals_single_indicators(spark, sf01):
    from candlewick.plans.common import feature_bars

    bars = feature_bars(spark, sf01).select("ticker", "date", "open", "high", "low", "close", "volume")
    grouped = ind.add_window_features(bars, horizon=1)
    single = bars
    for f in (ind.add_returns, ind.add_volatility, lambda d: ind.add_drawdown(d, (20,)), ind.add_range_pct, ind.add_rsi,
              ind.add_bollinger_position, ind.add_momentum, ind.add_obv_change, ind.add_atr,
              ind.add_volume_ratio, ind.add_stochastic_k, ind.add_direction_label):
        single = single.transform(f)
    cols = [c for c in grouped.columns if c not in ("ticker", "date")]
    assert sorted(cols) == sorted(c for c in single.columns if c not in ("ticker", "date"))
    a = {(r["ticker"], r["date"]): r for r in grouped.collect()}
    b = {(r["ticker"], r["date"]): r for r in single.collect()}
    assert a.keys() == b.keys()
    for k in a:
        for c in cols:
            assert a[k][c] == b[k][c], (k, c, a[k][c], b[k][c])


def test_tickers_never_mix(spark):
    bars = trend_bars(spark, 70)
    alone = {r["date"]: r for r in enhanced_columns(bars.where("ticker = 'RISE'")).collect()}
    mixed = {r["date"]: r for r in enhanced_columns(bars).where("ticker = 'RISE'").collect()}
    assert alone.keys() == mixed.keys()
    for d in alone:
        for c in ENHANCED_FEATURES:
            assert alone[d][c] == mixed[d][c]


def test_vectorised_recurrences_equal_the_step_rule():
    from candlewick.operators.recurrences import _adx_loop, _ema_loop

    rng = np.random.default_rng(7)
    for n in (0, 1, 5, 27, 28, 63, 64, 65, 300):
        close = 100 + np.cumsum(rng.normal(size=n))
        high, low = close + np.abs(rng.normal(size=n)), close - np.abs(rng.normal(size=n))
        for span in (3, 9, 12, 26):
            assert np.allclose(ema(close, span), _ema_loop(close, span), rtol=1e-12, atol=1e-12)
        assert np.allclose(adx(high, low, close), _adx_loop(high, low, close), rtol=1e-9, atol=1e-12)
    # Made-up gaps take the step-by-step rule.
    gappy = np.array([1.0, np.nan, 2.0, 3.0])
    assert np.allclose(ema(gappy, 12), _ema_loop(gappy, 12), equal_nan=True)
