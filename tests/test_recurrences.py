"""EMA, MACD and ADX on the real bars against independent pandas/NumPy statements of the rules."""

import math

import numpy as np
import pandas as pd
import pytest

from candlewick.plans import feature_tables as ft
from candlewick.plans.common import feature_bars


@pytest.fixture(scope="module")
def frames(spark, sf01):
    bars = feature_bars(spark, sf01).select("ticker", "date", "high", "low", "close").toPandas()
    bars = bars.sort_values(["ticker", "date"]).reset_index(drop=True)
    ours = {}
    for job in (ft.ema_table, ft.macd_table, ft.ema_ratio_table, ft.adx_table):
        ours[job.__name__] = job(spark, sf01).toPandas().set_index(["ticker", "date"])
    return bars, ours


def ratio(a, b):
    with np.errstate(divide="ignore", invalid="ignore"):
        q = np.where(b != 0, a / np.where(b != 0, b, 1), np.nan)
    return np.where(np.isfinite(q), q, np.nan)


def expected_ema(bars):
    out = []
    for _, g in bars.groupby("ticker", sort=False):
        c = g["close"]
        e12 = c.ewm(span=12, adjust=False).mean()
        e26 = c.ewm(span=26, adjust=False).mean()
        line = e12 - e26
        sig = line.ewm(span=9, adjust=False).mean()
        out.append(pd.DataFrame({
            "ticker": g["ticker"], "date": g["date"], "ema_12": e12, "ema_26": e26,
            "macd_signal": ratio((line - sig).to_numpy(), c.to_numpy()),
            "ema_ratio": ratio(e12.to_numpy(), e26.to_numpy()) - 1,
        }))
    return pd.concat(out).set_index(["ticker", "date"])


def wilder_adx(h, lo, c, n=14):
    """The rule as stated: seed sums over rows 1..n, Wilder updates, DX mean over rows n..2n-1."""
    size = len(c)
    adx = np.zeros(size)
    if size < 2 * n:
        return adx
    s = np.zeros(3)
    dxs = []
    value = None
    for i in range(1, size):
        if math.isnan(h[i]) or math.isnan(lo[i]):
            continue
        up, down = h[i] - h[i - 1], lo[i - 1] - lo[i]
        x = np.array([
            max(h[i] - lo[i], abs(h[i] - c[i - 1]), abs(lo[i] - c[i - 1])),
            up if (up > down and up > 0) else 0.0,
            down if (down > up and down > 0) else 0.0,
        ])
        s = s + x if i <= n else s - s / n + x
        if i < n:
            continue
        pdi = 100 * s[1] / s[0] if s[0] else 0.0
        ndi = 100 * s[2] / s[0] if s[0] else 0.0
        dx = 100 * abs(pdi - ndi) / (pdi + ndi) if (pdi + ndi) else 0.0
        if value is None:
            dxs.append(dx)
            if i >= 2 * n - 1:
                value = sum(dxs) / len(dxs)
            else:
                continue
        else:
            value = ((n - 1) * value + dx) / n
        adx[i] = min(1.0, max(0.0, value / 100))
    return adx


def close_enough(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or math.isnan(b)
    return b is not None and not math.isnan(b) and a == pytest.approx(b, rel=1e-9, abs=1e-12)


def test_ema_macd_ratio_match_pandas(frames):
    bars, ours = frames
    want = expected_ema(bars)
    for name, cols in (("ema_table", ["ema_12", "ema_26"]), ("macd_table", ["macd_signal"]),
                       ("ema_ratio_table", ["ema_ratio"])):
        got = ours[name].reindex(want.index)
        for col in cols:
            bad = [k for k, a, b in zip(want.index, got[col], want[col]) if not close_enough(a, b)]
            assert not bad, (col, bad[:3])


def test_adx_matches_rule(frames):
    bars, ours = frames
    got = ours["adx_table"]
    for t, g in bars.groupby("ticker", sort=False):
        want = wilder_adx(g["high"].to_numpy(float), g["low"].to_numpy(float), g["close"].to_numpy(float))
        mine = got.loc[t].reindex(g["date"])["adx_14"].to_numpy()
        assert np.allclose(mine, want, rtol=1e-9, atol=1e-12), t


def test_an_infinite_price_changes_no_earlier_bar():
    from candlewick.operators.recurrences import _recurrence_frame

    rng = np.random.default_rng(4)
    close = 100 + rng.normal(0, 1, 150).cumsum()
    bars = pd.DataFrame({"date": range(150), "close": close, "high": close + 1, "low": close - 1})
    names = ["ema_12", "ema_26", "macd_signal", "ema_ratio", "adx_14"]
    whole = _recurrence_frame(bars, "date", ())[names]
    for column in ("close", "high", "low"):
        odd = bars.copy()
        odd.loc[100, column] = np.inf
        got = _recurrence_frame(odd, "date", ())[names]
        np.testing.assert_allclose(got[:100], whole[:100], rtol=1e-9, atol=1e-14)
        assert not np.isinf(got).any().any()
