"""Indicators defined by a recurrence over each ticker's whole history: EMA, MACD, ADX.

A Spark window cannot read its own previous output, so these run as one
grouped pass (``groupBy(ticker).applyInPandas``) that appends the recurrence
columns to its input. It runs after the window indicators, on rows already
hash-partitioned and sorted by ticker, so it adds no exchange.

A group is one ticker's bar history, whose length is bounded by the calendar
(about 260 daily bars a year, or 7 hourly bars a trading day), not by the data
volume, so a group always fits in one Python worker. The loop inside is the
small per-row helper: a few floating-point updates per bar.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from candlewick.functions.columns import require_columns
from candlewick.functions.windows import KEY, TIME


@dataclass(frozen=True)
class RecurrencePeriods:
    """Bars of the fast and slow average, of the MACD's signal line and of the ADX."""

    fast: int = 12
    slow: int = 26
    signal: int = 9
    adx: int = 14

    def columns(self) -> tuple[str, ...]:
        return f"ema_{self.fast}", f"ema_{self.slow}", "macd_signal", "ema_ratio", f"adx_{self.adx}"


# Ship this module's code with the task, so Python workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def linear_recurrence(x: np.ndarray, d: float, init: float, block: int = 64) -> np.ndarray:
    """``y[i] = d * y[i-1] + x[i]`` with ``y[-1] = init``, vectorised in blocks.

    Within a block of ``block`` values the sums ``sum_j d^(i-j) x[j]`` are one
    matrix product for all blocks at once; only the carry from block to block
    is a short scalar loop (one step per block, not per value).
    """
    n = len(x)
    if n == 0:
        return np.zeros(0)
    m = -(-n // block)
    padded = np.zeros(m * block)
    padded[:n] = x
    idx = np.arange(block)
    gap = idx[:, None] - idx[None, :]
    weights = np.where(gap >= 0, d ** np.maximum(gap, 0), 0.0)
    local = padded.reshape(m, block) @ weights.T
    carry = np.empty(m)
    c = init
    step = d ** block
    for b in range(m):
        carry[b] = c
        c = local[b, -1] + step * c
    y = local + np.outer(carry, d ** (idx + 1))
    return y.reshape(-1)[:n]


def _ema_loop(values: np.ndarray, span: float) -> np.ndarray:
    a = 2.0 / (span + 1.0)
    out = np.full(len(values), np.nan)
    e = math.nan
    decay = 1.0
    for i, x in enumerate(values.tolist()):
        if x != x:
            if e == e:
                decay *= 1.0 - a
            out[i] = e
            continue
        if e != e:
            e = x
        else:
            d = decay * (1.0 - a)
            e = (d * e + a * x) / (d + a)
        decay = 1.0
        out[i] = e
    return out


def ema(values: np.ndarray, span: float) -> np.ndarray:
    """``e[0] = x[0]``; ``e[i] = (1 - a) e[i-1] + a x[i]`` with ``a = 2 / (span + 1)``.

    A missing value holds the previous average, and the next value is blended
    with the weight the gap has accumulated (the convention of pandas'
    ``ewm(adjust=False)``). Leading missing values stay missing. Series
    without gaps take the vectorised scan; others the step-by-step rule.
    """
    values = np.asarray(values, dtype="float64")
    if len(values) == 0 or np.isnan(values).any():
        return _ema_loop(values, span)
    a = 2.0 / (span + 1.0)
    return linear_recurrence(a * values, 1.0 - a, values[0])


def adx(high: np.ndarray, low: np.ndarray, close: np.ndarray, n: int = 14) -> np.ndarray:
    """Wilder's ADX / 100 in [0, 1]; see :func:`_adx_loop` for the rule.

    Bars with a high and low everywhere take a vectorised path: the three
    smoothed sums and the ADX itself are linear recurrences.
    """
    high, low, close = (np.asarray(v, dtype="float64") for v in (high, low, close))
    size = len(close)
    out = np.zeros(size)
    if size < 2 * n:
        return out
    if np.isnan(high).any() or np.isnan(low).any() or np.isnan(close).any():
        return _adx_loop(high, low, close, n)
    up = high[1:] - high[:-1]
    down = low[:-1] - low[1:]
    pdm = np.where((up > down) & (up > 0), up, 0.0)
    ndm = np.where((down > up) & (down > 0), down, 0.0)
    prev = close[:-1]
    tr = np.maximum(high[1:] - low[1:], np.maximum(np.abs(high[1:] - prev), np.abs(low[1:] - prev)))
    keep = 1.0 - 1.0 / n

    def smoothed(x):
        seed = x[:n].sum()
        return np.concatenate([[seed], linear_recurrence(x[n:], keep, seed)])

    s_tr, s_p, s_n = smoothed(tr), smoothed(pdm), smoothed(ndm)
    with np.errstate(divide="ignore", invalid="ignore"):
        pdi = np.where(s_tr != 0, 100.0 * s_p / s_tr, 0.0)
        ndi = np.where(s_tr != 0, 100.0 * s_n / s_tr, 0.0)
        total = pdi + ndi
        dx = np.where(total != 0, 100.0 * np.abs(pdi - ndi) / total, 0.0)
    # dx[k] belongs to bar n + k; the ADX starts at bar 2n - 1.
    seed = dx[:n].mean()
    values = np.concatenate([[seed], linear_recurrence(dx[n:] / n, (n - 1) / n, seed)])
    out[2 * n - 1:] = np.clip(values / 100.0, 0.0, 1.0)
    return out


def _adx_loop(high: np.ndarray, low: np.ndarray, close: np.ndarray, n: int = 14) -> np.ndarray:
    """Wilder's average directional index divided by 100, limited to [0, 1].

    From row 1: ``up = high - prev high``, ``down = prev low - low``; +DM is
    ``up`` when it exceeds ``down`` and 0, -DM the mirror image; TR as in ATR.
    Each of TR, +DM, -DM is smoothed by ``S[n] = sum of rows 1..n`` and then
    ``S[i] = S[i-1] - S[i-1]/n + X[i]``. DI = 100 S(DM) / S(TR); DX = 100
    |DI+ - DI-| / (DI+ + DI-). ADX at row 2n-1 is the mean DX of rows n..2n-1,
    then ``ADX[i] = ((n-1) ADX[i-1] + DX[i]) / n``. Zero denominators, rows
    before 2n-1 and short histories give 0. A bar with a missing high or low
    gives 0, is left out of sums and means, and leaves every running state unchanged.
    """
    size = len(close)
    out = np.zeros(size)
    if size < 2 * n:
        return out
    h, lo, c = high.tolist(), low.tolist(), close.tolist()
    s_tr = s_pdm = s_ndm = 0.0
    dx_seed: list[float] = []
    adx_value = math.nan
    for i in range(1, size):
        if h[i] != h[i] or lo[i] != lo[i]:
            continue
        up = h[i] - h[i - 1]
        down = lo[i - 1] - lo[i]
        pdm = up if (up > down and up > 0) else 0.0
        ndm = down if (down > up and down > 0) else 0.0
        prev = c[i - 1]
        tr = max(h[i] - lo[i], abs(h[i] - prev), abs(lo[i] - prev))
        if i <= n:
            s_tr += tr
            s_pdm += pdm
            s_ndm += ndm
        else:
            s_tr = s_tr - s_tr / n + tr
            s_pdm = s_pdm - s_pdm / n + pdm
            s_ndm = s_ndm - s_ndm / n + ndm
        if i < n:
            continue
        pdi = 100.0 * s_pdm / s_tr if s_tr != 0 else 0.0
        ndi = 100.0 * s_ndm / s_tr if s_tr != 0 else 0.0
        total = pdi + ndi
        dx = 100.0 * abs(pdi - ndi) / total if total != 0 else 0.0
        if i < 2 * n:
            dx_seed.append(dx)
        if i < 2 * n - 1:
            continue
        if adx_value != adx_value:
            adx_value = sum(dx_seed) / len(dx_seed) if dx_seed else 0.0
        if i >= 2 * n:
            adx_value = ((n - 1) * adx_value + dx) / n
        value = adx_value / 100.0
        out[i] = 0.0 if value != value else min(1.0, max(0.0, value))
    return out


def _ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a / b with NaN for a zero divisor or a non-finite quotient."""
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        q = np.where(b != 0, a / np.where(b != 0, b, 1.0), np.nan)
    return np.where(np.isfinite(q), q, np.nan)


def _prices(pdf: pd.DataFrame) -> Iterator[np.ndarray]:
    """Close, high and low; an infinite price counts as missing, so that it can't reach other bars' values."""
    for name in ("close", "high", "low"):
        price = pdf[name].to_numpy(dtype="float64", na_value=np.nan)
        yield np.where(np.isfinite(price), price, np.nan)


def _histogram(close: np.ndarray, fast: np.ndarray, slow: np.ndarray, signal: float) -> np.ndarray:
    """The MACD line minus its signal line, divided by the close."""
    line = fast - slow
    return _ratio(line - ema(line, signal), close)


def _recurrence_frame(
    pdf: pd.DataFrame,
    time: str,
    complete_over: tuple[str, ...],
    periods: RecurrencePeriods = RecurrencePeriods(),
) -> pd.DataFrame:
    pdf = pdf.sort_values(time, kind="mergesort").reset_index(drop=True)
    close, high, low = _prices(pdf)
    fast, slow = ema(close, periods.fast), ema(close, periods.slow)
    values = (
        fast,
        slow,
        _histogram(close, fast, slow, periods.signal),
        _ratio(fast, slow) - 1.0,
        adx(high, low, close, periods.adx),
    )
    out = pdf.assign(**dict(zip(periods.columns(), values)))
    if complete_over:
        values = out[list(complete_over)].to_numpy(dtype="float64", na_value=np.nan)
        complete = np.isfinite(values).all(axis=1)
        seq = np.cumsum(complete) - 1
        out["complete"] = complete
        out["complete_seq"] = np.where(complete, seq, -1).astype("int64")
        out["complete_rows"] = np.int64(complete.sum())
    return out


def add_recurrences(
    bars: DataFrame,
    key: str = KEY,
    time: str = TIME,
    complete_over: tuple[str, ...] = (),
    periods: RecurrencePeriods = RecurrencePeriods(),
) -> DataFrame:
    """Append ``ema_12``, ``ema_26``, ``macd_signal``, ``ema_ratio`` and ``adx_14``.

    Other ``periods`` change the numbers in these names too.

    ``macd_signal`` is the MACD line minus its 9-bar signal line, divided by
    the close; ``ema_ratio = ema_12 / ema_26 - 1``. Both are NULL for a zero
    divisor.

    With ``complete_over``, the same pass also marks each row ``complete``
    when all those columns hold finite values, numbers the complete rows of
    the ticker from 0 in time order (``complete_seq``, -1 otherwise) and
    counts them (``complete_rows``). These are per-ticker facts; computing
    them here spares a second exchange on the ticker, which any window after
    this pass would need.

    Runs one grouped Python pass per ticker; keep the input narrow (keys,
    prices, window features) so little crosses to Python.
    """
    complete_over = tuple(complete_over)
    fields = list(bars.schema.fields) + [T.StructField(c, T.DoubleType(), True) for c in periods.columns()]
    if complete_over:
        fields += [
            T.StructField("complete", T.BooleanType(), False),
            T.StructField("complete_seq", T.LongType(), False),
            T.StructField("complete_rows", T.LongType(), False),
        ]
    schema = T.StructType(fields)

    def per_ticker(pdf: pd.DataFrame) -> pd.DataFrame:
        return _recurrence_frame(pdf, time, complete_over, periods)

    return bars.groupBy(key).applyInPandas(per_ticker, schema=schema)


@dataclass(frozen=True)
class IndicatorSetting:
    """An indicator with its periods: ``macd`` (fast, slow, signal), ``ema_ratio`` (fast, slow) or ``adx`` (one)."""

    indicator: str
    periods: tuple[int, ...]

    def __post_init__(self) -> None:
        if len(self.periods) != {"macd": 3, "ema_ratio": 2, "adx": 1}.get(self.indicator):
            raise ValueError(f"no indicator {self.indicator!r} with {len(self.periods)} periods")

    def values(self, close: np.ndarray, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        if self.indicator == "adx":
            return adx(high, low, close, *self.periods)
        fast, slow = (ema(close, span) for span in self.periods[:2])
        if self.indicator == "macd":
            return _histogram(close, fast, slow, self.periods[2])
        return _ratio(fast, slow) - 1.0


def indicators_by_setting(
    bars: DataFrame, settings: Sequence[IndicatorSetting], key: str = KEY, time: str = TIME
) -> DataFrame:
    """Keys and one column per setting, ``setting_0`` and so on, all from one pass per ticker."""
    require_columns(bars, (key, time, "close", "high", "low", "volume"))
    names = [f"setting_{i}" for i in range(len(settings))]
    prices = bars.select(key, time, "close", "high", "low")
    schema = T.StructType([*prices.schema.fields[:2], *[T.StructField(n, T.DoubleType()) for n in names]])

    def per_ticker(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(time, kind="mergesort")
        own = list(_prices(pdf))
        return pdf[[key, time]].assign(**{n: s.values(*own) for n, s in zip(names, settings)})

    return prices.groupBy(key).applyInPandas(per_ticker, schema)
