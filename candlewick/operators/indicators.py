"""Technical indicators that are plain window expressions over each ticker's bars.

Input: one row per ``(ticker, date)`` with ``close`` never NULL. Row ``i``
counts bars from 0 within a ticker in date order; lookbacks count bars, not
days. Each ``add_*`` function appends columns and returns the frame, so they
chain with ``DataFrame.transform``. Every window shares one partitioning and
ordering, so Catalyst evaluates all of them after one exchange on the ticker.

Indicators whose value depends on their own previous value (EMA, MACD, ADX)
live in :mod:`candlewick.operators.recurrences`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import clip, finite, ratio_minus_one, safe_div
from candlewick.functions.windows import KEY, TIME, running_total, series_window, trailing

RETURN_PERIODS = (1, 3, 5, 10, 20)
VOLATILITY_PERIODS = (5, 10, 20)
SMA_PERIODS = (10, 20, 50)
SLOPE_PERIODS = (20, 50)
DRAWDOWN_PERIODS = (20, 50)


def _staged(df: DataFrame, windows: dict, results: dict) -> DataFrame:
    """Compute window aggregates into temporary columns, then results from those columns.

    Keeping each window expression in its own column, and the arithmetic on
    column references, keeps expression trees small: helpers such as
    ``safe_div`` and ``clip`` repeat their argument, which would otherwise
    copy whole window expressions several times into one projection.
    """
    df = df.withColumns(windows)
    return df.withColumns(results).drop(*windows.keys())


def _rolling_cols(prefix: str, fn, x: str, n: int, w) -> dict:
    frame = trailing(w, n)
    return {f"{prefix}_n": F.count(F.col(x)).over(frame), f"{prefix}_v": fn(F.col(x)).over(frame)}


def _gated(prefix: str, n: int):
    return F.when(F.col(f"{prefix}_n") == F.lit(n), F.col(f"{prefix}_v"))


def add_returns(df: DataFrame, periods: Iterable[int] = RETURN_PERIODS, key=KEY, time=TIME) -> DataFrame:
    """``ret_n = close[i] / close[i-n] - 1``; NULL for ``i < n`` or a zero base."""
    w = series_window(key, time)
    periods = tuple(periods)
    return _staged(
        df,
        {f"_lag{n}": F.lag("close", n).over(w) for n in periods},
        {f"ret_{n}": ratio_minus_one("close", f"_lag{n}") for n in periods},
    )


def add_volatility(df: DataFrame, periods: Iterable[int] = VOLATILITY_PERIODS, key=KEY, time=TIME) -> DataFrame:
    """``vol_n``: sample standard deviation of ``ret_1`` over n bars; first value at row n."""
    if "ret_1" not in df.columns:
        df = add_returns(df, (1,), key, time)
    w = series_window(key, time)
    periods = tuple(periods)
    windows = {}
    for n in periods:
        windows.update(_rolling_cols(f"_vol{n}", F.stddev_samp, "ret_1", n, w))
    return _staged(df, windows, {f"vol_{n}": finite(_gated(f"_vol{n}", n)) for n in periods})


def add_sma(df: DataFrame, periods: Iterable[int] = SMA_PERIODS, key=KEY, time=TIME) -> DataFrame:
    """``sma{n}``: mean close over n bars; first value at row n - 1."""
    w = series_window(key, time)
    periods = tuple(periods)
    windows = {}
    for n in periods:
        windows.update(_rolling_cols(f"_sma{n}", F.avg, "close", n, w))
    return _staged(df, windows, {f"sma{n}": finite(_gated(f"_sma{n}", n)) for n in periods})


def add_price_to_sma(df: DataFrame, periods: Iterable[int] = SMA_PERIODS, key=KEY, time=TIME) -> DataFrame:
    """``px_sma{n} = close / sma{n} - 1``."""
    periods = tuple(periods)
    missing = [n for n in periods if f"sma{n}" not in df.columns]
    if missing:
        df = add_sma(df, missing, key, time)
    return df.withColumns({f"px_sma{n}": ratio_minus_one("close", f"sma{n}") for n in periods})


def add_sma_slope(df: DataFrame, periods: Iterable[int] = SLOPE_PERIODS, lag: int = 5, key=KEY, time=TIME) -> DataFrame:
    """``slope_sma{n} = sma{n}[i] - sma{n}[i-lag]``, in price units (not divided by lag)."""
    periods = tuple(periods)
    missing = [n for n in periods if f"sma{n}" not in df.columns]
    if missing:
        df = add_sma(df, missing, key, time)
    w = series_window(key, time)
    return _staged(
        df,
        {f"_slag{n}": F.lag(f"sma{n}", lag).over(w) for n in periods},
        {f"slope_sma{n}": finite(F.col(f"sma{n}") - F.col(f"_slag{n}")) for n in periods},
    )


def add_drawdown(df: DataFrame, periods: Iterable[int] = DRAWDOWN_PERIODS, key=KEY, time=TIME) -> DataFrame:
    """``dd_n = close / (highest close of n bars) - 1``; first value at row n - 1."""
    w = series_window(key, time)
    periods = tuple(periods)
    windows = {}
    for n in periods:
        windows.update(_rolling_cols(f"_dd{n}", F.max, "close", n, w))
    return _staged(df, windows, {f"dd_{n}": ratio_minus_one("close", _gated(f"_dd{n}", n)) for n in periods})


def add_range_pct(df: DataFrame) -> DataFrame:
    """``range_pct = (high - low) / close``.

    A table without a high or low column falls back to ``2 * vol_5``; the
    choice is made from the schema, not per row.
    """
    if "high" in df.columns and "low" in df.columns:
        return df.withColumn("range_pct", safe_div(F.col("high") - F.col("low"), "close"))
    if "vol_5" not in df.columns:
        df = add_volatility(df, (5,))
    return df.withColumn("range_pct", F.lit(2.0) * F.col("vol_5"))


def add_rsi(df: DataFrame, period: int = 14, key=KEY, time=TIME) -> DataFrame:
    """``rsi_14``: RSI from simple mean gains and losses, rescaled by ``(rsi - 50) / 50``.

    ``d[0]`` counts as 0. RSI is 50 during the warm-up and whenever the mean
    loss is 0, so a steadily rising series scores 0, not 1.
    """
    w = series_window(key, time)
    df = df.withColumn("_d", F.coalesce(F.col("close") - F.lag("close", 1).over(w), F.lit(0.0)))
    df = df.withColumns({
        "_gain": F.when(F.col("_d") > 0, F.col("_d")).otherwise(F.lit(0.0)),
        "_loss": F.when(F.col("_d") < 0, -F.col("_d")).otherwise(F.lit(0.0)),
    })
    frame = trailing(w, period)
    df = df.withColumns({
        "_g": F.avg("_gain").over(frame),
        "_l": F.avg("_loss").over(frame),
        "_n": F.count(F.lit(1)).over(frame),
    })
    rs = F.when((F.col("_n") == F.lit(period)) & (F.col("_l") > 0), F.col("_g") / F.col("_l"))
    df = df.withColumn("_rsi", F.coalesce(finite(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + rs)), F.lit(50.0)))
    df = df.withColumn(f"rsi_{period}", (F.col("_rsi") - F.lit(50.0)) / F.lit(50.0))
    return df.drop("_d", "_gain", "_loss", "_g", "_l", "_n", "_rsi")


def add_bollinger_position(df: DataFrame, period: int = 20, width: float = 2.0, key=KEY, time=TIME) -> DataFrame:
    """``bb_position = (close - sma) / (width * sample sd)`` limited to [-1, 1]; 0 when undefined."""
    w = series_window(key, time)
    windows = {**_rolling_cols("_bbm", F.avg, "close", period, w), "_bbs_v": F.stddev_samp("close").over(trailing(w, period))}
    df = df.withColumns(windows)
    df = df.withColumn("_bbz", safe_div(F.col("close") - _gated("_bbm", period),
                                        F.lit(width) * F.when(F.col("_bbm_n") == F.lit(period), F.col("_bbs_v"))))
    df = df.withColumn("bb_position", F.coalesce(clip("_bbz", -1.0, 1.0), F.lit(0.0)))
    return df.drop(*windows.keys(), "_bbz")


def add_momentum(df: DataFrame, near: int = 10, far: int = 12, key=KEY, time=TIME) -> DataFrame:
    """``momentum_10 = close / mean(close[i-12..i-10]) - 1``; NULL for ``i < 12``."""
    frame = series_window(key, time).rowsBetween(-far, -near)
    base = F.when(F.col("_mom_n") == F.lit(far - near + 1), F.col("_mom_v"))
    return _staged(
        df,
        {"_mom_n": F.count("close").over(frame), "_mom_v": F.avg("close").over(frame)},
        {f"momentum_{near}": ratio_minus_one("close", base)},
    )


def add_atr(df: DataFrame, period: int = 14, key=KEY, time=TIME) -> DataFrame:
    """``atr_14``: simple mean true range over the period, divided by the close."""
    w = series_window(key, time)
    df = df.withColumn("_prev", F.lag("close", 1).over(w))
    hl = F.col("high") - F.col("low")
    tr = F.greatest(hl, F.abs(F.col("high") - F.col("_prev")), F.abs(F.col("low") - F.col("_prev")))
    df = df.withColumn("_tr", F.when(F.col("high").isNotNull() & F.col("low").isNotNull(), tr))
    out = _staged(df, _rolling_cols("_atr", F.avg, "_tr", period, w),
                  {f"atr_{period}": safe_div(_gated("_atr", period), "close")})
    return out.drop("_prev", "_tr")


def add_volume_ratio(df: DataFrame, period: int = 20, key=KEY, time=TIME) -> DataFrame:
    """``volume_sma_ratio = volume / mean volume of the last 20 bars (current included) - 1``."""
    w = series_window(key, time)
    return _staged(df, _rolling_cols("_vr", F.avg, "volume", period, w),
                   {"volume_sma_ratio": ratio_minus_one("volume", _gated("_vr", period))})


def add_stochastic_k(df: DataFrame, period: int = 14, key=KEY, time=TIME) -> DataFrame:
    """``stoch_k = (close - lowest low) / (highest high - lowest low)`` in [0, 1]; 0.5 when undefined."""
    w = series_window(key, time)
    windows = {**_rolling_cols("_lo", F.min, "low", period, w), **_rolling_cols("_hi", F.max, "high", period, w)}
    df = df.withColumns(windows)
    df = df.withColumn("_k", safe_div(F.col("close") - _gated("_lo", period), _gated("_hi", period) - _gated("_lo", period)))
    df = df.withColumn("stoch_k", F.coalesce(clip("_k", 0.0, 1.0), F.lit(0.5)))
    return df.drop(*windows.keys(), "_k")


def add_obv_change(df: DataFrame, period: int = 10, key=KEY, time=TIME) -> DataFrame:
    """Relative change of on-balance volume over ``period`` bars.

    OBV is the running sum, over the ticker's whole history, of
    ``volume * sign(close change)`` (missing at row 0, a NULL volume adding 0).
    The change is 0 where undefined: the first ``period + 1`` rows and a zero base.
    """
    w = series_window(key, time)
    df = df.withColumn("_step", F.coalesce(F.col("volume"), F.lit(0.0)) * F.signum(F.col("close") - F.lag("close", 1).over(w)))
    df = df.withColumn("_obv", running_total("_step", w))
    df = df.withColumn("_obv_lag", F.lag("_obv", period).over(w))
    df = df.withColumn("obv_change", F.coalesce(ratio_minus_one("_obv", "_obv_lag"), F.lit(0.0)))
    return df.drop("_step", "_obv", "_obv_lag")


def add_direction_label(df: DataFrame, horizon: int = 1, key=KEY, time=TIME, tail: str = "zero") -> DataFrame:
    """``target`` = 1 if ``close[i+h] / close[i] - 1 > 0`` else 0.

    Ties give 0, and so does an infinite close. A zero close gives 1 exactly when the
    later close is positive.
    The last ``h`` rows have no future: they get 0 (``tail="zero"``) or NULL
    (``tail="null"``).
    """
    w = series_window(key, time)
    df = df.withColumn("_future", F.lead("close", horizon).over(w))
    future = F.col("_future")
    up = F.when(F.col("close") == 0, future > 0).otherwise(ratio_minus_one(future, "close") > 0)
    label = F.coalesce(up, F.lit(False)).cast("int")
    if tail == "null":
        label = F.when(future.isNotNull(), label)
    return df.withColumn("target", label).drop("_future")


def add_window_features(df: DataFrame, key=KEY, time=TIME, horizon: int | None = None) -> DataFrame:
    """All window-based enhanced features in five projections (and ``target`` with ``horizon``).

    Same definitions as the ``add_*`` functions, grouped by dependency level:
    windows over the inputs, values derived from them, windows over those
    values, one more lag, and the final values. Few, wide projections keep
    the logical plan shallow, which matters for planning time: every
    DataFrame call re-analyses the whole plan below it.
    """
    w = series_window(key, time)
    base = df.columns
    close, high, low, volume = (F.col(c) for c in ("close", "high", "low", "volume"))

    def rolled(prefix, fn, x, n):
        frame = trailing(w, n)
        return {f"{prefix}_n": F.count(x).over(frame), f"{prefix}_v": fn(x).over(frame)}

    mom = w.rowsBetween(-12, -10)
    level1 = {
        **{f"_lag{n}": F.lag("close", n).over(w) for n in RETURN_PERIODS},
        **rolled("_dd20", F.max, close, 20),
        **rolled("_bbm", F.avg, close, 20),
        "_bbs_v": F.stddev_samp(close).over(trailing(w, 20)),
        "_mom_n": F.count(close).over(mom),
        "_mom_v": F.avg(close).over(mom),
        **rolled("_vr", F.avg, volume, 20),
        **rolled("_lo", F.min, low, 14),
        **rolled("_hi", F.max, high, 14),
    }
    if horizon is not None:
        level1["_future"] = F.lead("close", horizon).over(w)
    df = df.select("*", *[e.alias(k) for k, e in level1.items()])

    def gated(prefix, n):
        return F.when(F.col(f"{prefix}_n") == F.lit(n), F.col(f"{prefix}_v"))

    prev = F.col("_lag1")
    tr = F.greatest(high - low, F.abs(high - prev), F.abs(low - prev))
    level2 = {
        **{f"ret_{n}": ratio_minus_one("close", f"_lag{n}") for n in RETURN_PERIODS},
        "_d": F.coalesce(close - prev, F.lit(0.0)),
        "_tr": F.when(high.isNotNull() & low.isNotNull(), tr),
        "_step": F.coalesce(volume, F.lit(0.0)) * F.signum(close - prev),
        "dd_20": ratio_minus_one("close", gated("_dd20", 20)),
        "_bbz": safe_div(close - gated("_bbm", 20), F.lit(2.0) * F.when(F.col("_bbm_n") == 20, F.col("_bbs_v"))),
        "momentum_10": ratio_minus_one("close", gated("_mom", 3)),
        "volume_sma_ratio": ratio_minus_one("volume", gated("_vr", 20)),
        "_k": safe_div(close - gated("_lo", 14), gated("_hi", 14) - gated("_lo", 14)),
    }
    if "high" in base and "low" in base:
        level2["range_pct"] = safe_div(high - low, "close")
    if horizon is not None:
        future = F.col("_future")
        up = F.when(close == 0, future > 0).otherwise(ratio_minus_one(future, close) > 0)
        level2["target"] = F.coalesce(up, F.lit(False)).cast("int")
    df = df.select(*base, *[e.alias(k) for k, e in level2.items()])

    r14 = trailing(w, 14)
    gain = F.when(F.col("_d") > 0, F.col("_d")).otherwise(F.lit(0.0))
    loss = F.when(F.col("_d") < 0, -F.col("_d")).otherwise(F.lit(0.0))
    level3 = {
        **{k: v for n in VOLATILITY_PERIODS for k, v in rolled(f"_vol{n}", F.stddev_samp, F.col("ret_1"), n).items()},
        "_g": F.avg(gain).over(r14),
        "_l": F.avg(loss).over(r14),
        "_rn": F.count(F.lit(1)).over(r14),
        **rolled("_atr", F.avg, F.col("_tr"), 14),
        "_obv": running_total("_step", w),
    }
    keep2 = [c for c in df.columns if c not in ("_d", "_tr", "_step")]
    df = df.select(*keep2, *[e.alias(k) for k, e in level3.items()])
    df = df.select("*", F.lag("_obv", 10).over(w).alias("_obv_lag"))

    rs = F.when((F.col("_rn") == 14) & (F.col("_l") > 0), F.col("_g") / F.col("_l"))
    rsi = F.coalesce(finite(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + rs)), F.lit(50.0))
    final = {
        **{f"vol_{n}": finite(gated(f"_vol{n}", n)) for n in VOLATILITY_PERIODS},
        "rsi_14": (rsi - F.lit(50.0)) / F.lit(50.0),
        "bb_position": F.coalesce(clip("_bbz", -1.0, 1.0), F.lit(0.0)),
        "atr_14": safe_div(gated("_atr", 14), "close"),
        "obv_change": F.coalesce(ratio_minus_one("_obv", "_obv_lag"), F.lit(0.0)),
        "stoch_k": F.coalesce(clip("_k", 0.0, 1.0), F.lit(0.5)),
    }
    names = [*base, *[f"ret_{n}" for n in RETURN_PERIODS], "dd_20", "momentum_10", "volume_sma_ratio"]
    if "range_pct" in df.columns:
        names.append("range_pct")
    if horizon is not None:
        names.append("target")
    return df.select(*names, *[e.alias(k) for k, e in final.items()])


# DuckDB statements of the window indicators, over a view named file_bars. They restate
# the rules above independently: current bars, then each formula with SQL windows.
_PRICED_BARS_CTE = """
WITH prepared AS (
  SELECT upper(regexp_replace(source_file, '\\.[cC][sS][vV]$', '')) AS ticker,
         CASE WHEN regexp_matches(substr(date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS TIMESTAMP) END AS date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
         loaded_at
  FROM file_bars
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY ticker, date
      ORDER BY loaded_at DESC, close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
               low DESC NULLS LAST, volume DESC NULLS LAST, adj_close DESC NULLS LAST) AS rn
  FROM prepared WHERE date IS NOT NULL
), bars AS (
  SELECT ticker, date, open, high, low, close, volume FROM ranked WHERE rn = 1 AND close IS NOT NULL
)
"""


def _div(a: str, b: str) -> str:
    return f"(CASE WHEN ({b}) IS NULL OR ({b}) = 0 OR NOT isfinite(({a}) / ({b})) THEN NULL ELSE ({a}) / ({b}) END)"


def _roll(fn: str, x: str, n: int) -> str:
    frame = f"OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"(CASE WHEN count({x}) {frame} = {n} THEN {fn}({x}) {frame} END)"


_W = "OVER (PARTITION BY ticker ORDER BY date)"

RETURNS_SQL = _PRICED_BARS_CTE + "SELECT ticker, date, " + ", ".join(
    f"{_div('close', f'lag(close, {n}) {_W}')} - 1 AS ret_{n}" for n in RETURN_PERIODS) + " FROM bars"

VOLATILITY_SQL = _PRICED_BARS_CTE + (
    f", r AS (SELECT ticker, date, {_div('close', f'lag(close, 1) {_W}')} - 1 AS ret_1 FROM bars) "
    "SELECT ticker, date, " + ", ".join(f"{_roll('stddev_samp', 'ret_1', n)} AS vol_{n}" for n in VOLATILITY_PERIODS)
    + " FROM r")

SMA_SQL = _PRICED_BARS_CTE + "SELECT ticker, date, " + ", ".join(
    f"{_roll('avg', 'close', n)} AS sma{n}" for n in SMA_PERIODS) + " FROM bars"

DRAWDOWN_SQL = _PRICED_BARS_CTE + "SELECT ticker, date, " + ", ".join(
    f"{_div('close', _roll('max', 'close', n))} - 1 AS dd_{n}" for n in DRAWDOWN_PERIODS) + " FROM bars"

RANGE_PCT_SQL = _PRICED_BARS_CTE + f"SELECT ticker, date, {_div('high - low', 'close')} AS range_pct FROM bars"

MOMENTUM_SQL = _PRICED_BARS_CTE + (
    "SELECT ticker, date, "
    + _div("close", "CASE WHEN count(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 12 PRECEDING "
           "AND 10 PRECEDING) = 3 THEN avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 12 "
           "PRECEDING AND 10 PRECEDING) END")
    + " - 1 AS momentum_10 FROM bars")

VOLUME_RATIO_SQL = _PRICED_BARS_CTE + (
    f"SELECT ticker, date, {_div('volume', _roll('avg', 'volume', 20))} - 1 AS volume_sma_ratio FROM bars")

STOCHASTIC_K_SQL = _PRICED_BARS_CTE + (
    ", k AS (SELECT ticker, date, "
    + _div(f"close - {_roll('min', 'low', 14)}", f"{_roll('max', 'high', 14)} - {_roll('min', 'low', 14)}")
    + " AS k FROM bars) SELECT ticker, date, coalesce(CASE WHEN k < 0 THEN 0 WHEN k > 1 THEN 1 ELSE k END, 0.5) "
      "AS stoch_k FROM k")

DIRECTION_LABEL_SQL = _PRICED_BARS_CTE + (
    f"SELECT ticker, date, CAST(coalesce(CASE WHEN close = 0 THEN lead(close, 1) {_W} > 0 "
    f"ELSE lead(close, 1) {_W} / close - 1 > 0 END, false) AS INTEGER) AS target FROM bars")

SEQUENCE_BARS_SQL = _PRICED_BARS_CTE + f"SELECT ticker, date, CAST(row_number() {_W} - 1 AS INTEGER) AS seq FROM bars"

PRICE_TO_SMA_SQL = _PRICED_BARS_CTE + "SELECT ticker, date, " + ", ".join(
    f"{_div('close', _roll('avg', 'close', n))} - 1 AS px_sma{n}" for n in SMA_PERIODS) + " FROM bars"

SMA_SLOPE_SQL = _PRICED_BARS_CTE + (
    ", s AS (SELECT ticker, date, " + ", ".join(f"{_roll('avg', 'close', n)} AS sma{n}" for n in SLOPE_PERIODS)
    + " FROM bars) SELECT ticker, date, " + ", ".join(
        f"sma{n} - lag(sma{n}, 5) {_W} AS slope_sma{n}" for n in SLOPE_PERIODS) + " FROM s")

RSI_SQL = _PRICED_BARS_CTE + (
    f", d AS (SELECT ticker, date, coalesce(close - lag(close, 1) {_W}, 0) AS d FROM bars), "
    "g AS (SELECT ticker, date, "
    "avg(CASE WHEN d > 0 THEN d ELSE 0 END) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS g, "
    "avg(CASE WHEN d < 0 THEN -d ELSE 0 END) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS l, "
    "count(*) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS n FROM d) "
    "SELECT ticker, date, (CASE WHEN n = 14 AND l > 0 THEN 100 - 100 / (1 + g / l) ELSE 50 END - 50) / 50 AS rsi_14 FROM g")

BOLLINGER_POSITION_SQL = _PRICED_BARS_CTE + (
    ", b AS (SELECT ticker, date, close, " + _roll("avg", "close", 20) + " AS m, " + _roll("stddev_samp", "close", 20)
    + " AS s FROM bars), z AS (SELECT ticker, date, " + _div("close - m", "2 * s") + " AS z FROM b) "
    "SELECT ticker, date, coalesce(CASE WHEN z < -1 THEN -1 WHEN z > 1 THEN 1 ELSE z END, 0) AS bb_position FROM z")

ATR_SQL = _PRICED_BARS_CTE + (
    f", t AS (SELECT ticker, date, close, CASE WHEN high IS NOT NULL AND low IS NOT NULL THEN "
    f"greatest(high - low, coalesce(abs(high - lag(close, 1) {_W}), high - low), "
    f"coalesce(abs(low - lag(close, 1) {_W}), high - low)) END AS tr FROM bars) "
    f"SELECT ticker, date, {_div(_roll('avg', 'tr', 14), 'close')} AS atr_14 FROM t")

OBV_CHANGE_SQL = _PRICED_BARS_CTE + (
    f", s AS (SELECT ticker, date, coalesce(volume, 0) * sign(close - lag(close, 1) {_W}) AS step FROM bars), "
    "o AS (SELECT ticker, date, sum(step) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING "
    "AND CURRENT ROW) AS obv FROM s) "
    f"SELECT ticker, date, coalesce({_div('obv', f'lag(obv, 10) {_W}')} - 1, 0) AS obv_change FROM o")

def core_features_sql(bars_cte: str) -> str:
    """DuckDB statement of the core feature table over a CTE named ``bars``."""
    return bars_cte + (
        ", f1 AS (SELECT ticker, date, open, high, low, close, volume, "
        + ", ".join(f"{_div('close', f'lag(close, {n}) {_W}')} - 1 AS ret_{n}" for n in RETURN_PERIODS) + ", "
        + ", ".join(f"{_roll('avg', 'close', n)} AS sma{n}" for n in SMA_PERIODS) + ", "
        + ", ".join(f"{_div('close', _roll('max', 'close', n))} - 1 AS dd_{n}" for n in DRAWDOWN_PERIODS) + ", "
        + _div("high - low", "close") + " AS range_pct FROM bars), "
        "f2 AS (SELECT *, " + ", ".join(f"{_roll('stddev_samp', 'ret_1', n)} AS vol_{n}" for n in VOLATILITY_PERIODS)
        + ", " + ", ".join(f"{_div('close', f'sma{n}')} - 1 AS px_sma{n}" for n in SMA_PERIODS) + ", "
        + ", ".join(f"sma{n} - lag(sma{n}, 5) {_W} AS slope_sma{n}" for n in SLOPE_PERIODS) + " FROM f1) "
        "SELECT ticker, date, open, high, low, close, volume, ret_1, ret_3, ret_5, ret_10, ret_20, vol_5, vol_10, "
        "vol_20, px_sma10, px_sma20, px_sma50, slope_sma20, slope_sma50, dd_20, dd_50, range_pct, sma10, sma20, sma50 "
        "FROM f2")


CORE_FEATURES_SQL = core_features_sql(_PRICED_BARS_CTE)

_ADJUSTED_BARS_CTE = _PRICED_BARS_CTE.replace(
    "high, low, close, volume FROM ranked WHERE rn = 1 AND close", "high, low, adj_close AS close, volume FROM ranked WHERE rn = 1 AND adj_close")
ADJUSTED_CORE_FEATURES_SQL = (
    "SELECT * EXCLUDE (open, high, low, volume) REPLACE (2 * vol_5 AS range_pct) "
    f"FROM ({core_features_sql(_ADJUSTED_BARS_CTE)}) a")

COMPACT_FEATURES_SQL = (
    "SELECT ticker, date, ret_1, ret_3, ret_5, ret_10, ret_20, vol_5, vol_10, vol_20, dd_20, range_pct "
    f"FROM ({CORE_FEATURES_SQL}) c WHERE ret_1 IS NOT NULL AND ret_3 IS NOT NULL AND ret_5 IS NOT NULL "
    "AND ret_10 IS NOT NULL AND ret_20 IS NOT NULL AND vol_5 IS NOT NULL AND vol_10 IS NOT NULL "
    "AND vol_20 IS NOT NULL AND dd_20 IS NOT NULL AND range_pct IS NOT NULL")

_CORE_NAMES = ("ret_1, ret_3, ret_5, ret_10, ret_20, vol_5, vol_10, vol_20, px_sma10, px_sma20, px_sma50, "
               "slope_sma20, slope_sma50, dd_20, dd_50, range_pct")
_COMPLETE = ("COLUMNS(*) IS NOT NULL")

DROP_INCOMPLETE_SQL = f"SELECT * FROM ({CORE_FEATURES_SQL}) c WHERE {_COMPLETE}"

CORE_MATRIX_SQL = f"SELECT ticker, date, {_CORE_NAMES} FROM ({DROP_INCOMPLETE_SQL}) m"

def latest_features_sql(core_sql: str) -> str:
    """Each ticker's latest row of a core table that is complete in every column."""
    return (
        f"SELECT ticker, date, {_CORE_NAMES} FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date "
        f"DESC) AS rn FROM (SELECT * FROM ({core_sql}) c WHERE {_COMPLETE}) x) y WHERE rn = 1")


LATEST_FEATURES_SQL = latest_features_sql(CORE_FEATURES_SQL)
