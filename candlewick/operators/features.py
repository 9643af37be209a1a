"""Feature tables built from bars: core (16), compact (10) and enhanced (20) sets.

Each builder takes bars with one row per ``(ticker, date)`` and a non-NULL
close (``clean_daily_bars`` followed by ``priced_bars``), and returns one row
per bar. Warm-up rows stay unless the builder says otherwise. All lookbacks
count bars within a ticker; tickers never mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import finite, require_columns
from candlewick.functions.windows import KEY, TIME
from candlewick.operators import indicators as ind
from candlewick.operators.recurrences import add_recurrences

CORE_FEATURES = (
    "ret_1", "ret_3", "ret_5", "ret_10", "ret_20",
    "vol_5", "vol_10", "vol_20",
    "px_sma10", "px_sma20", "px_sma50",
    "slope_sma20", "slope_sma50",
    "dd_20", "dd_50",
    "range_pct",
)

COMPACT_FEATURES = (
    "ret_1", "ret_3", "ret_5", "ret_10", "ret_20",
    "vol_5", "vol_10", "vol_20",
    "dd_20", "range_pct",
)

ENHANCED_FEATURES = COMPACT_FEATURES + (
    "rsi_14", "macd_signal", "bb_position", "momentum_10", "obv_change",
    "atr_14", "ema_ratio", "volume_sma_ratio", "stoch_k", "adx_14",
)

KNOWN_FEATURES = tuple(dict.fromkeys(CORE_FEATURES + ENHANCED_FEATURES))
CORE_ONLY_FEATURES = tuple(f for f in CORE_FEATURES if f not in ENHANCED_FEATURES)

INPUT_COLUMNS = ("open", "high", "low", "close", "volume")


def core_features(bars: DataFrame, key: str = KEY, time: str = TIME) -> DataFrame:
    """Inputs, the 16 core features and ``sma10``, ``sma20``, ``sma50``; warm-up rows kept.

    Only the close is needed. Without a high and low, ``range_pct`` is ``2 * vol_5``.
    """
    require_columns(bars, (key, time, "close"))
    present = {c.lower() for c in bars.columns}
    inputs = [c for c in INPUT_COLUMNS if c in present]
    df = bars.select(key, time, *inputs)
    df = (
        df.transform(ind.add_returns, key=key, time=time)
        .transform(ind.add_volatility, key=key, time=time)
        .transform(ind.add_sma, key=key, time=time)
        .transform(ind.add_price_to_sma, key=key, time=time)
        .transform(ind.add_sma_slope, key=key, time=time)
        .transform(ind.add_drawdown, key=key, time=time)
        .transform(ind.add_range_pct)
    )
    return df.select(key, time, *inputs, *CORE_FEATURES, "sma10", "sma20", "sma50")


def add_core_only(bars: DataFrame, key: str = KEY, time: str = TIME) -> DataFrame:
    """Add the core features that the enhanced set lacks, to be kept beside the enhanced ones."""
    return (
        bars.transform(ind.add_price_to_sma, key=key, time=time)
        .transform(ind.add_sma_slope, key=key, time=time)
        .transform(ind.add_drawdown, periods=(50,), key=key, time=time)
    )


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows with a value in every column (or in every column of ``subset``)."""
    return df.na.drop("any", subset=list(subset) if subset else None)


def core_matrix(core: DataFrame, key: str = KEY, time: str = TIME) -> DataFrame:
    """Complete rows of the core table, projected to keys and the 16 core features."""
    return drop_incomplete(core).select(key, time, *CORE_FEATURES)


def latest_rows(df: DataFrame, key: str = KEY, time: str = TIME, min_rows: int = 1) -> DataFrame:
    """Each key's row with the latest time, for keys with at least ``min_rows`` rows.

    A ``row_number() == 1`` filter, which Spark plans as a per-partition
    group limit before the window, so only one row per key is buffered.
    """
    w = Window.partitionBy(key).orderBy(F.col(time).desc())
    ranked = df.withColumn("_rn", F.row_number().over(w))
    if min_rows > 1:
        ranked = ranked.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(key)))
        ranked = ranked.where(F.col("_n") >= min_rows).drop("_n")
    return ranked.where(F.col("_rn") == 1).drop("_rn")


def latest_features(core: DataFrame, key: str = KEY, time: str = TIME, min_rows: int = 1) -> DataFrame:
    """Each ticker's latest complete core-feature row (not necessarily its last bar)."""
    return latest_rows(core_matrix(core, key, time), key, time, min_rows)


def compact_features(bars: DataFrame, key: str = KEY, time: str = TIME) -> DataFrame:
    """The 10 compact features, keeping only rows where all are finite."""
    require_columns(bars, (key, time, "high", "low", "close"))
    df = bars.select(key, time, "high", "low", "close")
    df = (
        df.transform(ind.add_returns, key=key, time=time)
        .transform(ind.add_volatility, key=key, time=time)
        .transform(ind.add_drawdown, periods=(20,), key=key, time=time)
        .transform(ind.add_range_pct)
    )
    df = df.select(key, time, *[finite(c).alias(c) for c in COMPACT_FEATURES])
    return drop_incomplete(df, COMPACT_FEATURES)


def enhanced_columns(
    bars: DataFrame,
    key: str = KEY,
    time: str = TIME,
    horizon: int | None = None,
    keep: Sequence[str] = (),
    annotate_complete: bool = False,
) -> DataFrame:
    """Keys, ``keep`` columns, the 20 enhanced features and (with ``horizon``) ``target``.

    With ``annotate_complete`` the result also carries ``complete``,
    ``complete_seq`` and ``complete_rows`` (see
    :func:`candlewick.operators.recurrences.add_recurrences`).

    All window indicators run first; the recurrence pass (EMA, MACD, ADX)
    runs last. The grouped Python pass emits new attributes, so anything after
    it would need a fresh exchange on the ticker; placed last, it reuses the
    windows' partitioning and ordering, and windows and pass share one
    exchange on the ticker.
    """
    require_columns(bars, (key, time, *INPUT_COLUMNS, *keep))
    df = bars.select(key, time, *INPUT_COLUMNS, *keep)
    df = ind.add_window_features(df, key, time, horizon)
    labels = ("target",) if horizon is not None else ()
    window_features = [c for c in ENHANCED_FEATURES if c in df.columns]
    df = df.select(key, time, "high", "low", "close", *keep, *window_features, *labels)
    marks = ("complete", "complete_seq", "complete_rows") if annotate_complete else ()
    df = add_recurrences(df, key, time, ENHANCED_FEATURES if annotate_complete else ())
    df = df.withColumns({c: finite(c) for c in ENHANCED_FEATURES})
    return df.select(key, time, *keep, *ENHANCED_FEATURES, *labels, *marks)


def enhanced_features(bars: DataFrame, key: str = KEY, time: str = TIME) -> DataFrame:
    """Keys and the 20 enhanced features for every bar; infinities are NULL; warm-up rows kept."""
    return enhanced_columns(bars, key, time).select(key, time, *ENHANCED_FEATURES)


def labeled_features(
    bars: DataFrame,
    horizon: int = 1,
    feature_cols: Sequence[str] = ENHANCED_FEATURES,
    key: str = KEY,
    time: str = TIME,
) -> DataFrame:
    """Enhanced features plus the direction label, rows complete in all 20 features.

    The label is computed over all bars, so it looks at the next bar even when
    that bar's own features are incomplete. Rows are dropped on all 20
    features before ``feature_cols`` is projected.
    """
    unknown = [c for c in feature_cols if c not in ENHANCED_FEATURES]
    if unknown:
        raise ValueError(f"unknown feature columns: {unknown}")
    df = enhanced_columns(bars, key, time, horizon=horizon, annotate_complete=True)
    return df.where(F.col("complete")).select(key, time, *feature_cols, "target")
