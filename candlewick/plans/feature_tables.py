"""Jobs that build feature tables from the current daily bars (or other bar sources).

Single-indicator jobs compute only what their indicator needs; Catalyst
prunes the rest. Each returns one row per bar unless stated otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.columns import ntz_literal
from candlewick.operators import indicators as ind
from candlewick.operators import features as feat
from candlewick.operators.features import CORE_FEATURES, ENHANCED_FEATURES, KNOWN_FEATURES
from candlewick.operators.preprocess import approx_medians, exact_medians
from candlewick.operators.recurrences import add_recurrences
from candlewick.plans.common import daily_bars, feature_bars, materialize
from candlewick.session import read_table
from candlewick.sources.vendor import vendor_interval_bars


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_bars(spark, tables_dir).select("ticker", "date", "open", "high", "low", "close", "volume")


def returns_table(spark, tables_dir):
    """Simple returns over 1, 3, 5, 10 and 20 bars."""
    return _bars(spark, tables_dir).transform(ind.add_returns).select(
        "ticker", "date", *[f"ret_{n}" for n in ind.RETURN_PERIODS])


def volatility_table(spark, tables_dir):
    """Rolling sample deviation of one-bar returns over 5, 10 and 20 bars."""
    return _bars(spark, tables_dir).transform(ind.add_volatility).select(
        "ticker", "date", *[f"vol_{n}" for n in ind.VOLATILITY_PERIODS])


def sma_table(spark, tables_dir):
    """Simple moving averages of the close over 10, 20 and 50 bars."""
    return _bars(spark, tables_dir).transform(ind.add_sma).select(
        "ticker", "date", *[f"sma{n}" for n in ind.SMA_PERIODS])


def price_to_sma_table(spark, tables_dir):
    """Close relative to its 10-, 20- and 50-bar moving averages."""
    return _bars(spark, tables_dir).transform(ind.add_price_to_sma).select(
        "ticker", "date", *[f"px_sma{n}" for n in ind.SMA_PERIODS])


def sma_slope_table(spark, tables_dir):
    """Five-bar change of the 20- and 50-bar moving averages."""
    return _bars(spark, tables_dir).transform(ind.add_sma_slope).select(
        "ticker", "date", *[f"slope_sma{n}" for n in ind.SLOPE_PERIODS])


def drawdown_table(spark, tables_dir):
    """Drawdown from the highest close of the last 20 and 50 bars."""
    return _bars(spark, tables_dir).transform(ind.add_drawdown).select(
        "ticker", "date", *[f"dd_{n}" for n in ind.DRAWDOWN_PERIODS])


def range_pct_table(spark, tables_dir):
    """High-low range as a fraction of the close."""
    return _bars(spark, tables_dir).transform(ind.add_range_pct).select("ticker", "date", "range_pct")


def rsi_table(spark, tables_dir):
    """14-bar RSI from simple mean gains and losses, rescaled to [-1, 1]."""
    return _bars(spark, tables_dir).transform(ind.add_rsi).select("ticker", "date", "rsi_14")


def bollinger_position_table(spark, tables_dir):
    """Position of the close in its 20-bar, two-deviation band, in [-1, 1]."""
    return _bars(spark, tables_dir).transform(ind.add_bollinger_position).select("ticker", "date", "bb_position")


def momentum_table(spark, tables_dir):
    """Close relative to the mean close of 10 to 12 bars earlier."""
    return _bars(spark, tables_dir).transform(ind.add_momentum).select("ticker", "date", "momentum_10")


def atr_table(spark, tables_dir):
    """14-bar average true range as a fraction of the close."""
    return _bars(spark, tables_dir).transform(ind.add_atr).select("ticker", "date", "atr_14")


def volume_ratio_table(spark, tables_dir):
    """Volume relative to its 20-bar mean."""
    return _bars(spark, tables_dir).transform(ind.add_volume_ratio).select("ticker", "date", "volume_sma_ratio")


def stochastic_k_table(spark, tables_dir):
    """14-bar stochastic %K in [0, 1]."""
    return _bars(spark, tables_dir).transform(ind.add_stochastic_k).select("ticker", "date", "stoch_k")


def obv_change_table(spark, tables_dir):
    """10-bar relative change of on-balance volume."""
    return _bars(spark, tables_dir).transform(ind.add_obv_change).select("ticker", "date", "obv_change")


def direction_label_table(spark, tables_dir, horizon: int = 1):
    """1 if the close ``horizon`` bars later is higher, else 0."""
    return _bars(spark, tables_dir).transform(ind.add_direction_label, horizon=horizon).select(
        "ticker", "date", "target")


def _recurrences(spark, tables_dir):
    bars = _bars(spark, tables_dir).select("ticker", "date", "high", "low", "close")
    return add_recurrences(bars)


def ema_table(spark, tables_dir):
    """12- and 26-bar exponential moving averages of the close."""
    return _recurrences(spark, tables_dir).select("ticker", "date", "ema_12", "ema_26")


def macd_table(spark, tables_dir):
    """MACD histogram divided by the close."""
    return _recurrences(spark, tables_dir).select("ticker", "date", "macd_signal")


def ema_ratio_table(spark, tables_dir):
    """12-bar over 26-bar EMA of the close, minus one."""
    return _recurrences(spark, tables_dir).select("ticker", "date", "ema_ratio")


def adx_table(spark, tables_dir):
    """Wilder's 14-bar average directional index, scaled to [0, 1]."""
    return _recurrences(spark, tables_dir).select("ticker", "date", "adx_14")


def core_features_table(spark, tables_dir):
    """Inputs, 16 core features and three moving averages per bar, warm-up rows kept."""
    return feat.core_features(_bars(spark, tables_dir))


def core_matrix_table(spark, tables_dir):
    """Complete rows of the core table, projected to the 16 core features."""
    return feat.core_matrix(feat.core_features(_bars(spark, tables_dir)))


def drop_incomplete_table(spark, tables_dir):
    """Rows of the core table with a value in every column."""
    return feat.drop_incomplete(feat.core_features(_bars(spark, tables_dir)))


def adjusted_core_features_table(spark, tables_dir):
    """The core features on closes adjusted for splits and dividends, so that a split is no crash.

    Bars without an adjusted close are left out before any lookback counts them. There is
    no adjusted high or low, so ``range_pct`` comes from the volatility.
    """
    bars = daily_bars(spark, tables_dir).where("adj_close is not null")
    return feat.core_features(bars.select("ticker", "date", F.col("adj_close").alias("close")))


def latest_features_table(spark, tables_dir):
    """Each ticker's latest complete core-feature row."""
    return feat.latest_features(feat.core_features(_bars(spark, tables_dir)))


def compact_features_table(spark, tables_dir):
    """The 10 compact features, complete rows only."""
    return feat.compact_features(_bars(spark, tables_dir))


def enhanced_features_table(spark, tables_dir):
    """The 20 enhanced features per bar, warm-up rows kept."""
    return feat.enhanced_features(_bars(spark, tables_dir))


def labeled_features_table(spark, tables_dir, horizon: int = 1):
    """Enhanced features and next-bar label, rows complete in all 20 features."""
    return feat.labeled_features(_bars(spark, tables_dir), horizon)


def vendor_hourly_features_table(spark, tables_dir):
    """The 20 enhanced features over the vendor's current hourly bars."""
    bars = vendor_interval_bars(read_table(spark, tables_dir, "vendor_bars"), "1h")
    return feat.enhanced_features(bars.select("ticker", "date", "open", "high", "low", "close", "volume"))


def attach_labels_table(spark, tables_dir, labels_before: dt.datetime = dt.datetime(2024, 1, 1)):
    """Enhanced feature rows with the stored label of the same ticker and date, if any.

    The stored labels here are the next-bar labels dated before ``labels_before``.
    Both sides come out of per-ticker passes, so the left join shuffles on its keys.
    """
    bars = _bars(spark, tables_dir)
    features = feat.enhanced_features(bars)
    labels = (
        bars.transform(ind.add_direction_label, horizon=1)
        .where(F.col("date") < ntz_literal(labels_before))
        .select("ticker", "date", "target")
    )
    return features.join(labels, ["ticker", "date"], "left")


def _training_features(spark, tables_dir, before: dt.datetime):
    rows = feat.enhanced_features(_bars(spark, tables_dir)).where(F.col("date") < ntz_literal(before))
    return materialize(rows)


def median_impute_table(spark, tables_dir, before: dt.datetime = dt.datetime(2023, 1, 1)):
    """Exact training medians of the 20 features (training rows dated before ``before``)."""
    return exact_medians(_training_features(spark, tables_dir, before), ENHANCED_FEATURES)


def approx_median_impute_table(spark, tables_dir, before: dt.datetime = dt.datetime(2023, 1, 1)):
    """Approximate training medians (rank error at most 0.0001 n) with exact counts."""
    return approx_medians(_training_features(spark, tables_dir, before), ENHANCED_FEATURES)


def select_features_table(spark, tables_dir):
    """Each recorded model's features at each ticker's latest bar, one row per listed feature.

    Runs whose list names an unknown feature are rejected whole (see
    :func:`rejected_model_runs`). The run table is small and fixed in size, so
    it is broadcast to the per-ticker latest rows, which grow with the tickers.
    """
    runs = read_table(spark, tables_dir, "model_runs")
    report_rejected_runs(rejected_model_runs(spark, tables_dir))
    known = F.array(*[F.lit(f) for f in KNOWN_FEATURES])
    valid = runs.where(F.size(F.array_except(F.col("features"), known)) == 0).select(
        "run_id", F.posexplode("features").alias("position", "feature"))
    latest = feat.latest_rows(all_known_features(_bars(spark, tables_dir)))
    long = latest.select(
        "ticker", "date",
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in KNOWN_FEATURES])).alias("kv"),
    ).select("ticker", "date", "kv.feature", "kv.value")
    return long.join(F.broadcast(valid), "feature").select(
        "run_id", "ticker", "date", F.col("position").cast("int"), "feature", "value")


def all_known_features(bars: DataFrame) -> DataFrame:
    """Every core and enhanced feature per bar (26 distinct), built in one per-ticker pass."""
    from candlewick.plans.requests import series_feature_rows

    return series_feature_rows(bars, "ticker")


def known_features_table(spark, tables_dir):
    """All 26 core and enhanced features per bar, warm-up rows kept."""
    return all_known_features(_bars(spark, tables_dir))


def report_rejected_runs(rejected: DataFrame) -> list[str]:
    """Log each rejected run (the run table is small and fixed in size) and return the lines."""
    import logging

    lines = [
        f"model run {r['run_id']} ({r['model_name']}) rejected: unknown features {', '.join(r['unknown_features'])}"
        for r in rejected.orderBy("run_id").collect()
    ]
    log = logging.getLogger("candlewick.select_features")
    for line in lines:
        log.warning(line)
    return lines


def rejected_model_runs(spark, tables_dir):
    """Model runs whose feature list names a feature no builder makes, with those names."""
    runs = read_table(spark, tables_dir, "model_runs")
    known = F.array(*[F.lit(f) for f in KNOWN_FEATURES])
    unknown = F.array_except(F.col("features"), known)
    return runs.select("run_id", "model_name", unknown.alias("unknown_features")).where(F.size("unknown_features") > 0)


# DuckDB statement over a view named model_runs, listing the names no builder makes.
REJECTED_MODEL_RUNS_SQL = (
    "SELECT run_id, model_name, list_filter(features, lambda x: NOT list_contains(["
    + ", ".join(f"'{f}'" for f in KNOWN_FEATURES)
    + "], x)) AS unknown_features FROM model_runs WHERE len(list_filter(features, lambda x: NOT list_contains(["
    + ", ".join(f"'{f}'" for f in KNOWN_FEATURES)
    + "], x))) > 0"
)
