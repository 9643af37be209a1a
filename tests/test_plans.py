"""Whole-table laws on the real tables: exact positions, one exchange, model output ranges."""

import math

from pyspark.sql import functions as F

from candlewick.operators import models as mdl
from candlewick.plans import feature_tables as ft
from candlewick.plans.common import split_table, train_test


def test_positions_are_exact(spark, sf01):
    s = split_table(spark, sf01)
    n = s.count()
    agg = s.agg(F.min("position"), F.max("position"), F.countDistinct("position")).first()
    assert (agg[0], agg[1], agg[2]) == (0, n - 1, n)
    cut = math.floor(n * 0.8)
    assert s.where("split = 'train'").count() == cut
    # Ticker after ticker, each in date order.
    rows = s.orderBy("position").select("ticker", "date").collect()
    assert rows == sorted(rows, key=lambda r: (r["ticker"], r["date"]))


def test_feature_table_plans_one_exchange_per_key(spark, sf01):
    """Bars de-duplicate on (ticker, date); windows and the Python pass share one exchange on ticker."""
    import re

    plan = ft.enhanced_features_table(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"hashpartitioning\(([^)]*?), \d+\)", plan)
    assert len(keys) == 2, keys
    assert sorted(k.split("#")[0] + ("+date" if "date" in k else "") for k in keys) == ["ticker", "ticker+date"]
    assert plan.count("FlatMapGroupsInPandas") == 1


def test_logistic_scores_follow_laws(spark, sf001):
    train, test = train_test(spark, sf001)
    scored = mdl.score(mdl.fit_model(train, mdl.LOGISTIC), test)
    bad = scored.where((F.col("prob_up") < 0) | (F.col("prob_up") > 1)
                       | ((F.col("prob_up") > 0.5) != (F.col("prediction") == 1)))
    assert scored.count() == test.count() and bad.count() == 0


def test_results_do_not_depend_on_session_time_zone(spark, sf01):
    from candlewick.plans import bar_tables as bt
    from candlewick.plans import training_tables as tt

    def run():
        return (
            sorted(bt.resample_trades_to_bars_table(spark, sf01).select("ticker", "date", "open").collect()),
            bt.vendor_bars_as_of_table(spark, sf01).count(),
            sorted(tt.holdout_split_by_time_table(spark, sf01).select("ticker", "date", "split").collect()),
        )

    base = run()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        shifted = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == shifted


def test_approximate_counts_within_five_percent(spark, sf01):
    from candlewick.plans import bar_tables as bt

    est = bt.approx_ticker_counts_table(spark, sf01).first()
    raw = spark.read.parquet(f"{sf01}/trades.parquet")
    exact = raw.agg(F.countDistinct("ticker"), F.countDistinct("trade_id"), F.count("*")).first()
    assert abs(est["tickers_est"] - exact[0]) <= 0.05 * exact[0]
    assert abs(est["trades_est"] - exact[1]) <= 0.05 * exact[1]
    assert est["rows"] == exact[2]


def test_approximate_medians_within_rank_bound(spark, sf01):
    import datetime as dt

    from candlewick.operators.features import ENHANCED_FEATURES
    from candlewick.plans import feature_tables as ft

    approx = {r["feature"]: r for r in ft.approx_median_impute_table(spark, sf01).collect()}
    rows = ft.enhanced_features_table(spark, sf01).where(F.col("date") < dt.datetime(2023, 1, 1)).toPandas()
    for f in ENHANCED_FEATURES:
        values = sorted(rows[f].dropna())
        n = len(values)
        assert approx[f]["count"] == n
        lo = values[max(1, min(n, math.floor(0.499 * n))) - 1]
        hi = values[max(1, min(n, math.ceil(0.501 * n))) - 1]
        assert lo <= approx[f]["median"] <= hi, f
