"""Laws of jobs built from other jobs: labels, preprocessing, projections, vendor features."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candlewick.operators.features import ENHANCED_FEATURES, KNOWN_FEATURES
from candlewick.plans import feature_tables as ft
from candlewick.plans import training_tables as tt
from candlewick.plans.common import train_test


def test_attach_labels_keeps_every_feature_row(spark, sf001):
    got = ft.attach_labels_table(spark, sf001)
    labels = {(r["ticker"], r["date"]): r["target"] for r in ft.direction_label_table(spark, sf001).collect()}
    rows = got.collect()
    assert len(rows) == ft.enhanced_features_table(spark, sf001).count()
    for r in rows:
        want = labels[(r["ticker"], r["date"])] if r["date"] < dt.datetime(2024, 1, 1) else None
        assert r["target"] == want


def test_preprocessing_uses_training_statistics(spark, sf001):
    from candlewick.operators.preprocess import FittedPreprocessing

    train, test = train_test(spark, sf001)
    prep = FittedPreprocessing.fit(train, ENHANCED_FEATURES)
    z = prep.transform(train).agg(*[F.avg(f).alias(f"m_{f}") for f in ENHANCED_FEATURES],
                                  *[F.stddev_pop(f).alias(f"s_{f}") for f in ENHANCED_FEATURES]).first()
    for f in ENHANCED_FEATURES:
        assert z[f"m_{f}"] == pytest.approx(0.0, abs=1e-9)
        assert z[f"s_{f}"] == pytest.approx(1.0, abs=1e-9) or prep.stds[f] == 1.0
    out = tt.preprocess_features_table(spark, sf001)
    assert out.count() == test.count()
    assert out.columns == ["ticker", "date", *ENHANCED_FEATURES, "target"]


def test_recorded_models_project_in_list_order(spark, sf001):
    runs = {r["run_id"]: list(r["features"]) for r in spark.read.parquet(f"{sf001}/model_runs.parquet").collect()}
    got = ft.select_features_table(spark, sf001).collect()
    by_run = {}
    for r in got:
        by_run.setdefault((r["run_id"], r["ticker"]), []).append((r["position"], r["feature"]))
    for (run, _), items in by_run.items():
        assert [f for _, f in sorted(items)] == runs[run]
    rejected = {run for run, names in runs.items() if any(n not in KNOWN_FEATURES for n in names)}
    assert rejected and not rejected & {run for run, _ in by_run}


def test_vendor_hourly_features_cover_every_hourly_bar(spark, sf001):
    from candlewick.plans.bar_tables import vendor_bars_latest_table

    bars = vendor_bars_latest_table(spark, sf001).where((F.col("bar_interval") == "1h") & F.col("close").isNotNull())
    got = ft.vendor_hourly_features_table(spark, sf001)
    assert got.count() == bars.count()
    assert got.columns == ["ticker", "date", *ENHANCED_FEATURES]
