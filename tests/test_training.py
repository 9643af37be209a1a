"""Splits, folds, fitted statistics and metrics on small made-up rows with known answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candlewick.operators import datasets as ds
from candlewick.operators import preprocess as pre


def positions(spark, n, tickers=("A",)):
    rows = []
    per = n // len(tickers)
    for t in tickers:
        for i in range(per):
            rows.append((t, dt.datetime(2020, 1, 1) + dt.timedelta(days=i), i, per))
    return spark.createDataFrame(rows, "ticker string, date timestamp_ntz, seq long, ticker_rows long")


def test_holdout_counts(spark):
    rows = positions(spark, 2470, tickers=("B", "A"))
    split = ds.holdout_split(rows, 0.2)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 1976, "test": 494}
    first_test = split.where("split = 'test'").agg(F.min("position")).first()[0]
    assert first_test == 1976
    # Ticker A comes first in the stacked order.
    assert split.where("ticker = 'A'").agg(F.max("position")).first()[0] == 1234


def test_key_offsets_many_buckets(spark):
    counts = spark.createDataFrame([(f"T{i:03d}", i % 7 + 1) for i in range(300)], "ticker string, n long")
    got = {r["ticker"]: r["offset"] for r in ds.key_offsets(counts, "ticker", "n", bucket_chars=3).collect()}
    running, want = 0, {}
    for i in range(300):
        want[f"T{i:03d}"] = running
        running += i % 7 + 1
    assert got == want


def test_expanding_folds_example(spark):
    rows = spark.createDataFrame([(i,) for i in range(14)], "position long")
    folds = ds.expanding_folds(rows, 3)
    val = {}
    for r in folds.where("role = 'validate'").collect():
        val.setdefault(r["fold"], []).append(r["position"])
    assert {k: sorted(v) for k, v in val.items()} == {0: [5, 6, 7], 1: [8, 9, 10], 2: [11, 12, 13]}
    for r in folds.where("role = 'train'").collect():
        assert r["position"] < 5 + 3 * r["fold"]


def test_medians_exact_and_standardize(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, None), (3.0, 5.0), (10.0, 7.0)], "x double, y double")
    med = {r["feature"]: (r["median"], r["count"]) for r in pre.exact_medians(df, ["x", "y"]).collect()}
    assert med == {"x": (2.5, 4), "y": (5.0, 3)}
    st = {r["feature"]: r for r in pre.standardize_stats(df, ["x"]).collect()}
    assert st["x"]["mean"] == pytest.approx(4.0)
    assert st["x"]["std"] == pytest.approx(3.535534, abs=1e-6)


def test_medians_narrowing_rounds(spark):
    import random

    rnd = random.Random(3)
    values = [rnd.gauss(0, 1) for _ in range(5001)] + [7.0] * 1000
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = pre.exact_medians(df, ["x"], accuracy=20).first()
    s = sorted(values)
    assert got["median"] == s[len(s) // 2]


def test_medians_with_ties_even_counts_and_no_values(spark):
    import random
    import statistics

    rnd = random.Random(4)
    columns = {
        "edge": [1.0] * 2000 + [2.0] * 2000,
        "ties": [float(rnd.randint(0, 3)) for _ in range(4000)],
        "pair": [rnd.gauss(0, 1) for _ in range(3999)] + [None],
        "one": [5.0] + [None] * 3999,
        "none": [float("nan")] * 4000,
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns))
    for accuracy in (20, 10_000):
        got = {r["feature"]: (r["median"], r["count"]) for r in pre.exact_medians(df, list(columns), accuracy).collect()}
        assert got.pop("none") == (None, 0)
        for name, (median, count) in got.items():
            values = [v for v in columns[name] if v is not None]
            assert (median, count) == (statistics.median(values), len(values)), (name, accuracy)


def test_class_weights_sum_to_n(spark):
    df = spark.createDataFrame([(1,)] * 3 + [(0,)] * 7, "target int")
    w = {r["target"]: (r["row_count"], r["weight"]) for r in pre.class_weights(df).collect()}
    assert w[1][1] == pytest.approx(10 / 6) and w[0][1] == pytest.approx(10 / 14)
    assert sum(c * x for c, x in w.values()) == pytest.approx(10)


def test_split_by_time_keeps_dates_apart(spark):
    rows = []
    for d in range(30):
        for t in ("A", "B", "C")[: 1 + d % 3]:
            rows.append((t, dt.datetime(2020, 1, 1) + dt.timedelta(days=d)))
    df = spark.createDataFrame(rows, "ticker string, date timestamp_ntz")
    split = ds.holdout_split_by_time(df, 0.2).collect()
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    cut = int(len(rows) * 0.8)
    boundary = ordered[cut][1]
    for r in split:
        assert r["split"] == ("train" if r["date"] < boundary else "test")


def test_approximate_median_of_a_feature_without_values(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, float("nan")), (2.0, None)], "a double, b double")
    assert [tuple(r) for r in pre.approx_medians(df, ["a", "b"]).collect()] == [("a", 2.0, 3), ("b", None, 0)]


def test_averages_of_an_infinite_close_are_null(spark):
    from candlewick.operators.indicators import add_sma_slope

    rows = [("T", i, float("inf") if i == 25 else 10.0 + i) for i in range(60)]
    df = add_sma_slope(spark.createDataFrame(rows, "ticker string, date int, close double"), (20,))
    values = [(r.sma20, r.slope_sma20) for r in df.collect()]
    assert not any(v is not None and v in (float("inf"), float("-inf")) for pair in values for v in pair)
