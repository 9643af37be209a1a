"""Choosing between learners, on made-up rows whose label follows one feature."""

import datetime as dt
import random

import pytest

from candlewick.operators import models as mdl
from candlewick.operators.features import ENHANCED_FEATURES


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(21)
    data = []
    for i in range(400):
        values = [rnd.gauss(0, 1) for _ in ENHANCED_FEATURES]
        data.append(("T", dt.datetime(2000, 1, 1) + dt.timedelta(days=i), *values, int(values[0] > 0), i))
    schema = ", ".join(f"{f} double" for f in ENHANCED_FEATURES)
    df = spark.createDataFrame(data, f"ticker string, date timestamp_ntz, {schema}, target int, position long")
    return df.where("position < 300").coalesce(1), df.where("position >= 300").coalesce(1)


def stump(name, trees=1):
    return mdl.LearnerSpec(name, "boosted", {"maxIter": trees, "maxDepth": 1})


def test_folds_grow_and_are_scored_apart(rows):
    folds = mdl.cross_validate(mdl.prepare_folds(rows[0], 2), stump("stump"))
    assert [(f["fold"], f["train_rows"], f["validate_rows"]) for f in folds] == [(0, 100, 100), (1, 200, 100)]


def test_search_draws_repeat_and_stay_in_their_ranges():
    draws = mdl.draw_trials(50)
    assert draws == mdl.draw_trials(50) and draws != mdl.draw_trials(50, seed=1)
    for name, (low, high) in mdl.TRIAL_RANGES.items():
        assert all(low <= d[name] <= high for d in draws)
    assert mdl.best_trial([{"trial": 1, "cv_f1": 0.5}, {"trial": 2, "cv_f1": 0.5}])["trial"] == 1


def test_halving_keeps_the_setting_that_learns(rows):
    def draw(trial, min_gain):
        return {"trial": trial, "trees": 4, "depth": 1, "learning_rate": 0.3, "row_fraction": 1.0,
                "feature_fraction": 1.0, "min_child_weight": 1, "min_gain": min_gain}

    # no split gains as much as 100, so all but the third trial predict the same class for every row
    draws = [draw(t, 0.0 if t == 3 else 100 / mdl.GAIN_SCALE) for t in range(1, 6)]
    results = mdl.halving_search(rows[0], draws, k=2, first_trees=1, finalists=1)
    assert [r["trial"] for r in results] == [1, 2, 3, 4, 5]
    assert mdl.best_trial(results)["trial"] == 3
    assert [r["cv_f1"] is not None for r in results] == [False, False, True, False, False]
    assert sorted(r["tried_trees"] for r in results) == [1, 1, 1, 2, 2]


def test_fit_takes_no_more_partitions_than_the_cores_need(spark, rows, monkeypatch):
    taken = []
    fit = mdl.Pipeline.fit
    monkeypatch.setattr(mdl.Pipeline, "fit", lambda self, df: taken.append(df.rdd.getNumPartitions()) or fit(self, df))
    cores = spark.sparkContext.defaultParallelism
    mdl.fit_model(rows[0].repartition(5 * cores), stump("stump"))
    mdl.fit_model(rows[0], stump("stump"))
    assert taken == [2 * cores, 1]
