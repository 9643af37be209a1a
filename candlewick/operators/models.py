"""Direction classifiers on Spark ML: fitting, scoring, cross-validation, tuning, comparison.

Every candidate is a ``PipelineModel`` of three stages: the fitted
preprocessing (a SQL transform holding training medians, means and
deviations), a ``VectorAssembler`` and the learner. Statistics, class weights
and the learner all come from the rows being fitted, so refitting per fold
never lets validation rows leak in. The driver only sequences fits; each fit
is a distributed Spark ML job.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.operators.datasets import expanding_folds
from candlewick.operators.features import ENHANCED_FEATURES
from candlewick.operators.metrics import binary_metrics, roc_auc
from candlewick.operators.preprocess import FittedPreprocessing

SEED = 42


@dataclass(frozen=True)
class LearnerSpec:
    """A named learner configuration.

    ``kind`` is "logistic", "forest" or "boosted"; or any Spark ML ``estimator`` is
    given, which is then fitted to the same preprocessed features.
    """

    name: str
    kind: str = "other"
    params: dict = field(default_factory=dict)
    balanced: bool = False
    estimator: Estimator | None = None


# The five candidates of a training run, in the order they are compared.
LOGISTIC = LearnerSpec("logistic", "logistic", {"maxIter": 1000}, balanced=True)
FOREST = LearnerSpec(
    "forest", "forest",
    {"numTrees": 200, "maxDepth": 10, "minInstancesPerNode": 5, "featureSubsetStrategy": "sqrt"},
    balanced=True,
)
BOOSTED = LearnerSpec("boosted", "boosted", {"maxIter": 100, "maxDepth": 5, "stepSize": 0.1})
BOOSTED_LONG = LearnerSpec("boosted_long", "boosted", {"maxIter": 200, "maxDepth": 6, "stepSize": 0.1})
BOOSTED_DEEP = LearnerSpec("boosted_deep", "boosted", {"maxIter": 200, "maxDepth": 8, "stepSize": 0.1})
CANDIDATES = (LOGISTIC, FOREST, BOOSTED, BOOSTED_LONG, BOOSTED_DEEP)
LEARNERS = {s.name: s for s in CANDIDATES}


def _estimator(spec: LearnerSpec, n_weight: float):
    common = {"featuresCol": "features", "labelCol": "target"}
    if spec.estimator is not None:
        weight = {"weightCol": "weight"} if spec.balanced else {}
        own = spec.estimator
        return own.copy({own.getParam(name): value for name, value in {**common, **weight}.items()})
    if spec.kind == "logistic":
        # Summed weighted log loss plus half the squared coefficient norm is
        # Spark's mean loss plus regParam/2 * norm^2 with regParam = 1 / total weight.
        return LogisticRegression(
            **common, weightCol="weight", regParam=1.0 / max(n_weight, 1.0), elasticNetParam=0.0,
            standardization=False, fitIntercept=True, **spec.params,
        )
    if spec.kind == "forest":
        return RandomForestClassifier(**common, weightCol="weight", seed=SEED, **spec.params)
    if spec.kind == "boosted":
        kw = dict(spec.params)
        if spec.balanced:
            kw["weightCol"] = "weight"
        return GBTClassifier(**common, lossType="logistic", seed=SEED, **kw)
    raise ValueError(f"unknown learner kind {spec.kind}")


def with_class_weight(df: DataFrame, label: str = "target") -> tuple[DataFrame, float]:
    """Add ``weight = n / (2 n_c)`` computed over ``df``; return it with the total weight."""
    counts = {r[label]: r["c"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("c")).collect()}
    n = sum(counts.values())
    k = len(counts)
    expr = F.lit(1.0)
    for c, nc in counts.items():
        expr = F.when(F.col(label) == c, F.lit(n / (k * nc))).otherwise(expr)
    return df.withColumn("weight", expr), float(n)


@dataclass(frozen=True)
class PreparedRows:
    """Training rows with class weights, and the preprocessing fitted to them; any learner can be fitted on it."""

    rows: DataFrame
    total_weight: float
    preprocessing: FittedPreprocessing


def prepare_rows(train: DataFrame, features: Sequence[str] = ENHANCED_FEATURES) -> PreparedRows:
    """Compute what every learner needs of ``train``, once."""
    weighted, total = with_class_weight(train)
    return PreparedRows(weighted, total, FittedPreprocessing.fit(train, features))


def fit_prepared(train: PreparedRows, spec: LearnerSpec) -> PipelineModel:
    """Fit a learner on prepared rows; returns the pipeline of preprocessing and learner.

    In every step of a fit, each partition sends its own statistics of all tree nodes. So the
    rows go into two partitions a core at most, however many they came in.
    """
    rows = train.rows.coalesce(2 * train.rows.sparkSession.sparkContext.defaultParallelism)
    features = train.preprocessing.features
    stages = [
        train.preprocessing.stage("z_"),
        VectorAssembler(inputCols=[f"z_{f}" for f in features], outputCol="features", handleInvalid="keep"),
        _estimator(spec, train.total_weight),
    ]
    return Pipeline(stages=stages).fit(rows)


def fit_model(train: DataFrame, spec: LearnerSpec, features: Sequence[str] = ENHANCED_FEATURES) -> PipelineModel:
    """Fit preprocessing and learner on ``train``; returns the fitted pipeline."""
    return fit_prepared(prepare_rows(train, features), spec)


def up_columns(scored: DataFrame) -> dict[str, Column]:
    """``direction`` and ``prob_up`` of rows that a fitted pipeline has transformed.

    A model that saw one class only has a single probability; it is used as is. A
    model without probabilities is read by its decision value: UP above 0, with
    ``min(1, |value|)`` in place of a probability; one without either has none.
    """
    up = F.col("prediction") == 1
    if "probability" in scored.columns:
        values = vector_to_array(F.col("probability"))
        chance = F.when(F.size(values) > 1, values[1]).otherwise(values[0])
    elif "rawPrediction" in scored.columns:
        decision = vector_to_array(F.col("rawPrediction"))[1]
        up, chance = decision > 0, F.least(F.lit(1.0), F.abs(decision))
    else:
        chance = F.lit(None).cast("double")
    return {"direction": F.when(up, "UP").otherwise("DOWN"), "prob_up": chance}


def score(model: PipelineModel, rows: DataFrame, keys: Sequence[str] = ("ticker", "date")) -> DataFrame:
    """``keys, target, prediction, prob_up``; see :func:`up_columns` for ``prob_up``."""
    out = model.transform(rows)
    cols = [*keys]
    if "target" in rows.columns:
        cols.append("target")
    return out.select(
        *cols, F.col("prediction").cast("int").alias("prediction"), up_columns(out)["prob_up"].alias("prob_up")
    )


def gives_probabilities(model: PipelineModel) -> bool:
    """Whether the learner of a fitted pipeline predicts probabilities, and not only classes."""
    return model.stages[-1].hasParam("probabilityCol")


def evaluate(scored: DataFrame, ranked: bool = True) -> dict:
    """Accuracy, precision, recall, F1 and ROC AUC of scored rows, as numbers on the driver.

    Without probabilities (``ranked`` is False) rows can't be ranked, and the AUC is 0.5.
    """
    scored = scored.select("target", "prediction", "prob_up").persist()
    try:
        m = binary_metrics(scored).first()
        auc = roc_auc(scored).first()["roc_auc"] if ranked else 0.5
    finally:
        scored.unpersist()
    return {
        "n": m["n"], "accuracy": m["accuracy"], "precision": m["precision"],
        "recall": m["recall"], "f1": m["f1"], "roc_auc": auc,
    }


@dataclass(frozen=True)
class Fold:
    """One fold of a time-series cross-validation, its training rows prepared."""

    number: int
    train: PreparedRows
    validate: DataFrame


def prepare_folds(train: DataFrame, k: int = 5, features: Sequence[str] = ENHANCED_FEATURES) -> list[Fold]:
    """The expanding folds of ``train`` (numbered by ``position`` from 0), for any number of learners."""
    folds = expanding_folds(train, k)

    def part(fold: int, role: str) -> DataFrame:
        return folds.where((F.col("fold") == fold) & (F.col("role") == role)).drop("fold", "role")

    return [Fold(f, prepare_rows(part(f, "train"), features), part(f, "validate")) for f in range(k)]


def cross_validate(folds: Sequence[Fold], spec: LearnerSpec, parallelism: int = 1) -> list[dict]:
    """Refit on each fold and score its validation rows.

    Returns one dict per fold with ``fold, train_rows, validate_rows,
    accuracy, f1, roc_auc``. Folds can be fitted concurrently
    (``parallelism``); each fit is still a distributed job.
    """
    def run(fold: Fold) -> dict:
        model = fit_prepared(fold.train, spec)
        m = evaluate(score(model, fold.validate), gives_probabilities(model))
        return {
            "fold": fold.number, "train_rows": int(fold.train.total_weight), "validate_rows": m["n"],
            "accuracy": m["accuracy"], "f1": m["f1"], "roc_auc": m["roc_auc"],
        }

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(run, folds))


def mean_scores(folds: list[dict]) -> dict:
    """Unweighted means of the fold scores (NULL AUCs skipped)."""
    out = {}
    for key in ("accuracy", "f1", "roc_auc"):
        vals = [r[key] for r in folds if r[key] is not None]
        out[key] = sum(vals) / len(vals) if vals else None
    return out


# Ranges of the random search, in the order each trial draws them.
TRIAL_RANGES = {
    "trees": (100, 500),
    "depth": (3, 10),
    "learning_rate": (0.01, 0.3),
    "row_fraction": (0.6, 1.0),
    "feature_fraction": (0.6, 1.0),
    "min_child_weight": (1, 10),
    "min_gain": (0.0, 5.0),
}

# Spark's minimum information gain is per-row impurity decrease; the drawn
# split-gain (0-5) is rescaled into 0-0.01 of those units.
GAIN_SCALE = 0.002


def draw_trials(trials: int, seed: int = SEED) -> list[dict]:
    """Seeded random draws of the search space; the same seed repeats them."""
    rng = np.random.RandomState(seed)
    out = []
    for t in range(1, trials + 1):
        lr_lo, lr_hi = TRIAL_RANGES["learning_rate"]
        out.append({
            "trial": t,
            "trees": int(rng.randint(TRIAL_RANGES["trees"][0], TRIAL_RANGES["trees"][1] + 1)),
            "depth": int(rng.randint(TRIAL_RANGES["depth"][0], TRIAL_RANGES["depth"][1] + 1)),
            "learning_rate": float(math.exp(rng.uniform(math.log(lr_lo), math.log(lr_hi)))),
            "row_fraction": float(rng.uniform(*TRIAL_RANGES["row_fraction"])),
            "feature_fraction": float(rng.uniform(*TRIAL_RANGES["feature_fraction"])),
            "min_child_weight": int(rng.randint(TRIAL_RANGES["min_child_weight"][0], TRIAL_RANGES["min_child_weight"][1] + 1)),
            "min_gain": float(rng.uniform(*TRIAL_RANGES["min_gain"])),
        })
    return out


def trial_spec(trial: dict) -> LearnerSpec:
    """The boosted-tree learner of one trial."""
    return LearnerSpec(
        f"tuned_{trial['trial']}", "boosted",
        {
            "maxIter": trial["trees"],
            "maxDepth": trial["depth"],
            "stepSize": trial["learning_rate"],
            "subsamplingRate": trial["row_fraction"],
            "featureSubsetStrategy": repr(round(trial["feature_fraction"], 6)),
            "minInstancesPerNode": trial["min_child_weight"],
            "minInfoGain": trial["min_gain"] * GAIN_SCALE,
        },
    )


def tune_boosted(
    train: DataFrame,
    trials: int = 50,
    k: int = 3,
    seed: int = SEED,
    features: Sequence[str] = ENHANCED_FEATURES,
    parallelism: int = 1,
) -> list[dict]:
    """Score each drawn trial by the mean F1 of ``k``-fold time-series cross-validation."""
    folds = prepare_folds(train, k, features)

    def run(trial: dict) -> dict:
        return {**trial, "cv_f1": mean_scores(cross_validate(folds, trial_spec(trial)))["f1"]}

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(run, draw_trials(trials, seed)))


def halving_search(
    train: DataFrame,
    draws: Sequence[dict],
    k: int = 3,
    first_trees: int = 5,
    finalists: int = 2,
    features: Sequence[str] = ENHANCED_FEATURES,
    parallelism: int = 8,
) -> list[dict]:
    """Find good settings among ``draws`` without fitting all of them in full.

    All trials start with ``first_trees`` trees on the first fold. The half with the
    higher F1 goes on with twice the trees, and so on until ``finalists`` are left. Only
    these get all of their trees and a score from all ``k`` folds, ``cv_f1``. Every trial
    comes back, with ``tried_trees`` and ``tried_f1`` of its last round on the first fold
    (none if there was no round); ``cv_f1`` is None for those that went out.
    """
    folds = prepare_folds(train, k, features)
    results = [{**draw, "tried_trees": None, "tried_f1": None, "cv_f1": None} for draw in draws]

    def attempt(trial: dict, trees: int) -> None:
        trees = min(trees, trial["trees"])
        model = fit_prepared(folds[0].train, trial_spec({**trial, "trees": trees}))
        trial.update(tried_trees=trees, tried_f1=binary_metrics(score(model, folds[0].validate)).first()["f1"])

    def finish(trial: dict) -> None:
        trial["cv_f1"] = mean_scores(cross_validate(folds, trial_spec(trial), k))["f1"]

    left, trees = results, first_trees
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        while len(left) > finalists:
            list(pool.map(attempt, left, repeat(trees)))
            left = sorted(left, key=lambda t: (-t["tried_f1"], t["trial"]))[: max(finalists, len(left) // 2)]
            trees *= 2
        list(pool.map(finish, left))
    return results


def best_trial(results: list[dict]) -> dict:
    """Highest ``cv_f1``, the earliest trial on ties."""
    return max(results, key=lambda r: ((r["cv_f1"] if r["cv_f1"] is not None else -1.0), -r["trial"]))
