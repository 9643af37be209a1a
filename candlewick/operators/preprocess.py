"""Feature preprocessing fitted on training rows: median imputation, standardisation, class weights.

Statistics are distributed aggregates; only a few numbers per feature reach
the driver, where they become literal constants of a SQL transform, so the
same arithmetic applies to training, test and future rows and survives model
persistence.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _number(feature: str) -> Column:
    """The column as a double, NULL where it is not a number."""
    value = F.col(feature).cast("double")
    return F.when(~F.isnan(value), value)


@dataclass
class _MiddleSearch:
    """Where one column's middle values can still lie: among the ``size`` values between ``low`` and ``high``.

    ``ranks`` are the places of the values sought among these, from 0.
    """

    low: float | None
    high: float | None
    size: int
    ranks: list[int]
    found: list[float]

    def candidates(self, value: Column) -> Column:
        inside = F.lit(True)
        if self.low is not None:
            inside = inside & (value > self.low)
        if self.high is not None:
            inside = inside & (value < self.high)
        return F.when(inside, value)

    def narrow(self, edges: list[float], below: list[int], equal: list[int]) -> None:
        """Use how many candidates lie below each edge, and how many equal it."""
        low, high, start, stop = self.low, self.high, 0, self.size
        left = []
        for rank in self.ranks:
            for edge, n_below, n_equal in zip(edges, below, equal):
                if rank < n_below:
                    high, stop = edge, n_below
                    left.append(rank)
                    break
                if rank < n_below + n_equal:
                    self.found.append(edge)
                    break
                low, start = edge, n_below + n_equal
            else:
                left.append(rank)
        self.low, self.high, self.size = low, high, stop - start
        self.ranks = [rank - start for rank in left]


def exact_medians(df: DataFrame, features: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Exact median of each column's non-NULL values (mean of the middle two for an even count).

    A quantile sketch names two values close around the middle, and a count of what
    lies below and at them tells exactly on which side the middle is. The search goes on
    between the two until it has the middle values themselves. Each step leaves about
    one value in ``accuracy / 4``, however many of them are equal, so two passes suffice
    for small columns and a few more for the largest. Only counts and edges reach the
    driver.

    Returns ``feature, median, count``; the median is NULL without values.
    """
    margin = 2 / accuracy

    def edges_around(value: Column, low: float, high: float) -> Column:
        return F.percentile_approx(value, [max(0.0, low - margin), min(1.0, high + margin)], accuracy)

    first = df.agg(*[
        F.struct(F.count(_number(f)).alias("n"), edges_around(_number(f), 0.5, 0.5).alias("edges")).alias(f)
        for f in features
    ]).first()
    searches = {
        f: _MiddleSearch(None, None, n, sorted({(n - 1) // 2, n // 2}), []) for f in features if (n := first[f]["n"])
    }
    edges = {f: first[f]["edges"] for f in searches}
    while edges:
        counts = df.agg(*[
            F.array(*[
                F.count_if(test)
                for edge in edges[f]
                for value in [searches[f].candidates(_number(f))]
                for test in (value < edge, value == edge)
            ]).alias(f)
            for f in edges
        ]).first()
        for f in edges:
            searches[f].narrow(edges[f], counts[f][::2], counts[f][1::2])
        open_ = {f: s for f, s in searches.items() if s.ranks}
        edges = df.agg(*[
            edges_around(s.candidates(_number(f)), (s.ranks[0] + 0.5) / s.size, (s.ranks[-1] + 0.5) / s.size).alias(f)
            for f, s in open_.items()
        ]).first().asDict() if open_ else {}
    medians = {f: sum(s.found) / len(s.found) for f, s in searches.items()}
    return df.sparkSession.createDataFrame(
        [(f, medians.get(f), first[f]["n"]) for f in features], "feature string, median double, count bigint"
    )


def approx_medians(df: DataFrame, features: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate medians with rank error at most ``n / accuracy``, plus exact counts.

    One pass of mergeable quantile sketches (``percentile_approx``); the
    default accuracy bounds the rank error by 0.0001 n. A feature without
    values has a NULL median and count 0.
    """
    sketches = [
        F.struct(
            F.lit(f).alias("feature"),
            F.percentile_approx(_number(f), 0.5, accuracy).alias("median"),
            F.count(_number(f)).alias("count"),
        )
        for f in features
    ]
    return df.agg(F.array(*sketches).alias("rows")).select(F.inline("rows"))


def standardize_stats(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``feature, mean, std``: mean and population standard deviation; a deviation of 0 is 1."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    row = df.agg(*aggs)
    rows = [
        F.struct(F.lit(f).alias("feature"), F.col(f"m_{f}").alias("mean"),
                 F.when(F.col(f"s_{f}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{f}")).alias("std"))
        for f in features
    ]
    return row.select(F.inline(F.array(*rows)))


def class_weights(df: DataFrame, label: str = "target") -> DataFrame:
    """``target, row_count, weight`` with ``weight = n / (classes * n_c)``, so classes weigh equally."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("row_count"))
    w = Window.partitionBy()
    return counts.select(
        label,
        "row_count",
        (F.sum("row_count").over(w) / (F.count(F.lit(1)).over(w) * F.col("row_count"))).cast("double").alias("weight"),
    )


def _lit(x: float) -> str:
    """A SQL double literal that reproduces the Python float exactly."""
    if x is None or not math.isfinite(x):
        raise ValueError(f"not a finite statistic: {x}")
    return f"CAST('{x!r}' AS DOUBLE)"


class FittedPreprocessing:
    """Training medians, means and deviations of a list of features."""

    def __init__(self, features: Sequence[str], medians: dict, means: dict, stds: dict):
        self.features = list(features)
        self.medians, self.means, self.stds = medians, means, stds

    @classmethod
    def fit(cls, train: DataFrame, features: Sequence[str]) -> "FittedPreprocessing":
        med = {r["feature"]: r["median"] for r in exact_medians(train, features).collect()}
        med = {f: (0.0 if v is None else v) for f, v in med.items()}
        imputed = train.select(*[F.coalesce(F.col(f), F.lit(med[f])).alias(f) for f in features])
        st = {r["feature"]: r for r in standardize_stats(imputed, features).collect()}
        means = {f: (st[f]["mean"] if st[f]["mean"] is not None else 0.0) for f in features}
        stds = {f: (st[f]["std"] if st[f]["std"] is not None else 1.0) for f in features}
        return cls(features, med, means, stds)

    def only(self, features: Sequence[str]) -> "FittedPreprocessing":
        """The same statistics for some of the features."""
        return FittedPreprocessing(features, self.medians, self.means, self.stds)

    def expressions(self, prefix: str = ""):
        """Column expressions ``(coalesce(x, median) - mean) / std`` named ``prefix + feature``."""
        return [
            ((F.coalesce(F.col(f), F.lit(self.medians[f])) - F.lit(self.means[f])) / F.lit(self.stds[f])).alias(
                prefix + f
            )
            for f in self.features
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature by its transformed value, keeping other columns."""
        return df.withColumns({f: e for f, e in zip(self.features, self.expressions())})

    def stage(self, prefix: str = "z_") -> SQLTransformer:
        """The same arithmetic as a persistable pipeline stage adding ``prefix + feature`` columns."""
        parts = [
            f"(coalesce(`{f}`, {_lit(self.medians[f])}) - {_lit(self.means[f])}) / {_lit(self.stds[f])} AS `{prefix}{f}`"
            for f in self.features
        ]
        return SQLTransformer(statement="SELECT *, " + ", ".join(parts) + " FROM __THIS__")
