"""How far the recent values of features have moved away from their history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


_PLACES = ("old_below", "new_below", "old_all", "new_all")


def _share(side: str, inside: Column) -> Column:
    """The share of a side's values that are in smaller buckets or among ``inside`` values of this one."""
    return (inside + F.col(f"{side}_below")) / F.nullif(f"{side}_all", F.lit(0))


def bucket_ends(totals: DataFrame) -> DataFrame:
    """What the counts of ordered buckets tell about the differences between the shares.

    ``end_gap`` is a feature's largest difference at the end of any bucket, and ``bound``
    the most that a difference inside this bucket can be, as both shares only rise.
    """
    smaller = Window.partitionBy("feature").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    placed = totals.select(
        "*",
        *[F.coalesce(F.sum(c).over(smaller), F.lit(0)).alias(f"{c}_below") for c in ("old", "new")],
        *[F.sum(c).over(whole).alias(f"{c}_all") for c in ("old", "new", "old_sum", "new_sum")],
    )
    start = {c: _share(c, F.lit(0)) for c in ("old", "new")}
    end = {c: _share(c, F.col(c)) for c in ("old", "new")}
    return placed.select(
        "*",
        F.max(F.abs(end["old"] - end["new"])).over(whole).alias("end_gap"),
        F.greatest(end["old"] - start["new"], end["new"] - start["old"]).alias("bound"),
    )


def distribution_distances(rows: DataFrame, features: Sequence[str], recent: Column, buckets: int = 256) -> DataFrame:
    """``feature, history_count, recent_count, history_mean, recent_mean, distance`` of each feature.

    ``distance`` is the largest difference between the shares of history and of recent
    values that are at most ``v``, over all values ``v``. Values are cut into ordered
    buckets by approximate quantiles. Counts of the buckets give the exact difference at
    each bucket's end and a bound inside it; only in buckets whose bound exceeds all the
    differences known are single values counted. NULLs don't count. Without values on a
    side, its mean and the distance are NULL.
    """
    quantiles = [i / buckets for i in range(1, buckets)]
    edges = rows.agg(*[F.percentile_approx(f, quantiles).alias(f) for f in features]).first()
    splits = [[float("-inf"), *sorted(set(edges[f] or [0.0])), float("inf")] for f in features]
    cut = Bucketizer(
        splitsArray=splits, inputCols=list(features), outputCols=[f"_b_{f}" for f in features], handleInvalid="keep"
    ).transform(rows.withColumn("_recent", recent))
    value = F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"_b_{f}").alias("bucket"), F.col(f).alias("value")) for f in features
    ]))
    values = cut.select("_recent", value).where("value is not null")
    counts = [F.count_if(~F.col("_recent")).alias("old"), F.count_if("_recent").alias("new")]
    totals = values.groupBy("feature", "bucket").agg(
        *counts,
        F.sum(F.when(~F.col("_recent"), F.col("value"))).alias("old_sum"),
        F.sum(F.when(F.col("_recent"), F.col("value"))).alias("new_sum"),
    )
    ends = bucket_ends(totals)
    # one row per feature and bucket
    ends = rows.sparkSession.createDataFrame(ends.collect(), ends.schema)
    undecided = F.broadcast(ends.where("bound > end_gap").select("feature", "bucket", *_PLACES))
    up_to = Window.partitionBy("feature", "bucket").orderBy("value")
    inside = (
        values.join(undecided, ["feature", "bucket"])
        .groupBy("feature", "bucket", "value", *_PLACES)
        .agg(*counts)
        .select("feature", F.abs(_share("old", F.sum("old").over(up_to)) - _share("new", F.sum("new").over(up_to))).alias("gap"))
        .groupBy("feature")
        .agg(F.max("gap").alias("gap"))
    )
    sums = ["old_all", "new_all", "old_sum_all", "new_sum_all", "end_gap"]
    every = rows.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    found = ends.groupBy("feature").agg(*[F.first(c).alias(c) for c in sums])
    return every.join(found, "feature", "left").join(inside, "feature", "left").select(
        "feature",
        F.coalesce("old_all", F.lit(0)).alias("history_count"),
        F.coalesce("new_all", F.lit(0)).alias("recent_count"),
        (F.col("old_sum_all") / F.nullif("old_all", F.lit(0))).alias("history_mean"),
        (F.col("new_sum_all") / F.nullif("new_all", F.lit(0))).alias("recent_mean"),
        F.greatest("end_gap", "gap").alias("distance"),
    )
