"""Labelled training sets and their ordered splits.

The training set stacks every usable ticker's complete, labelled bars. Splits
and cross-validation folds cut it by *position* in a global order, which
Spark has no cheap primitive for: an unpartitioned ``row_number`` would send
every row to one task. Instead, positions are ``offset(key) + rank within
key``: the rank comes from the per-ticker pass, and the offsets are a prefix
sum over the small per-key count table, computed in buckets so that no step
handles the whole key table in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import ntz_literal
from candlewick.functions.windows import KEY, TIME
from candlewick.operators.features import ENHANCED_FEATURES, enhanced_columns


def training_rows(
    bars: DataFrame,
    min_rows: int = 51,
    horizon: int = 1,
    feature_cols: Sequence[str] = ENHANCED_FEATURES,
    key: str = KEY,
    time: str = TIME,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Complete labelled rows of tickers with at least ``min_rows`` of them.

    Besides keys, features, ``target`` and the bars' columns in ``keep`` it has ``seq`` (rank of the row
    within its ticker, from 0) and ``ticker_rows`` (the ticker's row count),
    which position the row in the stacked table.
    """
    df = enhanced_columns(bars, key, time, horizon=horizon, keep=keep, annotate_complete=True)
    return df.where(F.col("complete") & (F.col("complete_rows") >= min_rows)).select(
        key,
        time,
        *keep,
        *feature_cols,
        "target",
        F.col("complete_seq").alias("seq"),
        F.col("complete_rows").alias("ticker_rows"),
    )


def training_set(bars: DataFrame, min_rows: int = 51, horizon: int = 1, key: str = KEY, time: str = TIME) -> DataFrame:
    """Keys, the 20 enhanced features in order and ``target``, for usable tickers."""
    return training_rows(bars, min_rows, horizon, key=key, time=time).select(key, time, *ENHANCED_FEATURES, "target")


def min_history(labeled: DataFrame, min_rows: int = 51, key: str = KEY) -> DataFrame:
    """Rows of tickers with at least ``min_rows`` rows, with that count as ``row_count``."""
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    return labeled.withColumn("row_count", n).where(F.col("row_count") >= min_rows)


def key_offsets(counts: DataFrame, key: str, count_col: str, bucket_chars: int = 2) -> DataFrame:
    """``(key, offset)``: rows of all smaller keys, for keys in ascending order.

    A two-level prefix sum. Keys are grouped by their first ``bucket_chars``
    characters, an order-preserving bucket; a running sum inside each bucket
    (partitioned window) plus the running total of the bucket table (one row
    per bucket) gives the offset. No step sees the whole key table at once.
    """
    bucket = F.substring(F.col(key).cast("string"), 1, bucket_chars)
    c = counts.select(key, F.col(count_col).cast("long").alias("_n")).withColumn("_b", bucket)
    inner = c.withColumn(
        "_before",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy("_b").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0).cast("long"),
        ),
    )
    totals = c.groupBy("_b").agg(F.sum("_n").alias("_bn"))
    starts = totals.withColumn(
        "_bstart",
        F.coalesce(
            F.sum("_bn").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0).cast("long"),
        ),
    ).select("_b", "_bstart")
    return inner.join(starts, "_b").select(key, (F.col("_bstart") + F.col("_before")).alias("offset"))


def with_positions(rows: DataFrame, key: str = KEY) -> DataFrame:
    """Add ``position``: the row's index in the table stacked key after key, in time order.

    ``rows`` carries ``seq`` and ``ticker_rows`` from :func:`training_rows`. The
    offsets join without a hint: adaptive execution broadcasts them where they
    turn out small.
    """
    counts = rows.groupBy(key).agg(F.max("ticker_rows").alias("ticker_rows"))
    offsets = key_offsets(counts, key, "ticker_rows")
    return rows.join(offsets, key).withColumn(
        "position", (F.col("offset") + F.col("seq")).cast("long")
    ).drop("offset")


def holdout_cut(n: int, test_size: float) -> int:
    """``floor(n * (1 - test_size))`` in double precision."""
    import math

    return int(math.floor(n * (1.0 - test_size)))


def holdout_split(rows: DataFrame, test_size: float = 0.2, key: str = KEY) -> DataFrame:
    """Add ``position`` and ``split``: the first ``floor(n (1 - test_size))`` rows train.

    The order is ticker after ticker, each in time order, as the rows of the
    per-ticker files were stacked; training and test dates can overlap. Use
    :func:`holdout_split_by_time` to keep every test date after every
    training date.
    """
    positioned = with_positions(rows, key)
    n = rows.count()
    cut = holdout_cut(n, test_size)
    return positioned.withColumn("split", F.when(F.col("position") < cut, "train").otherwise("test"))


def holdout_split_by_time(rows: DataFrame, test_size: float = 0.2, key: str = KEY, time: str = TIME) -> DataFrame:
    """Add ``split`` so that every training date precedes every test date.

    In ``(date, ticker)`` order the row at position ``cut`` has date ``d*``;
    rows dated before ``d*`` train and all others test. Only the per-date
    counts are needed to find ``d*``; their prefix sums are bucketed by year.
    """
    per_date = rows.groupBy(time).agg(F.count(F.lit(1)).alias("_n"))
    n = rows.count()
    cut = holdout_cut(n, test_size)
    if cut >= n:
        return rows.withColumn("split", F.lit("train"))
    offsets = key_offsets(per_date, time, "_n", bucket_chars=4).join(per_date, time)
    holding = (F.col("offset") <= F.lit(cut)) & (F.lit(cut) < F.col("offset") + F.col("_n"))
    boundary = offsets.where(holding).agg(F.min(time).alias("_d")).first()["_d"]
    return rows.withColumn("split", F.when(F.col(time) < ntz_literal(boundary), "train").otherwise("test"))


def expanding_folds(train: DataFrame, k: int = 5, n: int | None = None) -> DataFrame:
    """Expanding-window time-series folds over rows numbered 0..n-1 by ``position``.

    With ``m = n // (k + 1)``, fold f validates on positions
    ``[n - (k - f) m, n - (k - f - 1) m)`` and trains on every position below.
    Each row is emitted once per fold it takes part in, with ``fold`` and
    ``role``; no join is needed, only a generated fold index per row.
    """
    if n is None:
        n = train.count()
    m = n // (k + 1)
    fold = F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold")
    exploded = train.select("*", fold)
    start = F.lit(n) - (F.lit(k) - F.col("fold")) * F.lit(m)
    end = start + F.lit(m)
    return (
        exploded.where(F.col("position") < end)
        .withColumn("role", F.when(F.col("position") < start, "train").otherwise("validate"))
        .withColumn("fold", F.col("fold").cast("int"))
    )


def class_balance(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows per label (and per ``by`` columns)."""
    return rows.groupBy(*by, "target").agg(F.count(F.lit(1)).alias("row_count"))
