"""Shared inputs of the jobs: current daily bars, the training set and its holdout split.

Jobs read the raw tables from a folder of Parquet files (``<name>.parquet``).
Intermediate results that several later steps reuse are checkpointed to the
shared checkpoint folder, which cuts their lineage and survives the loss of an
executor; they are computed once per job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.bars import clean_daily_bars, priced_bars
from candlewick.operators.datasets import holdout_split, training_rows
from candlewick.operators.features import ENHANCED_FEATURES
from candlewick.session import checkpoint_root, read_table


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and continue from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def daily_bars(spark: SparkSession, tables_dir: str, cluster_by_ticker: bool = True) -> DataFrame:
    """Current daily bars from the raw bar-file rows.

    ``cluster_by_ticker`` hash-partitions them by ticker for per-ticker
    windows; jobs that only join or stack bars skip that shuffle.
    """
    return clean_daily_bars(read_table(spark, tables_dir, "file_bars"), cluster_by_ticker)


def feature_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current daily bars with a close: the input of every feature builder."""
    return priced_bars(daily_bars(spark, tables_dir))


def labelled_rows(
    spark: SparkSession, tables_dir: str, features: Sequence[str] = ENHANCED_FEATURES, min_rows: int = 51
) -> DataFrame:
    """The labelled training rows with ``seq`` and ``ticker_rows``, to be read once."""
    return training_rows(feature_bars(spark, tables_dir), min_rows=min_rows, feature_cols=features)


def split_table(
    spark: SparkSession, tables_dir: str, test_size: float = 0.2, features: Sequence[str] = ENHANCED_FEATURES
) -> DataFrame:
    """Training rows with ``position`` and ``split`` (ticker-after-ticker order).

    The rows are materialised once, with the ``features`` asked for only, as the
    split reads them several times; position and split are added on reading.
    """
    return holdout_split(materialize(labelled_rows(spark, tables_dir, features)), test_size)


def train_test(spark: SparkSession, tables_dir: str, test_size: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """``(train, test)`` rows: keys, the 20 features, ``target`` and ``position``.

    They are materialised with their positions: fitting reads the rows many times, and
    each reading would otherwise join, and so shuffle, all of them again.
    """
    cols = ["ticker", "date", *ENHANCED_FEATURES, "target", "position"]
    s = materialize(split_table(spark, tables_dir, test_size).select(*cols, "split"))
    return s.where(F.col("split") == "train").select(*cols), s.where(F.col("split") == "test").select(*cols)
