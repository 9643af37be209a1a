"""Jobs that build the labelled training set, its splits and folds, and fitted statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import datasets as ds
from candlewick.operators import metrics as met
from candlewick.operators import preprocess as pre
from candlewick.operators.features import ENHANCED_FEATURES
from candlewick.plans.common import labelled_rows, materialize, split_table, train_test
from candlewick.session import read_table, run_folder


def build_training_set_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled training table: 20 enhanced features and next-day label per usable bar."""
    return labelled_rows(spark, tables_dir).select("ticker", "date", *ENHANCED_FEATURES, "target")


def write_training_set(spark: SparkSession, tables_dir: str, out_path: str) -> str:
    """Write the training table as Parquet, rows of a ticker together and in date order."""
    build_training_set_table(spark, tables_dir).sortWithinPartitions("ticker", "date").write.parquet(out_path)
    return out_path


def build_training_set_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the training table and return it as written."""
    path = write_training_set(spark, tables_dir, out_path or f"{run_folder(spark, 'training_set')}/table")
    return spark.read.parquet(path)


def min_history_table(spark: SparkSession, tables_dir: str, min_rows: int = 51) -> DataFrame:
    """Labelled complete rows of tickers with at least ``min_rows`` of them, with that count."""
    rows = labelled_rows(spark, tables_dir, features=(), min_rows=min_rows)
    return rows.select("ticker", "date", F.col("ticker_rows").alias("row_count"), "target")


def holdout_split_table(spark: SparkSession, tables_dir: str, test_size: float = 0.2) -> DataFrame:
    """First 80% of rows (ticker after ticker, in date order) train, the rest test."""
    return split_table(spark, tables_dir, test_size, features=()).select("ticker", "date", "position", "split")


def holdout_split_by_time_table(spark: SparkSession, tables_dir: str, test_size: float = 0.2) -> DataFrame:
    """Split by date so that every training date precedes every test date."""
    rows = materialize(labelled_rows(spark, tables_dir, features=()))
    return ds.holdout_split_by_time(rows, test_size).select("ticker", "date", "split")


def expanding_folds_table(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Expanding-window folds over the training rows of the holdout split."""
    train = split_table(spark, tables_dir, features=()).where("split = 'train'")
    return ds.expanding_folds(train.select("ticker", "date", "position"), k).select(
        "ticker", "date", "position", "fold", "role")


def class_balance_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows per direction label."""
    return ds.class_balance(labelled_rows(spark, tables_dir, features=()))


def class_balance_by_split_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-set rows per label on each side of the holdout split."""
    return ds.class_balance(split_table(spark, tables_dir, features=()), by=["split"])


def standardize_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training mean and population deviation (0 reported as 1) of each feature."""
    train, _ = train_test(spark, tables_dir)
    return pre.standardize_stats(train, ENHANCED_FEATURES)


def class_weights_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class row weights that give both classes equal total weight on the training rows."""
    return pre.class_weights(split_table(spark, tables_dir, features=()).where("split = 'train'"))


def preprocess_features_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows imputed with training medians and standardised with training statistics."""
    train, test = train_test(spark, tables_dir)
    prep = pre.FittedPreprocessing.fit(train, ENHANCED_FEATURES)
    return prep.transform(test).select("ticker", "date", *ENHANCED_FEATURES, "target")


def best_model_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recorded run with the highest test F1, the earlier run winning ties."""
    runs = read_table(spark, tables_dir, "model_runs")
    return met.best_run(runs).select("run_id", "model_name", "test_f1")


def baseline_lift_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recorded run's test accuracy and F1 as percentage lift over the baseline."""
    return met.baseline_lift(read_table(spark, tables_dir, "model_runs"))
