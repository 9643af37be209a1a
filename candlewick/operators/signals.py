"""Turning model outputs into UP/DOWN signals, and signal files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.sources.bar_files import read_csv_with_header, write_csv_with_header


def direction(prediction: str | Column = "prediction") -> Column:
    """``UP`` for predicted class 1, else ``DOWN``."""
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.when(p == 1, F.lit("UP")).otherwise(F.lit("DOWN"))


def score_to_signal(scored: DataFrame, decision: str | None = None) -> DataFrame:
    """Add ``direction`` from ``prediction`` (``prob_up`` kept as given).

    With ``decision``, a model without probabilities is also served:
    ``direction_score`` is UP when the score is positive, and
    ``prob_up_score = min(1, |score|)``. That is a magnitude, not a
    probability: a score of -0.9 reads DOWN with 0.9.
    """
    out = scored.withColumn("direction", direction("prediction"))
    if decision is not None:
        s = F.col(decision)
        out = out.withColumns({
            "direction_score": F.when(s > 0, F.lit("UP")).otherwise(F.lit("DOWN")),
            "prob_up_score": F.least(F.lit(1.0), F.abs(s)),
        })
    return out


def write_signal_file(signals: DataFrame, folder: str, features: Sequence[str]) -> str:
    """Write the features, ``ticker``, ``direction``, ``prob_up`` as one CSV file with a header."""
    write_csv_with_header(signals.select(*features, "ticker", "direction", "prob_up").coalesce(1), folder)
    return folder


def read_signal_file(spark: SparkSession, folder: str, features: Sequence[str]) -> DataFrame:
    """Read a signal file back, checking its header against the expected columns."""
    schema = ", ".join([*(f"`{f}` double" for f in features), "ticker string", "direction string", "prob_up double"])
    return read_csv_with_header(spark, folder, schema)
