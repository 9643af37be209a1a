"""Streaming upsert of bar-file rows into the current bars table, as rows are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.bars import BAR_COLUMNS, keep_current, prepare_bar_rows, rejected_rows
from candlewick.streaming.sinks import batch_folder, consume, current_rows

FILE_BAR_SCHEMA = (
    "source_file string, date string, open double, high double, low double, close double, "
    "volume double, adj_close double, loaded_at timestamp_ntz"
)
BARS_SCHEMA = (
    "ticker string, date timestamp_ntz, open double, high double, low double, close double, "
    "volume double, adj_close double, loaded_at timestamp_ntz"
)
VALUES = ["open", "high", "low", "close", "volume", "adj_close", "loaded_at"]


def stream_bar_upsert(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                      files_per_batch: int = 1, every: str | None = None) -> DataFrame:
    """Merge loaded bar rows into the keyed bars table as they arrive.

    Per ``(ticker, date)`` the state holds the current version (latest load,
    larger close on a tie); every micro-batch emits the bars it changed to
    ``out_dir/bar_updates`` and its rows with unparsable dates to
    ``out_dir/quarantine``. Corrections can come years late, so bar state has
    no expiry; its size is the number of bars, not the number of loads.
    """
    rows = prepare_bar_rows(
        spark.readStream.schema(FILE_BAR_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    )
    current = keep_current(rows.where(F.col("date").isNotNull()), ["ticker", "date"], "loaded_at", VALUES)
    folder = f"{out_dir}/bar_updates"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(*BAR_COLUMNS).write.parquet(batch_folder(folder, batch_id))

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        rejected_rows(batch).write.parquet(batch_folder(f"{out_dir}/quarantine", batch_id))

    consume(
        current.writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", f"{checkpoint_dir}/bars"),
        rows.where(F.col("date").isNull()).writeStream.foreachBatch(quarantine)
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine"),
        every=every,
    )
    return current_rows(spark, folder, ["ticker", "date"], BARS_SCHEMA)
