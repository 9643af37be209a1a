"""Deal documents to shards of nearly equal size, equal texts together.

Longest-processing-time scheduling: the groups go, largest first, to the shard with
the least load, kept in a heap. Only groups of at least 1/16,384 of all bytes are
scheduled one by one; there can be no more than 16,384 of them. The others are
hashed into as many bundles first, so the driver never holds more than twice that
number of sizes, whatever the size of the corpus.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import saved, with_running_total

UNITS = 1 << 14


def schedule(sizes: list[int], shards: int) -> list[int]:
    """The shard of each size: largest first, each to the least loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, shard = loads[0]
        placed[i] = shard
        heapq.heapreplace(loads, (load + sizes[i], shard))
    return placed


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    The size is the text's UTF-8 bytes plus one; a null text counts as empty.
    Documents of equal text share a shard. A slot is a document's place in its
    shard, from 0 without gaps. Rows with a null or repeated ``doc_id`` are placed
    like any other. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = saved(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        ),
        "shard_sizes",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    same_text = ["text_hash", "text_crc32", "size"]
    large = F.col("bytes") * UNITS >= total
    units = (
        rows.groupBy(*same_text)
        .agg(F.sum("size").alias("bytes"))
        .groupBy(
            F.pmod("text_hash", F.lit(UNITS)).alias("bundle"),
            *[F.when(large, F.col(c)).alias(c) for c in same_text],
        )
        .agg(F.sum("bytes").alias("bytes"))
        .orderBy("bundle", *same_text)
        .collect()
    )
    placed = schedule([u["bytes"] for u in units], shards)
    plan = spark.createDataFrame(
        [(u["bundle"], u["text_hash"], u["text_crc32"], u["size"], s) for u, s in zip(units, placed)],
        "bundle long, text_hash long, text_crc32 long, size long, own_shard int",
    )
    alone = plan.where(F.col("text_hash").isNotNull()).drop("bundle")
    bundles = plan.where(F.col("text_hash").isNull()).select(
        "bundle", F.col("own_shard").alias("bundle_shard")
    )
    sharded = (
        rows.join(F.broadcast(alone), same_text, "left")
        .withColumn("bundle", F.pmod("text_hash", F.lit(UNITS)))
        .join(F.broadcast(bundles), "bundle", "left")
        .withColumn("shard", F.coalesce("own_shard", "bundle_shard"))
        .withColumn("order_", F.xxhash64("doc_id", "text_hash"))
    )
    return with_running_total(sharded, "shard", "order_", F.lit(1), "slot").select(
        "doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> None:
    """Write the documents to one Parquet folder a shard; ``doc_id`` must be unique."""
    placed = assign_shards(docs, shards).select("doc_id", "shard", "slot")
    docs.join(placed, "doc_id").write.partitionBy("shard").parquet(path)


def shard_report(docs: DataFrame) -> DataFrame:
    """Every document's shard and place; the law that holds is that shards have nearly equal bytes."""
    return assign_shards(docs.select("doc_id", "text")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
