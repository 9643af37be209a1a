"""Find exact copies of texts, within a batch and among everything stored before it.

What is stored is a row of snapshots that never change. Each holds its distinct texts
and, for every bucket of their digests, a binary fuse filter: 8 bits a cell, little more
than a cell a text. A filter never misses a text it was built from and lets one in 256
others pass. So an incoming batch first groups its own copies, then sends its digests
to the filters, and only texts that pass are joined to the stored ones, where their
bytes decide.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.common import packed, saved
from candlewick.session import run_folder

#: Digests in a bucket, on average.
BUCKET_KEYS = 1 << 12
SPACES = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class FuseFilter:
    """Cells of a static set of 64-bit keys: the three cells of a key give its fingerprint."""

    seed: int
    segment: int
    cells: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """From distinct keys, by peeling: a key alone in a cell can be settled last there.

        The keys that are alone at one time form a layer. Cells are filled from the last
        layer to the first, so that the other two cells of a key are final before its own.
        """
        n = max(len(keys), 2)
        segment = 1 << int(np.log(n) / np.log(3.33) + 2.25)
        room = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))
        size = (max(1, int(np.ceil(room / segment)) - 2) + 2) * segment
        for seed in count():
            empty = cls(seed, segment, np.zeros(size, np.uint8))
            places, prints = empty._look_up(keys)
            layers = _peel(places, size)
            if sum(len(own) for own, _ in layers) == len(keys):
                break
        cells = empty.cells
        for own, cell in reversed(layers):
            cells[cell] = prints[own] ^ np.bitwise_xor.reduce(cells[places[own]], axis=1)
        return empty

    def _look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The three cells of each key, in neighbouring segments, and its fingerprint."""
        h = keys.astype(np.uint64) + np.uint64(self.seed) * np.uint64(0x9E3779B97F4A7C15)
        for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
            h = (h ^ h >> np.uint64(33)) * np.uint64(factor)
        h ^= h >> np.uint64(33)
        starts = len(self.cells) - 2 * self.segment
        first = ((h >> np.uint64(32)) * np.uint64(starts) >> np.uint64(32)).astype(np.int64)
        inside = self.segment - 1
        second = first + self.segment ^ (h >> np.uint64(18)).astype(np.int64) & inside
        third = first + 2 * self.segment ^ h.astype(np.int64) & inside
        return np.column_stack((first, second, third)), (h ^ h >> np.uint64(32)).astype(np.uint8)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        places, prints = self._look_up(keys)
        return np.bitwise_xor.reduce(self.cells[places], axis=1) == prints


def _peel(places: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Layers of (keys, the cell in which each is alone); not all keys if the peeling gets stuck."""
    keys = np.arange(len(places))
    held, number = np.zeros(size, np.int64), np.bincount(places.ravel(), minlength=size)
    np.bitwise_xor.at(held, places, keys[:, None])
    layers, alone = [], np.flatnonzero(number == 1)
    while len(alone):
        own, at = np.unique(held[alone], return_index=True)
        layers.append((own, alone[at]))
        np.subtract.at(number, places[own], 1)
        np.bitwise_xor.at(held, places[own], own[:, None])
        touched = np.unique(places[own])
        alone = touched[number[touched] == 1]
    return layers


@dataclass(frozen=True)
class Snapshot:
    """Distinct texts (``digest, text, keep_id, size``) and the filters over their digests."""

    texts: DataFrame
    filters: DataFrame


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """``digest``, ``text``, ``keep_id`` (the smallest ``doc_id``), ``size``: one row for each text."""
    text = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    return (
        text.groupBy(digest(F.col("text")).alias("digest"), "text")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("size"))
    )


def _key() -> Column:
    return F.xxhash64("digest")


def store_snapshot(texts: DataFrame, path: str) -> Snapshot:
    """Write distinct texts and their filters to a new folder."""
    spark = texts.sparkSession
    texts.write.parquet(f"{path}/texts")
    stored = spark.read.schema(texts.schema).parquet(f"{path}/texts")
    buckets = -(-stored.count() // BUCKET_KEYS)

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        made = FuseFilter.build(rows["key"].unique().view("uint64"))
        return pd.DataFrame(
            {"bucket": rows["bucket"].iloc[:1], "buckets": buckets, "seed": made.seed, "segment": made.segment, "cells": [made.cells.tobytes()]}
        )

    (
        stored.select(_key().alias("key"))
        .withColumn("bucket", F.pmod("key", F.lit(max(1, buckets))))
        .groupBy("bucket")
        .applyInPandas(build, "bucket long, buckets long, seed long, segment long, cells binary")
        .write.parquet(f"{path}/filters")
    )
    return open_snapshot(spark, path)


def open_snapshot(spark: SparkSession, path: str) -> Snapshot:
    return Snapshot(spark.read.parquet(f"{path}/texts"), spark.read.parquet(f"{path}/filters"))


def _probe(keys: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    if keys.empty or filters.empty:
        return pd.DataFrame({"key": pd.Series(dtype="int64")})
    own = filters.iloc[0]
    stored = FuseFilter(int(own["seed"]), int(own["segment"]), np.frombuffer(own["cells"], np.uint8))
    return keys.loc[stored.may_hold(keys["key"].to_numpy().view("uint64")), ["key"]]


def known_texts(texts: DataFrame, snapshot: Snapshot) -> DataFrame:
    """``digest``, ``old_id`` of the distinct texts that the snapshot holds, byte by byte the same."""
    buckets = snapshot.filters.agg(F.max("buckets")).first()[0] or 1
    # a batch much larger than the snapshot meets copies of its filters, so that no group grows with it
    slices = 1 + texts.count() // (16 * buckets * BUCKET_KEYS)
    keys = texts.select(_key().alias("key")).select(
        "key", F.pmod("key", F.lit(buckets)).alias("bucket"), F.pmod(F.hash("key"), F.lit(slices)).alias("slice")
    )
    filters = snapshot.filters.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    passed = keys.groupBy("bucket", "slice").cogroup(filters.groupBy("bucket", "slice")).applyInPandas(_probe, "key long")
    suspects = texts.join(passed, _key() == F.col("key"), "left_semi").select("digest", "text")
    stored = snapshot.texts.select("digest", "text", F.col("keep_id").alias("old_id"))
    return suspects.join(stored, ["digest", "text"]).select("digest", "old_id")


def group_batch(docs: DataFrame, snapshots: Sequence[Snapshot] = ()) -> DataFrame:
    """The distinct texts of a batch, with ``known`` and ``old_id`` for those stored before.

    ``keep_id`` is the smallest ``doc_id`` of the batch's rows with that text. A text that
    several snapshots hold gets the smallest of their ids.
    """
    texts = saved(distinct_texts(docs), "exact_copies")
    if not snapshots:
        return texts.withColumns({"known": F.lit(False), "old_id": F.lit(None).cast("long")})
    found = known_texts(texts, snapshots[0])
    for snapshot in snapshots[1:]:
        found = found.unionByName(known_texts(texts, snapshot))
    old = found.groupBy("digest").agg(F.min("old_id").alias("old_id"), F.lit(True).alias("known"))
    return texts.join(old, "digest", "left").withColumn("known", F.coalesce("known", F.lit(False)))


def new_documents(docs: DataFrame, snapshots: Sequence[Snapshot] = ()) -> DataFrame:
    """The rows of a batch whose text no snapshot has, one for each text: that of the smallest ``doc_id``.

    Null texts are empty ones. A row without an id stays only if its text has none with one.
    Of rows that repeat both id and text one stays.
    """
    fresh = group_batch(docs.select("doc_id", "text"), snapshots).where("not known").select("digest", "keep_id")
    keyed = packed(docs).select("row", "row.doc_id", digest(normalised(F.col("row.text"))).alias("digest"))
    same = (keyed["digest"] == fresh["digest"]) & keyed["doc_id"].eqNullSafe(fresh["keep_id"])
    return keyed.join(fresh, same, "left_semi").dropDuplicates(["doc_id", "digest"]).select("row.*")


def copies_report(docs: DataFrame) -> DataFrame:
    """Which document stays of each group of equal texts, for all documents of a table.

    The half with the smaller ids is stored as a snapshot, the other half arrives as a
    batch. Rows of equal id and text get equal results, rows without an id never stay
    beside ones with an id. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    early = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False))
    older = store_snapshot(distinct_texts(docs.where(early)), run_folder(docs.sparkSession, "exact_copies"))
    newer = group_batch(docs.where(~early), [older]).select("digest", F.coalesce("old_id", "keep_id").alias("keep_id"), "size")
    # as a table of its own, so that Spark can split the join of a text with very many copies
    groups = saved(
        older.texts.select("digest", "keep_id", "size")
        .unionByName(newer)
        .groupBy("digest")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("size").alias("group_size")),
        "exact_copies",
    )
    return (
        docs.select("doc_id", digest(normalised(F.col("text"))).alias("digest"))
        .join(groups, "digest")
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )
