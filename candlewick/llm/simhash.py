"""Find near-duplicate documents whose SimHash fingerprints differ in few bits.

A fingerprint is cut into four blocks of 16 bits. Two fingerprints that differ in at
most two bits agree in two of the blocks at least, so only fingerprints that share
a pair of blocks with another one are candidates. To link the candidates without
comparing all pairs of a large group, each is listed under itself and under the 64
fingerprints one bit away. Two of them differ in one or two bits just when they meet
in such a list, and a list holds no more than 65 fingerprints. The Hamming distance
of every link is checked last.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import packed, saved
from candlewick.llm.components import connected_components

CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number; without words, 0.

    Only A to Z are lower-cased. A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    spans = list(zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()))
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(spans), CHUNK):
        part = spans[at : at + CHUNK]
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in part), "<u8", len(part))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(spans), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    @F.pandas_udf("long")
    def batch(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return batch(text)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def close_links(prints: DataFrame) -> DataFrame:
    """``node``, ``other``: links that join all distinct ``print`` values up to two bits apart."""
    blocks = [0xFFFF << at for at in range(0, 64, 16)]
    masks = [_signed(a | b) for a, b in combinations(blocks, 2)]
    keyed = prints.select(
        "print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in masks]))
    )
    shared = (
        keyed.groupBy("pos", "col")
        .agg(F.min("print").alias("low"), F.max("print").alias("high"))
        .where("low <> high")
        .select("pos", "col")
    )
    candidates = keyed.join(shared, ["pos", "col"]).select("print").distinct()
    one_off = [F.col("print").bitwiseXOR(F.lit(_signed(1 << b))) for b in range(64)]
    return (
        candidates.select("print", F.explode(F.array("print", *one_off)).alias("centre"))
        .groupBy("centre")
        .agg(F.collect_set("print").alias("near"))
        .where(F.size("near") > 1)
        .select(F.array_min("near").alias("node"), F.explode("near").alias("other"))
        .where(F.bit_count(F.col("node").bitwiseXOR(F.col("other"))).between(1, 2))
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``print``, ``component_id``: the smallest ``doc_id`` linked to each document.

    Beside these, ``text_hash`` tells texts of one id apart, and ``root`` names the component.

    Documents link if their fingerprints differ in two bits or fewer, and reach
    others over any number of links. Texts without words (null ones too) share the
    fingerprint 0 and link like any other. A null ``doc_id`` is passed over as the
    smallest, unless a component has no other. Rows with equal ids stay apart.
    """
    rows = saved(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprints(F.col("text"), shingle).alias("print")),
        "simhash",
    )
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = connected_components(close_links(prints.select("print")))
    placed = prints.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )
    placed = saved(placed, "simhash")
    least = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = placed.join(least, "root").select("print", "root", "component_id")
    return rows.join(labels, "print").select("doc_id", "print", "component_id", "text_hash", "root")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """One document of each group of near duplicates: that of the smallest ``doc_id``.

    Texts that share an id are told apart; of such texts in one group, one stays, and
    of rows that repeat both id and text. A document without an id stays only if its
    group has none with one.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    kept = near_duplicates(docs, shingle).groupBy("root").agg(first).select("first.doc_id", "first.text_hash")
    keyed = packed(docs).select("row", "row.doc_id", F.xxhash64("row.text").alias("text_hash"))
    same = keyed["doc_id"].eqNullSafe(kept["doc_id"]) & (keyed["text_hash"] == kept["text_hash"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("row.*")


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint in hex and the smallest ``doc_id`` of its near duplicates."""
    return near_duplicates(docs.select("doc_id", "text")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
