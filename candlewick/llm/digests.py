"""Fingerprint texts by quartile digests, which stay alike when a text is edited.

Each three bytes in a row are hashed to one of 256 buckets. The digest says for every
bucket in which quartile of the bucket counts its own count lies (two bits), and how
long the text is (one byte, on a logarithmic scale). Two digests differ by the steps
between their quartiles and lengths; a bound on the length's part keeps it from
outweighing the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.common import saved

BUCKETS = 256
_TABLES = np.random.default_rng(7).permuted(np.tile(np.arange(BUCKETS, dtype=np.uint8), (3, 1)), axis=1)
#: Quartile steps of three count double, as random texts seldom differ so much.
STEPS = np.array([0, 1, 2, 6])
#: Half the largest sum of steps: unrelated texts differ by less than that.
MOST = 3 * BUCKETS // 2
MOST_LENGTH = 32


def digest(text: str) -> bytes:
    """64 bytes of quartiles and one of length; equal texts have equal digests."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    buckets = _TABLES[0][raw[:-2]] ^ _TABLES[1][raw[1:-1]] ^ _TABLES[2][raw[2:]]
    counts = np.bincount(buckets, minlength=BUCKETS)
    borders = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quartiles = (counts[:, None] > borders).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    packed = quartiles[:, 0] | quartiles[:, 1] << 2 | quartiles[:, 2] << 4 | quartiles[:, 3] << 6
    return packed.tobytes() + bytes([min(255, round(8 * np.log2(len(raw) + 1)))])


def difference(a: bytes, b: bytes) -> int:
    """From 0, for equal digests, to ``MOST``."""
    x, y = (np.frombuffer(d[:-1], np.uint8) for d in (a, b))
    steps = sum(
        STEPS[np.abs((x >> s & 3).astype(np.int8) - (y >> s & 3).astype(np.int8))].sum() for s in (0, 2, 4, 6)
    )
    return int(min(MOST, steps + min(MOST_LENGTH, abs(a[-1] - b[-1]))))


def likeness(a: bytes, b: bytes) -> float:
    return 1 - difference(a, b) / MOST


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by as much of the start of the next one."""
    cut = len(text) // 3
    return text[: len(text) - cut] + following[:cut]


RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)
NAMES = [c.split()[0] for c in RESULT.split(", ")]
EDGES = "edge int, first_text string, last_id long, last_text string"


def _compare(doc_id: int | None, text: str, own: bytes, following: str, next_digest: bytes) -> tuple:
    changed = edited(text, following)
    new = digest(changed)
    return (
        doc_id,
        len(text),
        hashlib.sha256(changed.encode("utf-8", "replace")).hexdigest(),
        own.hex(),
        new.hex(),
        likeness(own, new),
        likeness(own, next_digest),
    )


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[*NAMES, *(c.split()[0] for c in EDGES.split(", "))])
    return frame.astype({"doc_id": "Int64", "n_chars": "Int64", "edge": "Int32", "last_id": "Int64"})


def _along(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare each document of a partition with the next; the first and last text go on as its edge."""
    held, first = None, None
    for batch in batches:
        rows = []
        for doc_id, text, part in zip(batch["doc_id"], batch["text"], batch["part"]):
            own = digest(text)
            if held is None:
                first = text
            else:
                rows.append((*_compare(*held, text, own), None, None, None, None))
            held = (None if pd.isna(doc_id) else int(doc_id)), text, own
            edge = part
        if rows:
            yield _frame(rows)
    if held is not None:
        yield _frame([(*[None] * len(NAMES), edge, first, held[0], held[1])])


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy of it, and tell how alike they are.

    The last third of the copy is the start of the next document in descending order
    of ``doc_id``; the first document follows the last. Null texts are empty, null ids
    come last, and rows of equal id are ordered by text. An empty table gives an empty
    result. Ranges of ids are compared apart; only the first and last text of each
    range meet afterwards.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    order = [F.col("doc_id").desc_nulls_last(), F.col("text")]
    ranged = (
        docs.select("doc_id", text.alias("text"))
        .repartitionByRange(F.col("doc_id").desc_nulls_last())
        .sortWithinPartitions(*order)
        .withColumn("part", F.spark_partition_id())
    )
    compared = saved(ranged.mapInPandas(_along, f"{RESULT}, {EDGES}"), "digests")
    edges = compared.where("edge is not null")
    in_order = Window.orderBy("edge")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pairs = edges.select(
        "last_id",
        "last_text",
        F.coalesce(F.lead("first_text").over(in_order), F.first("first_text").over(whole)).alias("next"),
    )

    def across(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                _compare(None if pd.isna(i) else int(i), t, digest(t), n, digest(n))
                for i, t, n in zip(batch["last_id"], batch["last_text"], batch["next"])
            ]
            yield pd.DataFrame(rows, columns=NAMES).astype({"doc_id": "Int64"})

    inner = compared.where("edge is null").select(*NAMES)
    return inner.unionByName(pairs.mapInPandas(across, RESULT))
