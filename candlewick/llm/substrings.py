"""Remove passages that already occur in an earlier document.

Every window of 13 words gets a Rabin-Karp hash: the difference of two prefix sums
of a polynomial over the text's bytes, shifted to the origin. The windows are
grouped by ranges of the hash, and in each range the smallest ``doc_id`` of every hash
is found. A window that also starts in a document of smaller id is marked. Marked
windows of a document are merged into maximal intervals, whose words go.

Windows travel packed: one row holds those of many documents for one range, and one
row of a range its marked windows of many documents. Where
several documents of a task share a window, only the smallest id goes on and the
others are marked on the spot, so a passage in a third of all documents reaches its
range a few times only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import packed, unpacked

WINDOW = 13
#: Text bytes whose windows share a range, and windows that a task gathers before it sends them.
RANGE_BYTES = 12_000_000
GATHERED = 600_000

_BASE = 0x9E3779B97F4A7C15
_LETTERS = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> list[np.ndarray]:
    """Powers of the polynomial's base and of its inverse modulo 2 ** 64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(2 * n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def window_hashes(text: str | None, window: int = WINDOW) -> np.ndarray:
    """The hash of every run of ``window`` words; equal runs have equal hashes in any text."""
    words = (text or "").encode("utf-8", "replace").split()
    if len(words) < window:
        return np.zeros(0, np.uint64)
    letters = np.frombuffer(b" ".join(words), np.uint8)
    power, inverse = _powers_up_to(len(letters) + 1)
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(_LETTERS[letters] * power[: len(letters)], out=sums[1:])
    gaps = np.flatnonzero(letters == 32)
    starts = np.concatenate(([0], gaps + 1))[: len(words) - window + 1]
    ends = np.concatenate((gaps, [len(letters)]))[window - 1 :]
    hashes = (sums[ends] - sums[starts]) * inverse[starts]
    return hashes ^ (hashes >> np.uint64(29))


def _pack(numbers: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones and so on: runs of zeros compress well."""
    width = numbers.dtype.itemsize
    return numbers.view(np.uint8).reshape(-1, width).T.tobytes()


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(packed, np.uint8).reshape(width, -1).T.copy().view(kind).ravel()


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Starts of the runs of equal keys in sorted arrays."""
    if not len(keys[0]):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate(([True], np.any([k[1:] != k[:-1] for k in keys], axis=0))))


#: Windows of one group packed in a row: runs of windows of the same document, and their first words.
PACKED = "group long, marked boolean, ids binary, keys binary, counts binary, places binary, hashes binary"
NAMES = [c.split()[0] for c in PACKED.split(", ")]


@dataclass
class Windows:
    """Windows as arrays: document id, text key, first word and hash of each."""

    ids: np.ndarray
    keys: np.ndarray
    places: np.ndarray
    hashes: np.ndarray

    def __getitem__(self, which: np.ndarray) -> Windows:
        return Windows(self.ids[which], self.keys[which], self.places[which], self.hashes[which])

    def have_smaller(self) -> np.ndarray:
        """Whether a window of equal hash has a smaller id here."""
        order = np.lexsort((self.ids, self.hashes))
        ids = self.ids[order]
        starts = _runs(self.hashes[order])
        found = np.empty(len(order), bool)
        found[order] = ids > np.repeat(ids[starts], np.diff(np.append(starts, len(order))))
        return found

    def shares(self, ranges: int) -> np.ndarray:
        """The group of each window's document: copies of a text differ in id and spread over all groups."""
        mixed = self.ids.view(np.uint64) * np.uint64(_BASE) + self.keys.view(np.uint64)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(_BASE)
        return ((mixed >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)

    def pack(self, group: np.ndarray, marked: bool) -> pd.DataFrame:
        """One row for each group. Marked windows need no hash.

        The leading byte of the hash stays behind, as its range says most of it.
        """
        order = np.lexsort((self.places, self.keys, self.ids, group))
        group, own = group[order], self[order]
        starts = _runs(group)
        rows = []
        for a, b in zip(starts, [*starts[1:], len(group)]):
            part = own[slice(a, b)]
            heads = _runs(part.ids, part.keys)
            rows.append(
                (
                    int(group[a]),
                    marked,
                    part.ids[heads].tobytes(),
                    part.keys[heads].tobytes(),
                    np.diff(np.append(heads, b - a)).astype(np.int32).tobytes(),
                    _pack(part.places.astype(np.int32)),
                    b"" if marked else part.hashes.view(np.uint8).reshape(-1, 8)[:, :7].tobytes(),
                )
            )
        return pd.DataFrame(rows, columns=NAMES)


def _unpack_rows(rows: pd.DataFrame) -> Windows:
    """All windows of packed rows; the hashes of marked rows are 0."""
    counts = [np.frombuffer(c, np.int32) for c in rows["counts"]]
    places = [_unpack(p, np.int32) for p in rows["places"]]
    hashes = np.zeros((sum(map(len, places)), 8), np.uint8)
    at = 0
    for own, packed in zip(places, rows["hashes"]):
        if packed:
            hashes[at : at + len(own), :7] = np.frombuffer(packed, np.uint8).reshape(-1, 7)
        at += len(own)
    return Windows(
        np.concatenate([np.repeat(np.frombuffer(i, np.int64), n) for i, n in zip(rows["ids"], counts)]),
        np.concatenate([np.repeat(np.frombuffer(k, np.int64), n) for k, n in zip(rows["keys"], counts)]),
        np.concatenate(places),
        hashes.view(np.uint64).ravel(),
    )


def _settle(docs: list[tuple[int, int]], found: list[np.ndarray], ranges: int) -> pd.DataFrame:
    """Mark windows that a smaller id among these documents has too; send the rest to their ranges."""
    counts = [len(h) for h in found]
    ids, keys = (np.repeat(np.array(c, np.int64), counts) for c in zip(*docs))
    windows = Windows(ids, keys, np.concatenate([np.arange(c) for c in counts]), np.concatenate(found))
    marked = windows.have_smaller()
    done, rest = windows[marked], windows[~marked]
    span = (rest.hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    return pd.concat([rest.pack(span.astype(np.int64), False), done.pack(done.shares(ranges), True)])


def _gather(batches: Iterator[pd.DataFrame], window: int, ranges: int) -> Iterator[pd.DataFrame]:
    docs, found, held = [], [], 0
    for batch in batches:
        for doc_id, key, text in zip(batch["doc_id"], batch["text_key"], batch["text"]):
            hashes = window_hashes(text, window)
            if len(hashes):
                docs.append((doc_id, key))
                found.append(hashes)
                held += len(hashes)
            if held >= GATHERED:
                yield _settle(docs, found, ranges)
                docs, found, held = [], [], 0
    if held:
        yield _settle(docs, found, ranges)


def _compare(rows: pd.DataFrame, ranges: int) -> pd.DataFrame:
    """The marked windows of one range, packed by groups of documents."""
    done = _unpack_rows(rows[rows["marked"]]) if rows["marked"].any() else None
    parts = [] if done is None else [done.pack(done.shares(ranges), True)]
    if not rows["marked"].all():
        rest = _unpack_rows(rows[~rows["marked"]])
        rest = rest[rest.have_smaller()]
        parts.append(rest.pack(rest.shares(ranges), True))
    return pd.concat(parts)


def _by_document(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for each document of a group, with the first words of its marked windows."""
    windows = _unpack_rows(rows)
    windows = windows[np.lexsort((windows.places, windows.keys, windows.ids))]
    starts = _runs(windows.ids, windows.keys)
    places = [windows.places[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(windows.ids)])]
    return pd.DataFrame({"doc_id": windows.ids[starts], "text_key": windows.keys[starts], "places": places})


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``text_key``, ``places``: packed first words of windows that a smaller id has too."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = size // RANGE_BYTES + 1
    packed = (
        docs.where("doc_id is not null and text is not null")
        .select("doc_id", F.xxhash64("text").alias("text_key"), "text")
        .mapInPandas(lambda batches: _gather(batches, window, ranges), PACKED)
    )
    return (
        packed.groupBy("group")
        .applyInPandas(lambda rows: _compare(rows, ranges), PACKED)
        .groupBy("group")
        .applyInPandas(_by_document, "doc_id long, text_key long, places binary")
    )


def _kept(text: str | None, places: bytes | None, window: int) -> tuple[list[bytes], int]:
    """The words left when all marked windows are cut out, and the number of words before."""
    words = (text or "").encode("utf-8", "replace").split()
    if places is None:
        return words, len(words)
    starts = np.unique(np.frombuffer(places, np.int32))
    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + window, minlength=len(words) + 1)
    keep = np.cumsum(edges)[: len(words)] == 0
    return [words[i] for i in np.flatnonzero(keep)], len(words)


def _with_places(docs: DataFrame, window: int) -> DataFrame:
    found = repeated_windows(docs, window)
    same = (F.col("row.doc_id") == F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_key"))
    return packed(docs).join(found, same, "left").select("row", "places")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without words of passages that a document of smaller ``doc_id`` has too.

    A passage is ``window`` words or longer and may differ in white space. Texts that
    lose words have the rest joined by single spaces; others stay as they are. Without
    an id a document neither loses words nor makes others lose any. Rows of equal id do
    not count as earlier than each other.
    """

    @F.pandas_udf("string")
    def rest(texts: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series(
            [t if p is None else b" ".join(_kept(t, p, window)[0]).decode("utf-8") for t, p in zip(texts, places)]
        )

    return unpacked(_with_places(docs, window), docs, text=rest("row.text", "places"))


def repeated_passage_report(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Words of each document, how many of them go, and a digest of those that stay."""

    @F.pandas_udf("struct<n_words:long,n_removed:long,kept_sha256:string>")
    def counts(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, places):
            words, n = _kept(text, own, window)
            rows.append((n, n - len(words), hashlib.sha256(b" ".join(words)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256"])

    return (
        _with_places(docs.select("doc_id", "text"), window)
        .select("row.doc_id", counts("row.text", "places").alias("c"))
        .select("doc_id", "c.*")
    )
