"""Judge documents by how much of them repeats, found with suffix arrays over words.

Sorting all suffixes of a document puts equal beginnings side by side. The longest
beginning that a suffix shares with a neighbour is the longest repeated run of words
that starts there; these runs are the maximal repeats and their ends. The union of
the runs gives the share of the document that repeats.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
SPACE = " \t\n\r\x0b\x0c"


@dataclass(frozen=True)
class RepetitionLimits:
    """What a document may repeat: runs of ``run`` words or more count."""

    run: int = 8
    covered: float = 0.4
    longest: float = 0.3


def repeated_runs(words: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run from there that occurs elsewhere too."""
    n = len(words)
    if n < 2:
        return np.zeros(n, np.int64)
    rank = np.unique(words, return_inverse=True)[1]
    levels, width = [rank], 1
    while rank.max() + 1 < n:
        later = np.zeros(n, np.int64)
        later[: n - width] = rank[width:] + 1
        rank = np.unique(rank * (n + 1) + later, return_inverse=True)[1]
        levels.append(rank)
        width *= 2
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    a, b, shared = order[:-1].copy(), order[1:].copy(), np.zeros(n - 1, np.int64)
    for level, rank in reversed(list(enumerate(levels))):
        inside = np.maximum(a, b) < n
        same = inside & (rank[np.where(inside, a, 0)] == rank[np.where(inside, b, 0)])
        step = same * (1 << level)
        a, b, shared = a + step, b + step, shared + step
    runs = np.zeros(n, np.int64)
    runs[order[:-1]] = shared
    runs[order[1:]] = np.maximum(runs[order[1:]], shared)
    return runs


def covered_words(starts: np.ndarray, lengths: np.ndarray, n: int) -> int:
    """Words in the union of runs."""
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return int(np.count_nonzero(np.cumsum(edges)[:n]))


def measure(text: str | None, limits: RepetitionLimits) -> tuple:
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    n = len(words)
    numbers: dict[bytes, int] = {}
    runs = repeated_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64))
    in_threes = np.flatnonzero(runs >= 3)
    n_repeat = covered_words(in_threes, np.full(len(in_threes), 3), n)
    long = np.flatnonzero(runs >= limits.run)
    covered = covered_words(long, runs[long], n) / n if n else 0.0
    longest = int(runs.max()) / n if len(long) else 0.0
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    failed = n < 50 or 100 * n_repeat > 50 * n
    return (
        n,
        len(b"".join(words).decode("utf-8")),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        n_repeat,
        failed,
        not failed and covered <= limits.covered and longest <= limits.longest,
        covered,
        longest,
    )


MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, repeated_share double, longest_share double"
)


def judge_repetition(docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """Add ``quality``: counts of words, symbols and repeats of each text, and the verdict.

    ``repeated_share`` is the share of words in repeated runs of ``limits.run`` words
    or more, ``longest_share`` the longest run's. A text of under 50 words, or with over
    half its words in repeated runs of three, fails outright; a null text has no words.
    Rows are judged one by one, whatever their ids.
    """

    @F.pandas_udf(f"struct<{MEASURES.replace(' ', ':').replace(',:', ',')}>")
    def batch(texts: pd.Series) -> pd.DataFrame:
        names = [m.split()[0] for m in MEASURES.split(", ")]
        return pd.DataFrame([measure(t, limits) for t in texts], columns=names)

    return docs.withColumn("quality", batch("text"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Counts, repeated shares and verdict of every document."""
    return judge_repetition(docs.select("doc_id", "text")).select("doc_id", "quality.*")
