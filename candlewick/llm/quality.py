"""Classify documents as worth keeping, from their text and the record of their site.

A logistic classifier over simple measures of the text gives each document a first
probability. Sites (``source``) and their sections (``source`` and ``lang``) then add
what is known of their other documents. A site's share of good documents is drawn
towards that of the whole corpus, a section's towards its site's, the more so the
fewer documents there are. How strongly is estimated from how much sites differ.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import packed, saved, unpacked

#: The classifier is fitted to about this many labelled documents at most.
TRAINING_ROWS = 20_000
MEASURES = (
    "upper", "digits", "symbols", "marks", "other_bytes", "line_breaks",
    "letters_a_word", "distinct", "doubled", "log_words",
)


def _share_table() -> np.ndarray:
    """Byte values by class, one column each, for the first six measures."""
    classes = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>~^=_{}[]\\@", b"!?.,;:", bytes(range(128, 256)), b"\n"]
    table = np.zeros((256, len(classes)))
    for column, letters in enumerate(classes):
        table[list(letters), column] = 1
    return table


_SHARES = _share_table()


def measure(text: str | None) -> np.ndarray:
    """Shares of character classes, and how varied the words are; all 0 for a text without words."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return np.zeros(len(MEASURES))
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _SHARES / len(raw)
    n = len(words)
    doubled = sum(map(bytes.__eq__, words, words[1:])) / n
    # by the square root of n, as longer texts repeat more of their words
    varied = len(set(words)) / n**0.5
    return np.array([*shares, min(len(raw) / n, 50) / 10, min(varied, 30) / 10, doubled, np.log(n)])


def measures(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def batch(texts: pd.Series) -> pd.Series:
        return pd.Series([measure(t) for t in texts])

    return batch(text)


@dataclass(frozen=True)
class TextClassifier:
    """Logistic classifier over the measures, with its intercept last."""

    weights: tuple[float, ...]

    def probability(self, values: Column) -> Column:
        terms = F.zip_with(values, F.array(*[F.lit(w) for w in self.weights[:-1]]), lambda x, w: x * w)
        score = F.aggregate(terms, F.lit(self.weights[-1]), lambda a, b: a + b)
        return 1 / (1 + F.exp(-F.greatest(F.least(score, F.lit(30.0)), F.lit(-30.0))))


def fit(x: np.ndarray, y: np.ndarray, decay: float = 1e-3, passes: int = 30) -> TextClassifier:
    """Newton's method on standardised measures; without both classes, always the one there is."""
    if len(y) == 0 or y.min() == y.max():
        certain = 0.0 if len(y) == 0 else 5.0 * (2 * y[0] - 1)
        return TextClassifier((*[0.0] * len(MEASURES), float(certain)))
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    z = np.column_stack(((x - mean) / scale, np.ones(len(x))))
    w = np.zeros(z.shape[1])
    for _ in range(passes):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        slope = z.T @ (p - y) / len(y) + decay * w
        bend = (z * (p * (1 - p))[:, None]).T @ z / len(y) + decay * np.eye(len(w))
        w -= np.linalg.solve(bend, slope)
    raw = w[:-1] / scale
    return TextClassifier((*raw.tolist(), float(w[-1] - raw @ mean)))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> TextClassifier:
    """Fit to about ``rows`` labelled documents at most, picked by a hash of their ids."""
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.max("quality").alias("quality_")
    )
    share = min(1.0, rows / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(picked), "doc_id")
        .select(measures(F.col("text")).alias("x"), "quality_")
        .toPandas()
    )
    x = np.array(sample["x"].tolist(), float).reshape(len(sample), len(MEASURES))
    return fit(x, sample["quality_"].to_numpy(float))


def _log_odds(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(0.9999)), F.lit(0.0001))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, share: str, count: str) -> tuple[float, float]:
    """The mean share of all documents, and how many documents' worth of evidence it is to a group.

    By moments: what the groups' shares vary beyond chance is the variance of a beta
    distribution, whose sharpness is the strength.
    """
    mean, spread, noise, n = groups.agg(
        F.sum(F.col(share) * F.col(count)) / F.sum(count),
        F.var_samp(share),
        F.avg(1 / F.col(count)),
        F.count("*"),
    ).first()
    if not n or mean is None:
        return 0.5, 1.0
    chance = mean * (1 - mean)
    between = (spread or 0.0) - chance * noise
    return mean, min(1e4, max(5.0, chance / between - 1)) if between > 0 else 1e4


def site_records(scored: DataFrame) -> DataFrame:
    """``site``, ``section``, ``shift``: what belonging to a section adds to a document's log odds.

    ``scored`` has ``site``, ``section`` and the probability ``p_text``.
    """
    sections = saved(
        scored.groupBy("site", "section").agg(F.sum("p_text").alias("good"), F.count("*").alias("n")),
        "site_records",
    )
    sites = sections.groupBy("site").agg(F.sum("good").alias("site_good"), F.sum("n").alias("site_n"))
    overall, pull = _strength(sites.withColumn("share", F.col("site_good") / F.col("site_n")), "share", "site_n")
    _, section_pull = _strength(sections.withColumn("share", F.col("good") / F.col("n")), "share", "n")
    of_site = (F.col("site_good") + overall * pull) / (F.col("site_n") + pull)
    of_section = (F.col("good") + F.col("p_site") * section_pull) / (F.col("n") + section_pull)
    return (
        sections.join(sites, "site")
        .withColumn("p_site", of_site)
        .withColumn("p_section", of_section)
        .select(
            "site",
            "section",
            "p_site",
            "p_section",
            (_log_odds(F.col("p_section")) - _log_odds(F.lit(overall))).alias("shift"),
        )
    )


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``p_text``, ``p_site``, ``p_section``, ``p_good`` and ``good`` to every document.

    A document is good if its text and its section together make that likelier than
    not. Null sources and languages are sites and sections of their own; a null text
    counts as one without words. Repeated rows count as documents of their own, and
    columns of ``labels`` other than ``doc_id`` and ``quality`` are not read.
    """
    model = train(docs, labels)

    def name(column: str) -> Column:
        return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("?"))

    scored = packed(docs).select(
        "row",
        name("row.source").alias("site"),
        F.concat_ws("/", name("row.source"), name("row.lang")).alias("section"),
        model.probability(measures(F.col("row.text"))).alias("p_text"),
    )
    records = saved(site_records(scored.select("site", "section", "p_text")), "site_records")
    odds = _log_odds(F.col("p_text")) + F.col("shift")
    return unpacked(
        scored.join(records, ["site", "section"]),
        docs,
        p_text="p_text",
        p_site="p_site",
        p_section="p_section",
        p_good=1 / (1 + F.exp(-odds)),
        good=odds >= 0,
    )


def drop_poor_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are good by their text and section."""
    judged = judge_quality(packed(docs).select("row", "row.doc_id", "row.text", "row.source", "row.lang"), labels)
    return judged.where("good").select("row.*")


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's probabilities and verdict."""
    judged = judge_quality(docs.select("doc_id", "text", "source", "lang"), labels)
    return judged.drop("text", "source", "lang")
