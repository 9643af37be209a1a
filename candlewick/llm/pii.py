"""Find and mask personal data, with a span classifier trained by weak supervision.

Spans of certain form (mail and IP addresses, valid card numbers, international
phone numbers) always count. Looser patterns yield further candidates. Five labelers
vote on every span: a strict form, a gazetteer, words of its context that speak for
or against, and its borders. No true labels are needed: expectation-maximisation
estimates from the votes how reliable each labeler is and how likely each span is
personal data. These likelihoods then train a logistic classifier on the votes and
the span's shape, and the classifier decides about the loose candidates.

Spans with equal votes and shape are alike to both models, so the corpus is counted
by these first. The counts have at most 3 ** 5 * 18 rows, whatever the corpus.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import packed, saved, unpacked
from candlewick.llm.spans import SPAN, count_kind, find_spans, print_spans

BASE = ["email", "ip", "card", "phone"]
LOOSE = ["spelled", "number"]
KINDS = BASE + LOOSE
LABELERS = ["form", "gazetteer", "cue", "counter_cue", "border"]

# Possessive repeats and look-behinds only keep long runs from being tried again at
# every character; they find the same matches.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

SPELLED = (
    r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{2,64}+\x20?(?:\[at\]|\(at\)|\x20at\x20)\x20?[a-z0-9-]{2,64}"
    r"\x20?(?:\[dot\]|\(dot\)|\x20dot\x20)\x20?[a-z]{2,12}"
)
NUMBER = r"(?<![A-Za-z0-9+.()-])\(?[0-9]{3}\)?[\x20.-][0-9]{2,4}[\x20.-][0-9]{4}(?![0-9-])"

FORM = r"(?i)@|\[at\]|\(at\)|^\+|^[0-9]{3}-[0-9]{2}-[0-9]{4}$|^\([0-9]{3}\)|^[0-9]{16}$|^[0-9.]+\.[0-9.]+$"
#: Mail hosts and endings, dialling codes and card prefixes in common use.
GAZETTEER = (
    r"(?i)\b(gmail|yahoo|hotmail|outlook|icloud|proton|mail[0-9]*)\b|\b(com|org|net|edu|de|fr|es|uk)$"
    r"|^\+(1|33|34|44|49|39|31)\b|^(4|5[1-5]|3[47]|6011)[0-9 -]{11,}$"
)
#: Reserved addresses and numbers that belong to nobody.
NOBODY = r"^(0|10|127|255|192\.168|169\.254)\.|^000|^\(?0{3}|^1?234"
CUE = (
    r"(?i)\b(e-?mail|mail|call|phone|tel|mobile|contact|reach|fax|card|visa|ssn|social security"
    r"|address|write to|correo|tel[eé]fono|t[eé]l[eé]phone|courriel|telefon|anruf)\b[^A-Za-z]*$"
)
COUNTER_CUE = r"(?i)\b(order|version|isbn|issn|invoice|build|release|part|item|serial|figure|section)\b[^A-Za-z]*$"


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def find_candidates(text: Column) -> Column:
    """All spans of the certain kinds, and loose candidates that touch none of them."""
    return F.concat(
        find_spans(text, "email", EMAIL),
        find_spans(text, "ip", IP, lambda hit: F.regexp_like(hit, F.lit(rf"^{BYTE}(\.{BYTE}){{3}}$"))),
        find_spans(
            text,
            "card",
            CARD,
            lambda hit: F.length(_digits(hit)).between(13, 19) & F.call_function("luhn_check", _digits(hit)),
        ),
        find_spans(text, "phone", PHONE, lambda hit: F.length(_digits(hit)).between(9, 15)),
        find_spans(text, "spelled", SPELLED),
        find_spans(text, "number", NUMBER),
    )


def _without_overlaps(spans: Column) -> Column:
    base = F.filter(spans, lambda s: s["kind"].isin(BASE))
    loose = F.filter(
        spans,
        lambda s: s["kind"].isin(LOOSE)
        & ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])),
    )
    return F.concat(base, loose)


def _votes(text: Column, span: Column) -> Column:
    """What the labelers say (1 for, -1 against, 0 nothing), and the span's shape."""
    hit = span["hit"]
    before = F.substr(text, F.greatest(span["start"] - 29, F.lit(1)), F.least(span["start"], F.lit(30)))
    after = F.substr(text, span["end"] + 1, F.lit(1))
    says = lambda pattern, where: F.regexp_like(where, F.lit(pattern))
    votes = {
        "form": F.when(says(FORM, hit), 1).otherwise(0),
        "gazetteer": F.when(says(NOBODY, hit), -1).when(says(GAZETTEER, hit), 1).otherwise(0),
        "cue": F.when(says(CUE, before), 1).otherwise(0),
        "counter_cue": F.when(says(COUNTER_CUE, before), -1).otherwise(0),
        "border": F.when(says("[A-Za-z0-9]$", before) | says("^[A-Za-z0-9]", after), -1).otherwise(1),
    }
    length = F.when(F.length(hit) < 12, 0).when(F.length(hit) < 20, 1).otherwise(2)
    return F.struct(
        span["kind"].alias("kind"),
        span["start"].alias("start"),
        span["end"].alias("end"),
        hit.alias("hit"),
        *[v.cast("int").alias(k) for k, v in votes.items()],
        length.cast("int").alias("length"),
    )


def with_votes(docs: DataFrame) -> DataFrame:
    """``row``, the document, and ``voted``: its candidate spans with votes and shape."""
    text = F.coalesce(F.col("row.text"), F.lit(""))
    spans = packed(docs).select("row", find_candidates(text).alias("spans"))
    voted = F.transform(_without_overlaps(F.col("spans")), lambda s: _votes(text, s))
    return spans.select("row", voted.alias("voted"))


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def estimate_truth(votes: list[tuple[int, ...]], counts: list[int], passes: int = 50) -> list[float]:
    """How likely each vote pattern means personal data, by expectation-maximisation.

    Starts from the majority. Each labeler has its own share of every vote among
    true and among false spans; both are smoothed by one span for each vote.
    """
    truth = [_sigmoid(sum(v)) for v in votes]
    whole = sum(counts)
    for _ in range(passes):
        true = sum(t * n for t, n in zip(truth, counts))
        odds = math.log((true + 1) / (whole - true + 1))
        scores = [odds] * len(votes)
        for k in range(len(votes[0]) if votes else 0):
            for value in {v[k] for v in votes}:
                among = [i for i, v in enumerate(votes) if v[k] == value]
                yes = sum(truth[i] * counts[i] for i in among)
                no = sum((1 - truth[i]) * counts[i] for i in among)
                gain = math.log((yes + 1) / (true + 3)) - math.log((no + 1) / (whole - true + 3))
                for i in among:
                    scores[i] += gain
        truth = [_sigmoid(s) for s in scores]
    return truth


def _traits(row) -> list[str]:
    """The classifier's inputs that are on for a span, as ``name=value``."""
    return [f"{name}={row[name]}" for name in (*LABELERS, "kind", "length")]


def fit_classifier(rows: list, passes: int = 200, rate: float = 1.0, decay: float = 0.001) -> dict[str, float]:
    """Weights of a logistic classifier fitted to the estimated truth of counted spans."""
    truth = estimate_truth([tuple(r[k] for k in LABELERS) for r in rows], [r["spans"] for r in rows])
    traits = [["bias", *_traits(r)] for r in rows]
    weights = {name: 0.0 for own in traits for name in own}
    whole = sum(r["spans"] for r in rows)
    for _ in range(passes):
        slope = {name: decay * w for name, w in weights.items()}
        for own, t, r in zip(traits, truth, rows):
            error = (_sigmoid(sum(weights[n] for n in own)) - t) * r["spans"] / whole
            for name in own:
                slope[name] += error
        for name, s in slope.items():
            weights[name] -= rate * s
    return weights


def train(voted: DataFrame) -> dict[str, float]:
    """Count the spans of a corpus by votes and shape, and fit the span classifier to them."""
    counted = (
        voted.select(F.explode("voted").alias("s"))
        .select("s.*")
        .groupBy(*LABELERS, "kind", "length")
        .agg(F.count("*").alias("spans"))
    )
    return fit_classifier(counted.orderBy(*LABELERS, "kind", "length").collect())


def personal_spans(weights: dict[str, float]) -> Column:
    """The certain spans, and the loose ones that the classifier takes for personal data."""

    def score(span: Column) -> Column:
        terms = [
            F.when(span[name].cast("string") == value, F.lit(w)).otherwise(F.lit(0.0))
            for (name, _, value), w in ((n.partition("="), w) for n, w in weights.items() if "=" in n)
        ]
        return reduce(lambda a, b: a + b, terms, F.lit(weights.get("bias", -1.0)))

    kept = F.filter("voted", lambda s: s["kind"].isin(BASE) | (score(s) > 0))
    plain = F.transform(
        kept,
        lambda s: F.struct(*[s[f].alias(f) for f in ("kind", "start", "end", "hit")]),
    )
    return plain.cast(SPAN)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``personal``: spans of personal data in each text.

    Spans count code points and exclude their end. A null or empty text has none;
    null or repeated ids and repeated rows make no difference to a row's spans.
    """
    weights = train(with_votes(docs.select("text")))
    return unpacked(with_votes(docs), docs, personal=personal_spans(weights))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with each span of personal data replaced by its kind, as in ``<EMAIL>``.

    Overlapping spans are masked as one, by the kind that starts first. ``n_chars``
    is counted anew where a text has changed.
    """

    text = F.col("row.text")

    def step(state: Column, span: Column) -> Column:
        gap = F.substr(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mask = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        pieces = F.when(
            span["start"] >= state["at"], F.concat(state["pieces"], F.array(gap, mask))
        ).otherwise(state["pieces"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), pieces.alias("pieces"))

    def finish(state: Column) -> Column:
        rest = F.substr(text, state["at"] + 1, F.length(text))
        return F.array_join(F.concat(state["pieces"], F.array(rest)), "")

    weights = train(with_votes(docs.select("text")))
    found = with_votes(docs).select("row", personal_spans(weights).alias("personal"))
    in_order = F.array_sort(
        F.transform("personal", lambda s: F.struct(*[s[f].alias(f) for f in ("start", "end", "kind")]))
    )
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))
    changed = F.size("personal") > 0
    masked = found.withColumn("masked", F.when(changed, F.aggregate(in_order, first, step, finish)).otherwise(text))
    new = {"text": F.col("masked")}
    if "n_chars" in docs.columns:
        count = F.length("masked").cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(changed, count).otherwise(F.col("row.n_chars"))
    return unpacked(masked, docs, **new)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts of each certain kind per document, a digest of their spans, and all spans."""
    voted = saved(with_votes(docs.select("doc_id", "text")).select("row.doc_id", "voted"), "pii_spans")
    spans = F.col("personal")
    base = F.filter(spans, lambda s: s["kind"].isin(BASE))
    return voted.withColumn("personal", personal_spans(train(voted))).select(
        "doc_id",
        *[count_kind(spans, k).alias(f"n_{k}") for k in BASE],
        F.sha2(print_spans(base, KINDS, by_kind=True), 256).alias("base_sha256"),
        print_spans(spans, KINDS, by_kind=True).alias("spans"),
    )
