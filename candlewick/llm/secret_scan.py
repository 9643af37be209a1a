"""Find credentials in text: known shapes, and strings of high entropy.

A sliding window runs over every long string that mixes letters and digits. A
window whose Shannon entropy is high for the string's character class marks the
characters it covers. Moving the window by one changes two counts only, those of
the character that enters and the one that leaves, so the entropy is updated from
these two instead of being computed anew. An allow-list keeps examples and alphabet
runs out of the result; it judges the marked characters only. Labelled hashes and
names made of words and numbers stay out too, and the plain folders before the last
part of a path are not looked at.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import packed, unpacked
from candlewick.llm.spans import SPAN, count_kind, find_spans, print_spans

ASSIGN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
KINDS = ["assign", "access", "hex", "entropy"]
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}"
#: Characters of a string that are looked at together.
PIECE = 256


@dataclass(frozen=True)
class CharacterClass:
    """Strings of one alphabet, and the bits a character at which a window is suspicious."""

    pattern: str
    bits: float


#: Of random strings of 24 characters, about one in a hundred has no window with these bits.
CLASSES = (
    CharacterClass(r"^[0-9a-fA-F-]+$", 3.0),
    CharacterClass(r"^([a-z0-9]+|[A-Z0-9]+)$", 3.54),
    CharacterClass(r"^[A-Za-z0-9]+$", 3.74),
    CharacterClass(r"^[A-Za-z0-9+/_=-]+$", 3.78),
)

#: Parts of high entropy that are no secrets.
ALLOWED = (r"(?i)example|placeholder|changeme|xxxx|0123456789|abcdefgh",)
#: Whole strings that are ids or labelled hashes.
LABELLED = (
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
    r"(?i)^sha(1|256|512)[-_=]",
)
#: The plain folders that a path starts with.
FOLDERS = r"^[A-Za-z_/-]*/[A-Za-z_-]+/"
#: Names made of words and numbers have no letter after a digit and no capital that begins no word.
IRREGULAR = r"[0-9][A-Za-z]|[a-z][A-Z](?![a-z])"


def _weight(count: Column) -> Column:
    return F.when(count > 0, count * F.log2(count)).otherwise(F.lit(0.0))


def _occurrences(part: Column, character: Column) -> Column:
    return (F.length(part) - F.length(F.replace(part, character, F.lit("")))).cast("double")


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it stands there."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def hot_range(text: Column, bits: Column, window: int) -> Column:
    """Start and end of the part covered by windows of at least ``bits`` entropy; start -1: none.

    Spark finds a character by counting from the start of its string. So the text is cut
    into short pieces, each with the start of the next one, and the time grows with its length.
    """
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))

    def with_next(pieces: Column) -> Column:
        return F.zip_with(
            pieces,
            F.slice(pieces, F.lit(2), F.size(pieces)),
            lambda piece, after: F.concat(piece, F.coalesce(F.left(after, F.lit(window - 1)), F.lit(""))),
        )

    def outer(hot: Column) -> Column:
        first, last = F.get(hot, F.lit(0)), F.try_element_at(hot, F.lit(-1))
        return F.struct(
            F.coalesce(first["at"] + first["hot"]["start"], F.lit(-1)).alias("start"),
            F.coalesce(last["at"] + last["hot"]["end"], F.lit(-1)).alias("end"),
        )

    judged = F.transform(
        _named(pieces, with_next), lambda piece, i: F.struct((i * PIECE).alias("at"), _hot_piece(piece, bits, window).alias("hot"))
    )
    return _named(F.filter(judged, lambda x: x["hot"]["start"] >= 0), outer)


def _hot_piece(text: Column, bits: Column, window: int) -> Column:
    def step(state: Column, i: Column) -> Column:
        def counts(kept: Column) -> Column:
            return F.struct(
                _occurrences(kept, F.substr(text, i, F.lit(1))).alias("seen"),
                _occurrences(kept, F.substr(text, i - window, F.lit(1))).alias("left"),
            )

        def total(c: Column) -> Column:
            grown = state["total"] + _weight(c["seen"] + 1) - _weight(c["seen"])
            return grown + F.when(i > window, _weight(c["left"]) - _weight(c["left"] + 1)).otherwise(F.lit(0.0))

        def moved(total: Column) -> Column:
            hot = (i >= window) & (F.log2(F.lit(float(window))) - total / window >= bits)
            start = F.when(hot & (state["start"] < 0), i - window).otherwise(state["start"])
            end = F.when(hot, i).otherwise(state["end"])
            return F.struct(total.alias("total"), start.cast("int").alias("start"), end.cast("int").alias("end"))

        # i counts characters from 1; "kept" is the window without the two that change
        kept = F.substr(text, F.greatest(i - window + 1, F.lit(1)), F.least(i - 1, F.lit(window - 1)))
        return _named(_named(_named(kept, counts), total), moved)

    first = F.struct(F.lit(0.0).alias("total"), F.lit(-1).alias("start"), F.lit(-1).alias("end"))
    return F.aggregate(F.sequence(F.lit(1), F.length(text)), first, step)


def entropy_spans(text: Column, window: int, allowed: tuple[str, ...]) -> Column:
    """Parts of long strings whose sliding windows are close to random for their alphabet."""

    def candidate(hit: Column) -> Column:
        good = F.regexp_like(hit, F.lit("[0-9]")) & F.regexp_like(hit, F.lit("[A-Za-z]"))
        for pattern in LABELLED:
            good = good & ~F.regexp_like(hit, F.lit(pattern))
        return good

    def file_name(span: Column) -> Column:
        name = F.regexp_replace(span["hit"], FOLDERS, "")
        return F.struct((span["end"] - F.length(name)).alias("start"), name.alias("hit"))

    def secret(x: Column) -> Column:
        part = F.substr(x["hit"], x["hot"]["start"] + 1, x["hot"]["end"] - x["hot"]["start"])
        good = (x["hot"]["start"] >= 0) & F.regexp_like(part, F.lit(IRREGULAR))
        for pattern in allowed:
            good = good & ~F.regexp_like(part, F.lit(pattern))
        return good

    def classed(span: Column) -> Column:
        bits = F.lit(CLASSES[-1].bits)
        for c in reversed(CLASSES[:-1]):
            bits = F.when(F.regexp_like(span["hit"], F.lit(c.pattern)), F.lit(c.bits)).otherwise(bits)
        return F.struct(span["start"].alias("start"), span["hit"].alias("hit"), bits.alias("bits"))

    def narrowed(span: Column) -> Column:
        hot = hot_range(span["hit"], span["bits"], window)
        return F.struct(span["start"].alias("at"), hot.alias("hot"), span["hit"].alias("hit"))

    def moved(x: Column) -> Column:
        return F.struct(
            F.lit("entropy").alias("kind"),
            (x["at"] + x["hot"]["start"]).alias("start"),
            (x["at"] + x["hot"]["end"]).alias("end"),
            x["hit"].alias("hit"),
        )

    # the class is a step of its own: as part of the next one it would be told anew for every character
    named = F.transform(find_spans(text, "entropy", CANDIDATE, candidate), file_name)
    hot = F.filter(F.transform(F.transform(named, classed), narrowed), secret)
    return F.transform(hot, moved).cast(SPAN)


def scan_secrets(
    docs: DataFrame, window: int = 20, allowed: tuple[str, ...] = ALLOWED
) -> DataFrame:
    """Add ``secrets``: the spans of credentials in each text, those of known shape first.

    ``assign``: a value of 8 or more characters set to a password-like name;
    ``access``: an access key id; ``hex``: 32 or more lower-case hex digits;
    ``entropy``: other strings of high entropy that touch none of these. Spans
    count code points and exclude their end. A null or empty text has none. Rows
    are judged one by one, so repeated rows and ids get equal results.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    value = F.regexp_extract
    known = F.concat(
        find_spans(text, "assign", ASSIGN, lambda hit: F.length(value(hit, ASSIGN, 2)) >= 8),
        find_spans(text, "access", r"AKIA[A-Z0-9]{12,}"),
        find_spans(text, "hex", r"(?<![0-9a-f])[0-9a-f]{32,}"),
    )
    staged = packed(docs).select(
        "row", known.alias("known"), entropy_spans(text, window, allowed).alias("random")
    )
    fresh = F.filter(
        "random",
        lambda r: ~F.exists("known", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])),
    )
    return unpacked(staged, docs, secrets=F.concat("known", fresh))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts of each known shape per document, a digest of their spans, and all spans."""
    spans = F.col("secrets")
    known = F.filter(spans, lambda s: s["kind"] != "entropy")
    return scan_secrets(docs.select("doc_id", "text")).select(
        "doc_id",
        *[count_kind(spans, k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(print_spans(known, KINDS, by_kind=False), 256).alias("base_sha256"),
        print_spans(spans, KINDS, by_kind=False).alias("spans"),
        count_kind(spans, "entropy").alias("n_entropy"),
    )
