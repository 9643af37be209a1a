"""Find, order and print spans of text with SQL functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<kind:string,start:int,end:int,hit:string>>"


def no_spans() -> Column:
    return F.array().cast(SPAN)


def find_spans(
    text: Column, kind: str, pattern: str, keep: Callable[[Column], Column] | None = None
) -> Column:
    """Leftmost non-overlapping matches that pass ``keep``, as code-point spans.

    The pieces between the matches give the positions: a match starts where the
    pieces and matches before it end.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(
        F.split(text, pattern, -1),
        hits,
        lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit")),
    )

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.coalesce(F.length(pair["hit"]), F.lit(0))
        good = pair["hit"].isNotNull()
        if keep is not None:
            good = good & keep(pair["hit"])
        span = F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["hit"].alias("hit")
        )
        found = F.when(good, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.cast(SPAN).alias("found"))

    first = F.struct(F.lit(0).alias("at"), no_spans().alias("found"))
    return F.when(
        F.regexp_like(text, F.lit(pattern)), F.aggregate(pairs, first, step, lambda s: s["found"])
    ).otherwise(no_spans())


def kind_rank(kind: Column, kinds: list[str]) -> Column:
    return F.array_position(F.array(*[F.lit(k) for k in kinds]), kind).cast("int")


def print_spans(spans: Column, kinds: list[str], by_kind: bool) -> Column:
    """``kind:start:end`` of every span, joined by commas.

    In order of start and then kind, or of kind and then start.
    """
    def sortable(s: Column) -> Column:
        rank = kind_rank(s["kind"], kinds)
        first, second = (rank, s["start"]) if by_kind else (s["start"], rank)
        label = F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
        return F.struct(first.alias("a"), second.alias("b"), label.alias("label"))

    return F.array_join(F.transform(F.array_sort(F.transform(spans, sortable)), lambda x: x["label"]), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
