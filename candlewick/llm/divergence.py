"""Audit how the sources of a language differ in the words they use.

A term's price in a source is its smoothed share of the source's words, in billionths.
Two sources differ by the sum of the price differences of all terms. Every source keeps
its terms as sorted arrays of (term id, price), cut into blocks of ids. A pair of sources
is one task for each block: the ids of the shorter array are looked up in the longer one,
which tells the terms that both use; terms of one source meet the other's price of an
absent term, and what neither uses follows from the numbers alone.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.common import saved

#: Terms a task counts before it passes the counts on.
HELD_TERMS = 500_000
#: Terms in a block of ids, on average.
BLOCK_TERMS = 1 << 13
#: Counts are raised by this much, so that absent terms have a price too.
SMOOTHING = 5
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()

COUNTS = ["lang", "source", "term", "n", "docs"]


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` and ``docs``: occurrences, and documents with the term.

    Terms are runs of ASCII letters and all characters beyond ASCII, with A to Z
    lower-cased. Each source has a row without a term too, so that none gets lost. Null
    texts, languages and sources count as empty ones.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: dict[tuple, Counter] = defaultdict(Counter)
        documents: dict[tuple, Counter] = defaultdict(Counter)

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in uses.items():
                names = pa.array([None, *terms], pa.binary()).cast(pa.string())
                of = documents[lang, source]
                columns = [[lang] * len(names), [source] * len(names), names, [0, *terms.values()], [0, *map(of.get, terms)]]
                yield pa.RecordBatch.from_arrays([c if c is names else pa.array(c) for c in columns], COUNTS)
            uses.clear()
            documents.clear()

        held = 0
        for batch in batches:
            for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
                terms = Counter(text.encode("utf-8", "replace").translate(LETTERS).split())
                group = uses[lang, source]
                held -= len(group)
                group.update(terms)
                held += len(group)
                documents[lang, source].update(terms.keys())
                if held >= HELD_TERMS:
                    yield from passed_on()
                    held = 0
        yield from passed_on()

    filled = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = filled.mapInArrow(counted, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def price(n: Column, size: Column, kept: Column) -> Column:
    """1 + floor(10^9 * (n + 5) / (size + 5 * kept)), exact for counts up to 10^19; null without terms."""
    share = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    whole = F.nullif(size + SMOOTHING * kept, F.lit(0)).cast("decimal(20,0)")
    return F.call_function("div", share, whole) + 1


def _arrays(side: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ids and their prices; none for a source without terms in a block."""
    if not side.num_rows:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    entries = side["terms"].combine_chunks().flatten()
    return entries.field("id").to_numpy(), entries.field("price").to_numpy()


def difference(a: tuple, b: tuple, absent_a: int, absent_b: int) -> int:
    """How much the terms that ``a`` or ``b`` uses add to the difference of two sources that use none."""
    (ids, prices), (more_ids, more_prices) = a, b
    if len(ids) > len(more_ids):
        return difference(b, a, absent_b, absent_a)
    at = np.searchsorted(more_ids, ids)
    both = at < len(more_ids)
    both[both] = more_ids[at[both]] == ids[both]
    only = np.ones(len(more_ids), bool)
    only[at[both]] = False
    total = np.abs(prices[both] - more_prices[at[both]]).sum()
    total += np.abs(prices[~both] - absent_b).sum() + np.abs(more_prices[only] - absent_a).sum()
    return int(total - (len(ids) + only.sum()) * abs(absent_a - absent_b))


def _compare(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
    lang, one, other, absent_one, absent_other, _ = (k.as_py() for k in key)
    value = difference(_arrays(left), _arrays(right), absent_one, absent_other)
    return pa.table({"lang": [lang], "one": [one], "other": [other], "value": [value]})


def source_differences(sources: DataFrame, vectors: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item``, ``value``: each source and every other of its language.

    ``sources`` has ``lang, source, kept, absent``; ``vectors`` has ``lang, source, block, terms``.
    """
    one = sources.select("lang", F.col("source").alias("one"), "kept", F.col("absent").alias("absent_one"))
    other = sources.select("lang", F.col("source").alias("other"), F.col("absent").alias("absent_other"))
    pairs = saved(one.join(other, "lang").where("one < other"), "source_pairs")
    key = ["lang", "one", "other", "absent_one", "absent_other", "block"]

    def terms_of(side: str) -> DataFrame:
        joined = pairs.join(vectors.withColumnRenamed("source", side), ["lang", side])
        return joined.select(*[F.col(c).alias(c) for c in (*key, "terms")])

    left, right = terms_of("one"), terms_of("other")
    used = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(_compare, "lang string, one string, other string, value long")
    unused = F.coalesce(F.col("kept") * F.abs(F.col("absent_one") - F.col("absent_other")), F.lit(0))
    total = used.unionByName(pairs.select("lang", "one", "other", unused.alias("value"))).groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    both = F.array(*[F.struct(F.col(a).alias("source"), F.col(b).alias("item")) for a, b in (("one", "other"), ("other", "one"))])
    return total.select("lang", "value", F.inline(both)).select("lang", "source", "item", "value")


def divergence_report(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """How far each source is from the others of its language, and which terms it favours.

    Terms count that are in at least ``least_docs`` documents of the language. Part
    ``pair`` ranks the other sources by their difference. Part ``term`` ranks the terms
    whose price in the source is above that in the whole language, the first ``top`` of
    them. Repeated rows count as documents of their own. An empty table gives an empty
    result; a source that is alone in its language has no pairs.
    """
    counts = saved(count_terms(docs), "term_counts")
    kept = saved(
        counts.where("term is not null")
        .groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
        .where(F.col("docs") >= least_docs)
        .drop("docs"),
        "kept_terms",
    )
    blocks = 1 + kept.count() // BLOCK_TERMS
    numbered = kept.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks))).withColumn(
        "id", F.row_number().over(Window.partitionBy("lang", "block").orderBy("term")).cast("long")
    )
    used = saved(counts.drop("docs").join(numbered, ["lang", "term"]), "used_terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_n").alias("lang_size"))
    sizes = used.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    none = F.lit(0)
    sources = saved(
        counts.select("lang", "source")
        .distinct()
        .join(sizes, ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .fillna(0, ["size", "kept", "lang_size"])
        .withColumn("absent", F.coalesce(price(none, F.col("size"), F.col("kept")), none)),
        "term_sources",
    )
    priced = used.join(sources, ["lang", "source"]).withColumn("price", price(F.col("n"), F.col("size"), F.col("kept")))
    entries = F.sort_array(F.collect_list(F.struct("id", "price"))).alias("terms")
    vectors = saved(priced.groupBy("lang", "source", "block").agg(entries), "term_vectors")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(by_value).alias("rank")
    above = F.col("price") - price(F.col("lang_n"), F.col("lang_size"), F.col("kept"))
    favoured = priced.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above.alias("value")).where("value > 0")
    pairs = source_differences(sources, vectors).select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank)
    return pairs.unionByName(favoured.select("*", rank).where(F.col("rank") <= top))
