"""Exact copies, spelling groups and source differences against brute force."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from corpus_rows import SCHEMA, by_id
from pyspark.sql import functions as F

from candlewick.llm import divergence, exact_copies, spelling
from candlewick.session import run_folder


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("n", [1, 2, 3, 100, 5000])
def test_a_fuse_filter_misses_none_of_its_keys_and_passes_few_others(n):
    keys = np.random.default_rng(n).integers(0, 1 << 64, n + 50_000, dtype=np.uint64)
    made = exact_copies.FuseFilter.build(keys[:n])
    assert made.may_hold(keys[:n]).all()
    assert made.may_hold(keys[n:]).mean() < 0.01
    assert n < 5000 or len(made.cells) < 1.4 * n


def test_copies_equal_brute_force(docs, rows, careless, empty):
    extra = [(1000, " \t ", None, None, 0), (1001, rows[5][1].replace(" ", "\r\n "), None, None, 0), (1002, " " + rows[5][1], None, None, 0)]
    groups = defaultdict(list)
    for i, text, *_ in [*rows, *extra]:
        groups[plain(text)].append(i)
    df = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(extra, SCHEMA).select("doc_id", "text"))
    got = by_id(exact_copies.copies_report(df))
    assert len(got) == len(rows) + 3
    for text, ids in groups.items():
        for i in ids:
            want = min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest()
            assert tuple(got[i])[1:] == want
    assert exact_copies.copies_report(careless).count() == careless.count()
    assert exact_copies.copies_report(empty).count() == 0
    assert {r.doc_id for r in exact_copies.new_documents(docs).collect()} == {min(ids) for ids in groups.values() if min(ids) < 1000}
    assert exact_copies.new_documents(careless).columns == careless.columns
    assert exact_copies.new_documents(careless).count() == len({plain(r.text) for r in careless.collect()})


def test_batches_meet_all_snapshots_and_bytes_decide(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "BUCKET_KEYS", 16)
    texts = [f"text number {i}" for i in range(900)]
    batch = lambda numbers: spark.createDataFrame([(i, texts[i % 900]) for i in numbers], "doc_id long, text string")
    stored = [exact_copies.store_snapshot(exact_copies.distinct_texts(batch(r)), run_folder(spark, "snapshots")) for r in (range(100), range(100, 120))]
    fresh = exact_copies.new_documents(batch(range(950, 1800)), stored)
    assert sorted(r.doc_id for r in fresh.collect()) == list(range(1020, 1800))
    # a stored text altered under its old digest is not the same text any more
    altered = exact_copies.Snapshot(stored[0].texts.withColumn("text", F.concat("text", F.lit("!"))), stored[0].filters)
    assert exact_copies.new_documents(batch(range(50, 60)), [altered]).count() == 10
    nothing = exact_copies.store_snapshot(exact_copies.distinct_texts(batch([])), run_folder(spark, "snapshots"))
    assert exact_copies.new_documents(batch(range(5)), [nothing]).count() == 5


def one_letter_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def slow_groups(counts):
    near = defaultdict(set)
    for a, b in combinations(counts, 2):
        if one_letter_apart(a, b):
            near[a].add(b)
            near[b].add(a)
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * n else None
    out = {}
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out[w] = form[w], root, n, len(near[w]), counts[form[w]] if form[w] else None
    return out


def test_spelling_groups_equal_comparing_all_words(spark):
    draw = random.Random(4)
    counts = {"".join(draw.choices("abé", k=draw.randint(3, 6))): int(10 ** draw.uniform(0.4, 5)) for _ in range(500)}
    counts |= {"loop" + "a" * k: 2 * 11**k for k in range(1, 12)}
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_groups(df).collect()}
    assert got == slow_groups(counts)
    assert got["loopa"][1] == "loop" + "a" * 11


def test_words_are_runs_of_latin_letters(docs, rows, careless, empty):
    want = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for r in rows for w in re.findall("[A-Za-zÀ-ÿ]+", r[1] or ""))
    got = {r.word: r.n for r in spelling.count_words(docs).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 7 and n > 1}
    assert len(spelling.count_words(docs, 1, 1).collect()) == len(want)
    assert spelling.spelling_report(careless).columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert spelling.spelling_report(careless).count() > 0 and spelling.spelling_report(empty).count() == 0


def test_words_are_counted_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 50)
    rows = [(i, " ".join(f"letters{chr(97 + (i + j) % 26)}{chr(97 + j)}" for j in range(20))) for i in range(60)] + [(60, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    want = Counter(w for _, text in rows for w in (text or "").split())
    assert {r.word: r.n for r in spelling.count_words(df, least_count=1).collect()} == want


def test_texts_can_be_made_where_their_words_are_counted(spark):
    df = spark.createDataFrame([(1, "first"), (2, "first"), (3, None)], "doc_id long, text string")
    made = spelling.count_words(df, text_of=lambda doc_id, text: f"{text or 'missing'}document again {doc_id}", columns=("doc_id", "text"))
    assert {r.word: r.n for r in made.collect()} == {"firstdocument": 2}


def slow_audit(rows, least_docs, top):
    split = lambda t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    docs_with, uses, sources = Counter(), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, _ in rows:
        lang, source, words = lang or "", source or "", split(text)
        sources[lang].add(source)
        docs_with.update((lang, w) for w in set(words))
        uses[lang, source].update(words)
        uses[lang, None].update(words)
    out = set()
    for lang, own in sources.items():
        kept = [w for (at, w), n in docs_with.items() if at == lang and n >= least_docs]

        def prices(source):
            counts = uses[lang, source]
            size = sum(counts[w] for w in kept) + 5 * len(kept)
            return {w: 1 + 10**9 * (counts[w] + 5) // size for w in kept}

        price = {s: prices(s) for s in [*own, None]}
        for s in own:
            pairs = [(-sum(abs(price[s][w] - price[o][w]) for w in kept), o.encode(), o) for o in own - {s}]
            terms = [(price[None][w] - price[s][w], w.encode(), w) for w in kept if uses[lang, s][w] and price[s][w] > price[None][w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -value, k) for k, (value, _, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("block, held", [(divergence.BLOCK_TERMS, divergence.HELD_TERMS), (20, 50)])
def test_source_differences_equal_brute_force(spark, rows, careless, empty, monkeypatch, block, held):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block)
    monkeypatch.setattr(divergence, "HELD_TERMS", held)
    more = [(i, t, ["en", "fr", None][i % 3], s, n) for i, t, _, s, n in rows] + [(99, "rare", "xx", "a", 4), (98, None, "xx", "b", 0), (97, "!", "en", "none", 0)]
    docs = spark.createDataFrame(more, SCHEMA).withColumns({c: F.lit("clash") for c in ("n", "term", "item", "value", "rank", "block")})
    got = {tuple(r) for r in divergence.divergence_report(docs.repartition(4), least_docs=4, top=9).collect()}
    assert got == slow_audit(more, 4, 9)
    assert divergence.divergence_report(careless, 2).count() == len(slow_audit(careless.collect(), 2, 50))
    assert divergence.divergence_report(empty).count() == 0


def test_prices_of_very_frequent_terms_are_exact(spark):
    n, size, kept = 3 * 10**15 + 7, 7 * 10**15 + 1, 10**8
    got = spark.range(1).select(divergence.price(F.lit(n), F.lit(size), F.lit(kept))).first()[0]
    assert got == 1 + 10**9 * (n + 5) // (size + 5 * kept)
