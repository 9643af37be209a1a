"""Quality, repetition, tokens, shards and mixes against brute force or the laws they promise."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus_rows import SCHEMA, by_id, prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlewick.llm import bpe, mixing, quality, repetition, sharding

WORD = r"[^\x20\x09-\x0D]+"


def test_repetition_counts_equal_brute_force(docs, rows, careless, empty):
    got = by_id(repetition.repetition_report(docs))
    for i, text, *_ in rows:
        text, r = text or "", got[i]
        words = re.findall(WORD, text)
        threes = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if threes[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        assert r.n_words == len(words) and r.word_chars == sum(map(len, words))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text)) and r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == len(repeated)
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)
    assert all(got[i].kept for i in range(2, 47))
    assert repetition.repetition_report(careless).count() == careless.count()
    assert repetition.repetition_report(empty).count() == 0


def test_repeated_runs_equal_comparing_all_suffixes():
    draw = np.random.default_rng(5)
    for n in (0, 1, 2, 3, 17, 60):
        for letters in (1, 2, 4):
            w = draw.integers(0, letters, n)
            same = lambda i, j: next((k for k in range(n) if max(i, j) + k >= n or w[i + k] != w[j + k]), n)
            want = [max((same(i, j) for j in range(n) if j != i), default=0) for i in range(n)]
            assert repetition.repeated_runs(w).tolist() == want


def test_a_long_repeat_is_rejected_and_a_short_one_is_not():
    text, limits = prose(1, 400), repetition.RepetitionLimits()
    assert not repetition.measure(f"{text} {text[:2000]} {prose(2, 30)} {text[:2000]}", limits)[6]
    assert repetition.measure(f"{text} {text[:100]}", limits)[6]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_vocabulary())


@pytest.fixture(scope="module")
def encoder():
    with open(bpe.default_vocabulary(), encoding="utf-8") as f:
        return bpe.WordBpe(f.read())


def test_tokens_equal_the_tokenizers_library(docs, rows, careless, empty, library, spark):
    extra = ["a<|endoftext|>B <|startoftext|> <|END|>", "it's WE'LL don'ts ''s", "ΑΣ Σ 1234 ½ ² Ⅷ", "é ͅ ẞ ǅ", "=" * 3000]
    texts = {r[0]: r[1] for r in rows} | {1000 + i: t for i, t in enumerate(extra)}
    more = spark.createDataFrame([(i, t) for i, t in texts.items() if i >= 1000], "doc_id long, text string")
    got = by_id(bpe.token_report(docs.select("doc_id", "text").union(more)))
    for i, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    assert bpe.encode_documents(careless.drop("ids")).where("ids is null").count() == 0
    assert bpe.encode_documents(empty).count() == 0


def test_verified_guesses_equal_exact_merging(encoder, library):
    draw = np.random.default_rng(11)
    syllables = ["ing", "tion", "er", "un", "the", "ab", "s", "ed", "ly", "z", "qu", "oo", "é", "ment", "x", "aaa", "re"]
    words = ["".join(draw.choice(syllables, draw.integers(1, 7))) for _ in range(6000)]
    plain = [w.encode().decode("latin-1").translate(encoder.letters) for w in words]
    exact = [encoder.merge(encoder._letter_ids(w + bpe.END)) for w in plain]
    assert encoder.encode_words(words) == exact
    assert exact[:1000] == [tuple(library.encode(w, add_special_tokens=False).ids) for w in words[:1000]]
    guessed = [tuple(encoder.guess(w)) for w in plain]
    assert any(g != e for g, e in zip(guessed, exact)), "some guesses must fail for the check to matter"


def test_merging_looks_up_each_pair_once(encoder, monkeypatch):
    class Counted(dict):
        lookups = 0

        def get(self, *args):
            self.lookups += 1
            return super().get(*args)

    word = encoder._letter_ids("internationalisations" + bpe.END)
    whole = encoder.merge(word)
    tables = {name: Counted(value) for name, value in vars(encoder).items() if name in ("ranks", "merges")}
    for name, table in tables.items():
        monkeypatch.setattr(encoder, name, table)
    assert encoder.merge(word) == whole
    assert 0 < sum(t.lookups for t in tables.values()) <= 3 * len(word)


def test_plain_ascii_text_is_split_like_any_other(encoder):
    text = "".join(f"it{chr(c)}s {chr(c)}'ll{chr(c)}9A" for c in range(128))
    assert bpe.split_words(text) == bpe.split_words(text + " é")[:-1]


def test_every_letter_is_split_and_folded_like_the_library(encoder, library):
    odd = []
    for start in range(0, 0x20000, 64):
        text = " ".join(f"a{chr(c)}b" for c in range(start, start + 64) if not 0xD800 <= c < 0xE000)
        if text and next(encoder.encode([text])) != library.encode(text, add_special_tokens=False).ids:
            odd.append(hex(start))
    assert not odd


def test_shards_keep_equal_texts_together_and_are_even(docs, rows, careless, empty):
    got = by_id(sharding.shard_report(docs))
    slots, loads, of_text = defaultdict(list), Counter(), defaultdict(set)
    for i, text, *_ in rows:
        raw, r = (text or "").encode(), got[i]
        assert r["size"] == len(raw) + 1 and r.text_crc32 == zlib.crc32(raw)
        slots[r.shard].append(r.slot)
        loads[r.shard] += r["size"]
        of_text[text or ""].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(16))
    assert all(len(s) == 1 for s in of_text.values())
    assert sharding.assign_shards(careless).count() == careless.count()
    assert sharding.assign_shards(empty).count() == 0


def test_schedule_is_even():
    sizes = np.random.default_rng(1).integers(1, 1000, 5000).tolist()
    loads = Counter()
    for size, shard in zip(sizes, sharding.schedule(sizes, 16)):
        loads[shard] += size
    assert max(loads.values()) - min(loads.values()) <= 10


def targets(sizes, weights, share=1.5):
    """Share the whole by weight, hold what is above its cap, and share the excess again."""
    whole, held = share * sum(sizes.values()), {}
    while True:
        rest = {s: w for s, w in weights.items() if s not in held}
        left = whole - sum(held.values())
        now = {s: left * w / sum(rest.values()) for s, w in rest.items()}
        above = [s for s in now if now[s] > 2 * sizes[s]]
        if not above:
            return held | now
        held |= {s: 2 * sizes[s] for s in above}


def test_mix_meets_its_targets(spark, careless, empty):
    texts = [(i, prose(i, 20 + i % 90), "en", s, 0) for i in range(600) for s in [["b", "a", None, "ä", "Z"][min(4, i % 9)]]]
    docs = spark.createDataFrame(texts, SCHEMA).repartition(4)
    got = mixing.mix_report(docs).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix_report(docs.repartition(7)).collect()))
    source, sizes, taken, target = {t[0]: t[3] for t in texts}, Counter(), Counter(), {}
    for r in got:
        s = source[r.doc_id]
        assert 0 <= r.taken <= 2 * r["size"] and r["size"] == len(re.findall(WORD, texts[r.doc_id][1]))
        sizes[s] += r["size"]
        taken[s] += r.taken
        target[s] = r.target
    want = targets(sizes, dict(zip(["Z", "a", "b", "ä", None], [3, 1, 2, 3, 1])))
    for s in want:
        assert target[s] == pytest.approx(want[s]) and taken[s] == pytest.approx(want[s], rel=0.01)
    mixed = [r.doc_id for r in mixing.mixed_documents(docs).collect()]
    copies = Counter(mixed)
    assert all(abs(copies[r.doc_id] - r.taken / r["size"]) <= 0.5 for r in got)
    # every tenth of the mix has the sources in their shares, by words
    words = {r.doc_id: r["size"] for r in got}
    for part in np.array_split(mixed, 10):
        of = Counter()
        for i in part.tolist():
            of[source[i]] += words[i]
        assert all(abs(of[s] / of.total() - want[s] / sum(want.values())) < 0.06 for s in want)
    assert mixing.mix_sources(careless).count() == careless.count()
    assert mixing.mixed_documents(careless).count() > 0
    assert mixing.mix_sources(empty).count() == 0 == mixing.mixed_documents(empty).count()


@pytest.mark.parametrize("few, longest", [(4, 1 << 40), (4, 64)])
def test_long_slots_leave_no_source_short(spark, monkeypatch, few, longest):
    monkeypatch.setattr(mixing, "FEW_SLOTS", few)
    monkeypatch.setattr(mixing, "SLOT_WORDS", longest)
    sources = ["large"] * 300 + ["a"] * 2 + ["small"] * 5 + ["tiny"]
    docs = spark.createDataFrame([(i, prose(i, 7 + i % 50), "en", s, 0) for i, s in enumerate(sources)], SCHEMA)
    got = mixing.mix_report(docs).collect()
    taken, target = Counter(), {}
    for r in got:
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]] = r.target
        assert 0 <= r.taken <= 2 * r["size"]
    assert len(target) == 4 and all(abs(taken[s] - target[s]) <= 0.5 for s in target)


def test_slots_stay_short_in_large_mixes(spark):
    parts = spark.createDataFrame([("sa", 10**9, 4e8), ("sb", 1000, 2000.0)], "site string, source_size long, target double")
    slots = mixing.schedule(parts).groupBy("site").agg(F.count("*"), F.max("rank"), F.max("words")).collect()
    assert sorted(map(tuple, slots)) == [("sa", 781250, 781249, 512), ("sb", 4, 3, 512)]


def test_tables_that_grow_with_the_corpus_are_not_broadcast(spark):
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"), F.lit("s").alias("source"))
    plan = mixing.mix_sources(docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    for joined in plan.split("BroadcastExchange")[1:]:
        assert "Generate" not in joined.split("Join")[0]


def test_the_schedule_spreads_every_source_evenly(spark):
    parts = spark.createDataFrame([("sa", 1000, 700.0), ("sb", 900, 200.0), ("sc", 90, 124.0)], "site string, source_size long, target double")
    slots = [r.site for r in mixing.schedule(parts).orderBy("slot").collect()]
    assert len(slots) == 1024 and Counter(slots) == {"sa": 700, "sb": 200, "sc": 124}
    for at in range(0, 1024, 128):
        assert abs(slots[at : at + 128].count("sa") - 87.5) < 3


def test_quality_on_held_out_labels(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{path}/{t}.parquet") for t in ("documents", "labels"))
    train, rest = labels.where("doc_id % 2 = 0"), labels.where("doc_id % 2 = 1")
    judged = quality.judge_quality(docs, train).join(rest, "doc_id").select("good", "quality").toPandas()
    good = judged.quality == 1
    assert (judged.good == good).mean() > 0.97 and judged.good[good].mean() > 0.99


def test_quality_of_odd_tables(docs, careless, empty, spark):
    labels = spark.createDataFrame([(i, int(i < 45), None) for i in range(60)] + [(None, 1, None), (3, None, 1)], "doc_id long, quality int, toxic int")
    judged = by_id(quality.judge_quality(docs, labels))
    assert judged[20].good and not judged[57].good and set(docs.columns) <= set(judged[20].asDict())
    assert quality.judge_quality(careless, labels).count() == careless.count()
    assert quality.judge_quality(careless, labels.limit(0)).count() == careless.count()
    assert quality.drop_poor_documents(empty, labels).count() == 0


def test_sparse_sites_lean_on_the_whole_corpus(spark):
    rows = [(f"s{i}", "en", 0.9 if i % 3 else 0.2) for i in range(30) for _ in range(50)] + [("new", "en", 0.0)]
    records = {r.site: r for r in quality.site_records(spark.createDataFrame(rows, "site string, section string, p_text double")).collect()}
    assert records["s0"].p_site < 0.3 and records["s1"].p_site > 0.85 and 0.3 < records["new"].p_site < 0.7
