"""Fingerprints, near-duplicate groups and repeated passages against brute force."""

import hashlib
import re

import numpy as np
import pandas as pd
import pytest
import xxhash
from corpus_rows import by_id

from candlewick.llm import components, digests, simhash, substrings

WORD = r"[^\x20\x09-\x0D]+"


def slow_print(text, k=3):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + k]) for i in range(len(words) - k + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    """Smallest id reachable over links of at most two bits."""
    least = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if least[j] < least[i] and (a ^ b).bit_count() <= 2:
                    least[i], changed = least[j], True
    return least


def test_fingerprints_and_groups_equal_brute_force(docs, rows):
    prints = {r[0]: slow_print(r[1]) for r in rows}
    want = groups(prints)
    for i, r in by_id(simhash.near_duplicate_report(docs)).items():
        assert r.fingerprint == f"{prints[i]:016x}" and r.component_id == want[i]
    kept = {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()}
    assert kept == set(want.values())


def test_links_join_long_chains_of_close_fingerprints(spark):
    draw = np.random.default_rng(3)
    prints = {int(p) for p in draw.integers(0, 1 << 63, 200)}
    for start in list(prints)[:20]:
        for _ in range(12):
            start ^= 1 << int(draw.integers(64)) | 1 << int(draw.integers(64))
            prints.add(start)
    ids = dict(enumerate(sorted(simhash._signed(p) for p in prints)))
    df = spark.createDataFrame([(p,) for p in ids.values()], "print long")
    found = {r.node: r.root for r in components.connected_components(simhash.close_links(df)).collect()}
    want = groups({i: p & (1 << 64) - 1 for i, p in ids.items()})
    assert {i: found.get(p, p) for i, p in ids.items()} == {i: ids[least] for i, least in want.items()}


def test_components_of_a_path_a_star_and_a_loop(spark):
    path = [(i, i + 1) for i in range(60)]
    star = [(100, i) for i in range(101, 400)]
    df = spark.createDataFrame([*path, *star, (500, 500)], "node long, other long")
    found = {r.node: r.root for r in components.connected_components(df).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 400)}


def test_near_copies_of_careless_and_empty_tables(careless, empty):
    assert simhash.near_duplicate_report(careless).count() == careless.count()
    kept = simhash.drop_near_duplicates(careless)
    assert kept.columns == careless.columns
    prints = {simhash.fingerprint(r.text) & (1 << 64) - 1 for r in careless.collect()}
    want = set(groups(dict(enumerate(prints))).values())
    assert kept.count() == len(want)
    assert simhash.drop_near_duplicates(empty).count() == 0 == simhash.near_duplicate_report(empty).count()


def test_one_text_stays_of_each_group_whatever_its_ids(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(40)) for w in ("red", "blue", "green"))
    rows = [(1, one), (1, one), (1, two), (2, two), (None, one), (None, three), (None, three), (3, None), (4, "")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in kept} == {(1, one), (1, two), (None, three), (3, None)} and len(kept) == 4


def slow_removal(rows, n=13):
    first, out = {}, {}
    split = {i: re.findall(WORD, t or "") for i, t, *_ in rows}
    for i, words in split.items():
        for k in range(len(words) - n + 1):
            key = tuple(words[k : k + n])
            first[key] = min(i, first.get(key, i))
    for i, words in split.items():
        gone = {k + j for k in range(len(words) - n + 1) if first[tuple(words[k : k + n])] < i for j in range(n)}
        out[i] = len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)
    return out


@pytest.mark.parametrize("gathered, range_bytes", [(substrings.GATHERED, substrings.RANGE_BYTES), (500, 20_000)])
def test_repeated_passages_equal_brute_force(docs, rows, gathered, range_bytes, monkeypatch):
    monkeypatch.setattr(substrings, "GATHERED", gathered)
    monkeypatch.setattr(substrings, "RANGE_BYTES", range_bytes)
    want = slow_removal(rows)
    for i, r in by_id(substrings.repeated_passage_report(docs)).items():
        n, removed, kept = want[i]
        assert (r.n_words, r.n_removed, r.kept_sha256) == (n, removed, hashlib.sha256(kept.encode()).hexdigest())
    left = by_id(substrings.remove_repeated_passages(docs))
    assert {i: t.text for i, t in left.items()} == {i: want[i][2] if want[i][1] else t for i, t, *_ in rows}


def test_marked_windows_of_copies_spread_over_all_groups():
    hashes = substrings.window_hashes(" ".join(map(str, range(60))))
    found = [substrings._settle([(i, 7) for i in ids], [hashes] * 400, 8) for ids in (range(400), range(400, 800))]
    compared = [substrings._compare(rows, 8) for _, rows in pd.concat(found).groupby("group")]
    groups = {g: substrings._by_document(rows) for g, rows in pd.concat(compared).groupby("group")}
    assert len(groups) == 8 and max(map(len, groups.values())) < 200
    assert sorted(i for own in groups.values() for i in own["doc_id"]) == list(range(1, 800))
    assert all(len(places) == 4 * len(hashes) for own in groups.values() for places in own["places"])


def test_repeated_passages_of_careless_and_empty_tables(careless, empty):
    assert substrings.repeated_passage_report(careless).where("n_removed > 0").count() == 0
    assert substrings.remove_repeated_passages(careless).count() == careless.count()
    assert substrings.remove_repeated_passages(empty).count() == 0


def test_digests_follow_the_next_document(docs, rows, careless, empty):
    texts = {i: t or "" for i, t, *_ in rows}
    got = by_id(digests.compare_with_edits(docs))
    assert len(got) == len(texts)
    for i, r in got.items():
        following, k = texts[i - 1 if i else max(texts)], len(texts[i]) // 3
        changed = texts[i][: len(texts[i]) - k] + following[:k]
        assert r.n_chars == len(texts[i]) and r.edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert r.fingerprint == digests.digest(texts[i]).hex() and r.edited_fingerprint == digests.digest(changed).hex()
        assert r.near_edited == digests.likeness(digests.digest(texts[i]), digests.digest(changed))
        assert r.near_next == digests.likeness(digests.digest(texts[i]), digests.digest(following))
    assert got[3].fingerprint == got[40].fingerprint
    assert digests.compare_with_edits(careless).count() == careless.count()
    assert digests.compare_with_edits(empty).count() == 0


def test_likeness_tells_edits_from_other_texts(rows):
    texts = [r[1] for r in rows[10:40]]
    prints = [digests.digest(t) for t in texts]
    edits = [digests.digest(digests.edited(t, n)) for t, n in zip(texts, texts[1:])]
    near = [digests.likeness(a, b) for a, b in zip(prints, edits)]
    far = [digests.likeness(a, b) for a, b in zip(prints, prints[1:])]
    assert np.mean([a > b for a, b in zip(near, far)]) > 0.95
    assert digests.likeness(prints[0], prints[0]) == 1 and 0 <= min(far)
