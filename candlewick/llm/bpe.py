"""Encode text with the byte-pair vocabulary of a tokenizer file, and decode it.

Merging pair by pair is slow, so most words never go through it. The longest tokens
that fit, taken from the left, are a guess at a word's encoding. The guess is right
just when every adjacent pair of its tokens is compatible: when no merge joins the
end of one to the start of the next while both are still being built. All pairs of a
batch are tested at once, and only words with a failing pair are merged exactly.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END = "</w>"
PIECE = regex.compile(r"\p{L}+|'s|'t|'re|'ve|'m|'ll|'d|\p{N}|[^\s\p{L}\p{N}]+")
#: The same for lower-cased ASCII text, which takes half the time.
ASCII_PIECE = re.compile(r"[a-z]+|'s|'t|'re|'ve|'m|'ll|'d|[0-9]|[^ \t-\ra-z0-9]+")
NEVER = int(np.iinfo(np.int64).max)
#: Words whose encodings a worker remembers, and the longest word worth remembering.
REMEMBERED, LONGEST = 300_000, 40
#: Characters of text that are split into words at a time, at least one text.
GROUP = 1 << 19


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte: itself, or the next free one from 256."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


def _has_unassigned(words: list[str]) -> bool:
    """Whether any character is missing from this Python's Unicode tables; other libraries may know it."""
    return any(unicodedata.category(c) == "Cn" for c in set("".join(words)))


def split_words(text: str) -> list[str]:
    if text.isascii():
        return ASCII_PIECE.findall(text.lower())
    # "Σ" always becomes "σ" here; Python alone would end a word with "ς"
    return PIECE.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())


class WordBpe:
    """Byte-pair encoder for vocabularies whose last token of a word ends in ``</w>``."""

    def __init__(self, spec: str) -> None:
        read = json.loads(spec)
        self.library = Tokenizer.from_str(spec)
        self.ids: dict[str, int] = read["model"]["vocab"]
        special = {t["content"]: t["id"] for t in read["added_tokens"]}
        self.special = special
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.names = {i: t for t, i in (self.ids | special).items()}
        self.numerals = {i: str(i) for i in self.names}
        self.letters = _byte_letters()
        pairs = (m if isinstance(m, list) else m.split(" ") for m in read["model"]["merges"])
        self.ranks = {(self.ids[a], self.ids[b]): (r, self.ids[a + b]) for r, (a, b) in enumerate(pairs)}
        self.known: dict[str, tuple[int, ...]] = {}
        self._index_merges()

    def _index_merges(self) -> None:
        """Tables of how each token is built, and of the merges by pair."""
        size = max(self.names) + 1
        self.size = size
        # rank and result in one number, which orders merges by rank
        self.merges = {pair: rank * size + whole for pair, (rank, whole) in self.ranks.items()}
        self.first, self.second = np.full(size, -1), np.full(size, -1)
        self.built = np.full(size, -1)
        for (a, b), (rank, whole) in self.ranks.items():
            if self.built[whole] < 0:
                self.first[whole], self.second[whole], self.built[whole] = a, b, rank
        keys = np.array([a * size + b for a, b in self.ranks], np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = np.array([r for r, _ in self.ranks.values()], np.int64)[order]
        # only tokens that their own letters merge to can be part of a guess
        self.usable = {t for t, i in self.ids.items() if self.merge(self._letter_ids(t)) == (i,)}
        self.longest = max(map(len, self.usable))

    def _letter_ids(self, token: str) -> list[int]:
        """Ids of a token's letters; the last carries the word's end if the token does."""
        ends = token.endswith(END) and token != END
        letters = list(token.removesuffix(END) if ends else token)
        if ends:
            letters[-1] += END
        return [self.ids[x] for x in letters]

    def merge(self, parts: list[int]) -> tuple[int, ...]:
        """Merge adjacent pairs in order of rank, then from the left, until none is left."""
        if len(parts) > LONGEST:
            return self._merge_long(parts)
        parts, merge, size = list(parts), self.merges.get, self.size
        merges = [merge(pair, NEVER) for pair in zip(parts, parts[1:])]
        while merges and (best := min(merges)) != NEVER:
            i = merges.index(best)
            parts[i] = whole = best % size
            del parts[i + 1], merges[i]
            if i:
                merges[i - 1] = merge((parts[i - 1], whole), NEVER)
            if i < len(merges):
                merges[i] = merge((whole, parts[i + 1]), NEVER)
        return tuple(parts)

    def _merge_long(self, parts: list[int]) -> tuple[int, ...]:
        """The same with a heap of pairs, in time that grows little faster than the word."""
        parts, after = list(parts), list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        ranks, end = self.ranks, len(parts)
        heap = [
            (ranks[pair][0], i, pair) for i, pair in enumerate(zip(parts, parts[1:])) if pair in ranks
        ]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i] if parts[i] >= 0 else end
            if j == end or (parts[i], parts[j]) != pair:
                continue
            parts[i], parts[j] = ranks[pair][1], -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
            for left, right in ((before[i], i), (i, k)):
                if left >= 0 and right < end and (parts[left], parts[right]) in ranks:
                    new = parts[left], parts[right]
                    heapq.heappush(heap, (ranks[new][0], left, new))
        return tuple(p for p in parts if p >= 0)

    def guess(self, word: str) -> list[int]:
        """The longest usable tokens from the left; the last one ends the word."""
        found, at, n, usable = [], 0, len(word), self.usable
        while at < n:
            if n - at <= self.longest and (tail := word[at:] + END) in usable:
                found.append(self.ids[tail])
                break
            to = min(n - 1, at + self.longest)
            while word[at:to] not in usable:
                to -= 1
            found.append(self.ids[word[at:to]])
            at = to
        return found

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each pair of adjacent tokens stays apart when their letters are merged.

        The end of the left token is built up from its last letter, the start of the
        right one from its first. A merge joins a stage of one to a stage of the other
        if it ranks before the merges that use up these stages. On a tie the pair
        further left goes first.
        """
        apart = np.ones(len(left), bool)
        x, x_until = left.copy(), np.full(len(left), NEVER)
        rows = np.arange(len(left))
        while len(rows):
            y, y_until, inner = right[rows], np.full(len(rows), NEVER), rows
            tail, until = x, x_until
            while len(inner):
                keys = tail * self.size + y
                at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
                rank = np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)
                apart[inner[(rank < until) & (rank <= y_until) & (rank < NEVER)]] = False
                more = self.first[y] >= 0
                y_until, y = self.built[y[more]], self.first[y[more]]
                inner, tail, until = inner[more], tail[more], until[more]
            more = self.second[x] >= 0
            x_until, x = self.built[x[more]], self.second[x[more]]
            rows = rows[more]
        return apart

    def encode_words(self, words: list[str]) -> list[tuple[int, ...]]:
        """Ids of each word, given as text: guessed, verified, and merged where the guess fails."""
        spelled = [w.encode("utf-8").decode("latin-1").translate(self.letters) for w in words]
        guesses = [self.guess(w) for w in spelled]
        tokens = np.fromiter(chain.from_iterable(guesses), np.int64)
        owner = np.repeat(np.arange(len(words)), [len(g) for g in guesses])
        inside = owner[1:] == owner[:-1]
        fails = ~self.compatible(tokens[:-1][inside], tokens[1:][inside])
        wrong = set(owner[1:][inside][fails].tolist())
        return [
            self.merge(self._letter_ids(w + END)) if i in wrong else tuple(g)
            for i, (w, g) in enumerate(zip(spelled, guesses))
        ]

    def _split_by_library(self, text: str) -> list[str]:
        plain = self.library.normalizer.normalize_str(text)
        return [plain[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(plain)]

    def pieces(self, text: str, split: Callable[[str], list[str]] = split_words) -> list[str]:
        """Special tokens as they are, and the lower-cased words between them."""
        parts = self.split_special.split(text) if self.split_special else [text]
        if len(parts) == 1:
            return split(text)
        return list(chain.from_iterable([part] if part in self.special else split(part) for part in parts))

    def encode(self, texts: Iterable[str]) -> Iterator[list[int]]:
        """Ids of each text. Texts go in groups, so that new words are verified many at a time."""
        group, letters = [], 0
        for text in texts:
            group.append(text)
            letters += len(text)
            if letters >= GROUP:
                yield from self._encode_group(group)
                group, letters = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> Iterator[list[int]]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = [self.pieces(t) for t in texts]
        ids, fresh = self._look_up(split)
        rare = _has_unassigned(fresh)
        if rare:
            split = [self.pieces(t, self._split_by_library) for t in texts]
            ids, fresh = self._look_up(split)
        new = dict(zip(fresh, self.encode_words(fresh)))
        ids.update(new)
        if not rare:  # rare words depend on how the library splits them
            self.known.update((w, own) for w, own in new.items() if len(w) <= LONGEST)
        for words in split:
            yield list(chain.from_iterable(map(ids.__getitem__, words)))

    def _look_up(self, split: list[list[str]]) -> tuple[dict[str, tuple[int, ...]], list[str]]:
        """Ids of the special tokens and remembered words of some texts, and their other words.

        Most words of a text are frequent, and found faster among these few than among all remembered ones.
        """
        words, known = set().union(*split), self.known
        ids = {w: known[w] for w in words if w in known}
        ids.update((w, (i,)) for w, i in self.special.items())
        return ids, [w for w in words if w not in ids]

    def decode(self, ids: Iterable[int]) -> str:
        """Token names joined by spaces, special tokens included; the file names no decoder."""
        return " ".join(map(self.names.__getitem__, ids))


@lru_cache(maxsize=2)
def _encoder(spec: str) -> WordBpe:
    return WordBpe(spec)


def _plain(texts: pa.Array) -> Iterator[str]:
    """One text at a time, so that a batch is not held twice; a null is an empty text."""
    return (text.as_py() or "" for text in texts)


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``ids``, the token ids of each whole text; a null text has none.

    ``vocabulary`` is the path of the tokenizer file. It is read here and sent to
    the workers, so they need not see it.
    """
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoded = [np.array(x, np.int32) for x in _encoder(spec.value).encode(_plain(texts))]
        ends = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *encoded]))

    return docs.withColumn("ids", ids("text"))


def token_report(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Tokens per document, with digests of their ids and of the text decoded from them."""
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
    def digests(texts: pa.Array) -> pa.Array:
        encoder = _encoder(spec.value)
        sha = lambda x: hashlib.sha256(x.encode("utf-8")).hexdigest()
        rows = [
            (len(ids), sha(" ".join(map(encoder.numerals.__getitem__, ids))), sha(encoder.decode(ids)))
            for ids in encoder.encode(_plain(texts))
        ]
        columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int64(), pa.string(), pa.string()))]
        names = ["n_tokens", "ids_sha256", "decoded_sha256"]
        return pa.StructArray.from_arrays(columns or [pa.array([], pa.int64()), *2 * [pa.array([], pa.string())]], names)

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")
