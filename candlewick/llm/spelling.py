"""Group spelling variants of words: words one inserted, deleted or replaced letter apart.

Each word gets an end mark and is written in all its rotations, those of ``word`` being
``word$``, ``ord$w``, ``rd$wo``, ``d$wor`` and ``$word``. A rotation puts the letter before
its start last. Words that differ in that letter only share everything before it, and so
does the rotation of a word that lacks the letter. In the sorted list of rotations such
words are one range of equal beginnings. One scan of each range tells every word in it
how many neighbours it has there, and the most frequent one. As the mark fixes where the
letter was, a range holds one word for each letter and one without it at most, however
often words occur.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import saved

#: Words a task counts before it passes the counts on; Spark adds those of a task up before it sends them.
HELD_WORDS = 100_000
LETTERS = bytes(b if chr(b).isalpha() and b < 128 or b >= 0xC0 else 32 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """Runs of A to Z and U+00C0 to U+00FF with A to Z lower-cased, one byte a letter."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def count_words(
    docs: DataFrame,
    least_letters: int = 7,
    least_count: int = 2,
    text_of: Callable[..., str | None] = lambda text: text,
    columns: Sequence[str] = ("text",),
) -> DataFrame:
    """``word``, ``n``: words of all texts and how often they occur. Null texts have none.

    ``text_of`` makes the text of a document from the values of its ``columns``, for texts
    that need some work first. It runs where the words are counted, one document at a time,
    so that no second Python process a core has to hold the texts.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()

        def passed_on() -> pa.RecordBatch:
            words = pa.array((w.decode("latin-1") for w in total), pa.string(), size=len(total))
            return pa.RecordBatch.from_arrays([words, pa.array(total.values(), pa.int64(), size=len(total))], ["word", "n"])

        for batch in batches:
            for row in zip(*batch.columns):
                values = [v.as_py() for v in row]
                total.update(w for w in words_of(text_of(*values)) if len(w) >= least_letters)
                if len(total) >= HELD_WORDS:
                    yield passed_on()
                    total.clear()
        yield passed_on()

    found = docs.select(*columns).mapInArrow(counted, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def rotations(words: DataFrame) -> DataFrame:
    """``start``, ``word``, ``n``, ``whole``, ``counts``: every rotation by what it starts with.

    A rotation stands under itself (``whole``: the word lacks a letter there) and under
    itself without its last letter. Taking one of several equal letters in a row gives the
    same shorter word; only for the first of them, the rotation ``counts`` towards it.
    """
    marked = F.concat("word", F.lit("$"))
    at = F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at")
    turned = words.select("word", "n", at).select(
        "word",
        "n",
        "at",
        F.concat(F.substr(marked, F.col("at") + 1), F.substr("word", F.lit(1), F.col("at"))).alias("turned"),
    )
    last = F.right("turned", F.lit(1))
    before = F.when(F.col("at") > 1, F.substr("word", F.col("at") - 1, F.lit(1)))
    both = F.array(
        F.struct(F.col("turned").alias("start"), F.lit(True).alias("whole"), F.lit(True).alias("counts")),
        F.struct(
            F.expr("left(turned, length(turned) - 1)").alias("start"),
            F.lit(False).alias("whole"),
            (before.isNull() | (before != last)).alias("counts"),
        ),
    )
    # the rotation that starts with the whole word ends with the mark, which is no letter to skip
    return turned.select("word", "n", F.explode(F.when(F.col("at") == 0, F.slice(both, 1, 1)).otherwise(both)).alias("r")).select(
        "r.start", "word", "n", "r.whole", "r.counts"
    )


def neighbours(words: DataFrame) -> DataFrame:
    """``word``, ``n_near``, ``best``: how many words are one letter away, and the most frequent of them.

    ``best`` has ``less`` (the count below zero) and ``word``. Words without neighbours are left out.
    """
    # sorted members start with the most frequent word, the first in code-point order on ties
    member = F.struct((-F.col("n")).alias("less"), "word", "whole", "counts")
    ranges = rotations(words).groupBy("start").agg(F.sort_array(F.collect_list(member)).alias("members")).where("size(members) > 1")

    def seen_by(m: Column) -> Column:
        others = F.filter("members", lambda o: (o["word"] != m["word"]) & ((~o["whole"] & ~m["whole"]) | (o["counts"] & m["counts"])))
        return F.struct(m["word"].alias("word"), F.size(others).alias("near"), F.get(others, F.lit(0)).alias("best"))

    return (
        ranges.select(F.inline(F.transform("members", seen_by)))
        .where("near > 0")
        .groupBy("word")
        .agg(F.sum("near").alias("n_near"), F.min(F.struct("best.less", "best.word")).alias("best"))
    )


def spelling_groups(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n`` for a table of ``word``, ``n``.

    The form of a word is its most frequent neighbour, if that is at least ``ratio`` times
    as frequent as the word. Forms of forms lead to the root; words without a form are
    their own. Counts grow by the ratio from form to form, so a few doublings of the steps
    reach every root. Words must be distinct and not null; an empty table gives an empty one.
    """
    form_n = -F.col("best.less")
    clear = form_n >= ratio * F.col("n")
    told = saved(
        words.join(neighbours(words), "word", "left").select(
            "word",
            F.when(clear, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(clear, form_n).alias("form_n"),
        ),
        "spelling",
    )
    steps = told.where("form is not null").select("word", F.col("form").alias("root"))
    further = True
    while further:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = saved(
            steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "spelling",
        )
        further = not steps.where("moved").isEmpty()
        steps = steps.drop("moved")
    return told.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_report(docs: DataFrame, **reading) -> DataFrame:
    """Spelling groups of all words of 7 letters or more that occur at least twice.

    ``reading`` can name ``text_of`` and ``columns``, see :func:`count_words`.
    """
    return spelling_groups(saved(count_words(docs, **reading), "spelling_words"))
