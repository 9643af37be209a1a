"""Mix sources of documents to target weights along a low-discrepancy schedule.

The schedule is a row of slots of equal length in words. Slot ``j`` maps to the van
der Corput point of ``j`` (its binary digits mirrored behind the point), and the
point to the source whose part of the cumulated slots holds it. As the points
spread evenly, every stretch of the schedule has the sources in nearly their target
shares. Each source's documents are shuffled and laid end to end. The slots of a
source, ranked in schedule order, take this line piece by piece, go on from its start
after its end, and stop at the source's target. A document stands in the mix at the slot
that first takes from it. Slots stay short however large the corpus is, and a source of
any size gives its target to the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.common import count_words, packed, saved, with_running_total

WEIGHTS = (3, 1, 2)
#: Slots get longer until a mix has no more than FEW_SLOTS of them, but never longer than SLOT_WORDS.
FEW_SLOTS = 1 << 18
SLOT_WORDS = 512
#: Neighbouring points that one row stands for until they are spread over all tasks.
POINTS = 4096


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """``site``, ``source_size``, ``target``: the words that each source gives to the mix.

    Sources in code-point order take the weights in turn. A target stops at
    ``most`` times the source's size, and the others share what is left by weight.
    That is the level at which ``min(cap, level * weight)`` adds up to the whole:
    with sources in order of cap over weight, it is the largest of the levels that
    result from holding the first of them at their caps.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = Window.orderBy("reach", "site").rowsBetween(Window.unboundedPreceding, -1)
    turn = (F.row_number().over(Window.orderBy("site")) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), turn.cast("int") + 1)
    held = F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    held_weight = F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    return (
        sizes.groupBy("site")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * most)
        .withColumn("reach", F.col("cap") / F.col("weight"))
        .withColumn("whole", F.sum("source_size").over(everything) * share)
        .withColumn("all_weights", F.sum("weight").over(everything))
        .withColumn("level", (F.col("whole") - held) / (F.col("all_weights") - held_weight))
        .withColumn("level", F.max("level").over(everything))
        .select("site", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def _mirrored(number: Column, bits: Column) -> Column:
    return F.conv(F.reverse(F.lpad(F.bin(number), bits, F.lit("0"))), 2, 10).cast("long")


def schedule(targets: DataFrame) -> DataFrame:
    """``slot``, ``site``, ``rank``, ``source_size``, ``goal``, ``words``: the source of every slot.

    2 ** b van der Corput points are the multiples of 2 ** -b, each once. So a
    source's part of the cumulated slots holds a run of neighbouring points, and
    mirroring a point's digits gives its slot. Points beyond the last source's part
    have no slot. ``rank`` counts the source's slots from 0.
    """
    up_to = Window.orderBy("site").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    slots = (
        with_slot_length(targets)
        .withColumn("slots", F.ceil(F.col("goal") / F.col("words")))
        .withColumn("to", F.sum("slots").over(up_to))
        .withColumn("bits", F.length(F.bin(F.sum("slots").over(everything) - 1)))
        .where("slots > 0")
        .withColumn("first", F.explode(F.sequence(F.col("to") - F.col("slots"), F.col("to") - 1, F.lit(POINTS))))
        .repartition(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        .withColumn("point", F.explode(F.sequence("first", F.least(F.col("first") + POINTS, "to") - 1)))
        .withColumn("slot", _mirrored(F.col("point"), F.col("bits")))
        .withColumn("order_", F.expr("shiftleft(slot, 63 - bits)"))
        .select("slot", "site", "order_", "source_size", "goal", "words")
    )
    return with_running_total(slots, "site", "order_", F.lit(1), "rank").drop("order_", "part", "place")


def with_slot_length(targets: DataFrame) -> DataFrame:
    """Add ``goal``, the target in whole words, and ``words``, the length of a slot (1 or more)."""
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    words = F.ceil(F.sum("goal").over(everything) / FEW_SLOTS)
    return targets.withColumn("goal", F.round("target").cast("long")).withColumn(
        "words", F.greatest(F.lit(1), F.least(F.lit(SLOT_WORDS), words)).cast("long")
    )


def _pieces(slots: DataFrame) -> DataFrame:
    """``site_``, ``block_``, ``turn_``, ``slot_``, ``from_``, ``to_``: what each slot takes of its source's line.

    Slots are cut where the line starts over and at the ends of blocks of a slot's
    length, so a block has a few pieces for each time that the line is taken.
    """
    size, words = F.col("source_size"), F.col("words")
    begin = F.col("rank") * words
    turn, block = F.col("turn") * size, F.col("block_") * words
    return (
        slots.withColumn("from_", begin)
        .withColumn("to_", F.least(begin + words, "goal"))
        .withColumn("turn", F.explode(F.sequence(F.floor(F.col("from_") / size), F.floor((F.col("to_") - 1) / size))))
        .withColumn("from_", F.greatest(F.col("from_") - turn, F.lit(0)))
        .withColumn("to_", F.least(F.col("to_") - turn, size))
        .withColumn("block_", F.explode(F.sequence(F.floor(F.col("from_") / words), F.floor((F.col("to_") - 1) / words))))
        .select(
            F.col("site").alias("site_"),
            "block_",
            F.col("turn").alias("turn_"),
            F.col("slot").alias("slot_"),
            F.greatest("from_", block).alias("from_"),
            F.least("to_", block + words).alias("to_"),
        )
    )


#: What tells the rows of the mix apart and goes with them.
OF_ROW = ["site", "part", "place", "doc_id", "text_hash", "size", "source_size", "target"]


def _taken_by_turn(docs: DataFrame, weights: tuple[int, ...], share: float) -> DataFrame:
    """The columns ``OF_ROW`` and ``turn``, ``slot``, ``words``: each time that a document is taken, where, how much.

    A document that is not taken has one row, with a null turn.
    """
    rows = saved(
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            # a letter before the name keeps the missing source apart from every real one
            F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("~")).alias("site"),
            count_words(F.col("text")).alias("size"),
        ).withColumn("order_", F.xxhash64("doc_id", "text_hash")),
        "mix_sizes",
    )
    targets = saved(source_targets(rows, weights, share), "mix_targets")
    begin, end = F.col("start"), F.col("start") + F.col("size")
    touched = F.sequence(F.floor(begin / F.col("words")), F.floor((end - 1) / F.col("words")))
    # documents without words are in no block; numbers below zero spread them over the tasks
    nowhere = F.array(-1 - F.pmod("order_", F.lit(1 << 16)))
    blocks = (
        with_running_total(rows, "site", "order_", F.col("size"), "start")
        .join(with_slot_length(targets), "site")
        .withColumn("block", F.explode(F.when(F.col("size") > 0, touched).otherwise(nowhere)))
    )
    shared = F.greatest(F.least(end, "to_") - F.greatest(begin, "from_"), F.lit(0))
    same = (F.col("site") == F.col("site_")) & (F.col("block") == F.col("block_")) & (F.col("from_") < end) & (F.col("to_") > begin)
    # slots come out of a row for each source, so Spark would take them for few and broadcast them
    return (
        _pieces(schedule(targets)).hint("merge").join(blocks, same, "right")
        .groupBy(*OF_ROW, F.col("turn_").alias("turn"))
        .agg(F.min("slot_").alias("slot"), F.coalesce(F.sum(shared), F.lit(0)).cast("long").alias("words"))
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5) -> DataFrame:
    """``doc_id``, ``text_hash``, ``size``, ``source_size``, ``target``, ``taken``, ``slot`` of every document.

    ``taken`` is the number of words the mix takes from the document, repeats
    counted: from 0 to twice its size. ``slot`` is its first place in the schedule, null
    if it is not taken. Null texts have no words; documents without a source form one,
    the last. Reruns give the same mix. Repeated rows count as documents of their own. An
    empty table gives an empty result.
    """
    taken = _taken_by_turn(docs, weights, share).groupBy(*OF_ROW)
    return taken.agg(F.sum("words").alias("taken"), F.min("slot").alias("slot")).drop("site", "part", "place")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5) -> DataFrame:
    """The documents of the mix in the order of the schedule, each as many times as the mix takes it.

    So every stretch of the result has the sources in nearly their target shares.
    Targets cut a few documents; such a document is kept whole if the mix takes half of
    it or more. Documents without words are in no mix. Rows that repeat id and text stand
    side by side.
    """
    wanted = (
        _taken_by_turn(docs, weights, share)
        .where("turn is not null")
        .groupBy("doc_id", "text_hash", "turn")
        .agg(F.min("slot").alias("slot"), (2 * F.avg("words") >= F.first("size")).alias("half"))
        .where("half")
    )
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_hash"))
    return packed(docs).join(wanted, same).orderBy("slot", "doc_id", "turn").select("row.*")


def mix_report(docs: DataFrame) -> DataFrame:
    """What the mix takes of each document, beside its size and its source's size and target."""
    return mix_sources(docs.select("doc_id", "text", "source")).drop("text_hash")
