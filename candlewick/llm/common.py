"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.session import run_folder

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, read back from a table in the shared checkpoint folder.

    Later steps then start from files that outlive any executor, and do not
    repeat the work behind them.
    """
    path = f"{run_folder(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(docs: DataFrame) -> DataFrame:
    """Each row as one column, ``row``: its other names can't clash with those an operator adds."""
    return docs.select(F.struct("*").alias("row"))


def unpacked(df: DataFrame, docs: DataFrame, **new: Column | str) -> DataFrame:
    """The columns of ``docs`` out of ``row``, with ``new`` ones, which replace those of equal name."""
    new = {name: F.col(c) if isinstance(c, str) else c for name, c in new.items()}
    own = [new.pop(c, F.col("row")[c]).alias(c) for c in docs.columns]
    return df.select(*own, *[c.alias(name) for name, c in new.items()])


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_running_total(
    df: DataFrame, group: str, key: str, value: Column, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the group that come earlier.

    ``key`` is a 64-bit hash that orders the rows of a group. The leading ten
    bits of the key cut each group into 1,024 ranges that are summed apart, so a
    group may hold any share of all rows. ``part`` and ``place`` (the row's
    number in its range) stay in the result; with the group they identify a row.
    """
    part = df.withColumn("part", F.shiftright(key, 54)).withColumn("value_", value)
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        part.groupBy(group, "part")
        .agg(F.sum("value_").alias("value_"))
        .select(
            F.col(group).alias("group_"),
            F.col("part").alias("part_"),
            F.coalesce(F.sum("value_").over(earlier), F.lit(0)).alias("offset_"),
        )
    )
    inside = Window.partitionBy(group, "part").orderBy(key)
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    ranged = part.withColumn("place", F.row_number().over(inside)).withColumn(
        name, F.coalesce(F.sum("value_").over(before), F.lit(0))
    )
    # the rows are dealt by group and part already; the hint keeps Spark from broadcasting them
    return (
        ranged.hint("merge").join(offsets, (F.col(group) == F.col("group_")) & (F.col("part") == F.col("part_")))
        .withColumn(name, F.col(name) + F.col("offset_"))
        .drop("group_", "part_", "offset_", "value_")
    )
