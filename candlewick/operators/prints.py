"""Telling impossible trade prices from real ones by the trades around them.

The rule looks at a few trades before and after each trade of its ticker. A ticker can
hold a large part of a feed, so its trades are not windowed as a whole: they are numbered
minute by minute and cut into blocks of equal length, and each block also gets the few
trades on either side that its own trades look at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import finite
from candlewick.sources.trades import bar_start

#: Trades of one ticker that a task looks at together.
BLOCK = 4096


def with_place(trades: DataFrame) -> DataFrame:
    """Add ``place``: a trade's number in its ticker, by ``ts`` and ``trade_id``, from 0."""
    by_minute = trades.withColumn("_minute", bar_start("ts", "1m"))
    earlier = Window.partitionBy("ticker").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_minute.groupBy("ticker", "_minute").agg(F.count(F.lit(1)).alias("_n")).select(
        "ticker", "_minute", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")
    )
    inside = F.row_number().over(Window.partitionBy("ticker", "_minute").orderBy("ts", "trade_id")) - 1
    return (
        by_minute.withColumn("_inside", inside)
        .join(starts, ["ticker", "_minute"])
        .withColumn("place", F.col("_start") + F.col("_inside"))
        .drop("_minute", "_start", "_inside")
    )


def _ranked(values: str, rank: Column) -> Column:
    return F.get(values, F.floor(rank).cast("int"))


def judge_prints(trades: DataFrame, around: int = 10, factor: float = 6.0, block: int = BLOCK) -> DataFrame:
    """Each trade once with ``typical_price`` and ``reason``, which is null for a good price.

    A price that is no finite number above 0 is bad ('no price') and left out of all else.
    The typical price is the median of the trade and up to ``around`` trades on each side,
    bad ones included. A price over ``factor`` times as high or as low is bad.
    """
    unique = trades.dropDuplicates(["trade_id"])
    real = F.coalesce(finite("price") > 0, F.lit(False))
    nothing = unique.where(~real).withColumns({"typical_price": F.lit(None).cast("double"), "reason": F.lit("no price")})
    at = F.col("place")
    blocks = F.sequence(F.floor(F.greatest(at - around, F.lit(0)) / block), F.floor((at + around) / block))
    size = F.size("_prices")
    near = Window.partitionBy("ticker", "_block").orderBy("place").rowsBetween(-around, around)
    judged = (
        with_place(unique.where(real))
        .withColumn("_block", F.explode(blocks))
        .withColumn("_prices", F.sort_array(F.collect_list("price").over(near)))
        .withColumn("typical_price", (_ranked("_prices", (size - 1) / 2) + _ranked("_prices", size / 2)) / 2)
        .where(F.col("_block") == F.floor(at / block))
        .drop("_block", "_prices", "place")
    )
    price, typical = F.col("price"), F.col("typical_price")
    reason = F.when(price > factor * typical, "too high").when(factor * price < typical, "too low")
    return judged.withColumn("reason", reason).unionByName(nothing)


# DuckDB statement of the bad prints, over a view named trades.
BAD_TRADE_PRINTS_SQL = """
WITH t AS (SELECT DISTINCT trade_id, ticker, ts, price FROM trades),
judged AS (
  SELECT *, median(price) OVER (PARTITION BY ticker ORDER BY ts, trade_id ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING) AS typical_price
  FROM t WHERE isfinite(price) AND price > 0
)
SELECT trade_id, ticker, ts, price, typical_price,
       CASE WHEN price > 6 * typical_price THEN 'too high' ELSE 'too low' END AS reason
FROM judged WHERE price > 6 * typical_price OR 6 * price < typical_price
UNION ALL
SELECT trade_id, ticker, ts, price, NULL, 'no price' FROM t WHERE NOT (isfinite(price) AND price > 0)
"""
