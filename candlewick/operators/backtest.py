"""Follow a classifier through history: fit on the past of each year, score the year, compare returns."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import ntz_literal, ratio_minus_one
from candlewick.functions.windows import KEY, TIME, series_window
from candlewick.operators.models import LOGISTIC, LearnerSpec, fit_model, score

SCORED = "ticker string, date timestamp_ntz, next_return double, direction string, prob_up double"


def add_next_return(bars: DataFrame, key: str = KEY, time: str = TIME) -> DataFrame:
    """Add ``next_date`` and ``next_return``, the return from each bar to the ticker's next.

    Adjusted closes count if both bars have one, else the closes. Without a next bar, or
    where a price is not above 0, there is no return.
    """
    w = series_window(key, time)
    both = F.col("adj_close").isNotNull() & F.col("next_adj_close").isNotNull()
    now = F.when(both, F.col("adj_close")).otherwise(F.col("close"))
    then = F.when(both, F.col("next_adj_close")).otherwise(F.col("next_close"))
    return (
        bars.withColumns({f"next_{c}": F.lead(c).over(w) for c in (time, "close", "adj_close")})
        .withColumn("next_return", F.when((now > 0) & (then > 0), ratio_minus_one(then, now)))
        .drop("next_close", "next_adj_close")
    )


def score_by_year(rows: DataFrame, spec: LearnerSpec = LOGISTIC, parallelism: int = 4) -> DataFrame:
    """Score the rows of each calendar year with a model that knows only what came before it.

    ``rows`` are training rows with ``next_date`` and ``next_return``. A label is known
    once the next bar is there, so a year's model is fitted on rows whose next bar is dated
    before the year. Years whose past lacks a class are left out.
    """
    years = sorted(r[0] for r in rows.select(F.year("date")).distinct().collect())

    def run(year: int) -> DataFrame | None:
        start, end = (ntz_literal(dt.datetime(y, 1, 1)) for y in (year, year + 1))
        past = rows.where(F.col("next_date") < start)
        if past.select("target").distinct().count() < 2:
            return None
        now = rows.where((F.col("date") >= start) & (F.col("date") < end))
        return score(fit_model(past, spec), now, ("ticker", "date", "next_return"))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        scored = [s for s in pool.map(run, years) if s is not None]
    direction = F.when(F.col("prob_up") > 0.5, "UP").otherwise("DOWN").alias("direction")
    parts = [s.select("ticker", "date", "next_return", direction, "prob_up") for s in scored]
    return reduce(DataFrame.unionByName, parts, rows.sparkSession.createDataFrame([], SCORED))


def daily_returns(scored: DataFrame) -> DataFrame:
    """One row per date: the mean return of the rows called UP, and of all, with their growth so far.

    The running products pass over one row per date, of which there are some 260 a year.
    """
    up = F.col("direction") == "UP"
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        scored.groupBy("date")
        .agg(
            F.count("*").alias("ticker_count"),
            F.count_if(up).alias("up_count"),
            F.coalesce(F.avg(F.when(up, F.col("next_return"))), F.lit(0.0)).alias("signal_return"),
            F.avg("next_return").alias("market_return"),
        )
        .withColumn("signal_growth", F.product(1 + F.col("signal_return")).over(so_far))
        .withColumn("market_growth", F.product(1 + F.col("market_return")).over(so_far))
    )
