"""Small made-up bar tables shared by the tests."""

import datetime as dt

BAR_SCHEMA = "ticker string, date timestamp_ntz, open double, high double, low double, close double, volume double"


def day(i: int) -> dt.datetime:
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=i)


def trend_bars(spark, n: int = 60):
    """Three made-up tickers: RISE (100 + i), FALL (200 - i) with high/low = close +- 1, FLAT at 100."""
    rows = []
    for i in range(n):
        for t, c in (("RISE", 100.0 + i), ("FALL", 200.0 - i)):
            rows.append((t, day(i), c, c + 1, c - 1, c, 1000.0))
        rows.append(("FLAT", day(i), 100.0, 100.0, 100.0, 100.0, 1000.0))
    return spark.createDataFrame(rows, BAR_SCHEMA)
