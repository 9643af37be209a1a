"""Trade prints, drift, calibration and importance, on made-up rows."""

import datetime as dt
import random
from statistics import mean, median

import pytest
from pyspark.sql import functions as F
from candlewick.operators.drift import bucket_ends, distribution_distances
from candlewick.operators.prints import judge_prints


def test_prints_are_judged_alike_in_blocks_of_any_size(spark):
    draw = random.Random(6)
    start = dt.datetime(2024, 12, 30, 9, 30)
    rows = [(i, "AB"[i % 7 == 0], start + dt.timedelta(seconds=draw.randrange(900)), 100.0 * draw.choice([1, 1, 1, 0.1, 10, 1.02])) for i in range(600)]
    rows += [(1000 + i, "A", start, p) for i, p in enumerate([0.0, -1.0, float("nan"), float("inf"), None])] + rows[:50]
    want = {r[0]: "no price" for r in rows if r[0] >= 1000}
    for ticker in "AB":
        own = sorted({r for r in rows if r[1] == ticker and r[0] < 1000}, key=lambda r: (r[2], r[0]))
        for k, (i, _, _, price) in enumerate(own):
            typical = median(r[3] for r in own[max(0, k - 10) : k + 11])
            want[i] = "too high" if price > 6 * typical else "too low" if 6 * price < typical else None
    df = spark.createDataFrame(rows, "trade_id long, ticker string, ts timestamp_ntz, price double")
    for block in (25, 4096):
        assert {r.trade_id: r.reason for r in judge_prints(df, block=block).collect()} == want


def test_distances_of_distributions(spark):
    draw = random.Random(3)
    rows = [(draw.random() < 0.3, draw.gauss(0, 1), float(draw.randrange(5)), None, float(i)) for i in range(3000)]
    rows = [(new, a, b, c, d + 10_000 * new) for new, a, b, c, d in rows]
    df = spark.createDataFrame(rows, "new boolean, a double, b double, c double, d double").repartition(3)
    got = {r.feature: r for r in distribution_distances(df, ["a", "b", "c", "d"], F.col("new"), buckets=16).collect()}
    for k, name in enumerate("ab", 1):
        old, new = ([r[k] for r in rows if r[0] == side] for side in (False, True))
        gap = max(abs(sum(x <= v for x in old) / len(old) - sum(x <= v for x in new) / len(new)) for v in set(old[:300] + new[:300]))
        assert got[name].distance == pytest.approx(gap, abs=0.01) and got[name].distance >= gap - 1e-12
        assert (got[name].history_count, got[name].recent_count) == (len(old), len(new))
        assert (got[name].history_mean, got[name].recent_mean) == pytest.approx((mean(old), mean(new)))
    assert tuple(got["c"])[1:] == (0, 0, None, None, None) and got["d"].distance == 1
    small = spark.createDataFrame([(v > 4, float(v % 10)) for v in (1, 2, 3, 4, 13, 14)], "new boolean, a double")
    assert distribution_distances(small, ["a"], F.col("new")).first().distance == 0.5


@pytest.fixture(scope="module")
def rows(spark):
    draw = random.Random(8)
    names = ["strong", "weak", "noise", "constant"]
    data = []
    for i in range(1200):
        x = [draw.gauss(0, 1) for _ in names[:3]]
        up = x[0] + 0.4 * x[1] + draw.gauss(0, 0.5) > 0
        data.append((f"T{i % 3}", dt.datetime(2000, 1, 1) + dt.timedelta(days=i), *x, 1.0, int(up), i))
    schema = f"ticker string, date timestamp_ntz, {', '.join(f'{n} double' for n in names)}, target int, position long"
    df = spark.createDataFrame(data, schema).coalesce(2)
    return df.where("position < 800"), df.where("position >= 800"), names


def test_single_values_are_counted_only_where_the_largest_difference_can_be(spark):
    # the new values lag behind until bucket 50 and then catch up
    counts = [("x", float(b), 10, 4 if b < 50 else 16, 0.0, 0.0) for b in range(100)]
    totals = spark.createDataFrame(counts, "feature string, bucket double, old long, new long, old_sum double, new_sum double")
    ends = sorted(bucket_ends(totals).collect())
    assert {r.end_gap for r in ends} == {0.3}
    assert [r.bucket for r in ends if r.bound > r.end_gap] == [49.0, 50.0, 51.0]
