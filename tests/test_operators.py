"""Hand-built inputs for the column functions and distributed operators."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from emporium.functions import dates, labels
from emporium.functions.numeric import pct_label, rounded_ratio
from emporium.operators import ranking
from emporium.operators.histogram import fixed_bins
from emporium.operators.quantiles import exact_quantiles


def test_strict_and_loose_dates(spark):
    rows = [
        ("2022-01-05", dt.date(2022, 1, 5), dt.date(2022, 1, 5)),
        ("2022-1-5", None, dt.date(2022, 1, 5)),
        ("2022/01/05", None, dt.date(2022, 1, 5)),
        (" 2022-01-05 ", None, dt.date(2022, 1, 5)),
        ("2022-01-05 10:00:00", None, dt.date(2022, 1, 5)),
        ("2022-02-30", None, None),
        ("not-a-date", None, None),
        ("", None, None),
        (None, None, None),
        ("31/12/2023", None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    got = df.select(
        "s", dates.parse_date_strict(F.col("s")).alias("a"), dates.parse_date_loose(F.col("s")).alias("b")
    ).collect()
    assert [(r.s, r.a, r.b) for r in got] == rows


def test_year_week_edges(spark):
    days = ["2022-01-01", "2022-01-03", "2024-12-30", "2021-01-04", "2020-01-01", "2023-01-01"]
    df = spark.createDataFrame([(d,) for d in days], "d string").select(F.col("d").cast("date").alias("d"))
    got = [r[0] for r in df.select(dates.year_week(F.col("d"))).collect()]
    assert got == ["2022-W00", "2022-W01", "2024-W53", "2021-W01", "2020-W01", "2023-W00"]


def test_weekday_and_day_type(spark):
    df = spark.createDataFrame([(dt.date(2022, 1, 1),), (dt.date(2022, 1, 2),), (dt.date(2022, 1, 3),)], "d date")
    got = df.select(dates.weekday0(F.col("d")), dates.day_type(F.col("d"))).collect()
    assert [tuple(r) for r in got] == [(5, dates.SATURDAY_LABEL), (6, dates.SUNDAY_LABEL), (0, dates.WORKDAY_LABEL)]


def test_half_away_from_zero_and_labels(spark):
    df = spark.createDataFrame([(1, 8, 125), (-1, 8, 125), (1, 0, 1)], "a long, b long, c long")
    got = df.select(
        rounded_ratio(F.col("a"), F.col("b"), 2).alias("r"),
        pct_label(F.col("c") / F.lit(10000)).alias("p"),
    ).collect()
    assert [r.r for r in got] == [0.13, -0.13, None]
    assert got[0].p == "1.3%"
    neg = spark.range(1).select(pct_label(F.lit(-0.04)).alias("p")).first().p
    assert neg == "-4.0%"


def test_rfm_rules_in_order(spark):
    df = spark.createDataFrame([(5, 5, 5), (5, 1, 5), (4, 4, 1), (3, 3, 3), (1, 5, 5), (1, 1, 5), (1, 1, 1), (3, 1, 1)], "r int, f int, m int")
    got = [r[0] for r in df.select(labels.rfm_segment(F.col("r"), F.col("f"), F.col("m"))).collect()]
    assert got == [labels.RFM_HIGH_VALUE, labels.RFM_WIN_BACK, labels.RFM_POTENTIAL, labels.RFM_CORE,
                   labels.RFM_CHURN_WARNING, labels.RFM_ONE_TIME_BIG, labels.RFM_LOST, labels.RFM_ORDINARY]


def test_ntile_seven_into_five(spark):
    df = spark.createDataFrame([(f"c{i}", i) for i in range(7)], "id string, v int")
    got = ranking.ntile(df, [F.col("v"), F.col("id")], 5, "t", num_partitions=3).orderBy("v").collect()
    assert [r.t for r in got] == [1, 1, 2, 2, 3, 4, 5]


def test_ntile_equals_builtin_on_ties(spark):
    rnd = random.Random(7)
    rows = [(f"k{i:05d}", rnd.choice([1, 1, 1, 2, 3, None])) for i in range(997)]
    df = spark.createDataFrame(rows, "id string, v int")
    order = [F.col("v").asc_nulls_first(), F.col("id")]
    mine = ranking.ntile(df, order, 5, "t", num_partitions=7)
    ref = df.withColumn("t0", F.ntile(5).over(Window.orderBy(*order)))
    j = mine.join(ref, "id")
    assert j.filter(F.col("t") != F.col("t0")).count() == 0
    assert j.count() == 997


def test_top_rows_fraction(spark):
    df = spark.createDataFrame([(f"p{i}", float(i % 4)) for i in range(11)], "p string, g double")
    top = ranking.top_rows(df, [F.col("g").desc(), F.col("p")], F.floor(F.col("_total") * 0.2), 3)
    assert sorted(r.p for r in top.collect()) == ["p3", "p7"]


def test_exact_quantiles_match_interpolation(spark):
    vals = [5.0, 1.0, 3.0, 3.0, 9.0, 2.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    q = exact_quantiles(df, "x", {"p50": 0.5, "p25": 0.25, "p95": 0.95}, num_partitions=3).first()
    s = sorted(vals)

    def interp(p):
        h = (len(s) - 1) * p
        k = int(h)
        return s[k] + (s[min(k + 1, len(s) - 1)] - s[k]) * (h - k)

    assert abs(q.p50 - interp(0.5)) < 1e-12 and abs(q.p25 - interp(0.25)) < 1e-12 and abs(q.p95 - interp(0.95)) < 1e-12


def test_histogram_constant_and_edges(spark):
    const = spark.createDataFrame([(7.0,)] * 5, "x double")
    h = fixed_bins(spark, const, "x", 4).orderBy("bin").collect()
    assert [r.cnt for r in h] == [0, 0, 5, 0] and h[0].bin_lo == 6.5 and h[-1].bin_hi == 7.5
    spread = spark.createDataFrame([(0.0,), (10.0,), (5.0,), (None,)], "x double")
    h = fixed_bins(spark, spread, "x", 2).orderBy("bin").collect()
    assert [r.cnt for r in h] == [1, 2]
