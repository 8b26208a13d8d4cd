"""Approximate reports against exact brute force, frequent sets against full
enumeration, and the learned models on held-out rows of made-up histories."""

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from emporium.operators.approx_tiles import approx_ntiles, ntile_bounds
from emporium.operators.ranking import ntile
from emporium.plans import approx, baskets, reports
from emporium.plans.inputs import Inputs


@pytest.fixture(scope="module")
def odd_inputs(spark):
    return Inputs(spark, data_dir("odd"))


@pytest.fixture(scope="module")
def small_inputs(spark):
    return Inputs(spark, data_dir("sf0.01"))


def _kept_pdf(fact):
    return fact.filter(F.col("order_status").isNotNull() & (F.col("order_status") != "cancelled")).toPandas()


def test_ntile_bounds_follow_sql_rule():
    assert ntile_bounds(12, 5) == [3, 6, 8, 10]
    assert ntile_bounds(3, 5) == [1, 2, 3, 3]
    assert ntile_bounds(10, 5) == [2, 4, 6, 8]


def test_approx_ntiles_split_large_tie_groups(spark):
    # 70 % of rows share one value, so every boundary falls inside a tie group
    rng = random.Random(3)
    rows = [(f"c{i:05d}", 1 if rng.random() < 0.7 else rng.randint(2, 50)) for i in range(3000)]
    rows += [(None, 1), (None, 7)]
    df = spark.createDataFrame(rows, "cid string, v long")
    got = approx_ntiles(df, {"a": F.col("v")}, "cid", 5).select("cid", "v", "a")
    exact = ntile(df, [F.col("v").asc(), F.col("cid").asc_nulls_first()], 5, "e")
    j = got.join(exact, got["cid"].eqNullSafe(exact["cid"]) & (got["v"] == exact["v"]))
    assert j.filter(F.col("a") != F.col("e")).count() == 0


def test_approx_monthly_buyers_within_five_percent(odd_inputs):
    got = approx.approx_monthly_buyers(odd_inputs.fact).toPandas().set_index("year_month")
    kept = _kept_pdf(odd_inputs.fact)
    kept["ym"] = kept["order_date"].map(lambda d: d.strftime("%Y-%m"))
    exact = kept.groupby("ym").agg(c=("customer_id", "nunique"), o=("order_id", "nunique"), g=("total_amount", "sum"))
    assert set(got.index) == set(exact.index)
    for ym, r in exact.iterrows():
        assert abs(got.loc[ym, "approx_customers"] - r.c) <= 0.05 * r.c
        assert abs(got.loc[ym, "approx_orders"] - r.o) <= 0.05 * r.o
        assert got.loc[ym, "gmv"] == r.g


def test_approx_line_value_quantiles_rank_error(small_inputs):
    got = approx.approx_line_value_quantiles(small_inputs.fact).toPandas()
    lines = small_inputs.fact.select("category", "total_amount").toPandas()
    lines["category"] = lines["category"].fillna("\0null")
    got["category"] = got["category"].fillna("\0null")
    assert set(got.category) == set(lines.category)
    for _, r in got.iterrows():
        vals = np.sort(lines.loc[lines.category == r.category, "total_amount"].astype(float).to_numpy())
        n = len(vals)
        assert r.line_cnt == n
        prev = -np.inf
        for p in (25, 50, 75, 95):
            q = r[f"p{p}"]
            below = np.searchsorted(vals, q, "left")
            upto = np.searchsorted(vals, q, "right")
            assert upto > below, "the percentile is a value of the group"
            # its rank range runs from the values below it to those up to it
            assert below - 0.01 * n <= p / 100 * n <= upto + 0.01 * n
            assert q >= prev
            prev = q


def test_approx_top_products_against_exact_counts(odd_inputs):
    got = dict(approx.approx_top_products(odd_inputs.fact).toPandas().values)
    names = odd_inputs.fact.select("product_name").toPandas()["product_name"].dropna()
    n, exact = len(names), Counter(names)
    for p, c in exact.items():
        if c > 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.001 * n


def test_approx_rfm_scores_close_to_exact(small_inputs):
    beh = small_inputs.customer_behavior
    exact = reports.rfm_segments(beh).toPandas().set_index("customer_id")
    got = approx.approx_rfm_scores(beh, accuracy=200).toPandas().set_index("customer_id")
    assert set(got.index) == set(exact.index)
    n = len(exact)
    j = exact.join(got, rsuffix="_a")
    orders = {
        "r_score": j.sort_values(["recency_days", "customer_id"], ascending=[False, True]).index,
        "f_score": j.sort_values(["frequency", "customer_id"]).index,
        "m_score": j.sort_values(["monetary", "customer_id"]).index,
    }
    bounds = ntile_bounds(n, 5)
    for s, order in orders.items():
        seq = j.loc[order, f"{s}_a"].to_numpy()
        assert (np.diff(seq) >= 0).all(), "scores never decrease along the order"
        for pos, cid in enumerate(order, start=1):
            e, a = j.loc[cid, s], j.loc[cid, f"{s}_a"]
            if e != a:
                assert abs(e - a) == 1
                assert min(abs(pos - b) for b in bounds) <= 0.01 * n
    assert (j.rfm_segment.isna() == j.rfm_segment_a.isna()).all()


def _all_frequent_sets(baskets_list, min_orders):
    counts = Counter()
    for cats in baskets_list:
        for k in range(2, len(cats) + 1):
            for combo in itertools.combinations(sorted(cats), k):
                counts[combo] += 1
    return {c: n for c, n in counts.items() if n >= min_orders}


def test_frequent_category_sets_against_enumeration(spark):
    rng = random.Random(11)
    cats = ["A", "B", "C", "D", "E", "a", "Ä"]
    rows = []
    for o in range(400):
        status = rng.choice(["paid", "shipped", "cancelled", None])
        for line, c in enumerate(rng.sample(cats, rng.randint(1, 5)) + [None]):
            rows.append((f"o{o}", line, c, status))
    fact = spark.createDataFrame(rows, "order_id string, line_no int, category string, order_status string")
    got = baskets.frequent_category_sets(fact, min_orders=10).collect()
    kept = [r for r in rows if r[3] is not None and r[3] != "cancelled"]
    per_order = {}
    for o, _, c, _ in kept:
        per_order.setdefault(o, set())
        if c is not None:
            per_order[o].add(c)
    expected = _all_frequent_sets(per_order.values(), 10)
    assert {tuple(r.categories): r.order_cnt for r in got} == expected
    total = len(per_order)
    for r in got:
        assert r.set_size == len(r.categories)
        want = float((Decimal(r.order_cnt) * 100 / Decimal(total)).quantize(Decimal("0.01"), "ROUND_HALF_UP"))
        assert r.order_pct == want


def test_frequent_pairs_equal_basket_pairs(odd_inputs):
    sets = baskets.frequent_category_sets(odd_inputs.fact).filter("set_size = 2")
    pairs = reports.basket_pairs(odd_inputs.fact, top=10**6)
    got = {(r.categories[0], r.categories[1], r.order_cnt) for r in sets.collect()}
    want = {(r.category_a, r.category_b, r.co_occurrence_cnt) for r in pairs.collect()}
    assert got == want


def _auc(labels, scores):
    labels, scores = np.asarray(labels), np.asarray(scores)
    pos, neg = scores[labels == 1], scores[labels == 0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


def _made_up_orders(spark, customers=300, seed=2):
    """Made-up order history: loyal customers order every ~20 days until the
    end, the others stop at a random date."""
    rng = random.Random(seed)
    start, end = dt.date(2022, 1, 1), dt.date(2023, 12, 31)
    rows, oid = [], 0
    for c in range(customers):
        loyal = c % 2 == 0
        stop = end if loyal else start + dt.timedelta(days=rng.randint(60, 600))
        d = start + dt.timedelta(days=rng.randint(0, 30))
        while d <= stop:
            oid += 1
            rows.append((f"o{oid}", 1, f"c{c}", "paid", d, Decimal("25.00")))
            d += dt.timedelta(days=rng.randint(10, 30))
    return spark.createDataFrame(
        rows, "order_id string, line_no int, customer_id string, order_status string, order_date date, total_amount decimal(12,2)"
    )


def test_frequent_category_sets_with_fewer_orders_than_the_threshold(spark):
    rows = [(f"o{i}", 1, c, "paid") for i in range(5) for c in ("A", "B")]
    fact = spark.createDataFrame(rows, "order_id string, line_no int, category string, order_status string")
    got = baskets.frequent_category_sets(fact, min_orders=10)
    assert got.count() == 0
    assert got.columns == ["categories", "set_size", "order_cnt", "order_pct"]
