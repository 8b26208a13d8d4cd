"""Small hand-made raw rows (made up for the tests) through the warehouse and
analysis builders, checking the rules that are easy to get wrong."""

import datetime as dt
from decimal import Decimal as D



from emporium.plans import analysis, reports, warehouse
from emporium.sources.schemas import RAW_CUSTOMERS, RAW_ORDERS

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def order(oid, line, cat="A", qty=1, amt="10.00", disc=None, status="paid", cust="C1",
          od="2022-01-05", sd="2022-01-06", promo=None, etl=T0, price="10.00", prod="prod-{}"):
    return (oid, line, prod and prod.format(cat), cat, "sub", D(price) if price else None, qty,
            D(amt) if amt is not None else None, D(disc) if disc else None, "alipay", status, cust, "R",
            od, sd, promo, etl)


def test_fact_rules(spark):
    rows = [
        order("O1", 1, disc="0.15", amt="10.05"),
        order("O2", 1, od="not-a-date"),
        order("O3", 1, od="2022-1-5"),
        order("O4", 1, qty=0),
        order("O5", 1, qty=None),
        order("O6", 1, amt="0.00"),
        order("O7", 1, promo=""),
        order("O8", 1, sd=None),
        order("O9", 1, sd="2022-01-01"),
        order("O1", 1, disc="0.15", amt="10.05"),
    ]
    raw = spark.createDataFrame(rows, RAW_ORDERS)
    fact = {(r.order_id): r for r in warehouse.order_fact(raw).collect()}
    assert sorted(fact) == ["O1", "O7", "O8", "O9"]
    assert warehouse.order_fact(raw).count() == 5
    assert fact["O1"].actual_amount == D("8.54")
    assert fact["O7"].is_promotion == 1 and fact["O8"].ship_interval is None
    assert fact["O9"].ship_interval == -4 and fact["O1"].order_weekday == 2
    rej = {r.order_id: r.reason for r in warehouse.rejected_order_lines(raw).collect()}
    assert rej == {"O2": "bad_order_date", "O3": "bad_order_date", "O4": "bad_quantity",
                   "O5": "bad_quantity", "O6": "bad_amount"}


def test_strict_cleaning_keeps_first_loaded_line(spark):
    later = T0 + dt.timedelta(days=3)
    rows = [
        order("O1", 1, amt="50.00", etl=later),
        order("O1", 1, amt="20.00", etl=T0),
        order("O2", 1, od="2022/3/4", promo=""),
        order("O3", 1, od="2021-12-31"),
    ]
    out = {r.order_id: r for r in analysis.clean_orders_strict(spark.createDataFrame(rows, RAW_ORDERS)).collect()}
    assert sorted(out) == ["O1", "O2"]
    assert out["O1"].total_amount == D("20.00")
    assert out["O2"].order_date == dt.date(2022, 3, 4) and out["O2"].promotion_id is None


def test_pareto_dominant_category_is_b(spark):
    rows = [order(f"O{i}", 1, cat="BIG", amt="90.00") for i in range(1)] + [order("X", 1, cat="S", amt="10.00")]
    fact = warehouse.order_fact(spark.createDataFrame(rows, RAW_ORDERS))
    got = {r.category: r.abc_level for r in reports.pareto_category(fact).collect()}
    assert got["BIG"] == "B类-成长品类" and got["S"] == "C类-长尾品类"


def test_pareto_ties_share_cumulative(spark):
    rows = [order("O1", 1, cat="A", amt="5.00"), order("O2", 1, cat="B", amt="5.00"), order("O3", 1, cat="C", amt="1.00")]
    fact = warehouse.order_fact(spark.createDataFrame(rows, RAW_ORDERS))
    got = {r.category: r.cum_share_pct for r in reports.pareto_category(fact).collect()}
    assert got["A"] == got["B"] == "90.9%" and got["C"] == "100.0%"


def test_mom_growth_skips_missing_month(spark):
    rows = [order("O1", 1, od="2022-01-10", amt="100.00"), order("O2", 1, od="2022-03-10", amt="150.00")]
    fact = warehouse.order_fact(spark.createDataFrame(rows, RAW_ORDERS))
    got = {r.year_month: r.mom_growth_pct for r in reports.monthly_gmv_mom(fact).collect()}
    assert got == {"2022-01": None, "2022-03": "50.0%"}


def test_basket_pairs_threshold_and_dedup(spark):
    rows = []
    for i in range(10):
        for cat in ("A", "B", "C"):
            rows.append(order(f"O{i}", len(rows), cat=cat))
            rows.append(order(f"O{i}", len(rows), cat=cat))
    rows.append(order("Z", 1, cat="A"))
    rows.append(order("Z", 2, cat="D"))
    fact = warehouse.order_fact(spark.createDataFrame(rows, RAW_ORDERS))
    got = {(r.category_a, r.category_b): r.co_occurrence_cnt for r in reports.basket_pairs(fact).collect()}
    assert got == {("A", "B"): 10, ("A", "C"): 10, ("B", "C"): 10}


def test_customer_mart_top_category_and_recency(spark):
    rows = [
        order("O1", 1, cat="X", amt="10.00", od="2022-01-01"),
        order("O1", 2, cat="Y", amt="10.00", od="2022-01-01"),
        order("O2", 1, cat="Y", amt="1.00", od="2022-01-03", status="returned"),
        order("O3", 1, cust="C2", od="2022-01-11", status="cancelled"),
    ]
    fact = warehouse.order_fact(spark.createDataFrame(rows, RAW_ORDERS))
    cust = spark.createDataFrame([("C1", "n", "consumer", "c", "R", "2021-05-01", T0)], RAW_CUSTOMERS)
    mart = {r.customer_id: r for r in warehouse.customer_behavior(fact, warehouse.dim_customer(cust)).collect()}
    c1 = mart["C1"]
    assert sorted(mart) == ["C1"]
    assert c1.top_category == "Y" and c1.category_cnt == 2 and c1.total_orders == 2
    assert c1.recency_days == 8 and c1.cohort_month == "2021-05" and c1.return_rate == 0.5


def test_funnel_counts_unregistered_buyers(spark):
    rows = [order("O1", 1, cust="C1"), order("O2", 1, cust="C1"), order("O3", 1, cust="C9", status="pending")]
    fact = warehouse.order_fact(spark.createDataFrame(rows, RAW_ORDERS))
    cust = spark.createDataFrame([("C1", "n", "consumer", "c", "R", "2021-05-01", T0)], RAW_CUSTOMERS)
    got = {r.funnel_stage: (r.user_cnt, r.overall_rate) for r in reports.aarrr_funnel(fact, warehouse.dim_customer(cust)).collect()}
    assert got["1-注册用户"] == (1, 100.0) and got["2-有购买行为"] == (2, 200.0)
    assert got["4-完成支付"] == (1, 100.0) and got["5-复购用户"] == (1, 100.0)


def test_free_promotion_has_no_roi(spark):
    from emporium.sources.schemas import RAW_PROMOTIONS

    rows = [order("O1", 1, promo="P1"), order("O2", 1, promo="P2", disc="0.10")]
    fact = warehouse.order_fact(spark.createDataFrame(rows, RAW_ORDERS))
    promos = spark.createDataFrame(
        [("P1", "free", "coupon", D("0.00"), "2022-01-01", "2022-02-01", T0),
         ("P2", "ten", "coupon", D("1.00"), "2022-01-01", "2021-12-01", T0)], RAW_PROMOTIONS)
    dim = warehouse.dim_promotion(promos)
    assert {r.promotion_id: r.duration_days for r in dim.collect()} == {"P1": 31, "P2": -31}
    roi = {r.promotion_id: r.promotion_roi for r in reports.promotion_roi(fact, warehouse.promotion_effect(fact, dim), dim).collect()}
    assert roi == {"P1": None, "P2": 10.0}

