"""The measure cube counts an order once per cell and stores only its cells."""

import datetime as dt
from decimal import Decimal

from emporium.plans import measure_cube
from emporium.plans import warehouse as wh
from emporium.sources.schemas import RAW_CUSTOMERS, RAW_ORDERS

T0 = dt.datetime(2024, 1, 1)


def _line(order_id, line_no, customer, category):
    return (
        order_id, line_no, "p", category, "s", Decimal("10.00"), 1, Decimal("10.00"), None,
        "card", "paid", customer, "east", "2024-01-05", None, None, T0,
    )


def test_cells_are_counted_without_storing_orders_per_cell(spark, monkeypatch):
    # made-up lines: 40 orders of two categories, and one order that names two customers
    lines = [_line(f"o{i}", n, f"c{i % 4}", c) for i in range(40) for n, c in ((1, "a"), (2, "b"))]
    lines += [_line("both", 1, "c0", "a"), _line("both", 2, "c1", "a")]
    people = [(f"c{i}", "n", "consumer", "city", "north" if i % 2 else "south", "2023-01-01", T0) for i in range(4)]
    fact = wh.order_fact(spark.createDataFrame(lines, RAW_ORDERS))
    dim = wh.dim_customer(spark.createDataFrame(people, RAW_CUSTOMERS))
    stored, keep = [], measure_cube.materialized

    def counted(df):
        kept = keep(df)
        stored.append(kept.count())
        return kept

    monkeypatch.setattr(measure_cube, "materialized", counted)
    cube = measure_cube.dashboard_measure_cube(fact, dim, wh.customer_behavior(fact, dim)).collect()
    cells = {(r.category, r.region): (r.total_orders, r.total_customers, r.total_gmv) for r in cube if r.all_segments}
    assert cells[None, None] == (41, 4, Decimal("820.00"))
    assert cells["a", None] == (41, 4, Decimal("420.00"))
    assert cells["a", "north"] == cells["a", "south"] == (21, 2, Decimal("210.00"))
    assert cells["b", "north"] == (20, 2, Decimal("200.00"))
    assert max(stored) == len(cube)
