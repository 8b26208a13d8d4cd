"""Stream and merge jobs: after all load batches they equal the batch builds,
and a restart from saved progress neither loses nor repeats a batch."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from compare import assert_same, duck
from conftest import data_dir
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql import Window

from emporium.plans import jobs
from emporium.plans import warehouse as wh
from emporium.plans.sessions import PURCHASE_SESSIONS_SQL
from emporium.sources import raw
from emporium.sources.schemas import FACT_COLUMNS, RAW_ORDERS
from emporium.sources.store import TableStore
from emporium.sources.versioned import VersionedTable
from emporium.streaming import incremental as inc
from emporium.streaming import marts, sessions


def same_rows(a, b):
    a = a.select(*sorted(a.columns))
    b = b.select(*sorted(b.columns))
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def land(orders, dest, slices):
    """Cut raw lines by etl_time into consecutive landing folders, oldest first."""
    t = F.unix_micros("etl_time")
    cuts = orders.select(t.alias("t")).approxQuantile("t", [i / slices for i in range(1, slices)], 0.0)
    bounds = [None, *cuts, None]
    for i in range(slices):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (t > int(bounds[i]))
        if bounds[i + 1] is not None:
            cond = cond & (t <= int(bounds[i + 1]))
        orders.filter(cond).write.parquet(f"{dest}/load_{i:04d}")
    return f"{dest}/load_*/*.parquet"


@pytest.fixture(scope="module")
def odd(spark):
    d = data_dir("odd") if os.path.exists(data_dir("odd")) else data_dir("sf0.001")
    return d, raw.read_orders(spark, d)


@pytest.fixture()
def store(spark, scratch, request):
    return TableStore(spark, os.path.join(scratch, "streams", request.node.name))


def _two_phase(spark, orders, store, run):
    """Land two of three slices, run, land the third, run again (a restart)."""
    landing = store.path("landing")
    t = F.unix_micros("etl_time")
    cut = orders.select(t.alias("t")).approxQuantile("t", [0.66], 0.0)[0]
    first, rest = orders.filter(t <= int(cut)), orders.filter(t > int(cut))
    glob = land(first, landing, 2)
    run(glob)
    rest.write.parquet(f"{landing}/load_0009")
    return run(glob)


def test_streaming_daily_sales_equals_batch(spark, odd, store):
    d, orders = odd
    out = _two_phase(spark, orders, store, lambda g: marts.streaming_daily_sales(spark, g, store, 1))
    same_rows(out, wh.daily_sales(wh.order_fact(orders)))


def test_streaming_category_monthly_equals_batch(spark, odd, store):
    d, orders = odd
    out = _two_phase(spark, orders, store, lambda g: marts.streaming_category_monthly(spark, g, store, 1))
    same_rows(out, wh.category_monthly(wh.order_fact(orders)))


def test_streaming_customer_behavior_equals_batch(spark, odd, store):
    d, orders = odd
    dim = wh.dim_customer(raw.read_customers(spark, d))
    out = _two_phase(
        spark, orders, store, lambda g: marts.streaming_customer_behavior(spark, g, store, dim, 1)
    )
    same_rows(out, wh.customer_behavior(wh.order_fact(orders), dim))


def test_streaming_promotion_effect_equals_batch(spark, odd, store):
    d, orders = odd
    dim = wh.dim_promotion(raw.read_promotions(spark, d))
    out = _two_phase(
        spark, orders, store, lambda g: marts.streaming_promotion_effect(spark, g, store, dim, 1)
    )
    same_rows(out, wh.promotion_effect(wh.order_fact(orders), dim))


def test_streaming_purchase_sessions_equal_sql(spark, odd, store):
    d, orders = odd
    out = _two_phase(spark, orders, store, lambda g: sessions.streaming_purchase_sessions(spark, g, store, files_per_batch=1))
    assert assert_same(out, duck(d), PURCHASE_SESSIONS_SQL) > 100


def test_streaming_fact_ingest_and_quarantine(spark, odd, store):
    d, orders = odd
    out = _two_phase(spark, orders, store, lambda g: marts.streaming_fact_ingest(spark, g, store, 1))
    same_rows(out, wh.order_fact(orders))
    same_rows(marts.quarantined_lines(spark, store), wh.rejected_order_lines(orders))


def test_restart_without_new_files_changes_nothing(spark, odd, store):
    d, orders = odd
    glob = land(orders, store.path("landing"), 3)
    first = marts.streaming_daily_sales(spark, glob, store, 1).collect()
    again = marts.streaming_daily_sales(spark, glob, store, 1)
    same_rows(again, spark.createDataFrame(first, again.schema))


def brute_force_upsert(orders):
    """Latest passing line per key, written directly with a window."""
    fact = wh.order_fact(orders, keep=["etl_time"])
    w = Window.partitionBy("order_id", "line_no").orderBy(F.col("etl_time").desc())
    return fact.withColumn("_r", F.rank().over(w)).filter("_r = 1").drop("_r")


def test_incremental_fact_upsert_keeps_latest_line_per_key(spark, odd, store):
    d, orders = odd
    out = _two_phase(spark, orders, store, lambda g: inc.incremental_fact_upsert(spark, g, store, 1))
    best = brute_force_upsert(orders)
    keys = ["order_id", "line_no", "etl_time"]
    same_rows(out.select(*keys), best.select(*keys).distinct())
    assert out.exceptAll(best.select(*out.columns)).count() == 0
    progress = inc.FactMerger(spark, store).progress()
    assert progress.count() >= 2
    assert progress.agg(F.sum("raw_lines")).first()[0] == orders.count()


def test_incremental_daily_sales_follows_merged_fact(spark, odd, store):
    d, orders = odd
    out = _two_phase(spark, orders, store, lambda g: inc.incremental_daily_sales(spark, g, store, 1))
    merged = inc.FactMerger(spark, store).fact().select(*FACT_COLUMNS)
    same_rows(out, wh.daily_sales(merged))


def _line(order_id, line_no, day, etl, amount="10.00", qty=1):
    return (
        order_id, line_no, "p", "c", "s", Decimal("10.00"), qty, Decimal(amount), Decimal("0.00"),
        "card", "completed", "u1", "east", day, None, None, etl,
    )


def test_correction_moving_a_line_to_another_day_empties_the_old_day(spark, store):
    landing = store.path("landing")
    t0 = dt.datetime(2024, 1, 1)
    spark.createDataFrame(
        [_line("o1", 1, "2024-01-05", t0), _line("o2", 1, "2024-01-06", t0)], RAW_ORDERS
    ).write.parquet(f"{landing}/load_0000")
    glob = f"{landing}/load_*/*.parquet"
    first = inc.incremental_daily_sales(spark, glob, store, 1)
    assert sorted(r.order_date.day for r in first.collect()) == [5, 6]
    # the correction of o1 moves it to the 7th; a later invalid line of o2 changes nothing
    spark.createDataFrame(
        [
            _line("o1", 1, "2024-01-07", t0 + dt.timedelta(days=1)),
            _line("o2", 1, "2024-01-06", t0 + dt.timedelta(days=2), amount="0.00"),
        ],
        RAW_ORDERS,
    ).write.parquet(f"{landing}/load_0001")
    second = inc.incremental_daily_sales(spark, glob, store, 1)
    assert sorted(r.order_date.day for r in second.collect()) == [6, 7]
    fact = inc.FactMerger(spark, store).fact()
    assert fact.count() == 2
    assert {r.order_id: r.order_date.day for r in fact.collect()} == {"o1": 7, "o2": 6}


def test_correction_moving_a_month_s_only_line_empties_that_month(spark, store):
    landing = store.path("landing")
    t0 = dt.datetime(2024, 3, 1)
    spark.createDataFrame(
        [_line("o1", 1, "2024-02-10", t0), _line("o2", 1, "2024-03-02", t0)], RAW_ORDERS
    ).write.parquet(f"{landing}/load_0000")
    glob = f"{landing}/load_*/*.parquet"
    inc.incremental_fact_upsert(spark, glob, store, 1)
    # o1 was February's only line; its correction moves it to March
    spark.createDataFrame(
        [_line("o1", 1, "2024-03-09", t0 + dt.timedelta(days=1), amount="12.00")], RAW_ORDERS
    ).write.parquet(f"{landing}/load_0001")
    fact = inc.incremental_fact_upsert(spark, glob, store, 1)
    got = {(r.order_id, r.order_month, str(r.total_amount)) for r in fact.collect()}
    assert got == {("o1", 3, "12.00"), ("o2", 3, "10.00")}
    assert fact.filter("order_month = 2").count() == 0


def test_a_merge_picks_latest_lines_among_its_own_only(spark, store, monkeypatch):
    t0 = dt.datetime(2024, 1, 1)
    merger, sorted_rows, pick = inc.FactMerger(spark, store), [], inc.latest_per_key
    monkeypatch.setattr(inc, "latest_per_key", lambda lines: sorted_rows.append(lines.count()) or pick(lines))
    merger.merge(spark.createDataFrame([_line(f"o{i}", 1, "2024-01-05", t0) for i in range(9)], RAW_ORDERS), 0)
    later, earlier = t0 + dt.timedelta(days=1), t0 - dt.timedelta(days=1)
    second = [_line("o1", 1, "2024-01-05", later, "12.00"), _line("o2", 1, "2024-01-05", earlier, "13.00")]
    merger.merge(spark.createDataFrame(second, RAW_ORDERS), 1)
    amounts = {r.order_id: int(r.total_amount) for r in merger.fact().collect()}
    assert amounts == {f"o{i}": 12 if i == 1 else 10 for i in range(9)}
    # stored rows are never sorted again
    assert sum(sorted_rows) == 9 + 2


def test_backfill_replaces_only_months_in_range(spark, odd, store, monkeypatch):
    d, orders = odd
    stored = inc.MonthlyFact(spark, store.path("order_fact"))
    full = wh.order_fact(orders)
    months = sorted({(r[0], r[1]) for r in full.select("order_year", "order_month").distinct().collect()})
    assert len(months) >= 3
    # start from a fact whose rows are doubled, so replaced months are visible
    stored.replace(full.unionAll(full))
    (y0, m0), (y1, m1) = months[1], months[2]
    span = f"{y0}-{m0:02d}", f"{y1}-{m1:02d}"

    def stop(*_):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as stopped:
        stopped.setattr(VersionedTable, "commit", stop)
        with pytest.raises(RuntimeError):
            stored.backfill(orders, *span)
    same_rows(stored.read(), full.unionAll(full))
    inside = (F.col("order_year") * 100 + F.col("order_month")).between(y0 * 100 + m0, y1 * 100 + m1)
    for _ in range(2):
        same_rows(stored.backfill(orders, *span), full.filter(inside))
    outside = full.filter(~inside)
    same_rows(stored.read(), full.filter(inside).unionAll(outside).unionAll(outside))


def test_backfill_empties_a_month_without_valid_lines(spark, odd, store):
    d, orders = odd
    stored = inc.MonthlyFact(spark, store.path("order_fact"))
    full = wh.order_fact(orders)
    stored.replace(full)
    y, m = full.select("order_year", "order_month").first()
    assert stored.backfill(orders.limit(0), f"{y}-{m:02d}", f"{y}-{m:02d}").count() == 0
    same_rows(stored.read(), full.filter(~((F.col("order_year") == y) & (F.col("order_month") == m))))
    # a new build also empties the months that it has no lines of
    few = full.filter((F.col("order_year") == y) & (F.col("order_month") == m))
    same_rows(stored.replace(few), few)


def test_backfill_job_defaults_to_whole_span(spark, odd, store):
    d, orders = odd
    out = jobs.backfill_fact_months(spark, d, store=store)
    same_rows(out, wh.order_fact(orders))


@pytest.mark.parametrize("stopped_table", ["fact", "daily_sales"])
def test_a_merge_stopped_before_its_commit_is_repeated_whole(spark, scratch, monkeypatch, stopped_table):
    store = TableStore(spark, os.path.join(scratch, "streams", f"stopped_{stopped_table}"))
    landing = store.path("landing")
    glob = f"{landing}/load_*/*.parquet"
    t0 = dt.datetime(2024, 1, 1)
    first = [_line("o1", 1, "2024-01-05", t0), _line("o2", 1, "2024-01-06", t0)]
    spark.createDataFrame(first, RAW_ORDERS).coalesce(1).write.parquet(f"{landing}/load_0000")
    inc.incremental_daily_sales(spark, glob, store)
    # the correction moves o1 to another month, so its old day loses its only line
    moved = [_line("o1", 1, "2024-02-07", t0 + dt.timedelta(days=1))]
    spark.createDataFrame(moved, RAW_ORDERS).coalesce(1).write.parquet(f"{landing}/load_0001")
    commit = VersionedTable.commit

    def stop(table, version, partitions):
        if f"/{stopped_table}/" in table.data:
            raise RuntimeError("stopped before the commit")
        commit(table, version, partitions)

    monkeypatch.setattr(VersionedTable, "commit", stop)
    with pytest.raises(StreamingQueryException):
        inc.incremental_daily_sales(spark, glob, store)
    assert {r.order_id: r.order_date.month for r in inc.FactMerger(spark, store).fact().collect()} == {"o1": 1, "o2": 1}
    monkeypatch.setattr(VersionedTable, "commit", commit)
    again = inc.incremental_daily_sales(spark, glob, store)
    assert sorted((r.order_date.month, r.order_date.day) for r in again.collect()) == [(1, 6), (2, 7)]
    assert {r.order_id: r.order_date.month for r in inc.FactMerger(spark, store).fact().collect()} == {"o1": 2, "o2": 1}


def test_upserted_buckets_stay_whole_when_a_write_stops(spark, store, monkeypatch):
    path = store.path("mart")
    rows = spark.createDataFrame([(f"k{i}", 1) for i in range(20)] + [(None, 1)], "key string, n int")
    marts.upsert_by_key(spark, path, rows, "key", 4)
    newer = spark.createDataFrame([("k3", 2), (None, 2)], "key string, n int")
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(VersionedTable, "commit", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        marts.upsert_by_key(spark, path, newer, "key", 4)
    same_rows(marts.keyed_mart(spark, path, rows), rows)
    marts.upsert_by_key(spark, path, newer, "key", 4)
    expected = {f"k{i}": 1 for i in range(20)} | {"k3": 2, None: 2}
    assert {r.key: r.n for r in marts.keyed_mart(spark, path, rows).collect()} == expected


def test_a_partition_is_written_by_few_tasks(spark, store):
    rows = spark.range(0, 4000, 1, 16).select("id", (F.col("id") % 5).cast("int").alias("part"))
    marts.write_partitions(rows, store.path("parts"), ["part"])
    stored = spark.read.parquet(store.path("parts"))
    same_rows(stored, rows)
    assert len(stored.inputFiles()) == 5


def test_a_mart_stores_only_what_it_is_computed_from(spark, odd, store):
    marts.streaming_category_monthly(spark, land(odd[1], store.path("landing"), 2), store)
    lines = spark.read.parquet(store.path("streams/category_monthly/lines"))
    assert lines.count() == wh.order_fact(odd[1]).count()
    assert not {"product_name", "customer_id", "payment_method"} & set(lines.columns)


def test_customers_come_after_a_load_without_valid_lines(spark, odd, store):
    orders = odd[1].where("order_id is not null")
    source = store.path("landing")
    orders.withColumn("quantity", F.lit(0)).write.parquet(f"{source}/load_0")
    dim = wh.dim_customer(raw.read_customers(spark, odd[0]))
    assert marts.streaming_customer_behavior(spark, f"{source}/load_*/*.parquet", store, dim).count() == 0
    orders.write.parquet(f"{source}/load_1")
    got = marts.streaming_customer_behavior(spark, f"{source}/load_*/*.parquet", store, dim)
    same_rows(got, wh.customer_behavior(wh.order_fact(orders), dim))


def test_a_batch_of_many_customers_recomputes_whole_buckets(spark, store, monkeypatch):
    # made-up lines: the second load reaches half of the customers and one that is new
    def line(number, customer, day, load):
        return (*_line(f"o{number}", 1, day, dt.datetime(2024, 5, load))[:11], customer, *_line("", 1, day, dt.datetime(2024, 5, load))[12:])

    first = [line(i, f"u{i % 40}" if i % 40 else None, "2024-01-05", 1) for i in range(120)]
    second = [line(200 + i, f"u{i * 2}" if i else None, "2024-02-05", 2) for i in range(21)]
    loads = [spark.createDataFrame(rows, RAW_ORDERS) for rows in (first, second)]
    dim = spark.createDataFrame([("u1", "2023-01"), ("u2", "2023-02")], "customer_id string, cohort_month string")
    monkeypatch.setattr(marts, "FEW_KEYS", 0)
    monkeypatch.setattr(marts, "upsert_by_key", None)  # would look for old rows to keep
    for i, load in enumerate(loads):
        load.coalesce(1).write.parquet(store.path(f"landing/load_{i}"))
        out = marts.streaming_customer_behavior(spark, store.path("landing/load_*/*.parquet"), store, dim)
    same_rows(out, wh.customer_behavior(wh.order_fact(loads[0].union(loads[1])), dim))
