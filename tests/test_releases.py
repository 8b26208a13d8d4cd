"""Loading CSV exports, and releasing a warehouse only after its audit."""

import csv
import os
from datetime import datetime, timezone

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from emporium.plans import jobs
from emporium.plans.inputs import Inputs
from emporium.sources import raw
from emporium.sources.schemas import RAW_SCHEMAS
from emporium.sources.store import TableStore

LOADED = datetime(2024, 3, 1, 12, 30, tzinfo=timezone.utc)
# Texts made up for the test, to see whether files keep them.
ODD_TEXTS = ["", " ", " padded ", 'say "hi"', '"', '""', "a,b", "\\", "\\N", "\\n", 'end\\"', "two\nlines", "two\r\nlines", "cr\ronly", "#", "null", "漢字 ü", "\t"]


def write_csv(folder, table, rows):
    os.makedirs(folder, exist_ok=True)
    names = [n for n in RAW_SCHEMAS[table].names if n != raw.LOAD_TIME]
    with open(f"{folder}/{table}.csv", "w", newline="", encoding="utf-8") as file:
        file.write(",".join(names) + "\n")
        csv.writer(file, quoting=csv.QUOTE_NOTNULL, lineterminator="\n").writerows([r[n] for n in names] for r in rows)


@pytest.fixture(scope="module")
def retail(spark, scratch):
    """The smallest sample with odd texts added, as Parquet and as CSV exports."""
    parquet, exports = f"{scratch}/retail", f"{scratch}/exports"
    for table, schema in RAW_SCHEMAS.items():
        given = raw.read_raw(spark, data_dir("sf0.001"), table)
        first = given.limit(1).collect()[0].asDict()
        text_columns = [f.name for f in schema if f.dataType.simpleString() == "string" and f.name not in ("order_date", "start_date", "register_date")]
        odd = [first | {c: text for c in text_columns} | {schema.names[0]: f"odd{k}{text}"} for k, text in enumerate(ODD_TEXTS)]
        given = given.union(spark.createDataFrame([[r[n] for n in schema.names] for r in odd], schema))
        given.write.parquet(f"{parquet}/{table}.parquet")
        write_csv(exports, table, given.collect())
    return parquet, exports


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_csv_exports_give_the_tables_that_parquet_gives(spark, scratch, retail):
    parquet, exports = retail
    direct, loaded = TableStore(spark, f"{scratch}/direct"), TableStore(spark, f"{scratch}/loaded")
    jobs.load_raw_tables(spark, parquet, direct)
    jobs.refresh_warehouse(spark, parquet, direct)
    jobs.publish_reports(spark, parquet, direct)
    for _ in range(2):  # a rerun replaces every table
        got = jobs.csv_exports_to_reports(spark, exports, loaded, LOADED)
        counts = {(r.layer, r.table_name): r.row_count for r in got.collect()}
    assert len(counts) == 22
    for table in RAW_SCHEMAS:
        stored, given = loaded.read(f"raw/{table}"), direct.read(f"raw/{table}")
        assert stored.schema.names == given.schema.names
        assert [r[0] for r in stored.select(F.unix_seconds("etl_time")).distinct().collect()] == [int(LOADED.timestamp())]
        assert same_rows(stored.drop("etl_time"), given.drop("etl_time"))
        assert counts["raw", table] == given.count()
    warehouses = [s.run_store("warehouse", s.latest_run("warehouse")) for s in (direct, loaded)]
    for layer, table in counts:
        if layer != "raw":
            a, b = warehouses if layer == "warehouse" else (direct.sub("reports"), loaded.sub("reports"))
            assert same_rows(a.read(table), b.read(table)), table
            assert counts[layer, table] == a.read(table).count()


def test_a_file_that_does_not_fit_its_types_stops_the_load(spark, scratch):
    row = dict.fromkeys(RAW_SCHEMAS["ods_promotions_raw"].names) | {"promotion_id": "P1", "discount_value": "ten"}
    write_csv(f"{scratch}/broken", "ods_promotions_raw", [row])
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        raw.read_raw(spark, f"{scratch}/broken", "ods_promotions_raw", "csv").collect()


def test_a_failed_audit_leaves_the_published_run(spark, scratch, retail):
    parquet, _ = retail
    store = TableStore(spark, f"{scratch}/released")
    released = {r.check_name: r for r in jobs.audited_warehouse_release(spark, parquet, store).collect()}
    assert {r.released for r in released.values()} == {1}
    first = store.latest_run("warehouse")
    keys = {r.table_name: r.excess_rows for r in jobs.unique_key_check(spark, parquet).collect()}
    orphans = jobs.orphan_reference_check(spark, parquet).groupBy("check_name").agg(F.sum("orphan_lines")).collect()
    assert released["repeated_fact_lines"].violations == keys["order_fact"] > 0
    assert {f"orphan_{r[0]}s": r[1] for r in orphans} == {c: r.violations for c, r in released.items() if c.startswith("orphan") and r.violations}
    assert sum(r.violations for r in released.values() if r.blocking) == 0

    repeated = f"{scratch}/repeated_customer"
    for table in RAW_SCHEMAS:
        given = raw.read_raw(spark, parquet, table)
        twice = Inputs(spark, parquet).dim_customer.select("customer_id").limit(1)
        given = given.union(given.join(twice, "customer_id", "semi").select(given.columns)) if table == "ods_customers_raw" else given
        given.write.parquet(f"{repeated}/{table}.parquet")
    blocked = {r.check_name: r for r in jobs.audited_warehouse_release(spark, repeated, store).collect()}
    assert {r.released for r in blocked.values()} == {0}
    assert blocked["dimension_keys"].violations == 1
    assert store.latest_run("warehouse") == first
