"""How figures looked at earlier times: published revenue as later loads changed
it, and customers as they moved between RFM segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions import dates
from emporium.functions.numeric import ratio
from emporium.operators.ranking import materialized, ntile_by
from emporium.plans import reports
from emporium.plans.warehouse import not_cancelled, order_fact


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _month_label(number: str) -> Column:
    return F.format_string("%04d-%02d", F.floor(F.col(number) / 12), F.col(number) % 12 + 1)


def line_versions(orders_raw: DataFrame) -> DataFrame:
    """The line that each key (``order_id``, ``line_no``) ends every load month with.

    Of the valid lines loaded in a month the last one loaded stands; at the same
    instant the one with the highest amount, then the latest order date, then the
    last status. ``loaded`` counts months since year 0."""
    lines = order_fact(orders_raw, keep=["etl_time"]).withColumn("loaded", _month_number(dates.utc_date(F.col("etl_time"))))
    last = F.max(F.struct("etl_time", "total_amount", "order_date", "order_status")).alias("line")
    return lines.groupBy("order_id", "line_no", "loaded").agg(last).select(
        "order_id", "line_no", "loaded", _month_number(F.col("line.order_date")).alias("month"),
        F.when(not_cancelled(F.col("line.order_status")), F.col("line.total_amount")).alias("amount"),
    )


def revenue_restatement(orders_raw: DataFrame) -> DataFrame:
    """Orders and revenue of each month as they stood at the end of every load month.

    A new version of a line takes back what the version before it added, so the
    whole history follows from one dated change per version, and no state is
    built twice. An order counts in a month while any of its lines does."""
    by_key = Window.partitionBy("order_id", "line_no").orderBy("loaded")
    versions = line_versions(orders_raw).withColumn("before", F.lag(F.struct("month", "amount")).over(by_key))
    changes = versions.select("order_id", "loaded", F.inline(F.array(
        F.struct("month", "amount", F.lit(1).alias("lines")),
        F.struct(F.col("before.month").alias("month"), (-F.col("before.amount")).alias("amount"), F.lit(-1).alias("lines")),
    ))).where("amount is not null")
    per_order = changes.groupBy("order_id", "month", "loaded").agg(F.sum("amount").alias("amount"), F.sum("lines").alias("lines"))
    lines_left = F.sum("lines").over(Window.partitionBy("order_id", "month").orderBy("loaded"))
    counted = per_order.withColumn("now", lines_left).withColumn(
        "orders", (F.col("now") > 0).cast("int") - (F.col("now") - F.col("lines") > 0).cast("int")
    )
    monthly = materialized(counted.groupBy("month", "loaded").agg(F.sum("amount").alias("amount"), F.sum("orders").alias("orders")))

    # One row per order month and load month: calendar-sized from here on.
    loads = orders_raw.select(_month_number(dates.utc_date(F.col("etl_time"))).alias("loaded")).agg(F.collect_set("loaded")).scalar()
    grid = monthly.groupBy("month").agg(F.min("loaded").alias("first")).withColumn("every", loads).select(
        "month", F.explode(F.filter("every", lambda load: load >= F.col("first"))).alias("loaded")
    )
    until = Window.partitionBy("month").orderBy("loaded")
    states = grid.join(monthly, ["month", "loaded"], "left").select(
        "month", "loaded", F.coalesce(F.sum("orders").over(until), F.lit(0)).alias("order_cnt"),
        F.coalesce(F.sum("amount").over(until), F.lit(0)).cast("decimal(22,2)").alias("gross_revenue"),
    ).withColumn("shown", F.max(F.col("gross_revenue") > 0).over(until)).where("shown")
    latest = F.last("gross_revenue").over(until.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    before = F.coalesce(F.lag("gross_revenue").over(until), F.lit(0).cast("decimal(22,2)"))
    return states.select(
        _month_label("month").alias("year_month"), _month_label("loaded").alias("as_of_month"), "order_cnt", "gross_revenue",
        (F.col("gross_revenue") - before).alias("change"), ratio(F.col("gross_revenue"), latest).alias("share_of_latest"),
    )


def _quarter_number(day: Column) -> Column:
    return F.year(day) * 4 + F.quarter(day) - 1


def customers_by_quarter(fact: DataFrame) -> DataFrame:
    """Recency, frequency and spend of every customer at the end of each quarter
    since their first purchase, over all lines until then.

    An order that reaches into several quarters counts from the first on."""
    lines = fact.where("customer_id is not null").withColumn("quarter", _quarter_number(F.col("order_date")))
    kept = lines.where(not_cancelled(F.col("order_status")))
    per_order = kept.groupBy("customer_id", "order_id", "quarter").agg(
        F.max("order_date").alias("last_date"), F.sum("total_amount").alias("amount")
    )
    earliest = F.min("quarter").over(Window.partitionBy("customer_id", "order_id"))
    is_new = (F.col("quarter") == earliest).cast("int")
    per_quarter = per_order.withColumn("is_new", is_new).groupBy("customer_id", "quarter").agg(
        F.max("last_date").alias("last_date"), F.sum("amount").alias("amount"), F.sum("is_new").alias("orders")
    )
    # Calendar-sized: the quarters with lines, and the latest order date until the end of each.
    latest = F.max("latest").over(Window.orderBy("quarter"))
    quarters = fact.groupBy(_quarter_number(F.col("order_date")).alias("quarter")).agg(
        F.max(F.when(F.col("customer_id").isNotNull(), F.col("order_date"))).alias("latest")
    ).select("quarter", latest.alias("latest"))
    ends = quarters.agg(F.sort_array(F.collect_list(F.struct("quarter", "latest")))).scalar()
    grid = per_quarter.groupBy("customer_id").agg(F.min("quarter").alias("first")).withColumn("ends", ends).select(
        "customer_id", F.inline(F.filter("ends", lambda end: end["quarter"] >= F.col("first")))
    )
    until = Window.partitionBy("customer_id").orderBy("quarter")
    return grid.join(per_quarter, ["customer_id", "quarter"], "left").select(
        "customer_id", "quarter",
        F.datediff("latest", F.max("last_date").over(until)).alias("recency_days"),
        F.sum("orders").over(until).alias("frequency"),
        F.sum("amount").over(until).cast("decimal(22,2)").alias("monetary"),
    )


def rfm_segment_migration(fact: DataFrame) -> DataFrame:
    """How many customers moved from which RFM segment to which in each quarter."""
    scored = customers_by_quarter(fact)
    for measure, score in (("recency_days", "r_score"), ("frequency", "f_score"), ("monetary", "m_score")):
        first = F.col(measure).desc() if measure == "recency_days" else F.col(measure).asc()
        scored = ntile_by(scored, "quarter", [first, F.col("customer_id").asc()], 5, score)
    labelled = reports.with_rfm_labels(scored, "quarter")
    before = F.lag("rfm_segment").over(Window.partitionBy("customer_id").orderBy("quarter"))
    moves = labelled.withColumn("from_segment", before).groupBy("quarter", "from_segment", F.col("rfm_segment").alias("to_segment")).agg(
        F.count("*").alias("customer_cnt"), F.sum("monetary").cast("decimal(22,2)").alias("monetary")
    )
    held = F.sum("customer_cnt").over(Window.partitionBy("quarter", "from_segment"))
    return moves.select(
        F.format_string("%04d-Q%d", F.floor(F.col("quarter") / 4), F.col("quarter") % 4 + 1).alias("quarter"),
        "from_segment", "to_segment", "customer_cnt", "monetary", ratio(F.col("customer_cnt"), held).alias("share_of_from"),
    )
