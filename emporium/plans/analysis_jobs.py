"""Jobs of the analysis path: cleaning to files, then profiles and charts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.plans import analysis as an
from emporium.plans.inputs import Inputs
from emporium.plans.jobs import row_counts
from emporium.sources.schemas import RAW_ORDERS
from emporium.sources.store import TableStore


def _cleaned_orders_schema() -> T.StructType:
    fields = []
    for c in an.STRICT_ORDER_COLUMNS:
        if c in ("order_date", "ship_date"):
            fields.append(T.StructField(c, T.DateType()))
        elif c == "actual_amount":
            fields.append(T.StructField(c, T.DecimalType(18, 4)))
        elif c == "ship_interval":
            fields.append(T.StructField(c, T.IntegerType()))
        else:
            f = RAW_ORDERS[c]
            fields.append(T.StructField(c, f.dataType, f.nullable))
    return T.StructType(fields)


CLEANED_ORDERS_SCHEMA = _cleaned_orders_schema()
CLEANED_CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType(), False),
        T.StructField("customer_name", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("register_date", T.DateType()),
    ]
)

#: How cleaned files are written and read. NULL is ``\\N``; as backslashes inside
#: texts are doubled, no text can pass for it. Plain text would take more disk than
#: all else that cleaning does; a file holds the rows of one task, so it is read by one.
CSV_FORMAT = {
    "header": True,
    "compression": "gzip",
    "nullValue": "\\N",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
#: Line breaks inside texts and how they are written, so that a record is one line.
LINE_BREAKS = {"\n": "\\n", "\r": "\\r"}


def one_line(text: Column) -> Column:
    """A text with backslashes doubled and line breaks written as ``\\n`` and ``\\r``."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for given, written in LINE_BREAKS.items():
        text = F.replace(text, F.lit(given), F.lit(written))
    return text


def from_one_line(text: Column) -> Column:
    """The text that :func:`one_line` was given."""

    def breaks(piece: Column) -> Column:
        for given, written in LINE_BREAKS.items():
            piece = F.replace(piece, F.lit(written), F.lit(given))
        return piece

    pieces = F.transform(F.split(text, r"\\\\"), breaks)
    return F.when(F.contains(text, F.lit("\\")), F.array_join(pieces, "\\")).otherwise(text)


def _on_texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.withColumns({f.name: change(F.col(f.name)) for f in df.schema if isinstance(f.dataType, T.StringType)})


def _csv(store: TableStore, df: DataFrame, name: str, schema: T.StructType) -> DataFrame:
    _on_texts(df, one_line).write.mode("overwrite").options(**CSV_FORMAT).csv(store.path(name))
    return read_cleaned(store, name, schema)


def read_cleaned(store: TableStore, name: str, schema: T.StructType) -> DataFrame:
    """Read a cleaned CSV back with typed columns (dates as DATE)."""
    return _on_texts(store.spark.read.schema(schema).options(**CSV_FORMAT).csv(store.path(name)), from_one_line)


def write_cleaned(
    spark: SparkSession, raw_dir: str, store: TableStore | None = None
) -> dict[str, DataFrame]:
    """Clean orders and customers, copy promotions, store all three as CSV with a
    header row (replacing old files) and return them read back with typed dates."""
    st = (store or TableStore.for_input(spark, raw_dir)).sub("cleaned")
    i = Inputs(spark, raw_dir)
    promos = i.promotions
    out = {
        "cleaned_orders": _csv(st, i.strict_orders, "orders", CLEANED_ORDERS_SCHEMA),
        "cleaned_customers": _csv(st, i.clean_customers, "customers", CLEANED_CUSTOMERS_SCHEMA),
        "cleaned_promotions": _csv(st, promos, "promotions", promos.schema),
    }
    counts = an.cleaning_report(i.orders, i.customers, out["cleaned_orders"], out["cleaned_customers"])
    st.write(counts, "cleaning_report")
    return out


def clean_orders_strict(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Run the analysis-path cleaning, store the cleaned files, return the orders."""
    return write_cleaned(spark, raw_dir, store)["cleaned_orders"]


def clean_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Inputs(spark, raw_dir).clean_customers


def cleaning_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows before and after cleaning and the NULL share of every cleaned column.

    Cleaning sorts all lines. Texts that it passes on unchanged only count as NULL
    or not here, so they are sorted as empty texts."""
    i = Inputs(spark, raw_dir)
    short = i.orders.withColumns({c: F.when(F.col(c).isNotNull(), "") for c in an.UNCHANGED_TEXTS})
    return an.cleaning_report(i.orders, i.customers, an.clean_orders_strict(short), i.clean_customers)


def analyses(spark: SparkSession, orders: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    """Every profile, funnel, Pareto and chart result of the analysis path."""
    pareto = an.pareto_category_exact(orders)
    return {
        "profile_overview": an.profile_overview(orders),
        "status_distribution": an.status_distribution(orders),
        "category_top5": an.category_top5(orders),
        "order_value_stats": an.order_value_stats(orders),
        "monthly_trend": an.monthly_trend(orders),
        "customer_tiers": an.customer_tiers(orders),
        "region_top5": an.region_top5(orders, customers),
        "aarrr_funnel_steps": an.aarrr_funnel_steps(orders, customers),
        "churn_nodes": an.churn_nodes(orders, customers),
        "pareto_category_exact": pareto,
        "pareto_summary": an.pareto_summary(pareto),
        "product_concentration": an.product_concentration(orders),
        "chart_monthly_gmv": an.chart_monthly_gmv(orders),
        "chart_category_gmv": an.chart_category_gmv(orders),
        "chart_funnel": an.chart_funnel(orders, customers),
        "chart_region_share": an.chart_region_share(orders, customers),
        "chart_unit_price_hist": an.chart_unit_price_hist(spark, orders),
        "chart_order_value_hist": an.chart_order_value_hist(spark, orders),
    }


def run_analysis_suite(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Clean to files, read them back typed, compute and store every analysis.

    The files are parsed once, into Parquet tables that all analyses read."""
    st = store or TableStore.for_input(spark, raw_dir)
    cleaned = {name: st.write(df, f"typed/{name}") for name, df in write_cleaned(spark, raw_dir, st).items()}
    results = analyses(spark, cleaned["cleaned_orders"], cleaned["cleaned_customers"])
    stored = {name: st.write(df, f"analysis/{name}") for name, df in results.items()}
    return row_counts({**cleaned, **stored}, "output_name")


def _one(name: str, needs_customers: bool = False, needs_spark: bool = False):
    fn = getattr(an, name)

    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        i = Inputs(spark, raw_dir)
        if needs_spark:
            return fn(spark, i.strict_orders)
        if needs_customers:
            return fn(i.strict_orders, i.clean_customers)
        return fn(i.strict_orders)

    job.__name__ = name
    job.__doc__ = fn.__doc__ or f"{name} over the strictly cleaned orders."
    return job


profile_overview = _one("profile_overview")
status_distribution = _one("status_distribution")
category_top5 = _one("category_top5")
order_value_stats = _one("order_value_stats")
monthly_trend = _one("monthly_trend")
customer_tiers = _one("customer_tiers")
region_top5 = _one("region_top5", needs_customers=True)
aarrr_funnel_steps = _one("aarrr_funnel_steps", needs_customers=True)
churn_nodes = _one("churn_nodes", needs_customers=True)
pareto_category_exact = _one("pareto_category_exact")
product_concentration = _one("product_concentration")
chart_monthly_gmv = _one("chart_monthly_gmv")
chart_category_gmv = _one("chart_category_gmv")
chart_funnel = _one("chart_funnel", needs_customers=True)
chart_region_share = _one("chart_region_share", needs_customers=True)
chart_unit_price_hist = _one("chart_unit_price_hist", needs_spark=True)
chart_order_value_hist = _one("chart_order_value_hist", needs_spark=True)


def pareto_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return an.pareto_summary(an.pareto_category_exact(Inputs(spark, raw_dir).strict_orders))

