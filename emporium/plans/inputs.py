"""Lazily built inputs shared by the jobs of one input directory."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from emporium.plans import warehouse as wh
from emporium.sources import raw
from emporium.sources.store import TableStore


class Inputs:
    """Raw tables of one input directory and the warehouse tables derived from
    them, as unexecuted DataFrames (nothing is computed until an action)."""

    def __init__(self, spark: SparkSession, raw_dir: str):
        self.spark = spark
        self.raw_dir = raw_dir

    @cached_property
    def orders(self) -> DataFrame:
        return raw.read_orders(self.spark, self.raw_dir)

    @cached_property
    def customers(self) -> DataFrame:
        return raw.read_customers(self.spark, self.raw_dir)

    @cached_property
    def promotions(self) -> DataFrame:
        return raw.read_promotions(self.spark, self.raw_dir)

    @cached_property
    def fact(self) -> DataFrame:
        return wh.order_fact(self.orders)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return wh.dim_customer(self.customers)

    @cached_property
    def dim_promotion(self) -> DataFrame:
        return wh.dim_promotion(self.promotions)

    @cached_property
    def dim_product(self) -> DataFrame:
        return wh.dim_product(self.orders)

    @cached_property
    def dim_date(self) -> DataFrame:
        return wh.dim_date(self.orders)

    @cached_property
    def customer_behavior(self) -> DataFrame:
        return wh.customer_behavior(self.fact, self.dim_customer)

    @cached_property
    def promotion_effect(self) -> DataFrame:
        return wh.promotion_effect(self.fact, self.dim_promotion)

    @cached_property
    def daily_sales(self) -> DataFrame:
        return wh.daily_sales(self.fact)

    @cached_property
    def category_monthly(self) -> DataFrame:
        return wh.category_monthly(self.fact)

    @cached_property
    def strict_orders(self) -> DataFrame:
        from emporium.plans.analysis import clean_orders_strict

        return clean_orders_strict(self.orders)

    @cached_property
    def clean_customers(self) -> DataFrame:
        from emporium.plans.analysis import clean_customers

        return clean_customers(self.customers)


class StoredInputs(Inputs):
    """The same over the raw layer of a store."""

    def __init__(self, store: TableStore):
        super().__init__(store.spark, store.path("raw"))
        self.store = store

    @cached_property
    def orders(self) -> DataFrame:
        return self.store.read("raw/ods_orders_raw")

    @cached_property
    def customers(self) -> DataFrame:
        return self.store.read("raw/ods_customers_raw")

    @cached_property
    def promotions(self) -> DataFrame:
        return self.store.read("raw/ods_promotions_raw")
