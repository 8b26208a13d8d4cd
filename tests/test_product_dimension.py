"""The product dimension keeps no map of a whole input split in memory."""

from emporium.plans import warehouse as wh
from emporium.sources.schemas import RAW_ORDERS


def test_lines_are_dealt_out_before_they_are_summed_up(spark, tmp_path):
    spark.createDataFrame([], RAW_ORDERS).write.parquet(str(tmp_path / "orders"))
    plan = wh.dim_product(spark.read.schema(RAW_ORDERS).parquet(str(tmp_path / "orders")))._jdf.queryExecution().sparkPlan().toString()
    # plans are printed from the last step to the first
    assert "Exchange" in plan
    assert "HashAggregate" not in plan[plan.rindex("Exchange"):]
