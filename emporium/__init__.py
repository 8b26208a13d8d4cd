"""Spark-native retail sales analytics.

Raw order, customer and promotion exports are typed and cleaned, turned into a
layered warehouse (four dimensions, an order-line fact, four marts) and a set of
business reports, dashboard measures, data profiles and chart data. Every step
is a Spark DataFrame plan that runs distributed.
"""

__version__ = "0.1.0"
