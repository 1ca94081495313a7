"""stockshift: retail stock rebalancing on Spark.

From daily sales, stock counts, store locations and quoted transport lanes the
library measures days of stock cover, classifies every store-product pair as
Excess, Needed or Balanced, forecasts demand per series, plans store-to-store
transfers (greedy or evolutionary), repairs and prices proposed plans, measures
each plan's effect, picks a winner and analyses the resulting transfer network.

Every operator is a plain function from Spark DataFrames to a Spark DataFrame.
Planning is partitioned by product and lane-connected store group, forecasting
by (store, product) series; everything else is joins and aggregates that
Catalyst plans.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
