"""Retail sales analytics on Spark.

Loads weekly department sales, store covariates, the store master and report
users; measures what moves sales per store and chain-wide (fuel price,
temperature, unemployment, CPI, markdowns, holidays); ranks stores; forecasts
next week; checks data quality; and maintains the tables with batch and
streaming jobs. Every operator is a DataFrame -> DataFrame function.
"""

__version__ = "0.1.0"
