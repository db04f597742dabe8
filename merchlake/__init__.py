"""merchlake: retail analytics and data-quality jobs written for Apache Spark.

The library loads the landed tables of a multi-brand apparel retailer, types them
with exact decimal money, keeps current versions of re-delivered rows, builds the
sales, store, inventory and return fact tables plus a set of analytical reports,
and checks every layer for missing, duplicate, orphaned and invalid values.

Every job is a plain function from DataFrames to a DataFrame; only the functions
in ``merchlake.sources.catalog`` and ``merchlake.plans.build`` write anything.
``merchlake.jobs`` holds one ``(spark, folder)`` entry point per report.
"""

__version__ = "0.1.0"
