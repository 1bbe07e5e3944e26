"""tillwise: retail sales analytics on Apache Spark.

The library turns raw order, return and target extracts of a retailer into a
cleaned, quarantined and reconciled star schema, and answers the business
questions asked of it (sales trends, product and discount margins, customer
cohorts, regions, returns, targets, discount-cap what-if analysis and named
report measures) as lazy Spark DataFrames built from built-in expressions.

Layout:

- ``sources``   fixed raw schemas, raw readers, model store (Parquet)
- ``functions`` column helpers: parsing, rounding, ratios, bands, ranking
- ``operators`` the analyses, each a ``DataFrame -> DataFrame`` function
- ``plans``     whole jobs: model build, report refresh, named query jobs
- ``streaming`` incremental cleaning and monthly revenue with Structured Streaming
"""

__version__ = "0.3.0"
