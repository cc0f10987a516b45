"""Predefined queries. Each takes a SparkSession and the folder containing a campaign's Parquet tables.

Queries that write intermediate output use a new folder under `spark.checkpoint.dir`; call the
functions in `offerlens.plans` to choose the location. Where a query can be expressed in SQL, the
equivalent statement is in `sql/<query>.sql` (see `definitions`).
"""
