"""Queries over named Parquet tables in a folder.

Every query is a function ``(spark, folder) -> DataFrame`` that reads the tables it needs from
``<folder>/<table>.parquet``. Modules group the queries by subject; a module's ``*_SQL``
constants state results in plain SQL where that is possible, as a cross-check.
"""
