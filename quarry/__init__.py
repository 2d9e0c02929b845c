"""quarry: analytics jobs for flights, web logs, ratings, retail, text and parking data on Spark.

Every job is a function over DataFrames. Queries that bind the jobs to named tables live in
``quarry.plans``; reusable column expressions in ``quarry.functions``; readers and writers in
``quarry.sources``; multi-step operators in ``quarry.operators``; continuous ingestion in
``quarry.streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
