"""Football data warehouse and analytics jobs on Apache Spark.

The package turns raw feed files (fixtures, lineups, transfers) into typed
warehouse tables, keeps those tables current with idempotent loads, and
derives formation, transfer-market and data-quality results from them.

Layout:

- ``sources``   reading and writing tables, raw feed files, CSV and JSON Lines
- ``functions`` column expressions shared by the jobs (cleaning, dates, fees)
- ``operators`` DataFrame -> DataFrame jobs (flattening, formations, market, audit)
- ``plans``     end-to-end jobs that read tables from a folder and compose operators
- ``streaming`` incremental versions of the loads built on Structured Streaming
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
