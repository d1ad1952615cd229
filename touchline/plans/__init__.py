"""End-to-end jobs: each reads the warehouse folder it is given and composes operators.

Every job takes ``(spark, tables_dir, ...)`` and returns a DataFrame; jobs that
publish files write them below the session's shared checkpoint folder.
"""
