"""Complete jobs: syncs into the warehouse and the reports around them.

Each job module exposes functions ``job(spark, root)`` that read the source
tables under ``root`` (``<root>/<table>.parquet``) and return a DataFrame.
Jobs that write create their warehouse tables in a fresh database of their own.
"""
