"""marketsync: load and prepare securities market data in a Spark warehouse.

The library syncs source tables into warehouse tables (in full, or over a
trailing window of trading days), translates exchange and currency codes,
conforms rows to a target schema, overwrites partitions, upserts by key and
enriches tables with trading-calendar and reporting-period columns.

Every function takes and returns DataFrames (or writes them), so Catalyst
plans the whole job and Spark runs it on the cluster.

Subpackages:

- ``functions``: column expressions (date arithmetic, code dictionaries).
- ``sources``: readers for Parquet tables, text folders and JDBC databases.
- ``operators``: DataFrame -> DataFrame transformations.
- ``sinks``: warehouse writes (table, partition, staging) and keyed upserts.
- ``plans``: complete jobs built from the above (syncs, reports).
"""

__version__ = "0.1.0"
