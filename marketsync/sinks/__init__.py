"""Warehouse writes (whole table, one partition, present partitions, staging) and keyed upserts."""
