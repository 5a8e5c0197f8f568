"""Readers: Parquet tables in a folder, folders of text files, delimited lines, JDBC."""
