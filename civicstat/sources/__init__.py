"""Readers: Parquet, CSV in a declared charset, files fetched by URL, workbooks, JDBC, manifests."""
