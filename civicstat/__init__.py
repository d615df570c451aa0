"""civicstat: correlation and regression studies over public-sector tables, on Spark.

The package rebuilds two studies as Spark jobs: run-off votes against welfare
payments by state (a per-candidate Pearson correlation), and police-precinct
vehicle robberies against recoveries (trimmed totals, an 80/20 split, a
standardised least-squares line, hold-out R² and what-if predictions).

Modules:

- ``sources``: readers for Parquet, CSV in a declared charset, files fetched by
  URL, ``.xlsx`` workbooks, JDBC queries and a file manifest.
- ``functions``: column expressions (safe Pearson, decimal-comma parsing,
  locale formatting, charset names, CSV field splitting, hash weights).
- ``operators``: DataFrame-to-DataFrame building blocks (filters, grouped sums,
  exact percentiles, trimming, correlation, splits, scaling, OLS, bootstrap,
  deduplication, validation, raw-line parsing, table merges).
- ``plans``: the registered jobs, each a function of ``(spark, source_dir)``.
- ``streaming``: Structured Streaming versions of the running totals and
  merges, restartable from their checkpoints.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
