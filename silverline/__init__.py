"""silverline: composable PySpark jobs that turn raw, messy customer tables
into clean, analysis-ready ("silver") ones.

The package is a library of ``Column -> Column`` and ``DataFrame -> DataFrame``
functions plus a few jobs that wire them between sources and sinks:

- ``silverline.functions``  column expressions (trimming, e-mail and phone
  normalisation, strict key narrowing, seeded draws, logical sizes).
- ``silverline.operators``  DataFrame operators (standardise, drop, fill,
  newest-version selection, change-feed merges, profiles, linking).
- ``silverline.sources``    readers and writers: folders of Parquet tables,
  catalog tables, JDBC, landed CSV lines, partitioned exports.
- ``silverline.plans``      end-to-end jobs, each a function of
  ``(spark, tables_dir)`` returning a DataFrame.
- ``silverline.streaming``  Structured Streaming versions of the jobs that
  keep their results current as input arrives.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
