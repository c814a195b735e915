"""dealscope: Spark-native CRM funnel reporting and data-quality auditing.

The package turns a field-level deal change log and a table of sales
activities into typed timelines (stages, owners, creations, losses), a
gap-free monthly sales funnel, data audits, declarative quality checks,
batch and incremental jobs, and Structured Streaming versions of the
main reports.

Layout:

- ``sources``   fixed schemas, table readers, the CSV/Parquet loader.
- ``functions`` small column helpers (month start, strict integer casts).
- ``operators`` generic DataFrame operators (skew-safe ordered windows,
  sized broadcasts, quality checks, connected components, month grids).
- ``plans``     the CRM layer: staging, models, funnel, audits, analytics,
  quality rules and stored-table jobs.
- ``streaming`` Structured Streaming jobs over the change log and activities.
- ``queries``   one ``(spark, root) -> DataFrame`` function per report.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
