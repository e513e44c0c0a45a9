"""tagsmith: account tagging and table publishing as Spark DataFrame jobs.

The package scores accounts by time-decayed activity under rules stored as
data, narrows them to cohorts, selects the highest or lowest scorers, screens
joined tables with stored arithmetic formulas, ranks and bands grouped totals,
reshapes tables into keyed JSON documents or wide-column cells, and generates
large repeatable tables.  Every job is a plan of Spark's own operators.

Layout:

- ``functions``: column expressions (strict day and number parsing, decay).
- ``sources``: table readers with declared schemas, JDBC and catalog scans.
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``sinks``: writers for tables, document indexes and cell stores.
- ``plans``: end-to-end jobs taking ``(spark, base_dir)``.
- ``streaming``: Structured Streaming versions of the ingest and upsert jobs.
"""

__version__ = "0.1.0"
