"""arribo: clean, profile, aggregate and stream visitor-arrival counts on Spark.

The library is a set of plain DataFrame -> DataFrame and Column -> Column
functions.  Batch jobs and Structured Streaming queries share the same
cleaning, decoding and aggregation code, so a running total computed from a
message stream equals the batch aggregate over the same rows.

Modules:

- ``arribo.schema``: column names, header spellings and message schemas.
- ``arribo.functions``: column expressions (count parsing, month numbers,
  coordinates, JSON and delimited message decoding).
- ``arribo.operators``: table operators (cleaning, aggregation, ranking,
  profiling, data-quality reports, curated upserts).
- ``arribo.sources``: parquet tables, CSV files and message topics.
- ``arribo.streaming``: running aggregates and their sinks.
- ``arribo.plans``: end-to-end jobs and the named queries built from them.
"""

__version__ = "0.1.0"
