"""tidemark: incremental Bronze/Silver/Gold ticket pipelines on Spark.

The package turns paged vendor extracts and staged JSON envelope files into an
append-only raw record layer (Bronze), a typed one-row-per-ticket table
(Silver) and daily revenue and event tables (Gold), while keeping per-batch
audit rows and per-entity extraction cursors in small state tables.

Layout:

* ``functions`` -- column expressions (JSON field access, casts, time parsing,
  path lineage, hashing, amount parsing).
* ``sources`` -- table IO, snapshot layers, the file stage and vendor API reads.
* ``operators`` -- generic DataFrame-in / DataFrame-out operators (dedup,
  merges, aggregates, quality rules, state-table updates, pagination).
* ``plans`` -- the ticket pipeline and reports composed from the operators,
  each as a job taking ``(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming loaders that keep Bronze, Silver,
  Gold and the audit table current.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
