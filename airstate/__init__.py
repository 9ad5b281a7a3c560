"""airstate: a Spark-native lakehouse for aircraft state-vector snapshots.

Raw state reports land as polls, are appended to an append-only bronze
table, the newest snapshot is typed and enriched into a current silver
table, and silver snapshots accumulate in a history table.  Every step is
a DataFrame transformation or a Spark reader or writer, so the same code
runs in local mode and on a cluster.

Subpackages:

* ``functions``  column expressions: text casts, derived columns, geometry.
* ``sources``    readers and writers: landed polls, lake tables, boundary
                 documents, JDBC.
* ``operators``  DataFrame to DataFrame transforms: snapshots, enrichment,
                 quality, gold summaries, movement, sketches.
* ``plans``      jobs (ingest, refine, archive, backfill, ...) and the named
                 queries, each a function of ``(spark, data_dir)``.
* ``streaming``  Structured Streaming ingest and current-snapshot upkeep.
"""

__version__ = "0.1.0"
