"""Jobs and named queries.

Every named query is a function of ``(spark, data_dir)`` where ``data_dir``
holds the source tables as ``<name>.parquet`` (``state_vectors``, ``polls``,
``db_states``, ``boundary_docs``).  Jobs that write tables keep them in a
fresh folder below the session's ``spark.checkpoint.dir``.
"""
