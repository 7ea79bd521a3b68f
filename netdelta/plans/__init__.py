"""Jobs: operators composed over a folder of tables, and the change store they write.

* ``store``         - the change store: run log, item log, expiry, reports, snapshot generations.
* ``extract``       - extraction into a store (one entity, all active entities, catch-up, reload)
                      and read-only previews.
* ``*_jobs``        - packaged jobs of ``(spark, table_folder, **parameters)``, each with a DuckDB
                      statement of its result where that result is fully determined.
* ``ingest``        - the clean journal with its quarantine.
* ``params``        - default parameters of the packaged jobs.
* ``sql_rules``     - shared SQL fragments of the result statements.
"""
