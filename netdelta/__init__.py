"""netdelta: incremental change extraction on Spark.

The library answers one question for a fleet of source tables: which rows were
inserted, updated or deleted since the last extraction?  It works on a change
feed (one row per change to one key of one tracked table), a registry of sources,
tracked tables and their key columns, and the logs of earlier extractions.

Sub-packages:

* ``sources``   - typed readers for the registry, feed, logs and documents.
* ``functions`` - column expressions: key encoding, text splitting, clocks.
* ``operators`` - DataFrame -> DataFrame building blocks (net change, capture,
  registry merges, feed quality, run analytics, change documents).
* ``plans``     - whole jobs over a table folder, including the ones that write
  the run and item logs of a change store.
* ``streaming`` - Structured Streaming versions of extraction and ingestion.
"""

__version__ = "0.1.0"
