"""Default parameters of the packaged jobs.

Clock parameters are fixed instants inside the period the feed covers.
Version parameters come from the data: the newest version logged by the run
log, so that a job asks "what changed after the latest extraction" at any
table size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLOCK = dt.datetime(2026, 3, 15, 0, 0, 0)           # "now" of lag, expiry and extraction jobs
IDLE_SINCE = dt.datetime(2026, 3, 14, 0, 0, 0)      # idle = no change since this instant
STALE_HOURS = 72
RISK_HOURS = 24
SUMMARY_STARTED = dt.datetime(2026, 3, 14, 23, 59, 58, 900000)
SUMMARY_PROCESSED = dt.datetime(2026, 3, 15, 0, 0, 1, 100000)
FOCUS_ENTITY = 7          # the table with the busiest key of the feed
FOCUS_KEY = (7, 1, None)  # (entity_id, key_1, key_2) of that busiest key
FOCUS_SOURCE = 21         # the source of FOCUS_ENTITY
CHOSEN_SOURCES = [3, 7, 21, 90, 99]   # enable/disable targets; 90 is unregistered, 99 unused
CATCH_UP_VERSIONS = 100
DOCUMENT_BUCKETS = 4
TOP_K = 10
DELETED_NATIONS = [3, 7]
SNAPSHOT_VERSION = 1
SNAPSHOT_COMMIT_TS = dt.datetime(2026, 3, 10, 0, 0, 0)


def latest_logged_version(runs: DataFrame) -> int:
    """Highest version any run has logged (0 for an empty run log)."""
    return int(runs.agg(F.max("version")).first()[0] or 0)


def latest_run_id(runs: DataFrame) -> int:
    return int(runs.agg(F.max("run_id")).first()[0] or 0)


def entity_watermark(runs: DataFrame, entity_id: int) -> int:
    return int(runs.filter(F.col("entity_id") == entity_id).agg(F.max("version")).first()[0] or 0)


def extractable_entity(tracked: DataFrame, table_keys: DataFrame) -> int:
    """``FOCUS_ENTITY`` if it is active and has keys, else the first table that is and has; without any, ``FOCUS_ENTITY``."""
    fit = tracked.filter("active").join(table_keys, "entity_id", "left_semi")
    first = fit.orderBy(F.col("entity_id") != FOCUS_ENTITY, "entity_id").select("entity_id").first()
    return first[0] if first else FOCUS_ENTITY
