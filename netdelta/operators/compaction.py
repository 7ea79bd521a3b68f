"""Journal compaction: fold extracted history into one row per key.

Below an entity's watermark nobody needs the individual changes any more:
extraction reads only versions above it, and a reload needs only each key's
last change.  Compaction keeps every change above the watermark and, per key,
only the last change at or below it, deletes included: they hold the table's top version and
tell a later insert of the key from an update.  Net changes after any version at or above the watermark, and the keys
live at any such version, are the same on the compacted journal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netdelta.functions.sizing import bounded
from netdelta.sources.feed import CHANGE_ID, KEY_COLUMNS

JOURNAL_COLUMNS = [*CHANGE_ID, "operation", "context", "commit_ts", "ingested_at"]


def compact_journal(journal: DataFrame, watermarks: DataFrame, bound: DataFrame) -> DataFrame:
    """Compacted journal rows.

    ``journal`` holds distinct changes (one row per change id); ``watermarks``
    has ``entity_id, watermark`` with one row per entity, broadcast behind the
    row count of ``bound``.  Entities without a watermark row keep all rows.
    """
    rows = journal.join(bounded(watermarks, bound), "entity_id", "left").withColumn(
        "watermark", F.coalesce("watermark", F.lit(0)))
    above = rows.filter(F.col("version") > F.col("watermark")).select(*JOURNAL_COLUMNS)
    below = rows.filter(F.col("version") <= F.col("watermark"))
    last = below.groupBy(*KEY_COLUMNS).agg(F.max(F.struct(
        "version", "seq", (-F.unix_micros(F.col("ingested_at").cast("timestamp"))).alias("_early"),
        "operation", "context", "commit_ts", "ingested_at")).alias("_l"))
    kept = (last.select(*KEY_COLUMNS, *[F.col(f"_l.{c}").alias(c) for c in
                                    ("version", "seq", "operation", "context", "commit_ts", "ingested_at")]))
    return above.unionByName(kept.select(*JOURNAL_COLUMNS))
