"""Feed checks: invalid rows, redeliveries, late arrivals, lifecycle breaks.

Order-dependent checks (previous change of a key, highest version ingested
before a row) use the bucketed helpers of :mod:`netdelta.operators.ordering`,
so a key or entity that holds a large share of the feed is spread over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netdelta.functions.sizing import bounded
from netdelta.operators.ordering import max_before, previous_row
from netdelta.sources.feed import CHANGE_ID, KEY_COLUMNS, distinct_changes, problem_reason

# Width of the version slices in which per-key order is resolved, and of the
# arrival-time slices (microseconds) in which arrival order is resolved.  One
# second of one entity's arrivals is the most a single window task sees.
VERSION_BUCKET = 1_000_000
ARRIVAL_BUCKET_MICROS = 1_000_000


def invalid_feed_rows(feed: DataFrame, tracked: DataFrame) -> DataFrame:
    known = tracked.select("entity_id").distinct().withColumn("_known", F.lit(True))
    rows = feed.join(bounded(known, tracked), "entity_id", "left")
    reason = problem_reason(F.coalesce(F.col("_known"), F.lit(False)))
    return (rows.select("entity_id", "key_1", "version", "seq", "operation", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def duplicate_feed_rows(feed: DataFrame) -> DataFrame:
    payload = F.struct("operation", "context", "commit_ts")
    return (feed.groupBy(*CHANGE_ID).agg(
                F.count(F.lit(1)).alias("copies"),
                F.countDistinct(payload).alias("distinct_payloads"),
                F.min("ingested_at").alias("first_ingested"),
                F.max("ingested_at").alias("last_ingested"))
            .filter(F.col("copies") > 1))


def late_arrivals(feed: DataFrame) -> DataFrame:
    """First deliveries that arrived after a higher version of their entity."""
    firsts = feed.groupBy(*CHANGE_ID).agg(F.min(F.struct("ingested_at", "commit_ts")).alias("_f")) \
        .select(*CHANGE_ID, "_f.ingested_at", "_f.commit_ts")
    # Rows arriving at the same instant count alike ("strictly before"), so the
    # arrival side needs only the highest version per entity and instant.
    arrivals = (feed.groupBy("entity_id", "ingested_at").agg(F.max("version").alias("version"))
                .withColumn("_first", F.lit(False)))
    judged = firsts.select("entity_id", "version", "ingested_at", "key_1", "key_2", "seq",
                           "commit_ts").withColumn("_first", F.lit(True))
    micros = F.unix_micros(F.col("ingested_at").cast("timestamp"))
    both = (arrivals.withColumn("key_1", F.lit(None).cast("long"))
            .withColumn("key_2", F.lit(None).cast("string"))
            .withColumn("seq", F.lit(None).cast("long"))
            .withColumn("commit_ts", F.lit(None).cast("timestamp_ntz"))
            .unionByName(judged)
            .withColumn("_at", micros))
    marked = max_before(both, ["entity_id"], "_at", "version",
                        F.floor(F.col("_at") / ARRIVAL_BUCKET_MICROS), "overtaken_by")
    delay = ((F.unix_micros(F.col("ingested_at").cast("timestamp"))
              - F.unix_micros(F.col("commit_ts").cast("timestamp"))) / F.lit(1_000_000)).cast("long")
    return (marked.filter(F.col("_first") & (F.col("overtaken_by") > F.col("version")))
            .select(*CHANGE_ID, "overtaken_by", delay.alias("delay_seconds")))


ORDER_KEY = ["entity_id", "key_1", "_k2", "_k2_null"]


def ordered_changes(valid: DataFrame) -> DataFrame:
    """Distinct changes, hash partitioned on ``(key, version slice)``.

    ``_k2`` / ``_k2_null`` stand in for the nullable second key column so that
    joins on the key keep this partitioning; ``_slice`` bounds the rows one
    window task sees for a hot key.
    """
    rows = valid.select(
        "entity_id", "key_1", F.coalesce(F.col("key_2"), F.lit("")).alias("_k2"),
        F.col("key_2").isNull().alias("_k2_null"),
        F.floor(F.col("version") / VERSION_BUCKET).alias("_slice"),
        "version", "seq", "operation", "ingested_at")
    # Grouped in window order (key, slice, version, seq): the de-duplication's
    # sorted output then feeds the window and the per-slice summary unsorted.
    order = [*ORDER_KEY, "_slice", "version", "seq"]
    changes = distinct_changes(rows, cluster_by=[*ORDER_KEY, "_slice"], id_cols=order)
    return changes.withColumn("key_2", F.when(~F.col("_k2_null"), F.col("_k2")))


def with_previous_change(changes: DataFrame) -> DataFrame:
    """Changes from :func:`ordered_changes` with ``prev_operation`` and ``prev_version``."""
    return previous_row(changes, ORDER_KEY, ["version", "seq"], ["operation", "version"], "_slice")


def lifecycle_violations(valid: DataFrame) -> DataFrame:
    p = with_previous_change(ordered_changes(valid))
    bad = (((F.col("operation") == "I") & F.col("prev_operation").isin("I", "U"))
           | (F.col("operation").isin("U", "D") & (F.col("prev_operation") == "D")))
    return p.filter(bad).select(*CHANGE_ID, "operation",
                                F.col("prev_operation").alias("previous_operation"),
                                F.col("prev_version").alias("previous_version"))


def key_churn(valid: DataFrame, since: int, until: int) -> DataFrame:
    """Keys deleted and inserted again in a range: a D and the next I, whatever updates lie between."""
    rows = valid.filter((F.col("version") > since) & (F.col("version") <= until))
    p = with_previous_change(ordered_changes(rows.filter("operation <> 'U'")))
    again = (F.col("operation") == "I") & (F.col("prev_operation") == "D")
    return (p.filter(again).select(*KEY_COLUMNS, "version", F.lit(1).alias("_again"))
            .unionByName(rows.select(*KEY_COLUMNS, "version", F.lit(0).alias("_again")))
            .groupBy(*KEY_COLUMNS).agg(F.sum("_again").alias("reinserts"), F.max("version").alias("last_version"))
            .filter(F.col("reinserts") > 0))


def multi_change_commits(valid: DataFrame) -> DataFrame:
    changes = distinct_changes(valid).select(*CHANGE_ID, "operation")
    ops = F.array_sort(F.collect_list(F.struct("seq", "operation")))
    return (changes.groupBy(*KEY_COLUMNS, "version")
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.array_join(F.transform(ops, lambda x: x["operation"]), "").alias("operations"))
            .filter(F.col("changes") > 1))
