"""Run-log analytics: watermarks, history, reconciliation and duration models.

The run log holds one row per extraction of one entity.  Copies of a run row
(same ``entity_id, run_id``) are identical and count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netdelta.functions.clock import second_boundaries, ts_literal
from netdelta.operators.netchange import net_changes
from netdelta.operators.ordering import max_before

RUN_ID_BUCKET = 4096


def distinct_runs(runs: DataFrame) -> DataFrame:
    return runs.dropDuplicates(["entity_id", "run_id"])


def entity_run_stats(runs: DataFrame) -> DataFrame:
    """``entity_id, watermark (NULL if no versioned run), runs, last_run_id``."""
    return distinct_runs(runs).groupBy("entity_id").agg(
        F.max("version").alias("watermark"),
        F.count(F.lit(1)).alias("runs"),
        F.max("run_id").alias("last_run_id"))


def watermarks(tracked: DataFrame, authorities: DataFrame, runs: DataFrame) -> DataFrame:
    """Each tracked table's extraction watermark: highest logged version, else 0."""
    stats = entity_run_stats(runs)
    sources = authorities.select("source_id", "server", "database_name")
    return (tracked.select("entity_id", "source_id", "active")
            .join(sources, "source_id", "left")
            .join(stats, "entity_id", "left")
            .select("entity_id", "source_id", "server", "database_name",
                    F.coalesce("active", F.lit(False)).alias("active"),
                    F.coalesce("watermark", F.lit(0)).cast("long").alias("watermark"),
                    F.coalesce("runs", F.lit(0)).cast("long").alias("runs")))


def run_history_summary(runs: DataFrame) -> DataFrame:
    return distinct_runs(runs).groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("change_count") == 0, 1)).alias("empty_runs"),
        F.sum("change_count").cast("long").alias("changes"),
        F.avg("duration").alias("mean_duration"),
        F.max("duration").alias("max_duration"),
        F.max("started").alias("last_started"),
        F.max("version").alias("watermark"))


def duplicate_runs(runs: DataFrame) -> DataFrame:
    return (runs.groupBy("entity_id", "run_id").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def run_item_reconciliation(runs: DataFrame, items: DataFrame) -> DataFrame:
    """Runs whose logged count differs from their item rows, and items without a run."""
    logged = distinct_runs(runs).select("entity_id", "run_id",
                                        F.col("change_count").alias("logged_count"))
    counted = items.groupBy("entity_id", "run_id").agg(F.count(F.lit(1)).alias("item_count"))
    both = logged.join(counted, ["entity_id", "run_id"], "full_outer")
    return (both.select("entity_id", "run_id", "logged_count",
                        F.coalesce("item_count", F.lit(0)).cast("long").alias("item_count"))
            .filter(F.col("logged_count").isNull()
                    | (F.col("logged_count") != F.col("item_count"))))


def watermark_history(runs: DataFrame) -> DataFrame:
    """Per run: the watermark before it, after it, and whether it moved or regressed."""
    runs = distinct_runs(runs).select("entity_id", "run_id", "version")
    with_before = max_before(runs, ["entity_id"], "run_id", "version",
                             F.floor(F.col("run_id") / RUN_ID_BUCKET), "_before")
    before = F.coalesce("_before", F.lit(0)).cast("long")
    after = F.greatest(before, F.col("version"))
    return with_before.select(
        "entity_id", "run_id", before.alias("before"), after.alias("after"),
        (after > before).alias("advanced"),
        F.coalesce(F.col("version") < before, F.lit(False)).alias("regressed"))


def overlapping_runs(runs: DataFrame, items: DataFrame) -> DataFrame:
    """Items at or below the watermark their run started from: logged twice."""
    history = watermark_history(runs).select("entity_id", "run_id",
                                             F.col("before").alias("previous_watermark"))
    return (items.select("entity_id", "run_id", "version", "key_json")
            .join(history, ["entity_id", "run_id"], "inner")
            .filter(F.col("version") <= F.col("previous_watermark")))


def stale_entities(tracked: DataFrame, runs: DataFrame, clock: dt.datetime, hours: int) -> DataFrame:
    last = runs.groupBy("entity_id").agg(F.max("started").alias("last_started"))
    now = ts_literal(clock)
    cutoff = ts_literal(clock - dt.timedelta(hours=hours))
    micros = (F.unix_micros(now.cast("timestamp"))
              - F.unix_micros(F.col("last_started").cast("timestamp")))
    return (tracked.filter(F.col("active") == F.lit(True)).select("entity_id")
            .join(last, "entity_id", "left")
            .filter(F.col("last_started").isNull() | (F.col("last_started") < cutoff))
            .select("entity_id", "last_started",
                    F.floor(micros / F.lit(3_600_000_000)).cast("long").alias("hours_since")))


def _nearest_rank(col: str, q: float) -> F.Column:
    return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY {col})")


def run_duration_percentiles(runs: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 95th percentile of duration and change count."""
    return distinct_runs(runs).groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("runs"),
        _nearest_rank("duration", 0.5).cast("int").alias("duration_p50"),
        _nearest_rank("duration", 0.95).cast("int").alias("duration_p95"),
        _nearest_rank("change_count", 0.5).cast("long").alias("count_p50"),
        _nearest_rank("change_count", 0.95).cast("long").alias("count_p95"))


def approx_run_duration_quantiles(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 run duration (rank error about 1/accuracy of the runs)."""
    q = F.percentile_approx("duration", [0.5, 0.95, 0.99], accuracy)
    return (distinct_runs(runs).groupBy("entity_id")
            .agg(F.count(F.lit(1)).alias("runs"), q.alias("_q"))
            .select("entity_id", "runs", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p95"),
                    F.col("_q")[2].cast("int").alias("p99")))


def run_duration_model(runs: DataFrame) -> DataFrame:
    """Least-squares line ``duration = intercept + slope * change_count`` per entity."""
    y, x = F.col("duration").cast("double"), F.col("change_count").cast("double")
    fit = distinct_runs(runs).groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min(x).alias("_xmin"), F.max(x).alias("_xmax"),
        F.var_pop(y).alias("_vy"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_r2(y, x).alias("_r2"))
    return (fit.filter((F.col("runs") >= 3) & (F.col("_xmin") < F.col("_xmax")))
            .select("entity_id", "runs", "intercept", "slope",
                    F.when(F.col("_vy") > 0, F.col("_r2")).alias("r2")))


def summarize_changes(changes: DataFrame, entity_id: int, started: dt.datetime,
                      processed: dt.datetime) -> DataFrame:
    """The single run row of a change set: one row even when it is empty."""
    return changes.agg(F.max("version").alias("version"),
                       F.count(F.lit(1)).alias("change_count")).select(
        F.lit(entity_id).cast("long").alias("entity_id"), "version", "change_count",
        ts_literal(processed).alias("started"),
        second_boundaries(ts_literal(started), ts_literal(processed)).cast("int").alias("duration"))


def summarize_entity_changes(valid: DataFrame, entity_id: int, since: int,
                             started: dt.datetime, processed: dt.datetime) -> DataFrame:
    changes = net_changes(valid.filter(F.col("entity_id") == F.lit(entity_id)), since=since)
    return summarize_changes(changes, entity_id, started, processed)
