"""Extraction lag, pending work, retention and expiry per tracked table.

Every operator here joins the feed to one small per-entity table (watermark,
retention, last run id).  That table has one row per tracked table, so it is
broadcast when the registry is small and the feed is never shuffled for the
join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netdelta.functions.clock import ts_literal
from netdelta.functions.sizing import bounded
from netdelta.operators.netchange import net_changes
from netdelta.operators.registry import DEFAULT_RETENTION_HOURS
from netdelta.operators.runs import entity_run_stats

HOUR_MICROS = 3_600_000_000


def entity_state(tracked: DataFrame, authorities: DataFrame, runs: DataFrame) -> DataFrame:
    """``entity_id, source_id, active, watermark, last_run_id, retention_hours``."""
    stats = entity_run_stats(runs)
    retention = authorities.select("source_id", F.col("retention_hours").alias("_ret"))
    return (tracked.select("entity_id", "source_id", "active")
            .join(retention, "source_id", "left").join(stats, "entity_id", "left")
            .select("entity_id", "source_id",
                    F.coalesce("active", F.lit(False)).alias("active"),
                    F.coalesce("watermark", F.lit(0)).cast("long").alias("watermark"),
                    F.coalesce("last_run_id", F.lit(0)).cast("long").alias("last_run_id"),
                    F.coalesce("_ret", F.lit(DEFAULT_RETENTION_HOURS)).cast("int")
                    .alias("retention_hours")))


def _with_state(rows: DataFrame, state: DataFrame, tracked: DataFrame, how: str = "inner") -> DataFrame:
    return rows.join(bounded(state, tracked), "entity_id", how)


def extraction_lag(valid: DataFrame, runs: DataFrame, tracked: DataFrame, authorities: DataFrame,
                   clock: dt.datetime) -> DataFrame:
    state = entity_state(tracked, authorities, runs)
    active = state.filter(F.col("active")).select("entity_id", "watermark")
    rows = _with_state(valid, active, tracked)
    tops = rows.groupBy("entity_id").agg(F.max("version").alias("feed_version"))
    # Only pending rows are told apart by key; older ones count for the top version alone.
    per_key = (rows.filter(F.col("version") > F.col("watermark"))
               .groupBy("entity_id", "key_1", "key_2", "version", "seq").agg(F.min("commit_ts").alias("_ts"))
               .groupBy("entity_id", "key_1", "key_2").agg(F.count("seq").alias("_rows"), F.min("_ts").alias("_ts")))
    per_entity = tops.join(per_key.groupBy("entity_id").agg(
        F.sum("_rows").alias("pending_rows"), F.count(F.when(F.col("_rows") > 0, 1)).alias("pending_keys"),
        F.min("_ts").alias("oldest_pending")), "entity_id", "left")
    lag = ((F.unix_micros(ts_literal(clock).cast("timestamp"))
            - F.unix_micros(F.col("oldest_pending").cast("timestamp"))) / F.lit(1_000_000)).cast("long")
    return (active.join(per_entity, "entity_id", "left")
            .select("entity_id", "watermark", "feed_version",
                    F.coalesce("pending_rows", F.lit(0)).cast("long").alias("pending_rows"),
                    F.coalesce("pending_keys", F.lit(0)).cast("long").alias("pending_keys"),
                    "oldest_pending", lag.alias("lag_seconds")))


def net_change_counts(valid: DataFrame, runs: DataFrame, tracked: DataFrame,
                      authorities: DataFrame) -> DataFrame:
    state = entity_state(tracked, authorities, runs).select("entity_id", "watermark")
    rows = _with_state(valid, state, tracked)
    changes = net_changes(rows, since_col="watermark")
    return changes.groupBy("entity_id").agg(
        *[F.count(F.when(F.col("operation") == op, 1)).alias(n)
          for op, n in (("I", "inserts"), ("U", "updates"), ("D", "deletes"))],
        F.max("version").alias("top_version"))


def expired_flag(clock: dt.datetime) -> F.Column:
    """A feed row is expired when committed before the clock minus the retention."""
    cutoff = (F.unix_micros(ts_literal(clock).cast("timestamp"))
              - F.col("retention_hours").cast("long") * F.lit(HOUR_MICROS))
    return F.unix_micros(F.col("commit_ts").cast("timestamp")) < cutoff


def retention_of_entities(tracked: DataFrame, authorities: DataFrame) -> DataFrame:
    retention = authorities.select("source_id", F.col("retention_hours").alias("_ret"))
    return tracked.select("entity_id", "source_id").join(retention, "source_id", "left").select(
        "entity_id", F.coalesce("_ret", F.lit(DEFAULT_RETENTION_HOURS)).cast("int")
        .alias("retention_hours"))


def with_expiry(feed: DataFrame, tracked: DataFrame, authorities: DataFrame,
                clock: dt.datetime) -> DataFrame:
    """Feed rows with ``retention_hours`` and an ``expired`` flag."""
    retention = bounded(retention_of_entities(tracked, authorities), tracked)
    return (feed.join(retention, "entity_id", "left")
            .withColumn("retention_hours",
                        F.coalesce("retention_hours", F.lit(DEFAULT_RETENTION_HOURS)))
            .withColumn("expired", expired_flag(clock)))


def expire_summary(flagged: DataFrame) -> DataFrame:
    return flagged.groupBy("entity_id").agg(
        F.count(F.when(~F.col("expired"), 1)).alias("kept_rows"),
        F.count(F.when(F.col("expired"), 1)).alias("dropped_rows"),
        F.max(F.when(F.col("expired"), F.col("version"))).alias("expired_through"))


def expire_changes(feed: DataFrame, tracked: DataFrame, authorities: DataFrame,
                   clock: dt.datetime) -> DataFrame:
    return expire_summary(with_expiry(feed, tracked, authorities, clock))


def reload_required(feed: DataFrame, runs: DataFrame, tracked: DataFrame, authorities: DataFrame,
                    clock: dt.datetime) -> DataFrame:
    state = entity_state(tracked, authorities, runs).select("entity_id", "watermark")
    flagged = with_expiry(feed, tracked, authorities, clock).filter(F.col("expired"))
    rows = _with_state(flagged, state, tracked)
    per_entity = rows.groupBy("entity_id", "watermark").agg(
        F.max("version").alias("expired_through"),
        F.count(F.when(F.col("version") > F.col("watermark"), 1)).alias("lost_rows"))
    return per_entity.filter(F.col("watermark") < F.col("expired_through")).select(
        "entity_id", "watermark", "expired_through", "lost_rows")


def retention_risk(valid: DataFrame, runs: DataFrame, tracked: DataFrame, authorities: DataFrame,
                   clock: dt.datetime, hours: int) -> DataFrame:
    state = entity_state(tracked, authorities, runs).filter(F.col("active"))
    rows = _with_state(valid, state.select("entity_id", "watermark"), tracked)
    oldest = (rows.filter(F.col("version") > F.col("watermark"))
              .groupBy("entity_id").agg(F.min("commit_ts").alias("oldest_pending")))
    expires = (F.col("oldest_pending")
               + F.make_dt_interval(hours=F.col("retention_hours"))).cast("timestamp_ntz")
    horizon = ts_literal(clock + dt.timedelta(hours=hours))
    return (oldest.join(state.select("entity_id", "retention_hours"), "entity_id")
            .select("entity_id", "oldest_pending", expires.alias("expires_at"))
            .filter(F.col("expires_at") <= horizon))


def extraction_schedule(valid: DataFrame, runs: DataFrame, tracked: DataFrame, authorities: DataFrame,
                        clock: dt.datetime, horizon_hours: int) -> DataFrame:
    """Order active tables for the next extraction window.

    Tables whose oldest pending change expires within ``horizon_hours`` come
    first, then the rest by pending rows.  ``predicted_seconds`` is the
    table's fitted run duration for its pending rows (line through its runs'
    duration against change count), its mean run duration without a fit, and
    0 without runs.

    Columns: ``priority, entity_id, pending_rows, pending_keys, lag_seconds,
    expires_at, at_risk, predicted_seconds``.
    """
    from netdelta.operators.ordering import row_numbers
    from netdelta.operators.runs import distinct_runs, run_duration_model

    lag_rows = extraction_lag(valid, runs, tracked, authorities, clock)
    risk = retention_risk(valid, runs, tracked, authorities, clock, horizon_hours) \
        .select("entity_id", "expires_at", F.lit(True).alias("at_risk"))
    model = run_duration_model(runs).select("entity_id", "intercept", "slope")
    means = distinct_runs(runs).groupBy("entity_id").agg(F.avg("duration").alias("_mean"))
    t = (lag_rows.filter(F.col("pending_rows") > 0)
         .join(risk, "entity_id", "left").join(model, "entity_id", "left")
         .join(means, "entity_id", "left"))
    fitted = F.col("intercept") + F.col("slope") * F.col("pending_rows")
    predicted = F.greatest(F.coalesce(fitted, F.col("_mean"), F.lit(0.0)), F.lit(0.0))
    scored = t.select("entity_id", "pending_rows", "pending_keys", "lag_seconds", "expires_at",
                      F.coalesce("at_risk", F.lit(False)).alias("at_risk"),
                      predicted.alias("predicted_seconds"),
                      F.when(F.coalesce("at_risk", F.lit(False)), 0).otherwise(1).alias("_tier"),
                      (-F.col("pending_rows")).alias("_neg_rows"))
    ranked = row_numbers(scored, ["_tier", "_neg_rows", "entity_id"], "priority")
    return ranked.select("priority", "entity_id", "pending_rows", "pending_keys", "lag_seconds",
                         "expires_at", "at_risk", "predicted_seconds")


def source_health(valid: DataFrame, feed: DataFrame, runs: DataFrame, tracked: DataFrame,
                  authorities: DataFrame, clock: dt.datetime, horizon_hours: int) -> DataFrame:
    """One row per registered source: how far behind its tables are and what is at risk.

    Columns: ``source_id, name, active_tables, pending_rows, max_lag_seconds,
    tables_at_risk`` (oldest pending change expires within the horizon) and
    ``tables_to_reload`` (watermark below expired history).
    """
    per_table = (extraction_lag(valid, runs, tracked, authorities, clock)
                 .join(retention_risk(valid, runs, tracked, authorities, clock, horizon_hours)
                       .select("entity_id", F.lit(True).alias("_risk")), "entity_id", "left"))
    reload = reload_required(feed, runs, tracked, authorities, clock).select(
        "entity_id", F.lit(True).alias("_reload"))
    t = tracked.select("entity_id", "source_id")
    active = per_table.join(t, "entity_id").groupBy("source_id").agg(
        F.count(F.lit(1)).alias("active_tables"),
        F.sum("pending_rows").cast("long").alias("pending_rows"),
        F.max("lag_seconds").alias("max_lag_seconds"),
        F.count(F.when(F.col("_risk"), 1)).alias("tables_at_risk"))
    reloads = reload.join(t, "entity_id").groupBy("source_id").agg(
        F.count(F.lit(1)).alias("tables_to_reload"))
    return (authorities.select("source_id", "name")
            .join(active, "source_id", "left").join(reloads, "source_id", "left")
            .select("source_id", "name",
                    F.coalesce("active_tables", F.lit(0)).cast("long").alias("active_tables"),
                    F.coalesce("pending_rows", F.lit(0)).cast("long").alias("pending_rows"),
                    "max_lag_seconds",
                    F.coalesce("tables_at_risk", F.lit(0)).cast("long").alias("tables_at_risk"),
                    F.coalesce("tables_to_reload", F.lit(0)).cast("long").alias("tables_to_reload")))
