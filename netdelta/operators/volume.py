"""Change volume analytics over the de-duplicated feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netdelta.functions.clock import ts_literal
from netdelta.functions.sizing import spread_by_size
from netdelta.operators.ordering import top_k_per_group
from netdelta.sources.feed import CHANGE_ID, KEY_COLUMNS, distinct_changes

HOUR_MICROS = 3_600_000_000


def hourly_change_volume(valid: DataFrame, distinct: bool = False) -> DataFrame:
    """Distinct changes per entity and commit hour, by operation, and keys touched.

    The rows are hash partitioned once on ``(entity_id, hour, key)``: the
    de-duplication, the per-key count and the per-hour sum all run on that
    partitioning, and an hour slice bounds how much of a hot key one task sees.
    ``distinct`` rows, a table scan without repeats, are counted as they are, in
    partitions whose number follows the size of the table.
    """
    rows = valid.withColumn("hour", F.date_trunc("hour", "commit_ts").cast("timestamp_ntz"))
    slices = ["entity_id", "hour", "key_1", "key_2"]
    changes = (spread_by_size(rows.select(*slices, "operation"), *slices) if distinct
               else distinct_changes(rows, cluster_by=slices))
    per_key = changes.groupBy(*slices).agg(
        *[F.count(F.when(F.col("operation") == op, 1)).alias(n)
          for op, n in (("I", "inserts"), ("U", "updates"), ("D", "deletes"))])
    return per_key.groupBy("entity_id", "hour").agg(
        F.sum("inserts").cast("long").alias("inserts"),
        F.sum("updates").cast("long").alias("updates"),
        F.sum("deletes").cast("long").alias("deletes"),
        F.count(F.lit(1)).alias("keys"))


def commit_sizes(valid: DataFrame, tracked: DataFrame) -> DataFrame:
    changes = distinct_changes(valid).select("entity_id", "key_1", "key_2", "version", "commit_ts")
    sources = tracked.select("entity_id", "source_id")
    per_entity = (changes.groupBy("entity_id", "version")
                  .agg(F.count(F.lit(1)).alias("_n"), F.min("commit_ts").alias("_ts"))
                  .join(sources, "entity_id", "left"))
    return per_entity.groupBy("source_id", "version").agg(
        F.sum("_n").cast("long").alias("changes"),
        F.count(F.lit(1)).alias("tables"),
        F.min("_ts").alias("commit_ts"))


def key_change_counts(valid: DataFrame) -> DataFrame:
    """``entity_id, key_1, key_2, changes, last_version`` from distinct changes.

    Copies are dropped where the whole change id brings them together, in partitions
    whose number follows the size of the feed; partial aggregation then folds a hot key to one row per task.
    """
    return spread_by_size(valid.select(*CHANGE_ID), *CHANGE_ID).distinct().groupBy(*KEY_COLUMNS).agg(
        F.count("seq").alias("changes"), F.max("version").alias("last_version"))


def top_changed_keys(valid: DataFrame, k: int = 10) -> DataFrame:
    counts = key_change_counts(valid)
    order = [F.col("changes").desc(), F.col("key_1").asc(), F.col("key_2").asc_nulls_first()]
    return top_k_per_group(counts, ["entity_id"], order, k, spread=["key_1", "key_2"]) \
        .select("entity_id", "rank", "key_1", "key_2", "changes", "last_version")


def idle_entities(tracked: DataFrame, valid: DataFrame, since: dt.datetime) -> DataFrame:
    last = valid.groupBy("entity_id").agg(F.max("commit_ts").alias("last_change"))
    return (tracked.filter(F.col("active") == F.lit(True)).select("entity_id")
            .join(last, "entity_id", "left")
            .filter(F.col("last_change").isNull() | (F.col("last_change") < ts_literal(since))))


def hourly_totals(valid: DataFrame) -> DataFrame:
    vol = hourly_change_volume(valid)
    return vol.select("entity_id", "hour",
                      (F.col("inserts") + F.col("updates") + F.col("deletes")).alias("changes"))


def change_bursts(valid: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Hours whose volume exceeds the entity's mean by more than ``sigmas`` deviations.

    Hours without changes between an entity's first and last hour count as 0;
    they enter the mean and variance through the hour count, so no zero rows
    are generated.
    """
    totals = hourly_totals(valid)
    micros = F.unix_micros(F.col("hour").cast("timestamp"))
    stats = totals.groupBy("entity_id").agg(
        F.sum(F.col("changes").cast("double")).alias("_s"),
        F.sum(F.col("changes").cast("double") ** 2).alias("_s2"),
        ((F.max(micros) - F.min(micros)) / HOUR_MICROS + 1).alias("_h"))
    mean = F.col("_s") / F.col("_h")
    var = F.greatest(F.col("_s2") / F.col("_h") - mean * mean, F.lit(0.0))
    stats = stats.select("entity_id", mean.alias("mean"), F.sqrt(var).alias("stddev"))
    return (totals.join(stats, "entity_id")
            .filter((F.col("stddev") > 0)
                    & (F.col("changes") > F.col("mean") + F.lit(sigmas) * F.col("stddev")))
            .select("entity_id", "hour", "changes", "mean", "stddev"))


def change_volume_forecast(valid: DataFrame, history_days: int = 7, horizon_hours: int = 24,
                           most_growth: float = 3.0) -> DataFrame:
    """Next-day hourly volume per entity: for each hour of the day, the mean of
    that hour over the last ``history_days`` days of the entity's feed (days
    without changes count as 0), scaled by the recent trend of daily totals.
    The trend counts for at most ``most_growth`` times, so that one burst after a
    quiet week does not multiply every hour of the forecast.

    Columns: ``entity_id, hour, forecast_changes, history_mean``.
    """
    totals = hourly_totals(valid)
    last = totals.groupBy("entity_id").agg(F.max("hour").alias("_last"))
    t = totals.join(last, "entity_id")
    age_h = ((F.unix_micros(F.col("_last").cast("timestamp"))
              - F.unix_micros(F.col("hour").cast("timestamp"))) / HOUR_MICROS).cast("long")
    recent = t.filter(age_h < history_days * 24).withColumn("_hod", F.hour("hour"))
    by_hod = recent.groupBy("entity_id", "_hod").agg(
        (F.sum("changes") / F.lit(float(history_days))).alias("history_mean"))
    half = history_days * 12
    trend = (t.withColumn("_age", age_h).filter(F.col("_age") < history_days * 24)
             .groupBy("entity_id").agg(
                 F.sum(F.when(F.col("_age") < half, F.col("changes"))).alias("_new"),
                 F.sum(F.when(F.col("_age") >= half, F.col("changes"))).alias("_old")))
    ratio = F.when(F.col("_old") > 0, F.least(F.lit(most_growth), F.col("_new") / F.col("_old"))) \
        .otherwise(F.lit(1.0))
    steps = F.sequence(F.lit(1), F.lit(horizon_hours))
    future = last.select("entity_id", "_last", F.explode(steps).alias("_step")).withColumn(
        "hour", (F.col("_last") + F.make_dt_interval(hours=F.col("_step"))).cast("timestamp_ntz")) \
        .withColumn("_hod", F.hour("hour"))
    return (future.join(by_hod, ["entity_id", "_hod"], "left").join(trend, "entity_id", "left")
            .select("entity_id", "hour",
                    (F.coalesce("history_mean", F.lit(0.0)) * F.coalesce(ratio, F.lit(1.0)))
                    .alias("forecast_changes"),
                    F.coalesce("history_mean", F.lit(0.0)).alias("history_mean")))


def approx_distinct_changed_keys(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct keys per entity and day; exact change count."""
    rows = valid.withColumn("day", F.to_date("commit_ts"))
    per_version = rows.groupBy("entity_id", "day", "key_1", "key_2", "version").agg(
        F.count_distinct("seq").alias("_n"))
    return per_version.groupBy("entity_id", "day").agg(
        F.approx_count_distinct(F.struct("key_1", "key_2"), rsd).alias("keys_estimate"),
        F.sum("_n").cast("long").alias("changes"))


def approx_heavy_keys(valid: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all distinct changes, with their share.

    Counts come from a partial aggregation per key (exact, so the reported share
    has no error); the total is one global count, read back as a scalar.
    """
    counts = key_change_counts(valid)
    total = counts.agg(F.sum("changes")).first()[0] or 0
    return (counts.filter(F.col("changes") >= F.lit(share * total))
            .select(*KEY_COLUMNS, (F.col("changes") / F.lit(float(total))).alias("share_estimate")))


