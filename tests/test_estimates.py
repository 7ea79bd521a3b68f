"""Approximate and fitted results against exact answers and held-out data."""

import datetime as dt

from pyspark.sql import functions as F

from netdelta.operators import runs as run_ops, volume
from netdelta.sources.feed import distinct_changes, valid_rows
from netdelta.sources.tables import TableFolder


def test_distinct_keys_estimate(spark, data_root):
    valid = valid_rows(TableFolder(spark, f"{data_root}/sf0.01").row_changes)
    est = volume.approx_distinct_changed_keys(valid)
    exact = (distinct_changes(valid).withColumn("day", F.to_date("commit_ts"))
             .groupBy("entity_id", "day")
             .agg(F.count_distinct(F.struct("key_1", "key_2")).alias("k"), F.count(F.lit(1)).alias("n")))
    rows = est.join(exact, ["entity_id", "day"], "full_outer").collect()
    assert all(r["n"] == r["changes"] for r in rows)
    good = [r for r in rows if (r["k"] < 100 and abs(r["keys_estimate"] - r["k"]) <= 5)
            or (r["k"] >= 100 and abs(r["keys_estimate"] - r["k"]) <= 0.05 * r["k"])]
    assert len(good) >= 0.95 * len(rows)


def test_heavy_keys(spark, data_root):
    valid = valid_rows(TableFolder(spark, f"{data_root}/sf0.01").row_changes)
    changes = distinct_changes(valid)
    n = changes.count()
    counts = {(r["entity_id"], r["key_1"], r["key_2"]): r["count"]
              for r in changes.groupBy("entity_id", "key_1", "key_2").count().collect()}
    got = {(r["entity_id"], r["key_1"], r["key_2"]): r["share_estimate"]
           for r in volume.approx_heavy_keys(valid).collect()}
    must = {k for k, c in counts.items() if c >= 0.01 * n}
    assert must <= set(got)
    assert all(counts[k] >= 0.009 * n and abs(s - counts[k] / n) <= 0.001 for k, s in got.items())


def test_duration_quantile_ranks(spark, data_root):
    runs = TableFolder(spark, f"{data_root}/sf0.01").extract_runs
    est = {r["entity_id"]: r for r in run_ops.approx_run_duration_quantiles(runs).collect()}
    per_entity = {}
    for r in run_ops.distinct_runs(runs).select("entity_id", "duration").collect():
        per_entity.setdefault(r["entity_id"], []).append(r["duration"])
    for entity, values in per_entity.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = est[entity][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= max(1, 0.01 * n) + 1


def test_forecast_beats_predicting_nothing(spark, data_root):
    """Held out: forecast the last day from the days before it."""
    valid = valid_rows(TableFolder(spark, f"{data_root}/sf0.01").row_changes)
    cut = dt.datetime(2026, 3, 14)
    history = valid.filter(F.col("commit_ts") < F.lit(cut))
    actual = (volume.hourly_totals(valid.filter(F.col("commit_ts") >= F.lit(cut)))
              .groupBy("entity_id").agg(F.sum("changes").alias("actual")))
    forecast = (volume.change_volume_forecast(history).groupBy("entity_id")
                .agg(F.sum("forecast_changes").alias("predicted")))
    rows = actual.join(forecast, "entity_id").collect()
    err = sum(abs(r["predicted"] - r["actual"]) for r in rows)
    assert err < sum(r["actual"] for r in rows)
    assert volume.change_volume_forecast(history).filter(F.col("forecast_changes") < 0).count() == 0


def test_extraction_schedule_order(spark, data_root):
    from netdelta.operators.lag import extraction_lag, extraction_schedule
    t = TableFolder(spark, f"{data_root}/sf0.01")
    valid = valid_rows(t.row_changes)
    clock = dt.datetime(2026, 3, 15)
    plan = extraction_schedule(valid, t.extract_runs, t.tracked_tables, t.authorities, clock, 24) \
        .orderBy("priority").collect()
    assert [r["priority"] for r in plan] == list(range(1, len(plan) + 1))
    pending = {r["entity_id"] for r in extraction_lag(valid, t.extract_runs, t.tracked_tables,
                                                      t.authorities, clock).collect()
               if r["pending_rows"] > 0}
    assert {r["entity_id"] for r in plan} == pending
    tiers = [(not r["at_risk"], -r["pending_rows"]) for r in plan]
    assert tiers == sorted(tiers)
    assert all(r["predicted_seconds"] >= 0 for r in plan)
