"""Physical plans: pushed filters, pruned columns, one shuffle, no Python."""

import re

from pyspark.sql import functions as F

from netdelta.operators import volume
from netdelta.operators.netchange import net_changes
from netdelta.sources.feed import valid_rows
from netdelta.sources.tables import TableFolder

from helpers import as_set, feed


def plan_text(df):
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_net_change_plan(spark, data_root):
    t = TableFolder(spark, f"{data_root}/sf0.001")
    rows = valid_rows(t.row_changes.filter(F.col("entity_id") == 7))
    plan = plan_text(net_changes(rows, since=1000))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(version,1000\)", plan)
    assert "EqualTo(entity_id,7)" in plan
    assert "ingested_at" in plan and "commit_ts" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert plan.count("Exchange hashpartitioning") == 1
    # Map-side partial aggregation folds every key, however hot, before the shuffle.
    before_shuffle = plan.split("Exchange hashpartitioning")[1]
    assert "partial_min" in before_shuffle and "partial_max" in before_shuffle
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_pending_previews_prune_the_feed(spark, data_root):
    from netdelta.plans import extract_jobs
    plan = plan_text(extract_jobs.pending_changes(spark, f"{data_root}/sf0.001"))
    pushed = re.search(r"PushedFilters: \[[^\]]*GreaterThan\(version,(\d+)\)", plan)
    assert pushed and "In(entity_id" in plan


def test_key_counts_shuffle_changes_once(spark):
    counts = volume.key_change_counts(feed(spark, [(1, 1, None, 5, 0, "U"), (1, 1, None, 5, 0, "U"), (1, 1, None, 5, 1, "U")]))
    plan = counts._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("HashAggregate") == 4  # copies of a change, then changes of a key; each before and after its shuffle
    assert as_set(counts) == {(1, 1, None, 2, 5)}


def test_partitions_of_change_counts_follow_the_feed(spark):
    def partitions(pieces):
        rows = spark.range(0, 200, 1, pieces).selectExpr(
            "id % 3 as entity_id", "id as key_1", "cast(null as string) as key_2", "id as version", "0L as seq")
        plan = volume.key_change_counts(rows)._jdf.queryExecution().executedPlan().toString()
        return int(re.search(r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plan).group(1))
    assert partitions(40) == 10 * partitions(4)


def test_partitions_of_recounted_hours_follow_the_table(spark):
    def counted(pieces):
        rows = spark.range(0, 200, 1, pieces).selectExpr(
            "id % 3 as entity_id", "id % 50 as key_1", "cast(null as string) as key_2", "id as version", "0L as seq",
            "if(id % 5 = 0, 'I', 'U') as operation", "timestamp_ntz'2026-03-01' + make_dt_interval(0, id % 4) as commit_ts",
            "timestamp_ntz'2026-03-02' as ingested_at")
        counts = volume.hourly_change_volume(rows, distinct=True)
        assert as_set(counts) == as_set(volume.hourly_change_volume(rows)) and counts.count() == 12
        plan = counts._jdf.queryExecution().executedPlan().toString()
        return int(re.search(r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plan).group(1))
    assert counted(40) == 10 * counted(4)
