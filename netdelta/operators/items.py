"""Uniform item rows: keys of any shape encoded as JSON, and checks on the item log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netdelta.functions.keys import decode_key, key_definitions, key_json
from netdelta.functions.sizing import bounded
from netdelta.operators.netchange import net_changes
from netdelta.operators.ordering import assign_ranges
from netdelta.operators.runs import distinct_runs, watermark_history
from netdelta.sources.feed import KEY_COLUMNS, distinct_changes

# Number of slices the version axis is cut into for the run-range join: each
# range explodes into at most this many slice rows, whatever the version span.
VERSION_SLICES = 4096


def slice_width(ranges: DataFrame, low: str, high: str) -> int:
    """Slice width that cuts the ranges' version span into ``VERSION_SLICES`` parts."""
    span = ranges.agg(F.min(low), F.max(high)).first()
    if span[0] is None:
        return 1
    return max(1, -(-(span[1] - span[0]) // VERSION_SLICES))


def keyed(rows: DataFrame, table_keys: DataFrame) -> DataFrame:
    """``rows`` of entities with key rows, with ``key_json`` added.

    The key definitions hold one row per keyed entity and are broadcast when
    the key table is small.
    """
    defs = bounded(key_definitions(table_keys), table_keys)
    return (rows.join(defs, "entity_id", "inner")
            .withColumn("key_json", key_json(F.col("name_1"), F.col("name_2"),
                                             F.col("key_1"), F.col("key_2")))
            .drop("name_1", "name_2", "key_count"))


def encode_change_keys(valid: DataFrame, table_keys: DataFrame) -> DataFrame:
    changes = distinct_changes(valid).select("entity_id", "key_1", "key_2", "version", "seq",
                                             "operation")
    return keyed(changes, table_keys).select("entity_id", "version", "seq", "operation", "key_json")


def log_items(changes: DataFrame, table_keys: DataFrame, run_id_col: str = "run_id") -> DataFrame:
    """Item rows of net changes: ``entity_id, run_id, version, operation, context, key_json``."""
    return keyed(changes, table_keys).select(
        "entity_id", F.col(run_id_col).cast("long").alias("run_id"), "version", "operation",
        "context", "key_json")


def log_items_since(valid: DataFrame, table_keys: DataFrame, since: int, run_id: int) -> DataFrame:
    changes = net_changes(valid, since=since).withColumn("run_id", F.lit(run_id).cast("long"))
    return log_items(changes, table_keys)


def decode_item_keys(items: DataFrame, table_keys: DataFrame) -> DataFrame:
    defs = bounded(key_definitions(table_keys), table_keys)
    t = items.join(defs, "entity_id", "left")
    d = decode_key(F.col("key_json"), F.col("name_1"), F.col("name_2"))
    return t.select("entity_id", "run_id", "version", "operation",
                    d["key_1"].alias("key_1"), d["key_2"].alias("key_2"), d["valid"].alias("valid"),
                    "key_json")


def items_missing_from_journal(items: DataFrame, table_keys: DataFrame, valid: DataFrame) -> DataFrame:
    decoded = decode_item_keys(items, table_keys)
    bad = decoded.filter(~F.col("valid")).withColumn("reason", F.lit("bad_key"))
    good = decoded.filter(F.col("valid"))
    versions = valid.select("entity_id", "key_1", "key_2", "version").distinct()
    cond = [good[c].eqNullSafe(versions[c]) for c in ("entity_id", "key_1", "key_2", "version")]
    unsupported = good.join(versions, cond, "left_anti").withColumn("reason", F.lit("no_change"))
    cols = ["entity_id", "run_id", "version", "key_json", "reason"]
    return bad.select(*cols).unionByName(unsupported.select(*cols))


def key_audit_trail(feed: DataFrame, items: DataFrame, table_keys: DataFrame, entity_id: int,
                    key_1: int, key_2: str | None) -> DataFrame:
    rows = feed.filter((F.col("entity_id") == entity_id) & (F.col("key_1") == key_1)
                       & F.col("key_2").eqNullSafe(F.lit(key_2).cast("string")))
    from_feed = (rows.groupBy("version", "seq")
                 .agg(F.min(F.struct("ingested_at", "operation", "commit_ts")).alias("_f"))
                 .select(F.lit("feed").alias("origin"), "version", "seq",
                         F.col("_f.operation").alias("operation"),
                         F.lit(None).cast("long").alias("run_id"), F.col("_f.commit_ts").alias("commit_ts")))
    decoded = decode_item_keys(items.filter(F.col("entity_id") == entity_id), table_keys)
    from_items = (decoded.filter(F.col("valid") & (F.col("key_1") == key_1)
                                 & F.col("key_2").eqNullSafe(F.lit(key_2).cast("string")))
                  .select(F.lit("item").alias("origin"), "version",
                          F.lit(None).cast("long").alias("seq"), "operation", "run_id",
                          F.lit(None).cast("timestamp_ntz").alias("commit_ts")))
    return from_feed.unionByName(from_items)


def expected_run_items(runs: DataFrame, valid: DataFrame, table_keys: DataFrame) -> DataFrame:
    """What each versioned run should have logged: net changes of its range."""
    history = (watermark_history(runs).join(
        distinct_runs(runs).select("entity_id", "run_id", "version"), ["entity_id", "run_id"])
        .filter(F.col("version").isNotNull())
        .select("entity_id", "run_id", F.col("before").alias("_lo"), F.col("version").alias("_hi")))
    in_run = assign_ranges(valid, history, ["entity_id"], "version", "_lo", "_hi",
                           slice_width(history, "_lo", "_hi"))
    changes = net_changes(in_run, keys=[*KEY_COLUMNS, "run_id"])
    return log_items(changes, table_keys)


def verify_run_items(runs: DataFrame, items: DataFrame, valid: DataFrame,
                     table_keys: DataFrame) -> DataFrame:
    keyed_entities = key_definitions(table_keys).select("entity_id")
    scope = (distinct_runs(runs).filter(F.col("version").isNotNull())
             .join(keyed_entities, "entity_id", "left_semi").select("entity_id", "run_id"))
    cols = ["entity_id", "run_id", "key_json", "version", "operation"]
    expected = expected_run_items(runs, valid, table_keys).select(*cols)
    logged = items.join(scope, ["entity_id", "run_id"], "left_semi").select(*cols).distinct()
    missing = expected.join(logged, cols, "left_anti").withColumn("side", F.lit("missing"))
    extra = logged.join(expected, cols, "left_anti").withColumn("side", F.lit("extra"))
    return missing.unionByName(extra)


def dangling_references(child: DataFrame, parent: DataFrame, child_cols: list[str],
                        parent_cols: list[str], label: str) -> DataFrame:
    """Child rows whose non-null reference matches no parent row, counted per reference.

    Output: ``child, ref_1, ref_2, rows`` (``ref_2`` NULL for one-column references).
    """
    refs = child.select(*[F.col(c).alias(f"_r{i}") for i, c in enumerate(child_cols)])
    for i in range(len(child_cols)):
        refs = refs.filter(F.col(f"_r{i}").isNotNull())
    keys = parent.select(*[F.col(c).alias(f"_r{i}") for i, c in enumerate(parent_cols)]).distinct()
    orphans = refs.join(keys, [f"_r{i}" for i in range(len(child_cols))], "left_anti")
    grouped = orphans.groupBy(*[f"_r{i}" for i in range(len(child_cols))]).agg(
        F.count(F.lit(1)).alias("rows"))
    ref_2 = F.col("_r1").cast("long") if len(child_cols) > 1 else F.lit(None).cast("long")
    return grouped.select(F.lit(label).alias("child"), F.col("_r0").cast("long").alias("ref_1"),
                          ref_2.alias("ref_2"), "rows")
