"""A downstream copy of tracked tables: bring it up to date, audit it, keep its history.

The feed says which keys changed, not what the rows hold, so contents come from the source.
A copy has a position per table: the version up to which changes were applied.  Changes above it are
pending.  Pending changes, source rows and copied rows meet in one grouping by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netdelta.functions.sizing import bounded
from netdelta.operators.netchange import net_changes
from netdelta.sources.feed import KEY_COLUMNS, valid_rows
from netdelta.sources.tables import CONTENTS

CONTENT_COLUMNS = [name for name, _ in CONTENTS]


def positions(runs: DataFrame) -> DataFrame:
    """``(entity_id, position)``: the highest version that each table's runs reached."""
    return (runs.filter(F.col("version").isNotNull()).groupBy("entity_id")
            .agg(F.max("version").alias("position")))


def pending(feed: DataFrame, reached: DataFrame) -> DataFrame:
    """Net changes above each table's position, 0 for tables without one."""
    rows = valid_rows(feed).join(bounded(reached, reached), "entity_id", "left")
    return net_changes(rows.withColumn("position", F.coalesce("position", F.lit(0))), since_col="position")


def _matched(changes: DataFrame, source: DataFrame, copy: DataFrame) -> DataFrame:
    """Per key: ``change(version, operation)``, ``source`` and ``copy`` rows, each null where there is none."""
    sides = {"change": (changes, ["version", "operation"]), "source": (source, CONTENT_COLUMNS),
             "copy": (copy, [c for c in copy.columns if c not in KEY_COLUMNS])}
    rows = None
    for side, (table, columns) in sides.items():
        part = table.select(*KEY_COLUMNS, F.struct(*columns).alias(side))
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    return rows.groupBy(*KEY_COLUMNS).agg(*[F.max(side).alias(side) for side in sides])


def _deleted() -> Column:
    return (F.col("change.operation") == "D") | F.col("source").isNull()


def apply_changes(copy: DataFrame, source: DataFrame, changes: DataFrame) -> DataFrame:
    """The copy after ``changes``: changed keys take the source's row, all others keep theirs.

    A changed key goes if the change is a delete or the source no longer has it.  Applying the
    same changes again gives the same rows.
    """
    row = F.when(F.col("change").isNull(), F.col("copy")).when(~_deleted(), F.col("source"))
    return (_matched(changes, source, copy.select(*KEY_COLUMNS, *CONTENT_COLUMNS))
            .select(*KEY_COLUMNS, row.alias("row")).filter(F.col("row").isNotNull()).select(*KEY_COLUMNS, "row.*"))


def advanced(reached: DataFrame, changes: DataFrame) -> DataFrame:
    """Positions after ``changes`` were applied."""
    return (reached.unionByName(changes.select("entity_id", F.col("version").alias("position")))
            .groupBy("entity_id").agg(F.max("position").alias("position")))


def _differing(left: str, right: str) -> Column:
    """Names of the content columns that differ.  Nulls are equal, and so are NaNs, and 0.0 and -0.0."""
    named = [F.when(~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")), F.lit(c)) for c in CONTENT_COLUMNS]
    return F.array_compact(F.array(*named))


def drift(copy: DataFrame, source: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows on which copy and source disagree although no pending change explains it.

    ``reason`` is ``missing`` (from the copy), ``extra`` or ``different``, then with the
    names of the ``differing`` columns.
    """
    rows = _matched(changes, source, copy.select(*KEY_COLUMNS, *CONTENT_COLUMNS)).filter(F.col("change").isNull())
    reason = (F.when(F.col("copy").isNull(), F.lit("missing")).when(F.col("source").isNull(), F.lit("extra"))
              .when(F.size(_differing("source", "copy")) > 0, F.lit("different")))
    return (rows.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select(*KEY_COLUMNS, "reason", F.when(F.col("reason") == "different", _differing("source", "copy"))
                    .alias("differing")))


def extend_history(open_rows: DataFrame, source: DataFrame, changes: DataFrame) -> DataFrame:
    """Row versions after ``changes``: ``keys, valid_from, valid_to, contents``.

    ``open_rows`` are the versions open so far, with ``valid_from``.  A version closes when its key changed and
    the source has other contents or no row; the source's contents open the next one.
    ``valid_to`` is exclusive, and null while a version is open.
    """
    rows = _matched(changes, source, open_rows)
    changed = F.col("change").isNotNull()
    same = F.col("copy").isNotNull() & (F.size(_differing("source", "copy")) == 0)
    closes = changed & (_deleted() | ~same)
    version = lambda row, start, end: F.struct(start.alias("valid_from"), end.cast("long").alias("valid_to"),
                                               *[F.col(f"{row}.{c}").alias(c) for c in CONTENT_COLUMNS])
    before = F.when(F.col("copy").isNotNull(), version(
        "copy", F.col("copy.valid_from"), F.when(closes, F.col("change.version"))))
    after = F.when(changed & ~_deleted() & ~same, version("source", F.col("change.version"), F.lit(None)))
    return (rows.select(*KEY_COLUMNS, F.explode(F.array_compact(F.array(before, after))).alias("row"))
            .select(*KEY_COLUMNS, "row.*"))
