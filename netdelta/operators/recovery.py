"""Changes that a table's watermark has passed although no run logged them.

Late arrivals and lost items leave such gaps.  What counts as logged is decided per key, not per
table: a key's lower bound is the highest version among its own items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netdelta.functions.keys import same
from netdelta.functions.sizing import bounded
from netdelta.operators.items import decode_item_keys
from netdelta.operators.netchange import last_changes, net_changes
from netdelta.operators.replica import positions
from netdelta.sources.feed import KEY_COLUMNS, valid_rows


def missed_changes(feed: DataFrame, runs: DataFrame, items: DataFrame, table_keys: DataFrame) -> DataFrame:
    """Net change per key over the versions above its last item, up to its table's watermark.

    ``items`` are those of ``runs``.  Tables without a versioned run or without key columns are left out.
    A first grouping finds the few keys whose last change was not logged, folding hot
    keys before the shuffle; only their rows are read again.
    """
    reached = positions(runs).join(table_keys, "entity_id", "left_semi")
    rows = valid_rows(feed).join(bounded(reached, table_keys), "entity_id").filter("version <= position")
    logged = (decode_item_keys(items, table_keys).filter("valid")
              .groupBy(*KEY_COLUMNS).agg(F.max("version").alias("logged")))
    gaps = (last_changes(rows).select(*KEY_COLUMNS, "version").unionByName(logged, allowMissingColumns=True)
            .groupBy(*KEY_COLUMNS).agg(F.max("version").alias("last"), F.coalesce(F.max("logged"), F.lit(0)).alias("logged"))
            .filter(F.col("last") > F.col("logged")).checkpoint())
    gaps = bounded(gaps, gaps)
    missed = rows.join(gaps, same(rows, gaps, KEY_COLUMNS)).filter(F.col("version") > F.col("logged"))
    return net_changes(missed.select(*[rows[c] for c in rows.columns]))
