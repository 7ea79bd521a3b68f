"""Order-dependent row logic that survives hot keys.

A window partitioned by a row key sends the whole history of that key to one
task.  When one key holds a large share of the feed, that task does most of the
job.  The helpers here split each ordered group into buckets of a coarse,
monotone function of the order (a version range, a time slice), run the window
inside each bucket, and carry the last value of every earlier bucket across the
bucket edge through a small summary table (one row per group and bucket).  Work
per task is bounded by the bucket size instead of by the group size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ORDER_FLOOR = -(2 ** 62)  # below any real order value, with room for range-frame arithmetic


def previous_row(df: DataFrame, part: list[str], order: list[str], carry: list[str],
                 bucket: str, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: the previous row's value.

    Rows are ordered by ``order`` within ``part``; the column ``bucket`` must
    never decrease along that order.  ``part`` columns must be non-null (use a
    non-null stand-in for nullable keys), so the edge join keeps the rows'
    partitioning.  When ``df`` is already hash partitioned on
    ``part + [bucket]`` (for example by the de-duplication before it), the
    window, the per-bucket summary and the edge join add no shuffle of the rows;
    only the summary table (one row per group and bucket) is shuffled.
    The first row of a group gets NULLs.
    """
    fields = order + [c for c in carry if c not in order]
    w = Window.partitionBy(*part, bucket).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(w))
    for c in carry:
        ranked = ranked.withColumn("_lag_" + c, F.lag(c).over(w))
    last = df.groupBy(*part, bucket).agg(F.max(F.struct(*[F.col(c) for c in fields])).alias("_last"))
    edges = (last.withColumn("_before", F.lag("_last").over(
                 Window.partitionBy(*part).orderBy(bucket)))
             .filter(F.col("_before").isNotNull()).select(*part, bucket, "_before"))
    joined = ranked.join(edges, [*part, bucket], "left")
    for c in carry:
        joined = joined.withColumn(prefix + c, F.when(F.col("_rn") == 1, F.col(f"_before.{c}"))
                                   .otherwise(F.col("_lag_" + c)))
    return joined.drop("_rn", "_before", *["_lag_" + c for c in carry])


def max_before(df: DataFrame, part: list[str], order: str, value: str, bucket: Column,
               out: str) -> DataFrame:
    """Add ``out``: the maximum ``value`` over rows of the group whose ``order``
    (a long) is strictly smaller.  ``bucket`` must never decrease with ``order``."""
    data = df.withColumn("_bucket", bucket).withColumn("_synthetic", F.lit(False))
    per_bucket = data.groupBy(*part, "_bucket").agg(F.max(value).alias("_bucket_max"))
    earlier = (per_bucket.withColumn("_earlier", F.max("_bucket_max").over(
                   Window.partitionBy(*part).orderBy("_bucket")
                   .rowsBetween(Window.unboundedPreceding, -1)))
               .filter(F.col("_earlier").isNotNull()))
    other = [c for c in data.columns if c not in set(part) | {order, value, "_bucket", "_synthetic"}]
    synthetic = earlier.select(
        *part, "_bucket", F.lit(_ORDER_FLOOR).cast("long").alias(order),
        F.col("_earlier").cast(data.schema[value].dataType).alias(value),
        *[F.lit(None).cast(data.schema[c].dataType).alias(c) for c in other],
        F.lit(True).alias("_synthetic"))
    w = (Window.partitionBy(*part, "_bucket").orderBy(order)
         .rangeBetween(Window.unboundedPreceding, -1))
    return (data.unionByName(synthetic)
            .withColumn(out, F.max(value).over(w))
            .filter(~F.col("_synthetic")).drop("_bucket", "_synthetic"))


def top_k_per_group(df: DataFrame, part: list[str], order: list[Column], k: int,
                    spread: list[str], buckets: int = 64, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within ``part`` by ``order`` (a total order).

    Candidates are first cut to the top ``k`` inside ``(part, hash(spread) % buckets)``,
    so no task ranks a whole large group; the final ranking sees at most
    ``k * buckets`` rows per group.
    """
    salted = df.withColumn("_spread", F.pmod(F.xxhash64(*spread), F.lit(buckets)))
    local = salted.withColumn("_r", F.row_number().over(
        Window.partitionBy(*part, "_spread").orderBy(*order)))
    candidates = local.filter(F.col("_r") <= k).drop("_r", "_spread")
    ranked = candidates.withColumn(rank_col, F.row_number().over(
        Window.partitionBy(*part).orderBy(*order)).cast("int"))
    return ranked.filter(F.col(rank_col) <= k)


def assign_ranges(rows: DataFrame, ranges: DataFrame, part: list[str], value: str,
                  low: str, high: str, width: int) -> DataFrame:
    """Join each row to the range ``low < value <= high`` of its group.

    Ranges of one group must not overlap.  This is a range join expressed as
    an equi-join: every range is exploded into the ``width``-wide slices of the
    value axis it touches, rows join on ``(part, slice)``, and the bound filter
    keeps the one range that holds the row.  Skewed slices are split by AQE.
    """
    lo_slice = F.floor(F.col(low) / width)
    hi_slice = F.floor(F.col(high) / width)
    sliced = ranges.filter(F.col(high) > F.col(low)).withColumn(
        "_slice", F.explode(F.sequence(lo_slice, hi_slice)))
    keyed = rows.withColumn("_slice", F.floor(F.col(value) / width))
    return (keyed.join(sliced, [*part, "_slice"], "inner")
            .filter((F.col(value) > F.col(low)) & (F.col(value) <= F.col(high)))
            .drop("_slice"))


def row_numbers(df: DataFrame, order: list[str], out: str = "row_number") -> DataFrame:
    """Number the rows 1, 2, ... by ``order`` (which must be unique) without a
    single-partition window.

    The rows are range partitioned on ``order`` and checkpointed, so each row's
    partition is fixed; each partition numbers its own rows, and the offset of
    a partition is the row count of the partitions before it (one number per
    partition, bounded by the shuffle partition setting).
    """
    from netdelta.session import ensure_checkpoint_dir

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (df.repartitionByRange(parts, *order)
              .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    sizes = sorted((r[0], r[1]) for r in ranged.groupBy("_part").count().collect())
    offsets, total = [], 0
    for part, size in sizes:
        offsets.append((part, total))
        total += size
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset long")
    local = ranged.withColumn("_local", F.row_number().over(
        Window.partitionBy("_part").orderBy(*order)))
    return (local.join(F.broadcast(offset_df), "_part")
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_part", "_offset", "_local"))
