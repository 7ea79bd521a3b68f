"""The change store: a folder of Parquet tables written by extraction jobs.

Layout under the store root::

    run_log/                      one row per run (appended)
    item_log/attempt=A/           items that attempt A wrote, sorted by entity and run
    expiry/                       highest expired version per entity (appended)
    errors/, quarantine/, late_rows/   appended reports
    snapshots/<name>/generation=N/   whole-table snapshots (journal, registry)
    releases/<name>/generation=N/<table>/   tables that are only valid together

Commit protocol.  A run writes its items under a fresh ``attempt`` folder
first and appends its run row last; the run row names the attempt.  A job adds
one folder however many entities it logs, and reads its own items back from there; Parquet
statistics lead a reader to one entity's items.  Readers join items to run rows on ``(entity_id, run_id, attempt)``, so the items of an
attempt that died before its run row are never visible, and a retry simply
writes a new attempt.  Nothing is deleted or overwritten in place, which also
means no job ever writes a path it is reading.  One writer per entity is
assumed.

Snapshots are written to a new ``generation=N`` folder; readers take the
highest complete generation.  A release holds several tables, such as a copy and the
versions it has reached, and becomes readable when its last table is written.
A generation that a stopped job left behind is never read, and its number never used again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netdelta.functions.sizing import clustered_for_write
from netdelta.sources.tables import ITEM_LOG_SCHEMA, RUN_LOG_SCHEMA

STORE_RUN_SCHEMA = T.StructType(RUN_LOG_SCHEMA.fields + [
    T.StructField("attempt", T.StringType(), True),
    T.StructField("job_id", T.StringType(), True),
])
EXPIRY_SCHEMA = T.StructType([
    T.StructField("entity_id", T.LongType(), True),
    T.StructField("expired_through", T.LongType(), True),
    T.StructField("reloaded_through", T.LongType(), True),
    T.StructField("recorded_at", T.TimestampNTZType(), True),
])
ITEM_COLUMNS = [f.name for f in ITEM_LOG_SCHEMA.fields]
RUN_COLUMNS = [f.name for f in RUN_LOG_SCHEMA.fields]


class ReloadRequired(RuntimeError):
    """The watermark is below expired history: incremental extraction would lose changes."""


def new_attempt() -> str:
    return uuid.uuid4().hex


class HadoopPaths:
    """Existence and listing checks through the cluster's file system client."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def child_dirs(self, path: str) -> list[str]:
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


class ChangeStore:
    """Run log, item log and reports of one deployment.

    ``base_runs`` and ``base_items`` are logs that predate the store (for
    example the history of an earlier system); they count for watermarks and
    run ids but are never rewritten.
    """

    def __init__(self, spark: SparkSession, root: str, base_runs: DataFrame | None = None,
                 base_items: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_runs = base_runs
        self.base_items = base_items
        self.paths = HadoopPaths(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str, schema: T.StructType | str) -> DataFrame:
        location = self.path(name)
        if not self.paths.exists(location):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(location)

    # ------------------------------------------------------------ run log
    def store_runs(self) -> DataFrame:
        return self._read("run_log", STORE_RUN_SCHEMA)

    def runs(self) -> DataFrame:
        """All runs, earlier history included, in the run-log schema."""
        own = self.store_runs().select(*RUN_COLUMNS)
        if self.base_runs is None:
            return own
        return self.base_runs.select(*RUN_COLUMNS).unionByName(own)

    def append_runs(self, rows: DataFrame) -> None:
        rows.select(*[F.col(f.name).cast(f.dataType) for f in STORE_RUN_SCHEMA.fields]) \
            .repartition(1).write.mode("append").parquet(self.path("run_log"))

    # ------------------------------------------------------------ item log
    def write_items(self, items: DataFrame) -> None:
        """Append items, which carry ``attempt``, under their ``attempt`` folder."""
        rows = clustered_for_write(items.select(*ITEM_COLUMNS, "attempt"), "attempt", "entity_id")
        (rows.sortWithinPartitions("attempt", "entity_id", "run_id").write.mode("append").partitionBy("attempt")
         .parquet(self.path("item_log")))

    _RAW_ITEM_SCHEMA = T.StructType(ITEM_LOG_SCHEMA.fields + [T.StructField("attempt", T.StringType())])

    def raw_items(self, attempt: str | None = None) -> DataFrame:
        """Item rows as written, of every attempt or of one."""
        base = self.path("item_log")
        location = f"{base}/attempt={attempt}" if attempt else base
        if not self.paths.exists(location):
            return self.spark.createDataFrame([], self._RAW_ITEM_SCHEMA)
        return (self.spark.read.schema(self._RAW_ITEM_SCHEMA).option("basePath", base)
                .parquet(location))

    def items(self) -> DataFrame:
        """Committed items: those whose attempt has a run row."""
        committed = self.store_runs().select("entity_id", "run_id", "attempt")
        own = self.raw_items().join(committed, ["entity_id", "run_id", "attempt"], "left_semi")
        return own.select(*ITEM_COLUMNS)

    def all_items(self) -> DataFrame:
        """Items of all runs, earlier history included; items without a run don't count."""
        if self.base_items is None:
            return self.items()
        known = self.base_items.join(self.base_runs.select("entity_id", "run_id").distinct(), ["entity_id", "run_id"],
                                     "left_semi")
        return known.select(*ITEM_COLUMNS).unionByName(self.items())

    def attempt_items(self, attempt: str) -> DataFrame:
        return self.raw_items(attempt).select(*ITEM_COLUMNS)

    # ------------------------------------------------------------ reports
    def append(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.path(name))

    def read(self, name: str, schema: T.StructType | str) -> DataFrame:
        return self._read(name, schema)

    def expiry(self) -> DataFrame:
        return self._read("expiry", EXPIRY_SCHEMA)

    def append_expiry(self, rows: DataFrame) -> None:
        rows.select(*[F.col(f.name).cast(f.dataType) for f in EXPIRY_SCHEMA.fields]) \
            .coalesce(1).write.mode("append").parquet(self.path("expiry"))

    # ------------------------------------------------------------ snapshots
    def _generations(self, name: str, marker: str = "_SUCCESS", kind: str = "snapshots") -> tuple[int, int]:
        """(highest complete generation, highest number used), 0 for none."""
        base = self.path(f"{kind}/{name}")
        found = sorted((int(child.split("=", 1)[1]) for child in self.paths.child_dirs(base)
                        if child.startswith("generation=")), reverse=True)
        complete = (n for n in found if self.paths.exists(f"{base}/generation={n}/{marker}"))
        return next(complete, 0), found[0] if found else 0

    def write_snapshot(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next generation of snapshot ``name``; return its path."""
        location = self.path(f"snapshots/{name}/generation={self._generations(name)[1] + 1}")
        if partition_by:
            df = clustered_for_write(df, *partition_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(location)
        return location

    def snapshot(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        generation = self._generations(name)[0]
        if not generation:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(f"snapshots/{name}/generation={generation}"))

    # ------------------------------------------------------------ releases
    _COMPLETE = "complete"

    def publish(self, name: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write ``tables`` as the next version of release ``name`` and return them as written.

        Until the last file is written, readers see the version before.
        """
        location = self.path(f"releases/{name}/generation={self._generations(name, kind='releases')[1] + 1}")
        for table, rows in tables.items():
            rows.write.mode("errorifexists").parquet(f"{location}/{table}")
        self.spark.range(1).coalesce(1).write.parquet(f"{location}/{self._COMPLETE}")
        return {table: self.spark.read.schema(rows.schema).parquet(f"{location}/{table}")
                for table, rows in tables.items()}

    def published(self, name: str, schemas: dict[str, T.StructType | str]) -> dict[str, DataFrame] | None:
        """The tables of the last complete version of release ``name``, or None."""
        generation = self._generations(name, f"{self._COMPLETE}/_SUCCESS", "releases")[0]
        if not generation:
            return None
        location = self.path(f"releases/{name}/generation={generation}")
        return {table: self.spark.read.schema(schema).parquet(f"{location}/{table}")
                for table, schema in schemas.items()}
