"""Registry merges: sources, tracked tables, key columns and the catalog.

The registry is small by nature (one row per source, tracked table or key
column), so these operators are joins and windows over registry-sized tables.
Request batches grow with time, and every merge takes a whole batch at once:
there is no per-request loop.  Merges return the new table; callers write it
as a new snapshot rather than rewriting the table they read.

Names match case-insensitively and ignore trailing spaces (``lower(rtrim(x))``);
tracked table names are stored trimmed and upper-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netdelta.functions.keys import key_definitions, key_list
from netdelta.operators.ordering import row_numbers

LOCAL_SERVER = "."
DEFAULT_RETENTION_HOURS = 48

# Error numbers of rejected source requests.
ERR_DATABASE = 51000   # no database given, or the server does not hold it
ERR_SERVER = 51001     # the server is unknown
ERR_NAME_CLASH = 51003  # the location is held under another name
ERROR_MESSAGES = {
    ERR_DATABASE: "The database does not exist on the server",
    ERR_SERVER: "The server is not known",
    ERR_NAME_CLASH: "The database is already registered under another name",
}


def norm(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def server_of(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull() | (F.rtrim(c) == LOCAL_SERVER), F.lit(LOCAL_SERVER)).otherwise(c)


def catalog_tables(catalog: DataFrame) -> DataFrame:
    """Catalog table rows, one per normalized location and name."""
    tables = catalog.filter(F.col("schema_name").isNotNull() & F.col("table_name").isNotNull())
    return (tables.groupBy(norm("server").alias("_srv"), norm("database_name").alias("_db"),
                           norm("schema_name").alias("_sch"), norm("table_name").alias("_tab"))
            .agg(F.min(F.struct("server", "database_name", "schema_name", "table_name",
                                "key_columns")).alias("_cat")))


def catalog_databases(catalog: DataFrame) -> DataFrame:
    return catalog.select(norm("server").alias("_srv"), norm("database_name").alias("_db")).distinct()


def table_matches(tracked: DataFrame, authorities: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every tracked table with its source location and catalog match.

    Columns: the tracked columns, ``source_known``, ``database_found``,
    ``found`` and ``key_columns`` (the matched catalog row's, or NULL).
    """
    sources = authorities.select("source_id", norm("server").alias("_srv"),
                                 norm("database_name").alias("_db"),
                                 F.lit(True).alias("source_known"))
    dbs = catalog_databases(catalog).withColumn("database_found", F.lit(True))
    tables = catalog_tables(catalog)
    t = (tracked.withColumn("_sch", norm("schema_name")).withColumn("_tab", norm("table_name"))
         .join(sources, "source_id", "left")
         .join(dbs, ["_srv", "_db"], "left")
         .join(tables, ["_srv", "_db", "_sch", "_tab"], "left"))
    return t.select(
        *tracked.columns,
        F.coalesce("source_known", F.lit(False)).alias("source_known"),
        F.coalesce("database_found", F.lit(False)).alias("database_found"),
        F.col("_cat").isNotNull().alias("found"),
        F.col("_cat.key_columns").alias("key_columns"))


def missing_tables(tracked: DataFrame, authorities: DataFrame, catalog: DataFrame) -> DataFrame:
    m = table_matches(tracked, authorities, catalog).filter(~F.col("found"))
    reason = (F.when(~F.col("source_known"), F.lit("unknown_source"))
              .when(~F.col("database_found"), F.lit("unknown_database"))
              .otherwise(F.lit("unknown_table")))
    return m.select("entity_id", "source_id", reason.alias("reason"))


def untracked_candidates(catalog: DataFrame, authorities: DataFrame, tracked: DataFrame) -> DataFrame:
    """Keyed catalog tables of registered locations that no tracked table covers."""
    keyed = (catalog.filter(F.col("schema_name").isNotNull() & F.col("table_name").isNotNull()
                            & (F.coalesce(F.size("key_columns"), F.lit(0)) > 0))
             .withColumn("_srv", norm("server")).withColumn("_db", norm("database_name")))
    sources = authorities.select("source_id", norm("server").alias("_srv"),
                                 norm("database_name").alias("_db"))
    covered = tracked.select("source_id", norm("schema_name").alias("_sch"),
                             norm("table_name").alias("_tab")).distinct()
    candidates = keyed.join(sources, ["_srv", "_db"], "inner")
    return (candidates.join(covered, (candidates.source_id == covered.source_id)
                            & (norm(candidates.schema_name) == covered._sch)
                            & (norm(candidates.table_name) == covered._tab), "left_anti")
            .select("source_id", "schema_name", "table_name",
                    F.size("key_columns").cast("int").alias("key_count")))


def duplicate_registrations(tracked: DataFrame) -> DataFrame:
    schema = F.upper(F.trim("schema_name"))
    table = F.upper(F.trim("table_name"))
    return (tracked.groupBy("source_id", schema.alias("schema_name"), table.alias("table_name"))
            .agg(F.array_sort(F.collect_list("entity_id")).alias("entity_ids"))
            .filter(F.size("entity_ids") > 1))


def key_shape_summary(tracked: DataFrame, table_keys: DataFrame) -> DataFrame:
    counts = key_definitions(table_keys).select("entity_id", "key_count")
    t = tracked.join(counts, "entity_id", "left").withColumn(
        "key_count", F.coalesce("key_count", F.lit(0)).cast("int"))
    return t.groupBy("source_id", "key_count").agg(
        F.count(F.lit(1)).alias("tables"),
        F.count(F.when(F.col("active") == F.lit(True), 1)).alias("active_tables"))


def entity_key_lists(tracked: DataFrame, table_keys: DataFrame) -> DataFrame:
    lists = key_list(table_keys)
    return (tracked.select("entity_id").join(lists, "entity_id", "left")
            .select("entity_id", "key_list",
                    F.coalesce("key_count", F.lit(0)).cast("int").alias("key_count")))


def registry_overview(authorities: DataFrame, tracked: DataFrame, table_keys: DataFrame,
                      catalog: DataFrame) -> DataFrame:
    m = table_matches(tracked, authorities, catalog)
    keyed = key_definitions(table_keys).select("entity_id", F.lit(True).alias("_keyed"))
    per_source = (m.join(keyed, "entity_id", "left").groupBy("source_id").agg(
        F.count(F.lit(1)).alias("tables"),
        F.count(F.when(F.col("active") == F.lit(True), 1)).alias("active_tables"),
        F.count(F.when(F.col("_keyed"), 1)).alias("keyed_tables"),
        F.count(F.when(F.col("found"), 1)).alias("found_tables")))
    dbs = catalog_databases(catalog).withColumn("_db_found", F.lit(True))
    sources = (authorities.select("source_id", "name", norm("server").alias("_srv"),
                                  norm("database_name").alias("_db"))
               .join(dbs, ["_srv", "_db"], "left"))
    ids = authorities.select("source_id").unionByName(tracked.select("source_id")).distinct()
    return (ids.join(sources, "source_id", "left").join(per_source, "source_id", "left")
            .select("source_id", "name",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("tables", "active_tables", "keyed_tables", "found_tables")],
                    F.coalesce("_db_found", F.lit(False)).alias("database_found")))


# ---------------------------------------------------------------- tracking flags

def set_tracking(tracked: DataFrame, authorities: DataFrame, catalog: DataFrame,
                 source_ids: list[int], enabled: bool) -> DataFrame:
    """Old and new active flag of each tracked table of the chosen sources."""
    chosen = tracked.filter(F.col("source_id").isin(*source_ids))
    m = table_matches(chosen, authorities, catalog)
    new = F.col("found") if enabled else F.lit(False)
    return m.select("entity_id", F.col("active").alias("old_active"), new.alias("new_active"))


def enable_sources(tracked: DataFrame, authorities: DataFrame, catalog: DataFrame,
                   source_ids: list[int]) -> DataFrame:
    """New flag and catalog key list of each table of the chosen sources."""
    chosen = tracked.filter(F.col("source_id").isin(*source_ids))
    m = table_matches(chosen, authorities, catalog)
    keys = F.when(F.col("found") & (F.size("key_columns") > 0),
                  F.array_join("key_columns", ", "))
    return m.select("entity_id", "source_id", F.col("found").alias("active"), keys.alias("key_list"))


def apply_tracking(tracked: DataFrame, flags: DataFrame) -> DataFrame:
    """``tracked`` with ``active`` replaced from ``flags(entity_id, active)``."""
    new = flags.select("entity_id", F.col("active").alias("_new"))
    return (tracked.join(new, "entity_id", "left")
            .select("entity_id", "source_id", "table_name", "schema_name",
                    F.when(F.col("_new").isNotNull(), F.col("_new"))
                    .otherwise(F.col("active")).alias("active")))


def disable_sources(tracked: DataFrame, source_ids: list[int]) -> DataFrame:
    chosen = F.col("source_id").isin(*source_ids)
    return tracked.select("entity_id", "source_id", "schema_name", "table_name",
                          F.when(chosen, F.lit(False)).otherwise(F.col("active")).alias("active"))


def refresh_keys(table_keys: DataFrame, tracked: DataFrame, authorities: DataFrame,
                 catalog: DataFrame, source_ids: list[int]) -> DataFrame:
    """Key rows of the chosen sources' tables replaced by the catalog's."""
    chosen = tracked.filter(F.col("source_id").isin(*source_ids))
    return replace_keys(table_keys, table_matches(chosen, authorities, catalog))


def replace_keys(table_keys: DataFrame, matches: DataFrame) -> DataFrame:
    """Key rows of the tables in ``matches`` (see :func:`table_matches`) replaced by the catalog's."""
    fresh = matches.filter("found").select("entity_id", F.posexplode("key_columns").alias("_pos", "column_name")) \
        .select("entity_id", (F.col("_pos") + 1).cast("int").alias("ordinal"), "column_name")
    kept = (table_keys.dropDuplicates(["entity_id", "ordinal"])
            .join(matches.select("entity_id"), "entity_id", "left_anti"))
    return kept.select("entity_id", "ordinal", "column_name").unionByName(fresh)


# ---------------------------------------------------------------- source requests

def validate_sources(requests: DataFrame, authorities: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per request: accepted, or the number of the first failing check.

    Requests count in ``request_seq`` order.  A location belongs to the sources registered there
    and to the requests accepted for it before.
    """
    r = requests.select("request_seq", "name", server_of("server").alias("server"),
                        "database_name", "retention_hours", "endpoint", "broker", "requested_at")
    r = (r.withColumn("_name", norm("name")).withColumn("_srv", norm("server"))
         .withColumn("_db", norm("database_name")))
    servers = catalog.select(norm("server").alias("_srv")).distinct().withColumn("_srv_ok", F.lit(True))
    dbs = catalog_databases(catalog).withColumn("_db_ok", F.lit(True))
    held = (authorities.select(norm("server").alias("_srv"), norm("database_name").alias("_db"),
                               norm("name").alias("_holder")).distinct())
    # Another registered source holds the location under a different name.
    clash_existing = (r.select("request_seq", "_srv", "_db", "_name")
                      .join(held, ["_srv", "_db"], "inner")
                      .filter(F.col("_holder") != F.col("_name"))
                      .select("request_seq").distinct().withColumn("_clash_src", F.lit(True)))
    r = (r.join(servers, "_srv", "left").join(dbs, ["_srv", "_db"], "left").join(clash_existing, "request_seq", "left"))
    # The earliest request that passes all other checks takes a location; a rejected one holds nothing.
    holders = (r.filter(F.col("_srv_ok") & F.col("_db_ok") & F.col("_clash_src").isNull())
               .groupBy("_srv", "_db").agg(F.min(F.struct("request_seq", "_name")).alias("_first")))
    r = r.join(holders, ["_srv", "_db"], "left")
    clash_batch = F.coalesce((F.col("_first.request_seq") < F.col("request_seq"))
                             & (F.col("_first._name") != F.col("_name")), F.lit(False))
    error = (F.when(F.col("database_name").isNull(), F.lit(ERR_DATABASE))
             .when(F.col("_srv_ok").isNull(), F.lit(ERR_SERVER))
             .when(F.coalesce("_clash_src", F.lit(False)) | clash_batch, F.lit(ERR_NAME_CLASH))
             .when(F.col("_db_ok").isNull(), F.lit(ERR_DATABASE)))
    return r.select("request_seq", "name", "server", "database_name", "retention_hours",
                    "endpoint", "broker", "requested_at",
                    error.isNull().alias("accepted"), error.cast("int").alias("error_number"))


def request_errors(validated: DataFrame, logged_at: Column) -> DataFrame:
    """Rejected requests as error-table rows."""
    messages = F.create_map(*[x for k, v in ERROR_MESSAGES.items() for x in (F.lit(k), F.lit(v))])
    return (validated.filter(~F.col("accepted"))
            .select("request_seq", F.col("error_number").alias("number"),
                    F.concat(messages[F.col("error_number")], F.lit(": "),
                             F.coalesce(F.col("server"), F.lit("")), F.lit("."),
                             F.coalesce(F.col("database_name"), F.lit(""))).alias("description"),
                    logged_at.alias("logged_at"), F.lit("save_sources").alias("operator")))


def request_error_summary(validated: DataFrame) -> DataFrame:
    return (validated.filter(~F.col("accepted"))
            .groupBy(F.to_date("requested_at").alias("day"), "error_number")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.countDistinct(norm("name")).alias("names")))


def upsert_sources(authorities: DataFrame, accepted: DataFrame) -> DataFrame:
    """Merge accepted requests into the registry by normalized name; last request wins."""
    winners = (accepted.withColumn("_name", norm("name"))
               .withColumn("_r", F.row_number().over(
                   Window.partitionBy("_name").orderBy(F.col("request_seq").desc())))
               .filter(F.col("_r") == 1).drop("_r"))
    existing = authorities.withColumn("_name", norm("name"))
    req = winners.select("_name", F.col("request_seq").alias("_seq"),
                         F.rtrim("name").alias("_req_name"),
                         server_of("server").alias("_server"),
                         F.col("database_name").alias("_db"), F.col("endpoint").alias("_endpoint"),
                         F.col("broker").alias("_broker"), F.col("retention_hours").alias("_ret"))
    merged = existing.join(req, "_name", "left")
    hit = F.col("_seq").isNotNull()
    updated = merged.select(
        "source_id", "name",
        F.when(hit, F.col("_server")).otherwise(F.col("server")).alias("server"),
        F.when(hit, F.col("_db")).otherwise(F.col("database_name")).alias("database_name"),
        F.when(hit, F.col("_endpoint")).otherwise(F.col("endpoint")).alias("endpoint"),
        F.when(hit, F.col("_broker")).otherwise(F.col("broker")).alias("broker"),
        "retention_hours", "active")
    top = authorities.agg(F.coalesce(F.max("source_id"), F.lit(0))).first()[0]
    new = row_numbers(req.join(existing.select("_name"), "_name", "left_anti"), ["_seq"], "_rank")
    inserted = new.select(
        (F.lit(top) + F.col("_rank")).cast("long").alias("source_id"),
        F.col("_req_name").alias("name"), F.col("_server").alias("server"),
        F.col("_db").alias("database_name"), F.col("_endpoint").alias("endpoint"),
        F.col("_broker").alias("broker"), F.col("_ret").alias("retention_hours"),
        (F.col("_endpoint").isNotNull() & F.col("_broker").isNotNull()).alias("active"))
    return updated.unionByName(inserted)


def register_tables(tracked: DataFrame, requests: DataFrame, authorities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add requested tables, upper-cased and inactive.  Returns ``(registry, rejects)``."""
    req = requests.select("request_seq", "source_id",
                          F.upper(F.trim("schema_name")).alias("schema_name"),
                          F.upper(F.trim("table_name")).alias("table_name"))
    known = authorities.select("source_id").distinct()
    rejects = req.join(known, "source_id", "left_anti").withColumn("reason", F.lit("unknown_source"))
    ok = req.join(known, "source_id", "left_semi")
    registered = tracked.select("source_id", F.upper(F.trim("schema_name")).alias("schema_name"),
                                F.upper(F.trim("table_name")).alias("table_name"))
    new = (ok.groupBy("source_id", "schema_name", "table_name")
           .agg(F.min("request_seq").alias("_first"))
           .join(registered, ["source_id", "schema_name", "table_name"], "left_anti"))
    top = tracked.agg(F.coalesce(F.max("entity_id"), F.lit(0))).first()[0]
    added = (row_numbers(new, ["_first"], "_rank")
             .select((F.lit(top) + F.col("_rank")).cast("long").alias("entity_id"),
                     "source_id", "schema_name", "table_name", F.lit(False).alias("active")))
    registry = tracked.select("entity_id", "source_id", "schema_name", "table_name", "active") \
        .unionByName(added)
    return registry, rejects
