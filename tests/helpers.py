import datetime as dt

from netdelta.sources.tables import SCHEMAS

TS0 = dt.datetime(2026, 3, 1)


def feed(spark, rows):
    """Feed rows from ``(entity_id, key_1, key_2, version, seq, operation[, context])``.

    Commit and arrival times follow the version, one second per version.
    """
    out = []
    for r in rows:
        entity_id, key_1, key_2, version, seq, op = r[:6]
        context = r[6] if len(r) > 6 else None
        ts = TS0 + dt.timedelta(seconds=version)
        out.append((entity_id, key_1, key_2, version, seq, op, context, ts, ts))
    return spark.createDataFrame(out, SCHEMAS["row_changes"])


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def _plain(v):
    return bytes(v) if isinstance(v, bytearray) else v


def as_set(df, *cols):
    cols = cols or df.columns
    return {tuple(_plain(r[c]) for c in cols) for r in df.collect()}



def folder(spark, path, **tables):
    """Write a table folder: the given DataFrames, and every other table without rows."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name)
        (spark.createDataFrame([], schema) if rows is None else rows).write.parquet(f"{path}/{name}.parquet")
    return path
