"""Key definitions of tracked tables, and the uniform JSON key encoding.

Tables of different key shapes share one item log by encoding each row key as a
JSON object from key column name to value, in key order, for example
``{"OrderId":17,"Site":"Zürich-4"}``.  The first key column is a number, the
second a JSON string.  Encoding and decoding are built-in expressions, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_text(col: Column) -> Column:
    """``col`` as a JSON string literal (quoted and escaped); NULL stays NULL."""
    wrapped = F.to_json(F.array(col))
    return F.when(col.isNotNull(), wrapped.substr(F.lit(2), F.length(wrapped) - 2))


def key_json(name_1: Column, name_2: Column, key_1: Column, key_2: Column) -> Column:
    """JSON object of one row key.  ``name_2`` NULL means a one-column key."""
    first = F.concat(F.lit("{"), json_text(name_1), F.lit(":"), key_1.cast("string"))
    second = F.when(name_2.isNotNull(), F.concat(
        F.lit(","), json_text(name_2), F.lit(":"), F.coalesce(json_text(key_2), F.lit("null"))))
    return F.concat(first, F.coalesce(second, F.lit("")), F.lit("}"))


def same(left: DataFrame, right: DataFrame, cols: Iterable[str]) -> list[Column]:
    """Join condition on ``cols`` where nulls are equal."""
    return [left[c].eqNullSafe(right[c]) for c in cols]


def key_definitions(table_keys: DataFrame) -> DataFrame:
    """One row per entity with keys: ``entity_id, name_1, name_2, key_count``.

    Repeated ``(entity_id, ordinal)`` rows are copies and count once.  The
    result is bounded by the number of tracked tables.
    """
    keys = table_keys.dropDuplicates(["entity_id", "ordinal"])
    return keys.groupBy("entity_id").agg(
        F.max(F.when(F.col("ordinal") == 1, F.col("column_name"))).alias("name_1"),
        F.max(F.when(F.col("ordinal") == 2, F.col("column_name"))).alias("name_2"),
        F.count(F.lit(1)).cast("int").alias("key_count"))


def key_list(table_keys: DataFrame) -> DataFrame:
    """``entity_id, key_list, key_count``: column names by ordinal, joined by ', '."""
    keys = table_keys.dropDuplicates(["entity_id", "ordinal"])
    ordered = F.array_sort(F.collect_list(F.struct("ordinal", "column_name")))
    return keys.groupBy("entity_id").agg(
        F.array_join(F.transform(ordered, lambda k: k["column_name"]), ", ").alias("key_list"),
        F.count(F.lit(1)).cast("int").alias("key_count"))


def decode_key(key_json_col: Column, name_1: Column, name_2: Column) -> dict[str, Column]:
    """Parse an encoded key back into ``key_1``, ``key_2`` and ``valid``.

    Valid means: the text is a JSON object, its field names are exactly the
    entity's key names (case matters) and the first value is an integer number.  Invalid keys decode to NULLs.
    """
    parsed = F.try_parse_json(key_json_col)
    names = F.json_object_keys(key_json_col)
    expected = F.when(name_2.isNull(), F.array(name_1)).otherwise(F.array(name_1, name_2))
    value_1 = F.call_function("get_json_object", key_json_col,
                              F.concat(F.lit("$['"), name_1, F.lit("']")))
    value_2 = F.call_function("get_json_object", key_json_col,
                              F.concat(F.lit("$['"), name_2, F.lit("']")))
    long_1 = F.when(value_1.rlike(r"^-?[0-9]{1,19}$"), value_1.try_cast("bigint"))
    # A number follows its name directly, a string would begin with a quote.
    as_number = F.concat(json_text(name_1), F.lit(":"), value_1)
    valid = F.coalesce(
        name_1.isNotNull() & parsed.isNotNull()
        & (F.array_sort(names) == F.array_sort(expected))
        & long_1.isNotNull()
        & F.contains(F.to_json(parsed), as_number),
        F.lit(False))
    return {
        "key_1": F.when(valid, long_1),
        "key_2": F.when(valid & name_2.isNotNull(), value_2),
        "valid": valid,
    }
