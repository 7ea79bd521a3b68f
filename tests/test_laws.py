"""Laws the jobs promise, checked on the small and odd table folders."""

import os

import pytest
from pyspark.sql import functions as F

from netdelta.functions.keys import decode_key, key_definitions
from netdelta.operators import registry as reg
from netdelta.operators.items import encode_change_keys
from netdelta.plans import extract
from netdelta.sources.feed import valid_rows
from netdelta.sources.tables import TableFolder

from helpers import as_set


def _folders():
    base = os.environ["TEST_DATA_DIR"]
    return [f for f in (f"{base}/sf0.001", f"{base}/odd") if os.path.isdir(f)]


@pytest.fixture(scope="module", params=_folders())
def tables(spark, request):
    return TableFolder(spark, request.param)


def test_all_sources_restricted_is_one_source(tables):
    t = tables
    everything = extract.pending_changes_all_sources(t.row_changes, t.tracked_tables, t.table_keys,
                                                     t.extract_runs, t.authorities)
    for source in [r[0] for r in t.authorities.select("source_id").limit(6).collect()]:
        one = extract.pending_changes(t.row_changes, t.tracked_tables, t.table_keys, t.extract_runs,
                                      source)
        assert as_set(everything.filter(F.col("source_id") == source).drop("source_id")) == as_set(one)


def test_upsert_twice_is_upsert_once(tables):
    t = tables
    once = reg.upsert_sources(t.authorities, t.source_requests)
    twice = reg.upsert_sources(once, t.source_requests)
    assert as_set(once) == as_set(twice)


def test_enable_twice_gives_the_same_rows(tables):
    t = tables
    chosen = [r[0] for r in t.authorities.select("source_id").collect()]
    first = reg.enable_sources(t.tracked_tables, t.authorities, t.server_catalog, chosen)
    applied = reg.apply_tracking(t.tracked_tables, first)
    second = reg.enable_sources(applied, t.authorities, t.server_catalog, chosen)
    assert as_set(first) == as_set(second)


def test_encoded_keys_decode_back(tables):
    t = tables
    encoded = encode_change_keys(valid_rows(t.row_changes), t.table_keys)
    defs = key_definitions(t.table_keys)
    d = encoded.join(defs, "entity_id")
    dec = decode_key(F.col("key_json"), F.col("name_1"), F.col("name_2"))
    back = d.select("entity_id", "version", "seq", dec["key_1"].alias("k1"), dec["key_2"].alias("k2"),
                    dec["valid"].alias("ok"))
    assert back.filter(~F.col("ok")).count() == 0
    original = (valid_rows(t.row_changes).join(defs, "entity_id")
                .select("entity_id", "version", "seq", "key_1",
                        F.when(F.col("name_2").isNotNull(), F.col("key_2")).alias("key_2")).distinct())
    assert as_set(back.drop("ok")) == as_set(original)
