"""Registry merges on hand-built registries and catalogs."""

import random

from pyspark.sql import functions as F

from netdelta.operators import registry as reg

from helpers import as_set, table

# Made-up sources and catalog rows for the tests.
AUTH = [(1, "sales", ".", "salesdb", "tcp://x", "b-1", 24, True),
        (2, "crm", "node-2", "crmdb", None, None, None, False)]
CATALOG = [(".", "salesdb", None, None, None), (".", "SALESDB", "sales", "orders", ["OrderId"]),
           (".", "salesdb", "sales", "lines", ["OrderId", "LineNo"]),
           ("node-2", "crmdb", "crm", "contact", []), ("node-3", "otherdb", None, None, None)]


def requests(spark, rows):
    full = [(seq, name, server, db, ret, ep, br, None) for seq, name, server, db, ret, ep, br in rows]
    return table(spark, "source_requests", full)


def test_validation_order(spark):
    req = requests(spark, [
        (1, "a", "node-9", "x", 1, None, None),       # unknown server
        (2, "b", ".", None, 1, None, None),           # no database
        (3, "Sales  ", None, "salesdb", 48, "tcp://y", "b-2"),  # its own name, local server
        (4, "c", "node-3", "nodb", 1, None, None),    # known server, unknown database
        (5, "other", ".", "SalesDB", 1, None, None),  # held by source 'sales' and request 3
        (6, "new1", "node-3", "otherdb", 5, "e", "b"),
        (7, "new2", "node-3", "OTHERDB", 5, "e", "b"),  # location taken by an earlier request
    ])
    v = reg.validate_sources(req, table(spark, "authorities", AUTH), table(spark, "server_catalog", CATALOG))
    got = {r["request_seq"]: r["error_number"] for r in v.collect()}
    assert got == {1: 51001, 2: 51000, 3: None, 4: 51000, 5: 51003, 6: None, 7: 51003}


def test_upsert_keeps_retention_and_active(spark):
    req = requests(spark, [(5, "Sales  ", None, "salesdb2", 48, "tcp://y", "b-2"),
                           (6, "fresh", "node-3", "otherdb", 5, None, "b"),
                           (8, "Fresh", "node-3", "otherdb", 7, "e", "b")])
    out = {r["source_id"]: r for r in
           reg.upsert_sources(table(spark, "authorities", AUTH), req).collect()}
    assert (out[1]["database_name"], out[1]["retention_hours"], out[1]["active"], out[1]["server"]) == \
        ("salesdb2", 24, True, ".")
    assert (out[3]["name"], out[3]["retention_hours"], out[3]["active"]) == ("Fresh", 7, True)
    assert set(out) == {1, 2, 3}


def test_register_tables_case_and_sources(spark):
    tracked = table(spark, "tracked_tables", [(1, 1, "ORDERS", "SALES", True)])
    req = table(spark, "table_requests", [
        (1, 1, "orders", "sales ", None), (2, 1, "Lines", "sales", None), (3, 1, "LINES ", "SALES", None),
        (4, 2, "ORDERS", "SALES", None), (5, 9, "x", "y", None)])
    registry, rejects = reg.register_tables(tracked, req, table(spark, "authorities", AUTH))
    assert as_set(registry) == {(1, 1, "SALES", "ORDERS", True), (2, 1, "SALES", "LINES", False),
                                (3, 2, "SALES", "ORDERS", False)}
    assert as_set(rejects, "request_seq") == {(5,)}
    again, _ = reg.register_tables(registry, req, table(spark, "authorities", AUTH))
    assert again.count() == 3


def test_enable_with_missing_table(spark):
    tracked = table(spark, "tracked_tables", [(1, 1, "ORDERS", "SALES", None),
                                              (2, 1, "GONE", "SALES", True),
                                              (3, 2, "CONTACT", "CRM", False),
                                              (4, 7, "ORDERS", "SALES", True)])
    auth, cat = table(spark, "authorities", AUTH), table(spark, "server_catalog", CATALOG)
    flags = {r["entity_id"]: (r["active"], r["key_list"])
             for r in reg.enable_sources(tracked, auth, cat, [1, 2, 7]).collect()}
    assert flags == {1: (True, "OrderId"), 2: (False, None), 3: (True, None), 4: (False, None)}
    keys = reg.refresh_keys(table(spark, "table_keys", [(2, 1, "Old"), (9, 1, "Kept")]),
                            tracked, auth, cat, [1])
    assert as_set(keys) == {(1, 1, "OrderId"), (9, 1, "Kept")}
    off = reg.disable_sources(tracked, [1])
    assert as_set(off.filter(F.col("source_id") == 1), "active") == {(False,)}
    assert as_set(reg.disable_sources(off, [1])) == as_set(off)


def test_only_accepted_requests_hold_a_location(spark):
    """Random batches against a loop that judges one request after the other."""
    rng = random.Random(4)
    known = {(".", "salesdb"), ("node-2", "crmdb"), ("node-3", "otherdb")}
    held = {(s.lower(), d.lower()): {n} for _, n, s, d, *_ in AUTH}
    rows = [(seq, rng.choice(["sales", "Sales ", "crm", "new", "other"]), rng.choice([None, ".", "node-2", "NODE-3", "node-9"]),
             rng.choice([None, "salesdb", "CrmDb", "otherdb", "nodb"]), 1, None, None) for seq in range(150)]
    expected = {}
    for seq, name, server, database, *_ in rows:
        name, place = name.lower().rstrip(), ((server or ".").lower(), (database or "").lower())
        error = (51000 if database is None else 51001 if place[0] not in {s for s, _ in known} else
                 51003 if held.get(place, {name}) != {name} else 51000 if place not in known else None)
        if error is None:
            held.setdefault(place, set()).add(name)
        expected[seq] = error
    found = reg.validate_sources(requests(spark, rows), table(spark, "authorities", AUTH),
                                 table(spark, "server_catalog", CATALOG))
    assert {r.request_seq: r.error_number for r in found.collect()} == expected
