"""Net-change rules on a hand-built history, and the replay law on random ones."""

from hypothesis import given, settings, strategies as st

from netdelta.operators.netchange import live_keys, net_changes
from netdelta.sources.feed import valid_rows

from helpers import as_set, feed

# History of seven keys around a watermark of 10 (entity 1, one-column keys).
HISTORY = [
    (1, 1, None, 5, 0, "I"), (1, 1, None, 10, 0, "U"),
    (1, 2, None, 11, 0, "I"), (1, 2, None, 12, 0, "U"),
    (1, 3, None, 5, 0, "I"), (1, 3, None, 11, 0, "U"), (1, 3, None, 13, 0, "U"),
    (1, 4, None, 5, 0, "I"), (1, 4, None, 14, 0, "D"),
    (1, 5, None, 11, 0, "I"), (1, 5, None, 15, 0, "D"),
    (1, 6, None, 5, 0, "I"), (1, 6, None, 11, 0, "D"), (1, 6, None, 16, 0, "I"),
    (1, 7, None, 17, 0, "I", b"first"), (1, 7, None, 17, 1, "U", b"second"),
]


def test_rules_after_watermark(spark):
    got = as_set(net_changes(valid_rows(feed(spark, HISTORY)), since=10),
                 "key_1", "version", "operation", "context")
    assert got == {
        (2, 12, "I", None), (3, 13, "U", None), (4, 14, "D", None), (5, 15, "D", None),
        (6, 16, "U", None), (7, 17, "I", b"second"),
    }


def test_until_bound_and_exclusive_lower_bound(spark):
    got = as_set(net_changes(valid_rows(feed(spark, HISTORY)), since=10, until=13),
                 "key_1", "version", "operation")
    assert got == {(2, 12, "I"), (3, 13, "U"), (5, 11, "I"), (6, 11, "D")}


def test_invalid_and_repeated_rows(spark):
    rows = [(1, 1, None, 20, 0, " u "), (1, 1, None, 20, 0, "u"), (1, None, None, 21, 0, "U"),
            (1, 2, None, 22, 0, "X"), (1, 2, None, 23, 0, ""), (1, 3, "a", 24, 0, "d"),
            (1, 3, None, 25, 0, "I")]
    got = as_set(net_changes(valid_rows(feed(spark, rows)), since=0),
                 "key_1", "key_2", "version", "operation")
    assert got == {(1, None, 20, "U"), (3, "a", 24, "D"), (3, None, 25, "I")}


ops = st.sampled_from(["I", "U", "D"])
histories = st.lists(st.tuples(st.integers(1, 4), st.integers(1, 30), st.integers(0, 2), ops),
                     min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(histories, st.integers(0, 15), st.integers(15, 31))
def test_replay_law(spark, hist, v1, v2):
    """Keys live at v2 = keys live at v1, minus net deletes, plus net inserts and updates."""
    rows = {(1, k, None, v, s): op for k, v, s, op in hist}
    valid = valid_rows(feed(spark, [(*key, op) for key, op in rows.items()]))
    at_1 = as_set(live_keys(valid, at_version=v1), "key_1")
    at_2 = as_set(live_keys(valid, at_version=v2), "key_1")
    nc = net_changes(valid, since=v1, until=v2).collect()
    gone = {(r["key_1"],) for r in nc if r["operation"] == "D"}
    came = {(r["key_1"],) for r in nc if r["operation"] != "D"}
    assert at_2 == (at_1 - gone) | came


@settings(max_examples=10, deadline=None)
@given(histories, st.integers(0, 20), st.integers(0, 31))
def test_compaction_keeps_results_above_the_watermark(spark, hist, watermark, since):
    from netdelta.operators.compaction import compact_journal
    from netdelta.sources.feed import distinct_changes
    rows = {(1, k, None, v, s): op for k, v, s, op in hist}
    journal = distinct_changes(valid_rows(feed(spark, [(*key, op) for key, op in rows.items()])))
    marks = spark.createDataFrame([(1, watermark)], "entity_id long, watermark long")
    compacted = compact_journal(journal, marks, marks)
    since = max(since, watermark)
    cols = ("key_1", "version", "operation")
    assert as_set(net_changes(compacted, since=since), *cols) == as_set(net_changes(journal, since=since), *cols)
    assert as_set(live_keys(compacted, at_version=since), "key_1") == \
        as_set(live_keys(journal, at_version=since), "key_1")
