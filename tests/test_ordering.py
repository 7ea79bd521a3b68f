"""The bucketed ordering helpers against brute force, with tiny buckets so edges matter."""

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from netdelta.operators.ordering import (assign_ranges, max_before, previous_row, row_numbers,
                                         top_k_per_group)

rows_strategy = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 40), st.integers(0, 99)),
                         min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1]))


@settings(max_examples=12, deadline=None)
@given(rows_strategy, st.integers(1, 7))
def test_previous_row(spark, rows, width):
    df = spark.createDataFrame(rows, "g long, o long, v long").withColumn(
        "_b", F.floor(F.col("o") / width))
    got = {(r["g"], r["o"]): r["prev_v"] for r in previous_row(df, ["g"], ["o"], ["v"], "_b").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((o, v) for gg, o, v in rows if gg == g)
        for i, (o, _) in enumerate(ordered):
            want[(g, o)] = ordered[i - 1][1] if i else None
    assert got == want


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 30), st.integers(0, 99)), min_size=1,
                max_size=60), st.integers(1, 7))
def test_max_before(spark, rows, width):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id long, g long, o long, v long")
    got = {r["id"]: r["m"] for r in
           max_before(df, ["g"], "o", "v", F.floor(F.col("o") / width), "m").collect()}
    want = {}
    for i, (g, o, _) in enumerate(rows):
        earlier = [v for gg, oo, v in rows if gg == g and oo < o]
        want[i] = max(earlier) if earlier else None
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 50), st.integers(0, 5)), min_size=1,
                max_size=80, unique_by=lambda r: (r[0], r[1])), st.integers(1, 4))
def test_top_k(spark, rows, k):
    df = spark.createDataFrame(rows, "g long, key long, n long")
    got = {(r["g"], r["rank"]): r["key"] for r in
           top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("key").asc()], k, ["key"], buckets=3)
           .collect()}
    want = {}
    for g in {r[0] for r in rows}:
        ordered = sorted(((-n, key) for gg, key, n in rows if gg == g))[:k]
        for rank, (_, key) in enumerate(ordered, 1):
            want[(g, rank)] = key
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(0, 60), min_size=1, max_size=40),
       st.lists(st.integers(1, 15), min_size=1, max_size=6), st.integers(1, 9))
def test_assign_ranges(spark, values, widths, slice_width):
    bounds, lo = [], 0
    for i, w in enumerate(widths):
        bounds.append((1, i, lo, lo + w))
        lo += w
    ranges = spark.createDataFrame(bounds, "g long, r long, lo long, hi long")
    rows = spark.createDataFrame([(1, i, v) for i, v in enumerate(values)], "g long, id long, v long")
    got = {(r["id"], r["r"]) for r in assign_ranges(rows, ranges, ["g"], "v", "lo", "hi", slice_width)
           .collect()}
    want = {(i, r) for i, v in enumerate(values) for _, r, a, b in bounds if a < v <= b}
    assert got == want


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(-1000, 1000), min_size=1, max_size=50, unique=True))
def test_row_numbers(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = {r["v"]: r["n"] for r in row_numbers(df, ["v"], "n").collect()}
    assert got == {v: i for i, v in enumerate(sorted(values), 1)}
