"""Splitting delimited text and filling templates."""

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from netdelta.functions.text import format_template, placeholder_coverage, split_distinct


def parts(spark, value):
    df = spark.createDataFrame([(1, value)], "template_id long, args string")
    rows = split_distinct(df, "args", ",", ["template_id"]).orderBy("index").collect()
    return [(r["index"], r["part"], r["alpha"]) for r in rows]


@pytest.mark.parametrize("value, expected", [
    ("a, b ,A,c", [(1, "a", "AA"), (2, "b", "AB"), (3, "c", "AC")]),
    ("a,,b,", [(1, "a", "AA"), (2, "", "AB"), (3, "b", "AC")]),
    (" a ", [(1, " a ", "AA")]),
    ("", []),
    ("   ", []),
    (None, []),
    ("x,, ,y", [(1, "x", "AA"), (2, "", "AB"), (3, "y", "AC")]),
    ("Ärger,ärger,ÄRGER", [(1, "Ärger", "AA")]),
])
def test_split_distinct(spark, value, expected):
    assert parts(spark, value) == expected


def test_labels_past_the_alphabet(spark):
    got = parts(spark, ",".join(f"t{i}" for i in range(1, 30)))
    assert [g[2] for g in got[23:28]] == ["AX", "AY", "B@", "BA", "BB"]


def test_delimiter_is_literal(spark):
    df = spark.createDataFrame([(1, "a|b|a")], "template_id long, args string")
    rows = split_distinct(df, "args", "|", ["template_id"]).collect()
    assert [r["part"] for r in rows] == ["a", "b"]


@pytest.mark.parametrize("template, args, expected", [
    ("{0}.{1}.{2}", "x,y", "x.y.{2}"),
    ("{0}.{1}.{2}", "x,x,y", "x.x.y"),
    ("{0}.{1}.{2}", "x,,y", "x..y"),
    ("{0}.{1}.{2}", "x,", "x.{1}.{2}"),
    ("{0}", "", "{0}"),
    ("{0}", "  ", "{0}"),
    ("{0}", "{1},z", "z"),
    ("{0}-{0}", " a ", "a-a"),
    ("no placeholders", None, "no placeholders"),
    ("{1}{0}", "", "{1}{0}"),
])
def test_format_template(spark, template, args, expected):
    df = spark.createDataFrame([(template, args)], "template string, args string")
    assert df.select(format_template(F.col("template"), F.col("args"))).first()[0] == expected


def test_placeholder_coverage(spark):
    df = spark.createDataFrame(
        [(1, "{0}.{1}", "a,b"), (2, "{0}.{2}", "a,b"), (3, "{0}", "a,b,c"), (4, "x", None)],
        "template_id long, template string, args string")
    got = {r["template_id"]: (r["placeholders"], r["arguments"], r["missing"], r["unused"])
           for r in placeholder_coverage(df).collect()}
    assert got == {2: (2, 2, 1, 1), 3: (1, 3, 0, 2)}


def _split_rule(value):
    """The splitting rules in plain Python, for comparison."""
    if value is None or value.strip(" ") == "":
        return []
    if "," not in value:
        tokens = [value]
    else:
        tokens = [t.strip(" ") for t in value.split(",")]
        if tokens[-1] == "":
            tokens = tokens[:-1]
    kept, seen = [], set()
    for t in tokens:
        if t.lower() not in seen:
            seen.add(t.lower())
            kept.append(t)
    return [(i, t, chr(65 + i // 26) + chr(64 + i % 26)) for i, t in enumerate(kept, 1)]


def _format_rule(template, args):
    values = [] if args is None else [a.strip(" ") for a in args.split(",")]
    values = values[:-1] if values and not values[-1] else values
    for i, a in enumerate(values):
        template = template.replace("{" + str(i) + "}", a)
    return template


pieces = st.sampled_from(["a", "A", "b", " b", "c ", "", " ", "x y", "Ä", "ä", "{0}", "{1}", "{2}"])
lists = st.one_of(st.none(), st.lists(pieces, min_size=0, max_size=8).map(",".join),
                  pieces.map(lambda p: p))


@settings(max_examples=30, deadline=None)
@given(st.lists(lists, min_size=1, max_size=8))
def test_split_matches_rules(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "template_id long, args string")
    got = {}
    for r in split_distinct(df, "args", ",", ["template_id"]).collect():
        got.setdefault(r["template_id"], []).append((r["index"], r["part"], r["alpha"]))
    want = {i: _split_rule(v) for i, v in enumerate(values) if _split_rule(v)}
    assert {k: sorted(v) for k, v in got.items()} == want


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.lists(pieces, max_size=5).map("-".join), lists), min_size=1, max_size=8))
def test_format_matches_rules(spark, rows):
    df = spark.createDataFrame(rows, "template string, args string")
    got = [r[0] for r in df.select(format_template(F.col("template"), F.col("args"))).collect()]
    assert got == [_format_rule(t, a) for t, a in rows]
