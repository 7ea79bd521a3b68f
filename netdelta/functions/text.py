"""Delimited text: split into distinct parts, fill numbered templates.

Everything is a built-in array expression (``split``, ``transform``,
``filter``, ``aggregate``), evaluated per row inside the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACEHOLDER_PATTERN = r"\{([0-9]+)\}"


def _split_tokens(text: Column, delimiter: str) -> Column:
    """Tokens of ``text``: trimmed when a delimiter occurs, trailing empty dropped."""
    parts = F.transform(F.split(text, re.escape(delimiter), -1), lambda x: F.trim(x))
    n = F.size(parts)
    without_trailing = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, n - 1)) \
        .otherwise(parts)
    tokens = F.when(F.locate(delimiter, text) > 0, without_trailing).otherwise(F.array(text))
    blank = text.isNull() | (F.trim(text) == "")
    return F.when(blank, F.array().cast("array<string>")).otherwise(tokens)


def distinct_parts(text: Column, delimiter: str) -> Column:
    """Tokens without case-insensitive repeats, first spelling kept, in order."""
    tokens = _split_tokens(text, delimiter)
    lowered = F.transform(tokens, lambda x: F.lower(x))
    return F.filter(tokens, lambda x, i: F.array_position(lowered, F.lower(x)) == i + 1)


def index_label(index: Column) -> Column:
    """Two-letter label of a 1-based index: 1 -> AA, 25 -> AY, 26 -> B@, 27 -> BA."""
    return F.concat(F.call_function("char", F.lit(65) + F.floor(index / 26)),
                    F.call_function("char", F.lit(64) + F.pmod(index, F.lit(26))))


def split_distinct(df: DataFrame, column: str, delimiter: str, id_cols: list[str]) -> DataFrame:
    """One row per kept token: ``id_cols, index, part, alpha``."""
    exploded = df.select(*id_cols, F.posexplode(distinct_parts(F.col(column), delimiter))
                         .alias("_pos", "part"))
    index = (F.col("_pos") + 1).cast("int")
    return exploded.select(*id_cols, index.alias("index"), "part",
                           index_label(index).alias("alpha"))


def arguments(args: Column) -> Column:
    """Positional, trimmed arguments of a comma-separated list.

    A blank rest after the last comma is no argument, so null, empty and blank lists have none.
    """
    parts = F.transform(F.split(args, ",", -1), lambda x: F.trim(x))
    given = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return F.when(args.isNull(), F.array().cast("array<string>")).otherwise(given)


def format_template(template: Column, args: Column) -> Column:
    """Replace ``{0}``, ``{1}``, ... in turn; later placeholders inside arguments
    are replaced again, placeholders without an argument stay."""
    indexed = F.transform(arguments(args), lambda a, i: F.struct(i.alias("i"), a.alias("a")))
    return F.aggregate(indexed, template, lambda acc, x: F.replace(
        acc, F.concat(F.lit("{"), x["i"].cast("string"), F.lit("}")), x["a"]))


def placeholder_numbers(template: Column) -> Column:
    """Distinct placeholder numbers of a template, as longs."""
    found = F.regexp_extract_all(template, F.lit(PLACEHOLDER_PATTERN), 1)
    return F.array_distinct(F.transform(found, lambda s: s.try_cast("decimal(38,0)")))


def placeholder_coverage(templates: DataFrame) -> DataFrame:
    nums = placeholder_numbers(F.col("template"))
    argc = F.size(arguments(F.col("args")))
    t = templates.select("template_id", nums.alias("_nums"), argc.alias("arguments"))
    missing = F.size(F.filter("_nums", lambda n: n.isNull() | (n >= F.col("arguments"))))
    positions = F.when(F.col("arguments") > 0,
                       F.sequence(F.lit(0), F.col("arguments") - 1)).otherwise(F.array().cast("array<int>"))
    unused = F.size(F.filter(positions, lambda p: ~F.coalesce(
        F.array_contains("_nums", p.cast("decimal(38,0)")), F.lit(False))))
    return (t.select("template_id", F.size("_nums").cast("int").alias("placeholders"),
                     F.col("arguments").cast("int"), missing.cast("int").alias("missing"),
                     unused.cast("int").alias("unused"))
            .filter((F.col("missing") > 0) | (F.col("unused") > 0)))
