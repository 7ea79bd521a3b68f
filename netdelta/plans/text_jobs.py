"""Jobs over statement templates: splitting argument lists and filling templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netdelta.functions import text
from netdelta.sources.tables import TableFolder


def split_distinct(spark: SparkSession, root: str, delimiter: str = ",") -> DataFrame:
    templates = TableFolder(spark, root).statement_templates
    return text.split_distinct(templates, "args", delimiter, ["template_id"])


def format_template(spark: SparkSession, root: str) -> DataFrame:
    templates = TableFolder(spark, root).statement_templates
    return templates.select("template_id",
                            text.format_template(F.col("template"), F.col("args")).alias("text"))


def placeholder_coverage(spark: SparkSession, root: str) -> DataFrame:
    return text.placeholder_coverage(TableFolder(spark, root).statement_templates)


ARGUMENTS_SQL = """CASE WHEN args IS NULL THEN []
  WHEN trim(string_split(args, ',')[-1]) = '' THEN list_transform(string_split(args, ',')[:-2], lambda x: trim(x))
  ELSE list_transform(string_split(args, ','), lambda x: trim(x)) END"""

SPLIT_DISTINCT_SQL = """
WITH t AS (
  SELECT template_id, args,
         CASE WHEN position(',' IN args) > 0
              THEN list_transform(string_split(args, ','), lambda x: trim(x)) ELSE [args] END AS p
  FROM statement_templates WHERE args IS NOT NULL AND trim(args) <> ''
),
t2 AS (SELECT template_id,
              CASE WHEN position(',' IN args) > 0 AND p[len(p)] = '' THEN p[1:len(p) - 1] ELSE p END AS p
       FROM t),
u AS (SELECT template_id, unnest(p) AS part, unnest(generate_series(1, len(p))) AS pos FROM t2),
k AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY template_id, lower(part) ORDER BY pos) = 1),
r AS (SELECT template_id, CAST(row_number() OVER (PARTITION BY template_id ORDER BY pos) AS INTEGER) AS idx,
             part FROM k)
SELECT template_id, idx AS "index", part, chr(65 + idx // 26) || chr(64 + idx % 26) AS alpha FROM r"""

FORMAT_TEMPLATE_SQL = f"""
SELECT template_id,
       list_reduce(list_zip({ARGUMENTS_SQL}, range(0, len({ARGUMENTS_SQL}))),
                   lambda acc, x: replace(acc, '{{' || CAST(x[2] AS VARCHAR) || '}}', x[1]), template) AS text
FROM statement_templates"""

PLACEHOLDER_COVERAGE_SQL = f"""
WITH t AS (
  SELECT template_id,
         list_distinct(list_transform(regexp_extract_all(template, '\\{{([0-9]+)\\}}', 1),
                                      lambda s: TRY_CAST(s AS DECIMAL(38, 0)))) AS nums,
         len({ARGUMENTS_SQL}) AS arguments
  FROM statement_templates
),
c AS (
  SELECT template_id, CAST(len(nums) AS INTEGER) AS placeholders, CAST(arguments AS INTEGER) AS arguments,
         CAST(len(list_filter(nums, lambda n: n IS NULL OR n >= arguments)) AS INTEGER) AS missing,
         CAST(len(list_filter(range(0, arguments), lambda p: NOT list_contains(nums, CAST(p AS DECIMAL(38, 0)))))
              AS INTEGER) AS unused
  FROM t
)
SELECT * FROM c WHERE missing > 0 OR unused > 0"""
