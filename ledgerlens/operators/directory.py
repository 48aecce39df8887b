"""Branch directory operators: latest line per key, report attributes, conflicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import ReportRules
from ..functions import matches_any
from ..functions.labels import normalize_sql
from ..sources.tables import ATTRIBUTES, DIRECTORY_COLUMNS

LOOKUP_COLUMNS = ("code",) + ATTRIBUTES


def latest_branches(directory: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One row per non-null ``branch_id`` (and ``scope``): the line with the largest ``row_no``.

    Written as ``max(struct(row_no, ...))`` rather than a window so Spark can
    combine partially before the shuffle; ``row_no`` is unique, so the winner
    is the whole later line, nulls included.
    """
    fields = [c for c in DIRECTORY_COLUMNS if c != "branch_id"]
    return (
        directory.where(F.col("branch_id").isNotNull())
        .groupBy(*scope, "branch_id")
        .agg(F.max(F.struct(*fields)).alias("line"))
        .select(*scope, "branch_id", *[F.col(f"line.{c}").alias(c) for c in fields])
    )


def fallback_code(code: Column, branch_id: Column, rules: ReportRules) -> Column:
    """Directory code, or the code prefix followed by the id when the code is null."""
    return F.coalesce(code, F.concat(F.lit(rules.code_prefix), branch_id.cast("string")))


def report_attributes(df: DataFrame, rules: ReportRules) -> DataFrame:
    """Fill the fallback code and ``missing_label`` for null attributes, in place."""
    out = df.withColumn("code", fallback_code(F.col("code"), F.col("branch_id"), rules))
    for c in ATTRIBUTES:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(rules.missing_label)))
    return out


def excluded_by(rules: ReportRules) -> Column:
    """``"code"`` or ``"region"`` when an exclusion rule drops the branch, else null."""
    return (
        F.when(matches_any("code", rules.excluded_codes), F.lit("code"))
        .when(matches_any("region", rules.excluded_regions), F.lit("region"))
    )


def is_excluded(rules: ReportRules) -> Column:
    return matches_any("code", rules.excluded_codes) | matches_any("region", rules.excluded_regions)


def branch_report_attributes(directory: DataFrame, rules: ReportRules) -> DataFrame:
    """Each directory branch as the report sees it, with the rule that drops it."""
    latest = latest_branches(directory).select("branch_id", *LOOKUP_COLUMNS)
    return report_attributes(latest, rules).withColumn("excluded_by", excluded_by(rules))


def disputed_attributes(df: DataFrame, keys: Sequence[str], *aggregates: Column, name: str = "disputed") -> DataFrame:
    """Per key the attributes whose values are not all equal, a null differing from any text, after ``aggregates``.

    The least and the greatest value tell that as well as a count of distinct
    values would, without multiplying the rows.
    """
    ends = [end(F.col(c)).alias(f"_{at}_{c}") for c in LOOKUP_COLUMNS for at, end in (("min", F.min), ("max", F.max), ("n", F.count))]
    found = df.groupBy(*keys).agg(*aggregates, *ends, F.count("*").alias("_n"))
    differs = [
        F.when((F.col(f"_min_{c}") != F.col(f"_max_{c}")) | (F.col(f"_n_{c}").between(1, F.col("_n") - 1)), F.lit(c)) for c in LOOKUP_COLUMNS
    ]
    kept = [c for c in found.columns if not c.startswith("_")]
    return found.select(*kept, F.array_compact(F.array(*differs)).alias(name))


def directory_key_conflicts(directory: DataFrame) -> DataFrame:
    """Keys listed more than once: line count, winning line and changed attributes."""
    lines = directory.where(F.col("branch_id").isNotNull())
    counts = F.count("*").alias("lines"), F.max("row_no").alias("winning_row_no")
    return disputed_attributes(lines, ["branch_id"], *counts, name="changed").where(F.col("lines") >= 2)


# Reference SQL (DuckDB) over the raw tables, used by the tests -------------------

LATEST_BRANCHES_SQL = """
SELECT branch_id, row_no, code, store, region, auditor, manager, supervisor, state
FROM (
  SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY row_no DESC) AS rn
  FROM branch_directory WHERE branch_id IS NOT NULL
) WHERE rn = 1
"""

BRANCH_REPORT_ATTRIBUTES_SQL = f"""
WITH latest AS ({LATEST_BRANCHES_SQL}),
rules AS (SELECT rule_kind, {normalize_sql('rule_value')} AS v FROM report_rules),
filled AS (
  SELECT branch_id,
    coalesce(code, (SELECT max(rule_value) FROM report_rules WHERE rule_kind = 'code_prefix') || CAST(branch_id AS VARCHAR)) AS code,
    coalesce(store, (SELECT max(rule_value) FROM report_rules WHERE rule_kind = 'missing_label')) AS store,
    coalesce(region, (SELECT max(rule_value) FROM report_rules WHERE rule_kind = 'missing_label')) AS region,
    coalesce(auditor, (SELECT max(rule_value) FROM report_rules WHERE rule_kind = 'missing_label')) AS auditor,
    coalesce(manager, (SELECT max(rule_value) FROM report_rules WHERE rule_kind = 'missing_label')) AS manager,
    coalesce(supervisor, (SELECT max(rule_value) FROM report_rules WHERE rule_kind = 'missing_label')) AS supervisor,
    coalesce(state, (SELECT max(rule_value) FROM report_rules WHERE rule_kind = 'missing_label')) AS state
  FROM latest
)
SELECT *,
  CASE WHEN {normalize_sql('code')} IN (SELECT v FROM rules WHERE rule_kind = 'excluded_code') THEN 'code'
       WHEN {normalize_sql('region')} IN (SELECT v FROM rules WHERE rule_kind = 'excluded_region') THEN 'region'
  END AS excluded_by
FROM filled
"""

DIRECTORY_KEY_CONFLICTS_SQL = """
WITH per_key AS (
  SELECT branch_id, count(*) AS lines, max(row_no) AS winning_row_no,
    count(DISTINCT coalesce(code, chr(0))) AS code_n, count(DISTINCT coalesce(store, chr(0))) AS store_n,
    count(DISTINCT coalesce(region, chr(0))) AS region_n, count(DISTINCT coalesce(auditor, chr(0))) AS auditor_n,
    count(DISTINCT coalesce(manager, chr(0))) AS manager_n, count(DISTINCT coalesce(supervisor, chr(0))) AS supervisor_n,
    count(DISTINCT coalesce(state, chr(0))) AS state_n
  FROM branch_directory WHERE branch_id IS NOT NULL GROUP BY branch_id HAVING count(*) >= 2
)
SELECT branch_id, lines, winning_row_no,
  list_filter([CASE WHEN code_n > 1 THEN 'code' END, CASE WHEN store_n > 1 THEN 'store' END,
               CASE WHEN region_n > 1 THEN 'region' END, CASE WHEN auditor_n > 1 THEN 'auditor' END,
               CASE WHEN manager_n > 1 THEN 'manager' END, CASE WHEN supervisor_n > 1 THEN 'supervisor' END,
               CASE WHEN state_n > 1 THEN 'state' END], lambda x: x IS NOT NULL) AS changed
FROM per_key
"""
