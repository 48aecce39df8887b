"""The report's sections, each derived from the report base (see ``facts``).

Revenue and expense are aligned with conditional sums in one aggregation
instead of summing each side and joining them: ``has_rev`` / ``has_exp`` keep
the presence rules of each section (left, inner or full alignment). ``scope``
names the further keys of a base that holds many reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import MONTH_NAMES
from ..functions import month_name, pct, total, variance
from ..functions.money import pct_sql, sum_sql
from .facts import FACTS_CTE_SQL
from .directory import LOOKUP_COLUMNS
from .ranking import group_positions

MEASURES = ("rev_actual", "rev_budget", "exp_actual", "exp_budget")


def side_measures(with_presence: bool = True) -> list:
    """The four measures (nulls skipped, 0 when empty) and the presence flags."""
    rev = F.col("is_revenue")
    aggs = [
        total(F.when(rev, F.col("actual"))).alias("rev_actual"),
        total(F.when(rev, F.col("budget"))).alias("rev_budget"),
        total(F.when(~rev, F.col("actual"))).alias("exp_actual"),
        total(F.when(~rev, F.col("budget"))).alias("exp_budget"),
    ]
    if with_presence:
        aggs += [F.bool_or(rev).alias("has_rev"), F.bool_or(~rev).alias("has_exp")]
    return aggs


def comparable(base: DataFrame) -> DataFrame:
    return base.where(F.col("is_comparable"))


def branch_summary(base: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per year and branch with comparable revenue rows: measures, ratio, variances."""
    return (
        comparable(base)
        .groupBy(*scope, "year", "branch_id", *LOOKUP_COLUMNS)
        .agg(*side_measures())
        .where(F.col("has_rev"))
        .select(
            *scope,
            "year",
            "branch_id",
            *LOOKUP_COLUMNS,
            *MEASURES,
            pct("exp_actual", "rev_actual").alias("exp_ratio"),
            variance("rev_actual", "rev_budget").alias("rev_var"),
            variance("exp_actual", "exp_budget").alias("exp_var"),
        )
    )


def branch_ranking(base: DataFrame) -> DataFrame:
    """Branches of each year by comparable revenue, descending; ties by id."""
    ranked = group_positions(
        branch_summary(base).select("year", "branch_id", "rev_actual"),
        ["year"],
        [F.col("rev_actual").desc(), F.col("branch_id").asc()],
    )
    return ranked.select("year", "branch_id", "rev_actual", "position")


def month_summary(base: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Whole year by month, months having both sides: measures, name, ratio."""
    return (
        base.where(F.col("month").isNotNull())
        .groupBy(*scope, "year", "month")
        .agg(*side_measures())
        .where(F.col("has_rev") & F.col("has_exp"))
        .select(
            *scope,
            "year",
            "month",
            month_name("month").alias("month_name"),
            *MEASURES,
            pct("exp_actual", "rev_actual").alias("exp_ratio"),
        )
    )


def branch_month_summary(base: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Whole year by branch and month, either side present: the four measures."""
    return (
        base.where(F.col("branch_id").isNotNull() & F.col("month").isNotNull())
        .groupBy(*scope, "year", "branch_id", "month")
        .agg(*side_measures(with_presence=False))
    )


def attribute_summary(base: DataFrame, attribute: str, scope: Sequence[str] = ()) -> DataFrame:
    """Comparable months by one branch attribute, keys having both sides."""
    return (
        comparable(base)
        .groupBy(*scope, "year", attribute)
        .agg(*side_measures())
        .where(F.col("has_rev") & F.col("has_exp"))
        .select(*scope, "year", attribute, *MEASURES, pct("exp_actual", "rev_actual").alias("exp_ratio"))
    )


def region_summary(base: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return attribute_summary(base, "region", scope)


def auditor_summary(base: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return attribute_summary(base, "auditor", scope)


def supervisor_summary(base: DataFrame) -> DataFrame:
    return attribute_summary(base, "supervisor")


def state_summary(base: DataFrame) -> DataFrame:
    return attribute_summary(base, "state")


def manager_summary(base: DataFrame) -> DataFrame:
    """Comparable months by manager, managers with revenue: measures, branches, ratios."""
    rev = F.col("is_revenue")
    return (
        comparable(base)
        .groupBy("year", "manager")
        .agg(*side_measures(), F.count_distinct(F.when(rev, F.col("branch_id"))).alias("branches"))
        .where(F.col("has_rev"))
        .select(
            "year",
            "manager",
            "branches",
            *MEASURES,
            pct("exp_actual", "rev_actual").alias("exp_ratio"),
            variance("rev_actual", "rev_budget").alias("rev_var"),
            variance("exp_actual", "exp_budget").alias("exp_var"),
        )
    )


def comparable_expense(base: DataFrame) -> DataFrame:
    return comparable(base).where(~F.col("is_revenue") & F.col("account_group").isNotNull())


def account_group_summary(base: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Comparable expense by raw group, ranked by realised spend."""
    groups = (
        comparable_expense(base)
        .groupBy(*scope, "year", "account_group")
        .agg(total("actual").alias("exp_actual"), total("budget").alias("exp_budget"))
        .withColumn("exp_var", variance("exp_actual", "exp_budget"))
    )
    # A year holds one row per account-group label: bounded by the chart of
    # accounts, not by ledger size, so a per-year window is the cheap exact way.
    order = Window.partitionBy(*scope, "year").orderBy(F.col("exp_actual").desc(), F.col("account_group").asc())
    ranked = groups.withColumn("position", F.row_number().over(order))
    return ranked.select(*scope, "year", "account_group", "exp_actual", "exp_budget", "exp_var", "position")


def branch_account_group_summary(base: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Comparable expense by branch and raw group, branches without revenue included."""
    return (
        comparable_expense(base)
        .where(F.col("branch_id").isNotNull())
        .groupBy(*scope, "year", "branch_id", "account_group")
        .agg(total("actual").alias("exp_actual"), total("budget").alias("exp_budget"))
    )


# Reference SQL (DuckDB) over the raw tables, used by the tests -------------------

MEASURES_SQL = f"""
  {sum_sql('CASE WHEN is_revenue THEN actual END')} AS rev_actual,
  {sum_sql('CASE WHEN is_revenue THEN budget END')} AS rev_budget,
  {sum_sql('CASE WHEN NOT is_revenue THEN actual END')} AS exp_actual,
  {sum_sql('CASE WHEN NOT is_revenue THEN budget END')} AS exp_budget,
  bool_or(is_revenue) AS has_rev, bool_or(NOT is_revenue) AS has_exp"""

def month_name_sql(col: str) -> str:
    """SQL twin of :func:`month_name`."""
    names = ", ".join(f"'{n}'" for n in MONTH_NAMES)
    return f"CASE WHEN {col} BETWEEN 1 AND 12 THEN [{names}][{col}] END"


MONTH_NAME_SQL = month_name_sql("month")

BRANCH_SUMMARY_SQL = FACTS_CTE_SQL + f"""
, agg AS (
  SELECT year, branch_id, code, store, region, auditor, manager, supervisor, state, {MEASURES_SQL}
  FROM facts WHERE is_comparable
  GROUP BY year, branch_id, code, store, region, auditor, manager, supervisor, state
)
SELECT year, branch_id, code, store, region, auditor, manager, supervisor, state,
  rev_actual, rev_budget, exp_actual, exp_budget,
  {pct_sql('exp_actual', 'rev_actual')} AS exp_ratio,
  {pct_sql('rev_actual - rev_budget', 'rev_budget')} AS rev_var,
  {pct_sql('exp_actual - exp_budget', 'exp_budget')} AS exp_var
FROM agg WHERE has_rev
"""

BRANCH_RANKING_SQL = f"""
SELECT year, branch_id, rev_actual,
  row_number() OVER (PARTITION BY year ORDER BY rev_actual DESC, branch_id) AS position
FROM ({BRANCH_SUMMARY_SQL})
"""

MONTH_SUMMARY_SQL = FACTS_CTE_SQL + f"""
, agg AS (SELECT year, month, {MEASURES_SQL} FROM facts WHERE month IS NOT NULL GROUP BY year, month)
SELECT year, month, {MONTH_NAME_SQL} AS month_name, rev_actual, rev_budget, exp_actual, exp_budget,
  {pct_sql('exp_actual', 'rev_actual')} AS exp_ratio
FROM agg WHERE has_rev AND has_exp
"""

BRANCH_MONTH_SUMMARY_SQL = FACTS_CTE_SQL + f"""
, agg AS (
  SELECT year, branch_id, month, {MEASURES_SQL} FROM facts
  WHERE branch_id IS NOT NULL AND month IS NOT NULL GROUP BY year, branch_id, month
)
SELECT year, branch_id, month, rev_actual, rev_budget, exp_actual, exp_budget FROM agg
"""


def attribute_summary_sql(attribute: str) -> str:
    return FACTS_CTE_SQL + f"""
, agg AS (SELECT year, {attribute}, {MEASURES_SQL} FROM facts WHERE is_comparable GROUP BY year, {attribute})
SELECT year, {attribute}, rev_actual, rev_budget, exp_actual, exp_budget,
  {pct_sql('exp_actual', 'rev_actual')} AS exp_ratio
FROM agg WHERE has_rev AND has_exp
"""


REGION_SUMMARY_SQL = attribute_summary_sql("region")
AUDITOR_SUMMARY_SQL = attribute_summary_sql("auditor")
SUPERVISOR_SUMMARY_SQL = attribute_summary_sql("supervisor")
STATE_SUMMARY_SQL = attribute_summary_sql("state")

MANAGER_SUMMARY_SQL = FACTS_CTE_SQL + f"""
, agg AS (
  SELECT year, manager, {MEASURES_SQL},
    count(DISTINCT CASE WHEN is_revenue THEN branch_id END) AS branches
  FROM facts WHERE is_comparable GROUP BY year, manager
)
SELECT year, manager, branches, rev_actual, rev_budget, exp_actual, exp_budget,
  {pct_sql('exp_actual', 'rev_actual')} AS exp_ratio,
  {pct_sql('rev_actual - rev_budget', 'rev_budget')} AS rev_var,
  {pct_sql('exp_actual - exp_budget', 'exp_budget')} AS exp_var
FROM agg WHERE has_rev
"""

ACCOUNT_GROUP_SUMMARY_SQL = FACTS_CTE_SQL + f"""
, agg AS (
  SELECT year, account_group, {sum_sql('actual')} AS exp_actual, {sum_sql('budget')} AS exp_budget
  FROM facts WHERE is_comparable AND NOT is_revenue AND account_group IS NOT NULL
  GROUP BY year, account_group
)
SELECT year, account_group, exp_actual, exp_budget,
  {pct_sql('exp_actual - exp_budget', 'exp_budget')} AS exp_var,
  row_number() OVER (PARTITION BY year ORDER BY exp_actual DESC, account_group) AS position
FROM agg
"""

BRANCH_ACCOUNT_GROUP_SUMMARY_SQL = FACTS_CTE_SQL + f"""
SELECT year, branch_id, account_group, {sum_sql('actual')} AS exp_actual, {sum_sql('budget')} AS exp_budget
FROM facts
WHERE is_comparable AND NOT is_revenue AND account_group IS NOT NULL AND branch_id IS NOT NULL
GROUP BY year, branch_id, account_group
"""


def region_month_summary(base: DataFrame) -> DataFrame:
    """Whole year by region and month (comparable or not), for regional seasonality."""
    return (
        base.where(F.col("month").isNotNull())
        .groupBy("year", "region", "month")
        .agg(*side_measures(with_presence=False))
        .withColumn("exp_ratio", pct("exp_actual", "rev_actual"))
    )


def branch_group_variance(base: DataFrame) -> DataFrame:
    """Comparable expense per branch and raw group with its overspend and variance,
    to see which cost line drives a branch over budget."""
    return (
        branch_account_group_summary(base)
        .withColumn("overspend", F.col("exp_actual") - F.col("exp_budget"))
        .withColumn("exp_var", variance("exp_actual", "exp_budget"))
    )


REGION_MONTH_SUMMARY_SQL = FACTS_CTE_SQL + f"""
, agg AS (SELECT year, region, month, {MEASURES_SQL} FROM facts WHERE month IS NOT NULL GROUP BY year, region, month)
SELECT year, region, month, rev_actual, rev_budget, exp_actual, exp_budget,
  {pct_sql('exp_actual', 'rev_actual')} AS exp_ratio
FROM agg
"""

BRANCH_GROUP_VARIANCE_SQL = f"""
SELECT *, exp_actual - exp_budget AS overspend, {pct_sql('exp_actual - exp_budget', 'exp_budget')} AS exp_var
FROM ({BRANCH_ACCOUNT_GROUP_SUMMARY_SQL})
"""
