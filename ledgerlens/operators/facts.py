"""From ledger rows to the report's working rows.

Two grains are offered:

* per entry (:func:`enrich_ledger`, :func:`ledger_facts`) for outputs that list
  entries, and
* the *report base* (:func:`report_base`), the ledger reduced once to one row
  per ``(year, month, branch_id, raw account_group)`` with sums, counts and a
  positive-actual flag. Branch attributes, exclusions, classification and
  comparability depend only on those keys, so they are applied after the
  reduction and every report section is derived from it. Its size is bounded
  by months × branches × groups however long the ledger grows, and the partial
  aggregation absorbs hot branches before the shuffle.

Many reports can be made at once: ``scope`` names further key columns of the
ledger and the directory, such as the upload folder. Each of their values is a
report of its own, with its own branches and comparable months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import ReportRules
from ..functions import matches_any
from ..functions.labels import normalize_sql
from .directory import LATEST_BRANCHES_SQL, LOOKUP_COLUMNS, is_excluded, latest_branches, report_attributes

LEDGER_KEYS = ("year", "month", "branch_id", "account_group")


def attach_branches(df: DataFrame, directory: DataFrame, rules: ReportRules, scope: Sequence[str] = ()) -> DataFrame:
    """Left-join the latest directory line on ``branch_id`` and fill report attributes.

    The directory side is reduced to one row per key first, so a repeated key
    never multiplies rows. The planner (and AQE at run time) broadcasts it when
    its measured size is under the broadcast threshold and falls back to a
    shuffled join, with skew splitting for hot branches, when it is not.
    """
    latest = latest_branches(directory, scope).select(*scope, "branch_id", *LOOKUP_COLUMNS)
    return report_attributes(df.join(latest, [*scope, "branch_id"], "left"), rules)


def enrich_ledger(ledger: DataFrame, directory: DataFrame, rules: ReportRules) -> DataFrame:
    """Every ledger row exactly once, with the seven branch attributes."""
    out = attach_branches(ledger, directory, rules)
    return out.select(
        "source_file", "sheet_row", *LEDGER_KEYS, "actual", "budget", *LOOKUP_COLUMNS
    )


def year_filter(rules: ReportRules) -> Column:
    """Rows of the reported years: every non-null year, or the selected one."""
    if rules.year is None:
        return F.col("year").isNotNull()
    return F.col("year") == F.lit(int(rules.year))


def is_revenue(rules: ReportRules) -> Column:
    """Revenue when the normalised group equals a revenue group; null groups are expense."""
    return matches_any("account_group", rules.revenue_groups)


def mark_comparable(df: DataFrame, positive: Column, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``is_comparable``: the row's (year, month) holds a revenue row with ``positive``.

    For one report the month set is bounded by the ledger's time span (years ×
    months), so it is broadcast; the join keeps the big side unshuffled. For
    many reports the planner chooses by size.
    """
    months = comparable_months_of(df, positive, scope).withColumn("is_comparable", F.lit(True))
    return df.join(months if scope else F.broadcast(months), [*scope, "year", "month"], "left").withColumn(
        "is_comparable", F.coalesce(F.col("is_comparable"), F.lit(False))
    )


def comparable_months_of(df: DataFrame, positive: Column, scope: Sequence[str] = ()) -> DataFrame:
    return (
        df.where(F.col("is_revenue") & positive & F.col("month").isNotNull())
        .select(*scope, "year", "month")
        .distinct()
    )


def ledger_facts(ledger: DataFrame, directory: DataFrame, rules: ReportRules, *more: str) -> DataFrame:
    """Entries of the reported years, exclusions applied, marked revenue and comparable; ``more`` columns stay."""
    kept = (
        attach_branches(ledger.where(year_filter(rules)), directory, rules)
        .where(~is_excluded(rules))
        .withColumn("is_revenue", is_revenue(rules))
    )
    facts = mark_comparable(kept, F.coalesce(F.col("actual") > 0, F.lit(False)))
    return facts.select(
        *LEDGER_KEYS, "actual", "budget", *LOOKUP_COLUMNS, "is_revenue", "is_comparable", *more
    )


def entry_totals(ledger: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """The ledger reduced to one row per (year, month, branch_id, raw group), null keys kept.

    ``entries`` counts rows, ``actual_entries`` non-null actuals; ``has_positive``
    records whether any single row had ``actual > 0``, which a summed amount
    cannot tell.
    """
    return ledger.groupBy(*scope, *LEDGER_KEYS).agg(
        F.sum("actual").alias("actual"),
        F.sum("budget").alias("budget"),
        F.count("actual").alias("actual_entries"),
        F.count(F.lit(1)).alias("entries"),
        F.coalesce(F.bool_or(F.col("actual") > 0), F.lit(False)).alias("has_positive"),
    )


def report_base(ledger: DataFrame, directory: DataFrame, rules: ReportRules, scope: Sequence[str] = ()) -> DataFrame:
    """Reduced, enriched, filtered and classified ledger; the source of every section."""
    return base_from_totals(entry_totals(ledger.where(year_filter(rules)), scope), directory, rules, scope)


def kept_totals(totals: DataFrame, directory: DataFrame, rules: ReportRules, scope: Sequence[str] = ()) -> DataFrame:
    """:func:`entry_totals` output of the reported years, exclusions applied, marked revenue or expense."""
    return (
        attach_branches(totals.where(year_filter(rules)), directory, rules, scope)
        .where(~is_excluded(rules))
        .withColumn("is_revenue", is_revenue(rules))
    )


def base_from_totals(totals: DataFrame, directory: DataFrame, rules: ReportRules, scope: Sequence[str] = ()) -> DataFrame:
    """The report base from :func:`entry_totals` output (batch or streaming state)."""
    return mark_comparable(kept_totals(totals, directory, rules, scope), F.col("has_positive"), scope)


def comparable_months(base: DataFrame) -> DataFrame:
    """(year, month) pairs with a positive revenue entry after exclusions."""
    return comparable_months_of(base, F.col("has_positive"))


# Reference SQL (DuckDB) over the raw tables, used by the tests -------------------
# Row-level joins throughout: no pre-aggregation, so it checks the reduced plan above.


def _rule_value(kind: str) -> str:
    return f"(SELECT max(rule_value) FROM report_rules WHERE rule_kind = '{kind}')"


def in_rules_sql(expr: str, kind: str) -> str:
    return f"coalesce({normalize_sql(expr)} IN (SELECT {normalize_sql('rule_value')} FROM report_rules WHERE rule_kind = '{kind}'), false)"


ENRICHED_SQL = f"""
SELECT l.source_file, l.sheet_row, l.year, l.month, l.branch_id, l.account_group, l.actual, l.budget, l.loaded_at,
  coalesce(b.code, {_rule_value('code_prefix')} || CAST(l.branch_id AS VARCHAR)) AS code,
  coalesce(b.store, {_rule_value('missing_label')}) AS store,
  coalesce(b.region, {_rule_value('missing_label')}) AS region,
  coalesce(b.auditor, {_rule_value('missing_label')}) AS auditor,
  coalesce(b.manager, {_rule_value('missing_label')}) AS manager,
  coalesce(b.supervisor, {_rule_value('missing_label')}) AS supervisor,
  coalesce(b.state, {_rule_value('missing_label')}) AS state
FROM ledger_entries l
LEFT JOIN ({LATEST_BRANCHES_SQL}) b ON l.branch_id = b.branch_id
"""

FACTS_CTE_SQL = f"""
WITH enriched AS ({ENRICHED_SQL}),
kept AS (
  SELECT *, {in_rules_sql('account_group', 'revenue_group')} AS is_revenue
  FROM enriched
  WHERE year IS NOT NULL
    AND NOT {in_rules_sql('code', 'excluded_code')}
    AND NOT {in_rules_sql('region', 'excluded_region')}
),
cmonths AS (
  SELECT DISTINCT year, month FROM kept WHERE is_revenue AND actual > 0 AND month IS NOT NULL
),
facts AS (
  SELECT k.*, (c.year IS NOT NULL) AS is_comparable
  FROM kept k LEFT JOIN cmonths c ON k.year = c.year AND k.month = c.month
)
"""

ENRICH_LEDGER_SQL = ENRICHED_SQL

LEDGER_FACTS_SQL = FACTS_CTE_SQL + """
SELECT year, month, branch_id, account_group, actual, budget, code, store, region, auditor,
       manager, supervisor, state, is_revenue, is_comparable
FROM facts
"""

COMPARABLE_MONTHS_SQL = FACTS_CTE_SQL + "SELECT year, month FROM cmonths"
