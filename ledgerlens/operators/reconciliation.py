"""Where totals do not add up: entries that sections leave out, and amounts booked more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import normalize_label, total
from ..functions.labels import normalize_sql
from ..functions.money import WIDE
from .facts import FACTS_CTE_SQL
from .summaries import (
    ACCOUNT_GROUP_SUMMARY_SQL,
    AUDITOR_SUMMARY_SQL,
    BRANCH_ACCOUNT_GROUP_SUMMARY_SQL,
    BRANCH_MONTH_SUMMARY_SQL,
    BRANCH_SUMMARY_SQL,
    MEASURES,
    MONTH_SUMMARY_SQL,
    REGION_SUMMARY_SQL,
    side_measures,
)

#: The headline totals, to which the sections are compared.
TOTALS = "comparable_totals"


def _has(column: str) -> Column:
    return F.col(column).isNotNull()


def _both() -> Column:
    return F.col("has_rev") & F.col("has_exp")


#: For each section the columns that its rows are made by, and which of those rows it shows.
SECTIONS = {
    TOTALS: ((), lambda: F.lit(True)),
    "branch_summary": (("branch_id",), lambda: F.col("has_rev")),
    "month_summary": (("month",), _both),
    "branch_month_summary": (("branch_id", "month"), lambda: _has("branch_id") & _has("month")),
    "region_summary": (("region",), _both),
    "auditor_summary": (("auditor",), _both),
    "account_group_summary": (("account_group",), lambda: _has("account_group")),
    "branch_account_group_summary": (("branch_id", "account_group"), lambda: _has("branch_id") & _has("account_group")),
}
#: Sections that show expense only.
EXPENSE_SECTIONS = ("account_group_summary", "branch_account_group_summary")


def section_reconciliation(base: DataFrame) -> DataFrame:
    """How far each section falls short of its year's comparable totals, exactly.

    Every row of the base is handed to all sections at once, under the keys of
    each, so one aggregation finds all their rows and one more adds those up.
    """
    columns = sorted({c for keys, _ in SECTIONS.values() for c in keys})
    types = {f.name: f.dataType for f in base.schema}

    def keys_of(section: str) -> Column:
        keys, _ = SECTIONS[section]
        return F.struct(F.lit(section).alias("section"), *[(F.col(c) if c in keys else F.lit(None).cast(types[c])).alias(c) for c in columns])

    # Other months add nothing, but their rows keep each year in the result.
    amounts = [F.when(F.col("is_comparable"), F.col(c)).alias(c) for c in ("actual", "budget")]
    side = F.when(F.col("is_comparable"), F.col("is_revenue")).alias("is_revenue")
    rows = (
        base.select("year", side, *amounts, F.explode(F.array(*[keys_of(s) for s in SECTIONS])).alias("keys"))
        .select("year", "is_revenue", "actual", "budget", "keys.*")
        .groupBy("year", "section", *columns)
        .agg(*side_measures())
    )
    is_shown = F.lit(False)
    for section, (_, shown) in SECTIONS.items():
        is_shown = F.when(F.col("section") == section, shown()).otherwise(is_shown)
    sums = rows.groupBy("year", "section").agg(*[total(F.when(is_shown, F.col(m))).cast(WIDE).alias(m) for m in MEASURES])
    # Eight rows for each year.
    year = Window.partitionBy("year")
    gaps = {m: F.max(F.when(F.col("section") == TOTALS, F.col(m))).over(year) - F.col(m) for m in MEASURES}
    expense_only = F.col("section").isin(*EXPENSE_SECTIONS)
    gaps |= {m: F.when(~expense_only, gaps[m]) for m in ("rev_actual", "rev_budget")}
    out = sums.select("year", "section", *[gap.cast(WIDE).alias(f"{m}_gap") for m, gap in gaps.items()]).where(F.col("section") != TOTALS)
    balanced = F.lit(True)
    for m in MEASURES:
        balanced = balanced & F.coalesce(F.col(f"{m}_gap") == 0, F.lit(True))
    return out.withColumn("balanced", balanced)


def double_booked_entries(ledger: DataFrame) -> DataFrame:
    """Amounts that different sheet rows or workbooks book for the same year, month, branch and label.

    A row that landed again is the same posting. Copies, postings and workbooks
    are counted one after the other, each time combined before the shuffle, so a
    very common amount is not gathered in one task.
    """
    keys = ["year", "month", "branch_id", "label", "actual"]
    entries = ledger.withColumn("label", normalize_label("account_group")).where((F.col("actual") != 0) & _has("label"))
    entries = entries.where(_has("year") & _has("month") & _has("branch_id"))
    postings = entries.groupBy(*keys, "source_file", "sheet_row").agg(F.max("loaded_at").alias("last_loaded_at"))
    files = postings.groupBy(*keys, "source_file").agg(F.count("*").alias("postings"), F.max("last_loaded_at").alias("last_loaded_at"))
    sets = files.groupBy(*keys).agg(
        F.sum("postings").alias("postings"), F.count("*").alias("files"), F.max("last_loaded_at").alias("last_loaded_at")
    )
    excess = ((F.col("postings") - 1).cast("decimal(19,0)") * F.col("actual")).cast(WIDE)
    return sets.where("postings >= 2").select(*keys, "postings", "files", excess.alias("excess"), "last_loaded_at")


# Reference SQL (DuckDB) over the raw tables, used by the tests -------------------


def _section_sql(section: str, query: str) -> str:
    """A section's sums by year, over comparable months only."""
    only = "WHERE (year, month) IN (SELECT (year, month) FROM cmonths)" if section in ("month_summary", "branch_month_summary") else ""
    revenue = "0 AS rev_actual, 0 AS rev_budget" if section in EXPENSE_SECTIONS else "sum(rev_actual) AS rev_actual, sum(rev_budget) AS rev_budget"
    return f"""SELECT '{section}' AS section, year, {revenue}, sum(exp_actual) AS exp_actual, sum(exp_budget) AS exp_budget
      FROM ({query}) {only} GROUP BY year"""


_SECTION_QUERIES_SQL = {
    "branch_summary": BRANCH_SUMMARY_SQL,
    "month_summary": MONTH_SUMMARY_SQL,
    "branch_month_summary": BRANCH_MONTH_SUMMARY_SQL,
    "region_summary": REGION_SUMMARY_SQL,
    "auditor_summary": AUDITOR_SUMMARY_SQL,
    "account_group_summary": ACCOUNT_GROUP_SUMMARY_SQL,
    "branch_account_group_summary": BRANCH_ACCOUNT_GROUP_SUMMARY_SQL,
}


def _gap_sql(measure: str) -> str:
    gap = f"coalesce(t.{measure}, 0) - coalesce(s.{measure}, 0)"
    if measure.startswith("rev"):
        gap = f"CASE WHEN n.section NOT IN {EXPENSE_SECTIONS} THEN {gap} END"
    return f"{gap} AS {measure}_gap"


SECTION_RECONCILIATION_SQL = FACTS_CTE_SQL + f"""
, sums AS ({' UNION ALL '.join(_section_sql(*item) for item in _SECTION_QUERIES_SQL.items())}),
totals AS (
  SELECT year, sum(CASE WHEN is_revenue THEN actual END) AS rev_actual, sum(CASE WHEN is_revenue THEN budget END) AS rev_budget,
    sum(CASE WHEN NOT is_revenue THEN actual END) AS exp_actual, sum(CASE WHEN NOT is_revenue THEN budget END) AS exp_budget
  FROM facts WHERE is_comparable GROUP BY year
),
n AS (SELECT year, unnest({list(_SECTION_QUERIES_SQL)}) AS section FROM (SELECT DISTINCT year FROM facts)),
gaps AS (
  SELECT n.year, n.section, {', '.join(_gap_sql(m) for m in MEASURES)}
  FROM n LEFT JOIN totals t ON n.year = t.year LEFT JOIN sums s ON n.year = s.year AND n.section = s.section
)
SELECT *, {' AND '.join(f'coalesce({m}_gap, 0) = 0' for m in MEASURES)} AS balanced FROM gaps
"""

DOUBLE_BOOKED_ENTRIES_SQL = f"""
WITH postings AS (
  SELECT DISTINCT source_file, sheet_row, year, month, branch_id, {normalize_sql('account_group')} AS label, actual, loaded_at FROM ledger_entries
)
SELECT year, month, branch_id, label, actual, count(DISTINCT (source_file, sheet_row)) AS postings, count(DISTINCT source_file) AS files,
  (count(DISTINCT (source_file, sheet_row)) - 1) * actual AS excess, max(loaded_at) AS last_loaded_at
FROM postings
WHERE year IS NOT NULL AND month IS NOT NULL AND branch_id IS NOT NULL AND label IS NOT NULL AND actual <> 0
GROUP BY year, month, branch_id, label, actual HAVING count(DISTINCT (source_file, sheet_row)) >= 2
"""
