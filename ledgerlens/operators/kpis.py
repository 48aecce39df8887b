"""Per-year headline figures: period label, totals, budgets, ratios, active year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ReportRules
from ..functions import month_name, normalize_label, pct, round_amount, total, variance
from ..functions.labels import normalize_sql
from ..functions.money import pct_sql, sum_sql
from .facts import FACTS_CTE_SQL
from .summaries import BRANCH_SUMMARY_SQL, month_name_sql


#: Totals over a year's comparable months, then budgets over its whole length.
YEAR_TOTALS = ("rev_actual", "rev_budget", "exp_actual", "exp_budget", "rev_budget_year", "exp_budget_year")


def _year_aggregates() -> list:
    rev, comp = F.col("is_revenue"), F.col("is_comparable")
    cmonth = F.when(comp, F.col("month"))
    return [
        F.min(cmonth).alias("first_month"),
        F.max(cmonth).alias("last_month"),
        total(F.when(comp & rev, F.col("actual"))).alias("rev_actual"),
        total(F.when(comp & rev, F.col("budget"))).alias("rev_budget"),
        total(F.when(comp & ~rev, F.col("actual"))).alias("exp_actual"),
        total(F.when(comp & ~rev, F.col("budget"))).alias("exp_budget"),
        total(F.when(rev, F.col("budget"))).alias("rev_budget_year"),
        total(F.when(~rev, F.col("budget"))).alias("exp_budget_year"),
    ]


def year_figures(base: DataFrame) -> DataFrame:
    """One aggregation per year holding the period, comparable totals and budgets."""
    months = F.count_distinct(F.when(F.col("is_comparable"), F.col("month"))).alias("months")
    return base.groupBy("year").agg(*_year_aggregates(), months)


def period_text():
    first, last = F.col("first_month"), F.col("last_month")
    return F.when(
        first.isNotNull(),
        F.concat(month_name(first), F.lit("-"), month_name(last), F.lit(" "), F.col("year").cast("string")),
    ).otherwise(F.col("year").cast("string"))


def period_label(base: DataFrame) -> DataFrame:
    """Span of each year's comparable months, e.g. ``Jan-Abr 2025``; just the year if none."""
    return year_figures(base).select(
        "year", period_text().alias("period"), "first_month", "last_month", "months"
    )


def comparable_totals(base: DataFrame) -> DataFrame:
    """The four measures per year over comparable months; 0 for a year without any."""
    return year_figures(base).select("year", "rev_actual", "rev_budget", "exp_actual", "exp_budget")


def annual_budget(base: DataFrame) -> DataFrame:
    """Full-year revenue and expense budgets, every month of the year included."""
    return year_figures(base).select("year", "rev_budget_year", "exp_budget_year")


def year_kpis(base: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Headline record per year: label, branch count, rounded totals, ratios, result.

    Branches are added up first, so that the branches with comparable revenue
    rows are counted in the same pass as the totals.
    """
    branches = base.groupBy(*scope, "year", "branch_id").agg(
        *_year_aggregates(), F.bool_or(F.col("is_revenue") & F.col("is_comparable")).alias("has_rev")
    )
    figures = branches.groupBy(*scope, "year").agg(
        F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"),
        F.count_if("has_rev").alias("branch_count"),
        *[total(c).alias(c) for c in YEAR_TOTALS],
    )
    return headline(figures, *scope)


def headline(figures: DataFrame, *keys: str) -> DataFrame:
    """The headline record from exact figures: first and last comparable month, ``branch_count``, :data:`YEAR_TOTALS`."""
    return figures.select(
        *keys,
        "year",
        period_text().alias("period"),
        "branch_count",
        round_amount("rev_actual").alias("rev_actual"),
        round_amount("rev_budget").alias("rev_budget"),
        round_amount("exp_actual").alias("exp_actual"),
        round_amount("exp_budget").alias("exp_budget"),
        round_amount("rev_budget_year").alias("rev_budget_year"),
        round_amount("exp_budget_year").alias("exp_budget_year"),
        pct("exp_actual", "rev_actual").alias("exp_ratio"),
        pct("exp_budget", "rev_budget").alias("exp_ratio_budget"),
        round_amount(F.col("rev_actual") - F.col("exp_actual")).alias("result"),
        variance("rev_actual", "rev_budget").alias("rev_var"),
        variance("exp_actual", "exp_budget").alias("exp_var"),
    )


def ledger_years(ledger: DataFrame) -> DataFrame:
    """Distinct non-null years of the whole ledger with their row counts."""
    return (
        ledger.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("entries"))
    )


def active_year(ledger: DataFrame, rules: ReportRules) -> DataFrame:
    """The year the report opens on: the selected year, else the latest ledger year."""
    if rules.year is not None:
        return ledger.sparkSession.range(1).select(F.lit(int(rules.year)).cast("int").alias("active_year"))
    return ledger.agg(F.max("year").cast("int").alias("active_year"))


# Reference SQL (DuckDB) over the raw tables, used by the tests -------------------

_YEAR_FIGURES_SQL = FACTS_CTE_SQL + f"""
, figures AS (
  SELECT year,
    min(CASE WHEN is_comparable THEN month END) AS first_month,
    max(CASE WHEN is_comparable THEN month END) AS last_month,
    count(DISTINCT CASE WHEN is_comparable THEN month END) AS months,
    {sum_sql('CASE WHEN is_comparable AND is_revenue THEN actual END')} AS rev_actual,
    {sum_sql('CASE WHEN is_comparable AND is_revenue THEN budget END')} AS rev_budget,
    {sum_sql('CASE WHEN is_comparable AND NOT is_revenue THEN actual END')} AS exp_actual,
    {sum_sql('CASE WHEN is_comparable AND NOT is_revenue THEN budget END')} AS exp_budget,
    {sum_sql('CASE WHEN is_revenue THEN budget END')} AS rev_budget_year,
    {sum_sql('CASE WHEN NOT is_revenue THEN budget END')} AS exp_budget_year
  FROM facts GROUP BY year
),
labelled AS (
  SELECT *,
    CASE WHEN first_month IS NULL THEN CAST(year AS VARCHAR)
         ELSE {month_name_sql('first_month')}
              || '-' || {month_name_sql('last_month')} || ' ' || CAST(year AS VARCHAR) END AS period
  FROM figures
)
"""

PERIOD_LABEL_SQL = _YEAR_FIGURES_SQL + "SELECT year, period, first_month, last_month, months FROM labelled"

COMPARABLE_TOTALS_SQL = _YEAR_FIGURES_SQL + "SELECT year, rev_actual, rev_budget, exp_actual, exp_budget FROM labelled"

ANNUAL_BUDGET_SQL = _YEAR_FIGURES_SQL + "SELECT year, rev_budget_year, exp_budget_year FROM labelled"


def _round_sql(expr: str) -> str:
    return f"round_even(CAST({expr} AS DOUBLE), 2)"


YEAR_KPIS_SQL = _YEAR_FIGURES_SQL + f"""
, counts AS (SELECT year, count(*) AS branch_count FROM ({BRANCH_SUMMARY_SQL}) GROUP BY year)
SELECT l.year, period, coalesce(c.branch_count, 0) AS branch_count,
  {_round_sql('rev_actual')} AS rev_actual, {_round_sql('rev_budget')} AS rev_budget,
  {_round_sql('exp_actual')} AS exp_actual, {_round_sql('exp_budget')} AS exp_budget,
  {_round_sql('rev_budget_year')} AS rev_budget_year, {_round_sql('exp_budget_year')} AS exp_budget_year,
  {pct_sql('exp_actual', 'rev_actual')} AS exp_ratio,
  {pct_sql('exp_budget', 'rev_budget')} AS exp_ratio_budget,
  {_round_sql('rev_actual - exp_actual')} AS result,
  {pct_sql('rev_actual - rev_budget', 'rev_budget')} AS rev_var,
  {pct_sql('exp_actual - exp_budget', 'exp_budget')} AS exp_var
FROM labelled l LEFT JOIN counts c ON l.year = c.year
"""

LEDGER_YEARS_SQL = "SELECT year, count(*) AS entries FROM ledger_entries WHERE year IS NOT NULL GROUP BY year"

ACTIVE_YEAR_SQL = "SELECT max(year) AS active_year FROM ledger_entries"


# What-if of the revenue-group rule ------------------------------------------------


def group_reclassification_impact(base: DataFrame) -> DataFrame:
    """Each year's comparable totals and expense ratio if one account group changed class.

    For every normalised group label of a year (the form the revenue-group
    rule matches), the year's figures are recomputed as if that label alone
    were moved from revenue to expense or back, comparable months included: a
    revenue label leaving the rule can take away the months it alone realised,
    an expense label joining it can add months. Only the label's own months
    can change, so the job works on (year, month, label) and (year, month)
    totals and never pairs labels with each other.
    """
    # One aggregation to (year, month, label), null labels included; both the
    # month totals and the per-label rows are derived from it.
    cells = (
        base.where(F.col("month").isNotNull())
        .groupBy("year", "month", normalize_label("account_group").alias("account_group"))
        .agg(
            total("actual").alias("g_actual"),
            F.bool_or("is_revenue").alias("is_revenue"),
            F.bool_or("has_positive").alias("g_positive"),
        )
    )
    rev = F.col("is_revenue")
    months = cells.groupBy("year", "month").agg(
        total(F.when(rev, F.col("g_actual"))).alias("m_rev"),
        total(F.when(~rev, F.col("g_actual"))).alias("m_exp"),
        F.count(F.when(rev & F.col("g_positive"), F.lit(1))).alias("m_positive_labels"),
    )
    labels = cells.where(F.col("account_group").isNotNull())
    # A revenue label is subtracted from revenue and added to expense; an expense label the other way.
    sign = F.when(F.col("is_revenue"), F.lit(-1)).otherwise(F.lit(1))
    now = F.col("m_positive_labels") > 0
    after = F.when(
        F.col("is_revenue"),
        (F.col("m_positive_labels") - F.col("g_positive").cast("int")) > 0,
    ).otherwise(now | F.col("g_positive"))

    def within(flag, value):
        return F.when(flag, value).otherwise(F.lit(0))

    per_label = (
        labels.join(months, ["year", "month"])
        .groupBy("year", "account_group", "is_revenue")
        .agg(
            total(within(now, F.col("g_actual"))).alias("group_actual"),
            total(
                within(after, F.col("m_rev") + sign * F.col("g_actual")) - within(now, F.col("m_rev"))
            ).alias("d_rev"),
            total(
                within(after, F.col("m_exp") - sign * F.col("g_actual")) - within(now, F.col("m_exp"))
            ).alias("d_exp"),
            F.sum(after.cast("int") - now.cast("int")).alias("d_months"),
        )
    )
    year_now = months.groupBy("year").agg(
        total(within(now, F.col("m_rev"))).alias("rev_actual"),
        total(within(now, F.col("m_exp"))).alias("exp_actual"),
        F.count(F.when(now, F.lit(1))).alias("months"),
    )
    return (
        per_label.join(year_now, "year")
        .withColumn("new_rev_actual", (F.col("rev_actual") + F.col("d_rev")).cast("decimal(28,4)"))
        .withColumn("new_exp_actual", (F.col("exp_actual") + F.col("d_exp")).cast("decimal(28,4)"))
        .withColumn("exp_ratio", pct("exp_actual", "rev_actual"))
        .withColumn("new_exp_ratio", pct("new_exp_actual", "new_rev_actual"))
        .select(
            "year",
            "account_group",
            "is_revenue",
            "group_actual",
            "rev_actual",
            "exp_actual",
            "exp_ratio",
            F.col("months").cast("int").alias("months"),
            "new_rev_actual",
            "new_exp_actual",
            "new_exp_ratio",
            (F.col("months") + F.col("d_months")).cast("int").alias("new_months"),
            (F.col("new_exp_ratio") - F.col("exp_ratio")).alias("ratio_change"),
        )
    )


GROUP_RECLASSIFICATION_IMPACT_SQL = FACTS_CTE_SQL + f"""
, lab AS (SELECT *, {normalize_sql('account_group')} AS label FROM facts),
cand AS (
  SELECT DISTINCT year, label, is_revenue FROM lab WHERE label IS NOT NULL AND month IS NOT NULL
),
flipped AS (
  SELECT c.year, c.label AS g, c.is_revenue AS g_is_revenue, l.month, l.actual, l.is_comparable,
    l.is_revenue AS was_revenue,
    (l.is_revenue <> coalesce(l.label = c.label, false)) AS new_revenue
  FROM cand c JOIN lab l ON l.year = c.year
),
new_months AS (
  SELECT DISTINCT year, g, month FROM flipped WHERE new_revenue AND actual > 0 AND month IS NOT NULL
),
scored AS (
  SELECT f.*, (n.month IS NOT NULL) AS new_comparable
  FROM flipped f LEFT JOIN new_months n ON f.year = n.year AND f.g = n.g AND f.month = n.month
),
agg AS (
  SELECT year, g AS account_group, g_is_revenue AS is_revenue,
    {sum_sql("CASE WHEN is_comparable AND coalesce(label_hit, false) THEN actual END")} AS group_actual,
    {sum_sql("CASE WHEN is_comparable AND was_revenue THEN actual END")} AS rev_actual,
    {sum_sql("CASE WHEN is_comparable AND NOT was_revenue THEN actual END")} AS exp_actual,
    count(DISTINCT CASE WHEN is_comparable THEN month END) AS months,
    {sum_sql("CASE WHEN new_comparable AND new_revenue THEN actual END")} AS new_rev_actual,
    {sum_sql("CASE WHEN new_comparable AND NOT new_revenue THEN actual END")} AS new_exp_actual,
    count(DISTINCT CASE WHEN new_comparable THEN month END) AS new_months
  FROM (SELECT *, (was_revenue <> new_revenue) AS label_hit FROM scored)
  GROUP BY year, g, g_is_revenue
)
SELECT year, account_group, is_revenue, group_actual, rev_actual, exp_actual,
  {pct_sql('exp_actual', 'rev_actual')} AS exp_ratio, months, new_rev_actual, new_exp_actual,
  {pct_sql('new_exp_actual', 'new_rev_actual')} AS new_exp_ratio, new_months,
  {pct_sql('new_exp_actual', 'new_rev_actual')} - {pct_sql('exp_actual', 'rev_actual')} AS ratio_change
FROM agg
"""
