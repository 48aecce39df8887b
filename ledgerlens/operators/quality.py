"""Checks and profiles of the ledger and directory that explain what a report shows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import ReportRules
from ..functions import matches_any, normalize_label, normalized_set, total
from ..functions.labels import normalize_sql
from ..functions.money import sum_sql
from .directory import excluded_by, is_excluded
from .facts import ENRICHED_SQL, FACTS_CTE_SQL, in_rules_sql, attach_branches, is_revenue, year_filter

MICROS_PER_DAY = 86_400_000_000


def ledger_validation(ledger: DataFrame, base: DataFrame, rules: ReportRules, reports: DataFrame | None = None) -> DataFrame:
    """Problems that must stop a report: ``no_year``, ``no_revenue``, ``bad_month``.

    ``base`` is the report base of the same rules. Selected years come from the
    ledger before exclusions, so a year whose rows were all excluded still fails.
    Where the ledger holds many reports, ``reports`` lists them, one row each;
    its columns are their keys, and each report is checked by itself.
    """
    spark = ledger.sparkSession
    scope = [] if reports is None else reports.columns
    years = ledger.where(F.col("year").isNotNull()).select(*scope, "year").distinct()
    selected = years
    if rules.year is not None:
        listed = spark.range(1) if reports is None else reports
        selected = listed.select(*scope, F.lit(int(rules.year)).cast("int").alias("year"))
    revenue_years = base.where(F.col("is_revenue")).select(*scope, "year").distinct()
    no_revenue = selected.join(revenue_years, [*scope, "year"], "left_anti").select(
        *scope, "year", F.lit("no_revenue").alias("problem")
    )
    bad_month = (
        base.where(
            F.col("is_revenue")
            & F.col("has_positive")
            & (F.col("month").isNull() | ~F.col("month").between(1, 12))
        )
        .select(*scope, "year")
        .distinct()
        .select(*scope, "year", F.lit("bad_month").alias("problem"))
    )
    if reports is None:
        without_year = ledger.agg(F.count("year").alias("n")).where(F.col("n") == 0)
    else:
        without_year = reports.join(years, scope, "left_anti")
    no_year = without_year.select(*scope, F.lit(None).cast("int").alias("year"), F.lit("no_year").alias("problem"))
    return no_year.unionByName(no_revenue).unionByName(bad_month)


def classification_audit(ledger: DataFrame, rules: ReportRules) -> DataFrame:
    """Every raw account group of the whole ledger with its class, count and total."""
    groups = (
        ledger.where(F.col("account_group").isNotNull())
        .groupBy("account_group")
        .agg(F.count("actual").alias("entries"), total("actual").alias("actual"))
        .withColumn(
            "kind",
            F.when(matches_any("account_group", rules.revenue_groups), F.lit("RECEITA")).otherwise(
                F.lit("DESPESA")
            ),
        )
    )
    # One row per raw label: bounded by the chart of accounts, so one ordered window suffices.
    order = Window.orderBy(F.col("actual").desc(), F.col("account_group").asc())
    ranked = groups.withColumn("position", F.row_number().over(order))
    return ranked.select("account_group", "kind", "entries", "actual", "position")


def account_group_variants(ledger: DataFrame, rules: ReportRules) -> DataFrame:
    """Raw spellings that collapse to one normalised label."""
    revenue = normalized_set(rules.revenue_groups)
    raw = (
        ledger.where(F.col("account_group").isNotNull())
        .groupBy("account_group")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normalized", normalize_label("account_group"))
    )
    return (
        raw.groupBy("normalized")
        .agg(
            F.array_sort(F.collect_list("account_group")).alias("variants"),
            F.sum("rows").alias("rows"),
        )
        .where(F.size("variants") >= 2)
        .withColumn("is_revenue", F.col("normalized").isin(revenue) if revenue else F.lit(False))
        .select("normalized", "variants", F.col("rows").cast("bigint"), "is_revenue")
    )


def duplicate_ledger_rows(ledger: DataFrame) -> DataFrame:
    """(source_file, sheet_row) pairs landed more than once, and whether the copies differ.

    Copies are told apart by a 64-bit hash of their other columns, so that only
    two numbers per pair are shuffled instead of whole rows.
    """
    others = [c for c in ledger.columns if c not in ("source_file", "sheet_row")]
    # The hash passes over nulls, so it also takes in which columns are null.
    content = F.xxhash64(*others, *[F.col(c).isNull() for c in others])
    return (
        ledger.select("source_file", "sheet_row", content.alias("_content"))
        .groupBy("source_file", "sheet_row")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("_content").alias("_lo"), F.max("_content").alias("_hi"))
        .where(F.col("copies") >= 2)
        .select("source_file", "sheet_row", "copies", (F.col("_lo") != F.col("_hi")).alias("differing"))
    )


def unmapped_branches(ledger: DataFrame, directory: DataFrame) -> DataFrame:
    """Ledger branch ids without any directory line; their entries leave every report."""
    per_branch = (
        ledger.where(F.col("branch_id").isNotNull())
        .groupBy("branch_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            total("actual").alias("actual"),
            total("budget").alias("budget"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    known = directory.where(F.col("branch_id").isNotNull()).select("branch_id").distinct()
    return per_branch.join(known, "branch_id", "left_anti")


def invalid_month_entries(ledger: DataFrame) -> DataFrame:
    """Entries whose month is null or outside 1..12, per year, branch and month value."""
    return (
        ledger.where(F.col("month").isNull() | ~F.col("month").between(1, 12))
        .groupBy("year", "branch_id", "month")
        .agg(F.count(F.lit(1)).alias("rows"), total("actual").alias("actual"), total("budget").alias("budget"))
    )


def null_field_counts(ledger: DataFrame) -> DataFrame:
    """Missing values per year (null year as its own row); blank text is not null."""
    return ledger.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("month").isNull()).alias("null_month"),
        F.count_if(F.col("branch_id").isNull()).alias("null_branch"),
        F.count_if(F.col("account_group").isNull()).alias("null_group"),
        F.count_if(F.col("actual").isNull()).alias("null_actual"),
        F.count_if(F.col("budget").isNull()).alias("null_budget"),
    )


def month_close(year: str = "year", month: str = "month"):
    """First instant (UTC) of the month after (year, month)."""
    y, m = F.col(year), F.col(month)
    return F.make_timestamp(
        y + F.floor(m / 12).cast("int"), F.pmod(m, F.lit(12)) + 1, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )


def late_flags(df: DataFrame, days: int) -> DataFrame:
    """Add ``delay_micros`` past month close and ``is_late`` (later than close + days)."""
    valid = F.col("year").isNotNull() & F.col("month").between(1, 12)
    close = F.when(valid, month_close())
    delay = F.unix_micros(F.col("loaded_at")) - F.unix_micros(close)
    return df.withColumn("delay_micros", delay).withColumn(
        "is_late", F.coalesce(F.col("delay_micros") > F.lit(int(days) * MICROS_PER_DAY), F.lit(False))
    )


def late_entries(ledger: DataFrame, days: int = 45) -> DataFrame:
    """Entries landed more than ``days`` after their month closed, per year, month, branch."""
    return (
        late_flags(ledger.where(F.col("month").between(1, 12) & F.col("year").isNotNull()), days)
        .where(F.col("is_late"))
        .groupBy("year", "month", "branch_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            total("actual").alias("actual"),
            F.max(F.floor(F.col("delay_micros") / F.lit(MICROS_PER_DAY))).cast("bigint").alias("max_delay_days"),
        )
    )


def file_load_summary(ledger: DataFrame) -> DataFrame:
    """Per source workbook: rows, years covered, load times and totals."""
    return ledger.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("year")).alias("years"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        total("actual").alias("actual"),
        total("budget").alias("budget"),
    )


def revenue_reversals(ledger: DataFrame, directory: DataFrame, rules: ReportRules) -> DataFrame:
    """Negative realised revenue of the report's entries, per year, month and branch."""
    negative = ledger.where(year_filter(rules) & (F.col("actual") < 0))
    kept = attach_branches(negative, directory, rules).where(~is_excluded(rules)).where(is_revenue(rules))
    return kept.groupBy("year", "month", "branch_id").agg(
        F.count(F.lit(1)).alias("rows"), total("actual").alias("reversed")
    )


def excluded_entries_report(ledger: DataFrame, directory: DataFrame, rules: ReportRules) -> DataFrame:
    """Entries that exclusion rules remove, per year and branch, with the reason.

    The ledger is reduced to (year, branch_id) before the directory lookup,
    since the reason depends on the branch only.
    """
    per_branch = (
        ledger.where(year_filter(rules))
        .groupBy("year", "branch_id")
        .agg(F.count(F.lit(1)).alias("rows"), total("actual").alias("actual"), total("budget").alias("budget"))
    )
    enriched = attach_branches(per_branch, directory, rules).withColumn("reason", excluded_by(rules))
    return enriched.where(F.col("reason").isNotNull()).select(
        "year", "branch_id", "code", "region", "reason", "rows", "actual", "budget"
    )


# Reference SQL (DuckDB) over the raw tables, used by the tests -------------------

LEDGER_VALIDATION_SQL = FACTS_CTE_SQL + """
SELECT CAST(NULL AS INTEGER) AS year, 'no_year' AS problem
FROM (SELECT count(year) AS n FROM ledger_entries) WHERE n = 0
UNION ALL
SELECT y.year, 'no_revenue' FROM (SELECT DISTINCT year FROM ledger_entries WHERE year IS NOT NULL) y
WHERE y.year NOT IN (SELECT year FROM facts WHERE is_revenue)
UNION ALL
SELECT DISTINCT year, 'bad_month' FROM facts
WHERE is_revenue AND actual > 0 AND (month IS NULL OR month NOT BETWEEN 1 AND 12)
"""

CLASSIFICATION_AUDIT_SQL = f"""
WITH groups AS (
  SELECT account_group, count(actual) AS entries, {sum_sql('actual')} AS actual
  FROM ledger_entries WHERE account_group IS NOT NULL GROUP BY account_group
)
SELECT account_group,
  CASE WHEN {normalize_sql('account_group')} IN
       (SELECT {normalize_sql('rule_value')} FROM report_rules WHERE rule_kind = 'revenue_group')
       THEN 'RECEITA' ELSE 'DESPESA' END AS kind,
  entries, actual,
  row_number() OVER (ORDER BY actual DESC, account_group) AS position
FROM groups
"""

ACCOUNT_GROUP_VARIANTS_SQL = f"""
WITH raw AS (
  SELECT account_group, {normalize_sql('account_group')} AS normalized, count(*) AS rows
  FROM ledger_entries WHERE account_group IS NOT NULL GROUP BY account_group
)
SELECT normalized, list_sort(list(account_group)) AS variants, sum(rows) AS rows,
  normalized IN (SELECT {normalize_sql('rule_value')} FROM report_rules WHERE rule_kind = 'revenue_group') AS is_revenue
FROM raw GROUP BY normalized HAVING count(*) >= 2
"""

DUPLICATE_LEDGER_ROWS_SQL = """
SELECT source_file, sheet_row, count(*) AS copies,
  count(DISTINCT (year, month, branch_id, account_group, actual, budget, loaded_at)) > 1 AS differing
FROM ledger_entries GROUP BY source_file, sheet_row HAVING count(*) >= 2
"""

UNMAPPED_BRANCHES_SQL = f"""
SELECT branch_id, count(*) AS rows, {sum_sql('actual')} AS actual, {sum_sql('budget')} AS budget,
  min(year) AS first_year, max(year) AS last_year
FROM ledger_entries
WHERE branch_id IS NOT NULL
  AND branch_id NOT IN (SELECT branch_id FROM branch_directory WHERE branch_id IS NOT NULL)
GROUP BY branch_id
"""

INVALID_MONTH_ENTRIES_SQL = f"""
SELECT year, branch_id, month, count(*) AS rows, {sum_sql('actual')} AS actual, {sum_sql('budget')} AS budget
FROM ledger_entries WHERE month IS NULL OR month NOT BETWEEN 1 AND 12
GROUP BY year, branch_id, month
"""

NULL_FIELD_COUNTS_SQL = """
SELECT year, count(*) AS rows,
  count(*) FILTER (WHERE month IS NULL) AS null_month,
  count(*) FILTER (WHERE branch_id IS NULL) AS null_branch,
  count(*) FILTER (WHERE account_group IS NULL) AS null_group,
  count(*) FILTER (WHERE actual IS NULL) AS null_actual,
  count(*) FILTER (WHERE budget IS NULL) AS null_budget
FROM ledger_entries GROUP BY year
"""


def late_entries_sql(days: int = 45) -> str:
    return f"""
WITH timed AS (
  SELECT *, epoch_us(loaded_at)
    - epoch_us(make_timestamptz(year + month // 12, month % 12 + 1, 1, 0, 0, 0, 'UTC')) AS delay_us
  FROM ledger_entries WHERE year IS NOT NULL AND month BETWEEN 1 AND 12
)
SELECT year, month, branch_id, count(*) AS rows, {sum_sql('actual')} AS actual,
  max(floor(delay_us / {MICROS_PER_DAY}))::BIGINT AS max_delay_days
FROM timed WHERE delay_us > {int(days)} * {MICROS_PER_DAY}
GROUP BY year, month, branch_id
"""


LATE_ENTRIES_SQL = late_entries_sql(45)

FILE_LOAD_SUMMARY_SQL = f"""
SELECT source_file, count(*) AS rows, list_sort(list(DISTINCT year) FILTER (WHERE year IS NOT NULL)) AS years,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
  {sum_sql('actual')} AS actual, {sum_sql('budget')} AS budget
FROM ledger_entries GROUP BY source_file
"""

REVENUE_REVERSALS_SQL = FACTS_CTE_SQL + """
SELECT year, month, branch_id, count(*) AS rows, sum(actual) AS reversed
FROM facts WHERE is_revenue AND actual < 0 GROUP BY year, month, branch_id
"""

EXCLUDED_ENTRIES_REPORT_SQL = f"""
WITH enriched AS ({ENRICHED_SQL}),
marked AS (
  SELECT *,
    CASE WHEN {in_rules_sql('code', 'excluded_code')} THEN 'code'
         WHEN {in_rules_sql('region', 'excluded_region')} THEN 'region' END AS reason
  FROM enriched WHERE year IS NOT NULL
)
SELECT year, branch_id, any_value(code) AS code, any_value(region) AS region, any_value(reason) AS reason,
  count(*) AS rows, {sum_sql('actual')} AS actual, {sum_sql('budget')} AS budget
FROM marked WHERE reason IS NOT NULL GROUP BY year, branch_id
"""
