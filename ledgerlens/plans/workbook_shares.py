"""Each workbook's share of the report, kept so that one workbook can be replaced or withdrawn alone.

A share is the workbook's entries added up by year, month, branch and account
group, with the number of positive ones. Shares add up to the report's totals,
and taking one away leaves the totals without its workbook: a month stays
comparable as long as positive sales remain in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ReportRules
from ..functions import total
from ..operators import facts, kpis
from ..operators.skew import join_group_stats
from ..storage import ReplacedTables, materialize

WORKBOOK = "source_file"
SHARE_SCHEMA = (
    "source_file string, year int, month int, branch_id bigint, account_group string, actual decimal(28,4),"
    " budget decimal(28,4), actual_entries bigint, entries bigint, positives bigint"
)


def _shares(spark: SparkSession, target: str) -> ReplacedTables:
    return ReplacedTables(spark, target, WORKBOOK)


def store_shares(ledger: DataFrame, target: str, everything: bool = False) -> None:
    """Put the shares of the workbooks in ``ledger`` in place of their earlier ones, or of all shares there are."""
    shares = ledger.groupBy(WORKBOOK, *facts.LEDGER_KEYS).agg(
        F.sum("actual").alias("actual"),
        F.sum("budget").alias("budget"),
        F.count("actual").alias("actual_entries"),
        F.count("*").alias("entries"),
        F.count_if(F.col("actual") > 0).alias("positives"),
    )
    _shares(ledger.sparkSession, target).replace({"shares": shares}, None if everything else ledger.select(WORKBOOK))


def read_shares(spark: SparkSession, target: str) -> DataFrame:
    """The current shares of all workbooks."""
    return _shares(spark, target).read("shares", SHARE_SCHEMA)


def base_from_shares(shares: DataFrame, directory: DataFrame, rules: ReportRules) -> DataFrame:
    """The report base, as :func:`~ledgerlens.operators.facts.report_base` makes it from the entries."""
    totals = shares.groupBy(*facts.LEDGER_KEYS).agg(
        *[F.sum(c).alias(c) for c in ("actual", "budget", "actual_entries", "entries")], (F.sum("positives") > 0).alias("has_positive")
    )
    return facts.base_from_totals(totals, directory, rules)


def _amounts() -> list[Column]:
    """The four measures, the number of positive revenue entries and that of all entries."""
    rev = F.col("is_revenue")
    return [
        *[total(F.when(rev, F.col(c))).alias(f"rev_{c}") for c in ("actual", "budget")],
        *[total(F.when(~rev, F.col(c))).alias(f"exp_{c}") for c in ("actual", "budget")],
        F.coalesce(F.sum(F.when(rev, F.col("positives"))), F.lit(0)).alias("positives"),
        F.sum("entries").alias("entries"),
    ]


MEASURES = ("rev_actual", "rev_budget", "exp_actual", "exp_budget")


def withdrawal_impact(shares: DataFrame, directory: DataFrame, rules: ReportRules) -> DataFrame:
    """For each workbook and year, the headline figures the report would have without that workbook.

    ``lost_months`` lists the comparable months that would stop counting. Each
    month can be lost with one workbook at most, so following its branches costs
    no more than one pass over them. If nothing remains of the year, its figures
    are null.
    """
    kept = facts.kept_totals(shares, directory, rules).withColumn("branch", F.struct("branch_id"))
    own = materialize(kept.groupBy(WORKBOOK, "year", "month").agg(*_amounts()))

    # One row for each month of the ledger's time span.
    months = own.groupBy("year", "month").agg(*[F.sum(c).alias(c) for c in (*MEASURES, "positives", "entries")])
    months = months.withColumn("counts", F.col("month").isNotNull() & (F.col("positives") > 0))
    whole = months.select("year", "month", "counts", *[F.col(c).alias(f"all_{c}") for c in (*MEASURES, "positives")])
    # Entries without a month count in a year's budget only.
    own = own.join(F.broadcast(whole), own["year"].eqNullSafe(whole["year"]) & own["month"].eqNullSafe(whole["month"])).drop(whole["year"], whole["month"])
    own = materialize(own.withColumn("lost", F.col("counts") & (F.col("positives") == F.col("all_positives"))))

    def leaving(measure: str) -> Column:
        """What the year's comparable total loses: lost months as a whole, and the workbook's part of the others."""
        return total(F.when(F.col("lost"), F.col(f"all_{measure}")).when(F.col("counts"), F.col(measure))).alias(f"less_{measure}")

    parts = own.groupBy(WORKBOOK, "year").agg(
        *[leaving(m) for m in MEASURES],
        total("rev_budget").alias("less_rev_budget_year"),
        total("exp_budget").alias("less_exp_budget_year"),
        F.sum("entries").alias("less_entries"),
        F.array_sort(F.collect_list(F.when(F.col("lost"), F.col("month")))).alias("lost_months"),
    )

    # Branches that would have no sales entry left in a month that still counts.
    lost = own.where("lost").select(WORKBOOK, "year", "month")
    # Only sales entries matter here, a small part of the shares.
    sold = kept.where("is_revenue").join(F.broadcast(months.where("counts").select("year", "month")), ["year", "month"])
    by_branch = materialize(sold.groupBy(WORKBOOK, "year", "month", "branch").agg(F.sum("entries").alias("sales")))
    with_month = by_branch.select("year", "month", "branch", "sales").join(lost, ["year", "month"])
    without = by_branch.join(lost, [WORKBOOK, "year", "month"], "left_anti")
    leaving_sales = (
        with_month.select(WORKBOOK, "year", "branch", "sales")
        .unionByName(without.select(WORKBOOK, "year", "branch", "sales"))
        .groupBy(WORKBOOK, "year", "branch")
        .agg(F.sum("sales").alias("less"))
    )
    sales = by_branch.groupBy("year", "branch").agg(F.sum("sales").alias("sales"), F.count_distinct(WORKBOOK).alias("workbooks"))
    gone = join_group_stats(leaving_sales, sales, ["year", "branch"], "workbooks", [WORKBOOK]).where("less = sales")
    gone = gone.groupBy(WORKBOOK, "year").agg(F.count("*").alias("less_branches"))

    # One row for each year.
    counts = F.col("counts")
    years = months.groupBy("year").agg(
        *[total(F.when(counts, F.col(m))).alias(m) for m in MEASURES],
        total("rev_budget").alias("rev_budget_year"),
        total("exp_budget").alias("exp_budget_year"),
        F.sum("entries").alias("entries"),
        F.collect_list(F.when(counts, F.col("month"))).alias("months"),
    )
    years = years.join(sales.groupBy("year").agg(F.count("*").alias("branches")), "year", "left")

    listed = shares.where(facts.year_filter(rules)).select(WORKBOOK, "year").distinct()
    joined = listed.join(F.broadcast(years), "year", "left").join(parts, [WORKBOOK, "year"], "left").join(gone, [WORKBOOK, "year"], "left")
    left = F.array_except("months", F.coalesce("lost_months", F.array().cast("array<int>")))
    figures = joined.select(
        WORKBOOK,
        "year",
        *[(F.col(c) - F.coalesce(f"less_{c}", F.lit(0))).cast("decimal(28,4)").alias(c) for c in kpis.YEAR_TOTALS],
        F.array_min(left).alias("first_month"),
        F.array_max(left).alias("last_month"),
        (F.coalesce("branches", F.lit(0)) - F.coalesce("less_branches", F.lit(0))).alias("branch_count"),
        F.coalesce(F.col("entries") > F.coalesce("less_entries", F.lit(0)), F.lit(False)).alias("remains"),
        F.coalesce("lost_months", F.array().cast("array<int>")).alias("lost_months"),
    )
    shown = kpis.headline(figures, WORKBOOK, "remains", "lost_months")
    return shown.select(
        WORKBOOK,
        "year",
        *[F.when(F.col("remains"), F.col(c)).alias(c) for c in shown.columns if c not in (WORKBOOK, "year", "remains", "lost_months")],
        "lost_months",
    )
