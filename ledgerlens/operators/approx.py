"""Approximate summaries that stay cheap on very many branches and entries.

* quantiles of branch expense ratios with ``percentile_approx`` (a mergeable
  quantile sketch, combined map-side);
* distinct branches per expense group with a DataSketches HLL sketch
  (``hll_sketch_agg``), which counts exactly while a group is small;
* heavy expense groups by their share of the year's spend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .summaries import branch_summary, comparable_expense

QUANTILES = (("q10", 0.1), ("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q90", 0.9))
QUANTILE_ACCURACY = 10_000
HLL_LG_K = 14


def approx_branch_ratio_quantiles(base: DataFrame) -> DataFrame:
    """Approximate deciles and quartiles of branch expense ratios per year."""
    probs = [p for _, p in QUANTILES]
    agg = branch_summary(base).groupBy("year").agg(
        F.count(F.lit(1)).alias("branches"),
        F.percentile_approx("exp_ratio", probs, QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select("year", "branches", *[F.col("_q")[i].alias(name) for i, (name, _) in enumerate(QUANTILES)])


def approx_branches_per_group(base: DataFrame) -> DataFrame:
    """Rows and estimated distinct branches per year and expense group (all months)."""
    expense = base.where(~F.col("is_revenue") & F.col("account_group").isNotNull())
    return expense.groupBy("year", "account_group").agg(
        F.sum("entries").cast("bigint").alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("branch_id"), HLL_LG_K)).alias("approx_branches"),
    )


#: Share of the year's positive spend from which on a group is listed.
LISTING_SHARE = 0.045


def approx_top_expense_groups(base: DataFrame) -> DataFrame:
    """Each year's heavy comparable-month expense groups."""
    return heavy_groups(comparable_expense(base).select("year", "account_group", "actual"))


def heavy_groups(rows: DataFrame) -> DataFrame:
    """The ``account_group`` of each ``year`` with :data:`LISTING_SHARE` of its spend or more.

    The spend is the sum of the groups with positive totals. That sum needs
    every group's total, and reversals may cancel most of a group, so the totals
    are exact: one aggregation, combined before the shuffle.
    """
    totals = rows.groupBy("year", "account_group").agg(F.sum("actual").cast("double").alias("approx_actual"))
    spend = totals.groupBy("year").agg(F.sum(F.greatest("approx_actual", F.lit(0.0))).alias("spend"))
    heavy = (F.col("approx_actual") > 0) & (F.col("approx_actual") >= LISTING_SHARE * F.col("spend"))
    return totals.join(spend, "year").where(heavy).select("year", "account_group", "approx_actual")
