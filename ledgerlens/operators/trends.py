"""Sampling, smoothing, forecasting and anomaly scoring over the report's rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import TOTAL
from ..storage import materialize
from .skew import join_group_stats
from .summaries import branch_month_summary

# Audit sample -------------------------------------------------------------------


def audit_sample(facts: DataFrame, k: int = 25, seed: int = 7) -> DataFrame:
    """``min(k, n)`` entries per (year, auditor), drawn uniformly without replacement.

    Every entry's key is a hash of the seed, its place in its workbook
    (``source_file``, ``sheet_row``) and, where it landed several times, the
    number of the copy. Each stratum keeps its ``k`` smallest keys. The rank
    filter lets Spark keep only ``k`` rows per stratum in each partition before
    the shuffle, so a large stratum never travels whole. The same seed gives the
    same sample however Spark deals out the rows.
    """
    shown = ["year", "auditor", "branch_id", "month", "account_group", "actual", "budget"]
    copies = facts.groupBy("source_file", "sheet_row", *shown).agg(F.count("*").alias("_copies"))
    each = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies"))))
    keyed = each.withColumn("_key", F.xxhash64(F.lit(int(seed)), "source_file", "sheet_row", "_copy"))
    w = Window.partitionBy("year", "auditor").orderBy("_key")
    return keyed.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= int(k)).select(*shown)


# Smoothing ----------------------------------------------------------------------

SMOOTHING = 0.3


def revenue_trend_smoothing(base: DataFrame, alpha: float = SMOOTHING) -> DataFrame:
    """Exponentially smoothed monthly revenue per branch, gaps filled with 0.

    ``s_1 = x_1`` and ``s_t = α·x_t + (1 − α)·s_(t−1)``. A branch's timeline is
    one array, bounded by the ledger's time span, over which the recursion runs.
    """
    monthly = branch_month_summary(base.where(F.col("month").between(1, 12)))
    month = F.col("year") * 12 + F.col("month") - 1
    branches = monthly.groupBy("branch_id").agg(
        F.map_from_entries(F.collect_list(F.struct(month.alias("at"), "rev_actual"))).alias("revenue"),
        F.sequence(F.min(month), F.max(month)).alias("months"),
    )
    months = F.transform("months", lambda at: F.struct(at.alias("at"), F.coalesce(F.try_element_at("revenue", at), F.lit(0).cast(TOTAL)).alias("x")))
    nothing = F.array().cast("array<double>")

    def extend(smoothed: Column, month: Column) -> Column:
        x = month["x"].cast("double")
        last = F.try_element_at(smoothed, F.lit(-1))
        return F.concat(smoothed, F.array(F.coalesce(F.lit(alpha) * x + F.lit(1 - alpha) * last, x)))

    rows = branches.select("branch_id", months.alias("months")).select(
        "branch_id", F.explode(F.arrays_zip("months", F.aggregate("months", nothing, extend).alias("smoothed"))).alias("row")
    )
    at = F.col("row.months.at")
    return rows.select(
        "branch_id",
        F.floor(at / 12).cast("int").alias("year"),
        (at % 12 + 1).alias("month"),
        F.col("row.months.x").alias("rev_actual"),
        F.col("row.smoothed").alias("smoothed"),
    )


# Forecast -----------------------------------------------------------------------

CANDIDATES = ("same_month", "scaled_global", "scaled_branch", "level")
GROWTH_BOUNDS = (0.5, 2.0)


def _history(base: DataFrame) -> DataFrame:
    """Realised expense per branch and calendar month (months 1..12)."""
    return branch_month_summary(base.where(F.col("month").between(1, 12))).select(
        "branch_id", "year", "month", F.col("exp_actual").cast("double").alias("x")
    )


def _candidates(base: DataFrame, history: DataFrame, target: int, cutoff: int) -> DataFrame:
    """Candidate forecasts for months ``cutoff+1..12`` of ``target`` from data up to (target, cutoff).

    * ``same_month``: the branch's same month a year earlier (0 if absent);
    * ``scaled_global``: that, times the growth of all branches' year-to-date expense;
    * ``scaled_branch``: that, times the branch's own year-to-date growth, bounded;
    * ``level``: the branch's mean monthly expense so far this year.
    """
    branches = (
        base.where((F.col("year") == target) & F.col("branch_id").isNotNull()).select("branch_id").distinct()
    )
    grid = branches.select("branch_id", F.explode(F.sequence(F.lit(cutoff + 1), F.lit(12))).alias("month"))
    earlier = history.where(F.col("year") == target - 1)
    same = earlier.select("branch_id", "month", F.col("x").alias("prev"))
    ytd = (
        history.where(F.col("year").isin(target, target - 1) & (F.col("month") <= cutoff))
        .groupBy("branch_id")
        .agg(
            F.sum(F.when(F.col("year") == target, F.col("x")).otherwise(0.0)).alias("cur"),
            F.sum(F.when(F.col("year") == target - 1, F.col("x")).otherwise(0.0)).alias("before"),
        )
    )
    g = ytd.agg(F.coalesce(F.try_divide(F.sum("cur"), F.sum("before")), F.lit(1.0))).scalar()
    lo, hi = GROWTH_BOUNDS
    own = F.try_divide(F.col("cur"), F.col("before"))
    own = F.least(F.greatest(F.coalesce(own, g), F.lit(lo)), F.lit(hi))
    prev = F.coalesce(F.col("prev"), F.lit(0.0))
    return (
        grid.join(same, ["branch_id", "month"], "left")
        .join(ytd, "branch_id", "left")
        .fillna(0.0, ["cur", "before"])
        .select(
            "branch_id",
            F.lit(int(target)).alias("year"),
            "month",
            prev.alias("same_month"),
            (prev * g).alias("scaled_global"),
            (prev * own).alias("scaled_branch"),
            (F.col("cur") / F.lit(float(cutoff))).alias("level"),
        )
    )


def forecast_horizon(base: DataFrame) -> tuple[int, int] | None:
    """(Y, L): the latest year with comparable months and its last comparable month."""
    row = (
        base.where(F.col("is_comparable"))
        .groupBy("year")
        .agg(F.max("month").alias("last"))
        .orderBy(F.col("year").desc())
        .limit(1)
        .collect()
    )
    return (int(row[0]["year"]), int(row[0]["last"])) if row else None


def backtest_errors(base: DataFrame, history: DataFrame, year: int, cutoff: int) -> DataFrame:
    """Summed absolute error of each candidate when forecasting ``year - 1`` after ``cutoff``."""
    cands = _candidates(base, history, year - 1, cutoff)
    actual = history.where(F.col("year") == year - 1).select("branch_id", "month", F.col("x").alias("actual"))
    scored = cands.join(actual, ["branch_id", "month"], "left").fillna(0.0, ["actual"])
    return scored.agg(*[F.sum(F.abs(F.col(c) - F.col("actual"))).alias(c) for c in CANDIDATES])


def expense_forecast(base: DataFrame) -> DataFrame:
    """Expense forecast for each branch and each month after the last realised one.

    Candidates are scored in a backtest one year earlier (same cutoff month)
    and the one with the smallest summed absolute error is applied. Repeating
    last year's month is one of the candidates, so the chosen method never
    does worse than it on that backtest.
    """
    horizon = forecast_horizon(base)
    schema = "branch_id bigint, year int, month int, forecast double"
    if horizon is None or horizon[1] >= 12:
        return base.sparkSession.createDataFrame([], schema)
    year, cutoff = horizon
    history = _history(base)
    errors = backtest_errors(base, history, year, cutoff).first()
    scores = {c: errors[c] for c in CANDIDATES if errors is not None and errors[c] is not None}
    best = min(scores, key=lambda c: (scores[c], CANDIDATES.index(c))) if scores else "same_month"
    return _candidates(base, history, year, cutoff).select(
        "branch_id", "year", "month", F.col(best).alias("forecast")
    )


# Anomaly scores -----------------------------------------------------------------

PEERS = ("branch_id", "account_group", "month")
MAD_SCALE = 1.4826


def ledger_anomaly_scores(entries: DataFrame) -> DataFrame:
    """Robust z-score of each entry's actual against its peers (same branch, raw group
    and calendar month, across years): ``|actual − median| / (1.4826 · MAD)``.

    Medians and MADs come from ``percentile_approx`` per peer group (mergeable,
    combined map-side). Entries meet their group's median and MAD through
    ``join_group_stats``, which splits peer groups holding a large share of the
    rows over several tasks. Entries with their median are stored, so the spread
    is derived from them without reading the ledger again. The spread has a floor of 1% of the median's size
    (and 0.01) so flat peer groups do not divide by zero. Entries without an
    actual or a full peer key get no score.
    """
    keyed = entries.where(
        F.col("actual").isNotNull() & F.col("branch_id").isNotNull()
        & F.col("account_group").isNotNull() & F.col("month").isNotNull()
    )
    centre = keyed.groupBy(*PEERS).agg(
        F.percentile_approx(F.col("actual").cast("double"), 0.5, 1000).alias("typical"),
        F.count(F.lit(1)).alias("peers"),
    )
    row_id = ("source_file", "sheet_row", "year")
    with_centre = materialize(
        join_group_stats(keyed.select("source_file", "sheet_row", "year", *PEERS, "actual"), centre, PEERS, "peers", row_id)
    )
    deviation = F.abs(F.col("actual").cast("double") - F.col("typical"))
    spread = with_centre.groupBy(*PEERS).agg(
        F.percentile_approx(deviation, 0.5, 1000).alias("mad"), F.count(F.lit(1)).alias("_n")
    )
    scale = F.greatest(F.col("mad") * MAD_SCALE, F.abs(F.col("typical")) * 0.01, F.lit(0.01))
    scored = join_group_stats(with_centre, spread, PEERS, "_n", row_id).withColumn("score", deviation / scale)
    return scored.select(
        "source_file",
        "sheet_row",
        "year",
        "month",
        "branch_id",
        "account_group",
        "actual",
        "typical",
        (F.col("mad") * MAD_SCALE).alias("spread"),
        "peers",
        "score",
    )
