"""How published figures came about: what the report knew at earlier times, and why it changed since.

Late entries change a report in two ways. They add to months that count
already, and they can make a month comparable, from when on everything booked
in it counts. An amount therefore enters the comparable totals when both it
and its month's first sale have landed. With that time known for each amount,
one running sum gives the figures of all earlier reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import ReportRules
from ..functions import total
from ..functions.money import TOTAL
from ..storage import materialize
from .facts import entry_totals, kept_totals
from .kpis import YEAR_TOTALS, headline
from .quality import MICROS_PER_DAY


def utc_month(ts: str) -> Column:
    """The timestamp's calendar month in UTC, counted from year 0."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def month_start(month: Column) -> Column:
    """The first instant (UTC) of a month as counted by :func:`utc_month`."""
    day = F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1))
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * F.lit(MICROS_PER_DAY))


def _openings(cells: DataFrame, known: str) -> DataFrame:
    """``(year, month, opened)``: the least ``known`` at which the month has a sale. Bounded by the time span."""
    sales = cells.where(F.col("is_revenue") & F.col("has_positive") & F.col("month").isNotNull())
    return sales.groupBy("year", "month").agg(F.min(known).alias("opened"))


def _sides(measure: str) -> dict[str, Column]:
    rev = F.col("is_revenue")
    return {"rev": F.when(rev, F.col(measure)), "exp": F.when(~rev, F.col(measure))}


def published_report_history(ledger: DataFrame, directory: DataFrame, rules: ReportRules) -> DataFrame:
    """Each year's headline figures as the report would have shown them at the start of every month.

    ``changed`` tells whether a year's figures differ from a month earlier. The
    ledger is read once, however many months there are.
    """
    totals = materialize(entry_totals(ledger.withColumn("known", utc_month("loaded_at") + 1), ["known"]))
    cells = kept_totals(totals, directory, rules)
    cells = materialize(cells.select("known", "year", "month", "branch_id", "actual", "budget", "is_revenue", "has_positive"))
    openings = _openings(cells, "known")
    counted = cells.join(F.broadcast(openings), ["year", "month"]).withColumn("at", F.greatest("known", "opened"))

    # All of these have at most one row for each year and month of landing.
    actual, budget = _sides("actual"), _sides("budget")
    booked = cells.groupBy("year", F.col("known").alias("at")).agg(
        *[total(value).alias(f"{side}_budget_year") for side, value in budget.items()]
    )
    comparable = counted.groupBy("year", "at").agg(
        *[total(value).alias(f"{side}_actual") for side, value in actual.items()],
        *[total(value).alias(f"{side}_budget") for side, value in budget.items()],
    )
    first_sales = counted.where("is_revenue").groupBy("year", "branch_id").agg(F.min("at").alias("at"))
    branches = first_sales.groupBy("year", "at").agg(F.count("*").alias("branch_count"))
    months = openings.groupBy("year", F.col("opened").alias("at")).agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"))
    changes = booked
    for part in (comparable, branches, months):
        changes = changes.unionByName(part, allowMissingColumns=True)
    changes = changes.groupBy("year", "at").agg(
        *[F.sum(c).alias(c) for c in (*YEAR_TOTALS, "branch_count")], F.min("first_month").alias("first_month"), F.max("last_month").alias("last_month")
    )

    last = totals.agg(F.max("known")).scalar()
    cutoffs = booked.groupBy("year").agg(F.min("at").alias("first")).select("year", F.explode(F.sequence("first", last)).alias("at"))
    in_order = Window.partitionBy("year").orderBy("at")

    def so_far(column: str) -> Column:
        return F.coalesce(F.sum(column).over(in_order), F.lit(0))

    figures = cutoffs.join(changes, ["year", "at"], "left").select(
        "year",
        month_start(F.col("at")).alias("cutoff"),
        *[so_far(c).cast(TOTAL).alias(c) for c in YEAR_TOTALS],
        so_far("branch_count").alias("branch_count"),
        F.min("first_month").over(in_order).alias("first_month"),
        F.max("last_month").over(in_order).alias("last_month"),
    )
    shown = headline(figures, "cutoff")
    content = F.struct(*[c for c in shown.columns if c != "cutoff"])
    return shown.withColumn("changed", ~content.eqNullSafe(F.lag(content).over(Window.partitionBy("year").orderBy("cutoff"))))


def report_change_causes(
    ledger: DataFrame, directory: DataFrame, rules: ReportRules, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """Why each branch's comparable revenue and expense changed between the reports of two times.

    ``late`` amounts landed in months that counted already; ``opened`` ones are
    those of months that became comparable in between, whenever they landed.
    """
    known = F.when(F.col("loaded_at") < F.lit(start), 0).when(F.col("loaded_at") < F.lit(end), 1)
    arrived = ledger.withColumn("known", known).where("known IS NOT NULL")
    cells = kept_totals(entry_totals(arrived, ["known"]), directory, rules)
    cells = materialize(cells.select("known", "year", "month", "branch_id", "actual", "is_revenue", "has_positive"))
    counted = cells.join(F.broadcast(_openings(cells, "known")), ["year", "month"]).where("branch_id IS NOT NULL")
    cause = F.when(F.col("opened") == 1, "opened").when(F.col("known") == 1, "late").otherwise("start")
    counted = counted.withColumn("cause", cause)
    sums = [
        total(F.when(condition, value)).alias(f"{side}_{name}")
        for side, value in _sides("actual").items()
        for name, condition in [(c, F.col("cause") == c) for c in ("start", "late", "opened")] + [("end", F.lit(True))]
    ]
    changed = counted.groupBy("year", "branch_id").agg(*sums, F.bool_or(F.col("cause") != "start").alias("is_changed"))
    return changed.where("is_changed").drop("is_changed")
