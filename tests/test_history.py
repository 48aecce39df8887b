"""Figures of earlier reports against reports over the entries known at the time."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators import facts, history, kpis
from ledgerlens.sources import tables

from .fixture_a import write_fixture
from .helpers import assert_same_rows

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def kpis_at(spark, folder: str, cutoff: dt.datetime):
    known = tables.read_ledger(spark, folder).where(F.col("loaded_at") < F.lit(cutoff))
    return kpis.year_kpis(facts.report_base(known, tables.read_directory(spark, folder), jobs.rules_of(spark, folder)))


def test_history_equals_a_report_at_each_time(spark, odd):
    got = jobs.published_report_history(spark, odd).toPandas()
    cutoffs = sorted(got["cutoff"].unique())
    span = tables.read_ledger(spark, odd).agg(F.min("loaded_at"), F.max("loaded_at")).first()
    assert cutoffs[0] > span[0] and cutoffs[-1] > span[1] and cutoffs[-2] <= span[1]
    columns = jobs.year_kpis(spark, odd).columns
    for cutoff in (cutoffs[0], cutoffs[len(cutoffs) // 2], cutoffs[-2], cutoffs[-1]):
        expected = kpis_at(spark, odd, cutoff.to_pydatetime().replace(tzinfo=UTC)).toPandas()
        assert_same_rows(got[got["cutoff"] == cutoff][columns], expected, tol=0)
    assert_same_rows(got[got["cutoff"] == cutoffs[-1]][columns], jobs.year_kpis(spark, odd).toPandas(), tol=0)


def test_changes_are_told_from_months_without_any(spark, odd):
    got = jobs.published_report_history(spark, odd).toPandas().sort_values(["year", "cutoff"])
    columns = jobs.year_kpis(spark, odd).columns
    for _, rows in got.groupby("year"):
        records = [tuple(r) for r in rows[columns].itertuples(index=False)]
        assert list(rows["changed"]) == [i == 0 or records[i] != records[i - 1] for i in range(len(records))]
    assert set(got["changed"]) == {True, False}


def test_a_month_counts_from_its_first_sale_on(spark, tmp_path):
    # Made-up entries: the expense lands in March, the sale that makes January comparable in May.
    folder = write_fixture(str(tmp_path / "in"))
    at = [dt.datetime(2026, 3, 31, 23, 59, 59, 999999, UTC), dt.datetime(2026, 5, 1, tzinfo=UTC)]
    entries = [(2026, 1, 1, "02-RENT", 10, 20, at[0]), (2026, 1, 1, "01-SALES", 100, 90, at[1])]
    ledger = spark.createDataFrame(
        [("f", i, *e) for i, e in enumerate(entries)],
        "source_file string, sheet_row long, year int, month int, branch_id long, account_group string, actual int, budget int, loaded_at timestamp",
    )
    ledger, directory, rules = tables.ledger_scan(ledger), tables.read_directory(spark, folder), jobs.rules_of(spark, folder)
    got = history.published_report_history(ledger, directory, rules).orderBy("cutoff").collect()
    assert [(r.cutoff.month, r.period, r.branch_count, r.exp_actual, r.exp_budget_year, r.changed) for r in got] == [
        (4, "2026", 0, 0.0, 20.0, True),
        (5, "2026", 0, 0.0, 20.0, False),  # an entry of the very first instant is not known yet
        (6, "Jan-Jan 2026", 1, 10.0, 20.0, True),
    ]
    causes = history.report_change_causes(ledger, directory, rules, dt.datetime(2026, 4, 1, tzinfo=UTC), dt.datetime(2026, 6, 1, tzinfo=UTC))
    assert [(r.exp_start, r.exp_late, r.exp_opened, r.exp_end, r.rev_opened) for r in causes.collect()] == [(0, 0, 10, 10, 100)]


def test_change_causes_add_up_to_both_reports(spark, odd):
    got = jobs.report_change_causes(spark, odd).toPandas()
    assert len(got) and (got["rev_late"] != 0).any()
    assert_same_rows(got, causes_one_by_one(spark, odd))


def causes_one_by_one(spark, folder: str):
    """The same from single entries, marked by the report of each time."""
    start, end = dt.datetime(2026, 8, 1, tzinfo=UTC), dt.datetime(2026, 10, 1, tzinfo=UTC)
    directory, rules = tables.read_directory(spark, folder), jobs.rules_of(spark, folder)

    def counted(cutoff):
        known = tables.read_ledger(spark, folder).where(F.col("loaded_at") < F.lit(cutoff))
        return facts.ledger_facts(known, directory, rules, "loaded_at").where("is_comparable AND branch_id IS NOT NULL")

    at_start, at_end = counted(start), counted(end)
    months = at_start.select("year", "month").distinct().withColumn("was_comparable", F.lit(True))
    rows = at_end.join(months, ["year", "month"], "left").withColumn("was_comparable", F.coalesce("was_comparable", F.lit(False)))
    before = F.col("was_comparable") & (F.col("loaded_at") < F.lit(start))
    conditions = {"start": before, "late": F.col("was_comparable") & ~before, "opened": ~F.col("was_comparable"), "end": F.lit(True)}
    sides = {"rev": F.col("is_revenue"), "exp": ~F.col("is_revenue")}
    sums = [
        F.coalesce(F.sum(F.when(side & condition, F.col("actual"))), F.lit(0)).alias(f"{name}_{when}")
        for name, side in sides.items()
        for when, condition in conditions.items()
    ]
    return rows.groupBy("year", "branch_id").agg(*sums, F.bool_or(~before).alias("new")).where("new").drop("new").toPandas()
