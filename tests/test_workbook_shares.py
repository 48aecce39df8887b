"""Shares of workbooks: replaced alone, adding up to the report, and withdrawn one at a time."""

import dataclasses
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators import facts, kpis
from ledgerlens.plans import workbook_shares as shares
from ledgerlens.sources import tables
from ledgerlens.storage import materialize

from .helpers import assert_same_rows


@pytest.fixture(scope="module")
def report(spark, data_root):
    odd = os.path.join(data_root, "odd")
    return tables.read_ledger(spark, odd), tables.read_directory(spark, odd), jobs.rules_of(spark, odd)


def split_up(ledger):
    """More and smaller workbooks; one holds all sales of a month, another all entries of 2027, a third only excluded branches."""
    only_sales = (F.col("year") == 2025) & (F.col("month") == 3) & (F.col("actual") > 0)
    name = (
        F.when(only_sales, "march")
        .when(F.col("year") == 2027, "next year")
        .when(F.col("branch_id") > 1_000_000, "unknown branches")
        .when(F.col("branch_id").isNull(), "no branch")
        .otherwise(F.concat(F.lit("b"), (F.col("branch_id") % 7).cast("string")))
    )
    return ledger.withColumn("source_file", name)


def test_figures_without_each_workbook(spark, report, tmp_path):
    ledger, directory, rules = report
    ledger = split_up(ledger)
    shares.store_shares(ledger, str(tmp_path))
    got = shares.withdrawal_impact(shares.read_shares(spark, str(tmp_path)), directory, rules).toPandas()
    months = {(r.year, r.month) for r in facts.comparable_months(facts.report_base(ledger, directory, rules)).collect()}
    pairs = ledger.where("year IS NOT NULL").select("source_file", "year").distinct().collect()
    assert sorted(map(tuple, pairs)) == sorted(got[["source_file", "year"]].itertuples(index=False, name=None))
    assert got["branch_count"].isna().any() and (got["lost_months"].str.len() > 0).any()
    for workbook in ("march", "next year", "b1", "no branch"):
        rest = facts.report_base(ledger.where(F.col("source_file") != workbook), directory, rules)
        expected = kpis.year_kpis(rest).toPandas().set_index("year")
        left = {(r.year, r.month) for r in facts.comparable_months(rest).collect()}
        for row in got[got["source_file"] == workbook].itertuples():
            assert list(row.lost_months) == sorted(m for y, m in months - left if y == row.year)
            if row.year in expected.index:
                assert [getattr(row, c) for c in expected.columns] == list(expected.loc[row.year])
            else:
                assert row.period is None and row.branch_count != row.branch_count


def test_only_sales_are_followed_by_branch(spark, report, tmp_path, monkeypatch):
    ledger, directory, rules = report
    ledger, written = split_up(ledger), []
    monkeypatch.setattr(shares, "materialize", lambda df: written.append(materialize(df)) or written[-1])
    shares.store_shares(ledger, str(tmp_path))
    stored = shares.read_shares(spark, str(tmp_path))
    shares.withdrawal_impact(stored, directory, rules)
    (by_branch,) = [df for df in written if "branch" in df.columns]
    assert by_branch.columns == ["source_file", "year", "month", "branch", "sales"]
    sales = facts.kept_totals(stored, directory, rules).where("is_revenue AND month IS NOT NULL")
    assert 0 < by_branch.count() <= sales.select("source_file", "year", "month", "branch_id").distinct().count()


def test_sales_without_a_branch_or_month_and_repeated_rows(spark, report, tmp_path):
    _, directory, rules = report
    rules = dataclasses.replace(rules, excluded_regions=())
    sale, cost = next(iter(rules.revenue_groups)), None
    rows = [
        ("a", 2025, 1, None, sale, 5), ("a", 2025, 1, None, sale, 5), ("a", 2025, 2, None, sale, 7), ("a", 2025, None, None, sale, 1),
        ("b", 2025, 1, None, sale, -2), ("b", 2025, 2, None, cost, 3), ("b", None, 1, None, sale, 4), ("b", 2026, 1, None, cost, None),
    ]
    ledger = spark.createDataFrame(rows, "source_file string, year int, month int, branch_id bigint, account_group string, actual int")
    ledger = ledger.withColumns({"actual": F.col("actual").cast("decimal(18,4)"), "budget": F.lit(1).cast("decimal(18,4)")})
    shares.store_shares(ledger, str(tmp_path))
    got = shares.withdrawal_impact(shares.read_shares(spark, str(tmp_path)), directory, rules).collect()
    found = {(r.source_file, r.year): (r.branch_count, r.rev_actual, r.exp_actual, r.lost_months) for r in got}
    assert found == {("a", 2025): (0, 0, 0, [1, 2]), ("b", 2025): (1, 17, 0, []), ("b", 2026): (None, None, None, [])}


def test_a_workbook_landed_again_replaces_its_own_share(spark, report, tmp_path):
    ledger, directory, rules = report
    ledger, target = split_up(ledger), str(tmp_path)
    shares.store_shares(ledger, target)
    changed = ledger.where("source_file = 'b2'").withColumn("actual", F.col("actual") * 2).withColumn("month", F.lit(1))
    shares.store_shares(tables.ledger_scan(changed), target)
    shares.store_shares(tables.ledger_scan(changed), target)
    now = tables.ledger_scan(ledger.where("source_file <> 'b2'").unionByName(changed))
    base = shares.base_from_shares(shares.read_shares(spark, target), directory, rules)
    assert_same_rows(kpis.year_kpis(base).toPandas(), kpis.year_kpis(facts.report_base(now, directory, rules)).toPandas(), tol=0)
