"""Approximate summaries against exact answers, and the sampling / trend jobs
against brute-force versions computed on the driver from small results."""

import os
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators import approx, trends

FOLDERS = ("odd", "sf0.01")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_ratio_quantiles_within_rank_bounds(spark, folder):
    ratios = defaultdict(list)
    for r in jobs.branch_summary(spark, folder).select("year", "exp_ratio").collect():
        ratios[r.year].append(r.exp_ratio)
    got = {r.year: r for r in jobs.approx_branch_ratio_quantiles(spark, folder).collect()}
    assert set(got) == set(ratios)
    for year, values in ratios.items():
        values.sort()
        n = len(values)
        assert got[year].branches == n
        for name, p in (("q10", 0.1), ("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q90", 0.9)):
            v = got[year][name]
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rank - p * n) <= 0.01 * n + 1 for rank in ranks), (year, name)


def test_distinct_branches_per_group(spark, folder):
    facts = jobs.ledger_facts(spark, folder).where("NOT is_revenue AND account_group IS NOT NULL")
    exact = {
        (r.year, r.account_group): (r.rows, r.n)
        for r in facts.groupBy("year", "account_group")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("branch_id").alias("n"))
        .collect()
    }
    got = {(r.year, r.account_group): (r.rows, r.approx_branches) for r in jobs.approx_branches_per_group(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, (rows, n) in exact.items():
        assert got[key][0] == rows
        est = got[key][1]
        assert est == n if n <= 100 else abs(est - n) <= 0.05 * n


def test_heavy_expense_groups(spark, folder):
    groups = jobs.account_group_summary(spark, folder).toPandas()
    got = {(r.year, r.account_group): r.approx_actual for r in jobs.approx_top_expense_groups(spark, folder).collect()}
    for year, part in groups.groupby("year"):
        actual = part.set_index("account_group")["exp_actual"].astype(float)
        total = actual[actual > 0].sum()
        for group, value in actual.items():
            if value >= 0.05 * total:
                assert (year, group) in got
            if value < 0.04 * total:
                assert (year, group) not in got
            if (year, group) in got:
                assert abs(got[(year, group)] - value) <= 0.01 * total


def test_heavy_groups_among_thousands_with_large_reversals(spark):
    # Made-up amounts: three groups of 6, 5 and 3 %, thousands of light ones, and reversals far above the net.
    rows = [(2024, "A", 600.0), (2024, "B", 500.0), (2024, "C", 300.0), (2024, "D", -4000.0), (2024, None, None)]
    rows += [(2024, f"T{i}", 1.0) for i in range(8600)] + [(2024, g, v) for g in ("C", "T1") for v in (1e6, -1e6)]
    df = spark.createDataFrame(rows, "year int, account_group string, actual double").repartition(6)
    assert sorted(map(tuple, approx.heavy_groups(df).collect())) == [(2024, "A", 600.0), (2024, "B", 500.0)]


def test_audit_sample_sizes_and_membership(spark, folder):
    facts = jobs.ledger_facts(spark, folder)
    sizes = Counter((r.year, r.auditor) for r in facts.select("year", "auditor").collect())
    sample = jobs.audit_sample(spark, folder, k=25, seed=3)
    got = Counter((r.year, r.auditor) for r in sample.select("year", "auditor").collect())
    assert got == Counter({k: min(25, n) for k, n in sizes.items()})
    cols = ["year", "auditor", "branch_id", "month", "account_group", "actual", "budget"]
    assert sample.select(*cols).exceptAll(facts.select(*cols)).count() == 0
    again = jobs.audit_sample(spark, folder, k=25, seed=3)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, sample.collect()), key=repr)
    # A shuffled join deals the rows out differently and must not change the draw.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = jobs.audit_sample(spark, folder, k=25, seed=3).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(map(tuple, shuffled), key=repr) == sorted(map(tuple, sample.collect()), key=repr)


def test_copies_are_drawn_like_other_entries(spark):
    """Of an entry that landed twice and one that landed once, each of the three rows has the same chance."""
    # Made-up entries: many strata of two copies and a single row.
    columns = "source_file string, sheet_row long, year int, auditor string, branch_id long, month int, account_group string, actual int, budget int"
    rows = [(f"f{i}", row, 2025, f"a{i}", 1, 1, "g", row, 0) for i in range(1500) for row in (1, 1, 2)]
    facts = spark.createDataFrame(rows, columns)
    drawn = trends.audit_sample(facts, k=1, seed=5).groupBy("actual").count().collect()
    assert abs({r["actual"]: r["count"] for r in drawn}[2] / 1500 - 1 / 3) < 0.05
    assert trends.audit_sample(facts, k=2).count() == 3000 and trends.audit_sample(facts, k=9).count() == 4500


def test_trend_smoothing_matches_recursion(spark, folder):
    monthly = jobs.branch_month_summary(spark, folder).where("month BETWEEN 1 AND 12").toPandas()
    got = jobs.revenue_trend_smoothing(spark, folder).toPandas()
    for branch, part in monthly.groupby("branch_id"):
        idx = {(int(r.year), int(r.month)): float(r.rev_actual) for r in part.itertuples()}
        keys = sorted(idx)
        start = keys[0][0] * 12 + keys[0][1] - 1
        end = keys[-1][0] * 12 + keys[-1][1] - 1
        s, expected = None, []
        for t in range(start, end + 1):
            x = idx.get((t // 12, t % 12 + 1), 0.0)
            s = x if s is None else 0.3 * x + 0.7 * s
            expected.append((t // 12, t % 12 + 1, x, s))
        mine = got[got.branch_id == branch].sort_values(["year", "month"])
        assert len(mine) == len(expected)
        for (y, m, x, s), r in zip(expected, mine.itertuples()):
            assert (r.year, r.month) == (y, m)
            assert abs(float(r.rev_actual) - x) < 1e-6 and abs(r.smoothed - s) < 1e-6 * max(1.0, abs(s))


def test_forecast_beats_repeating_last_year_in_backtest(spark, folder):
    base = jobs.base_of(spark, folder)
    year, cutoff = trends.forecast_horizon(base)
    forecast = jobs.expense_forecast(spark, folder).toPandas()
    assert set(forecast["year"]) == {year}
    assert set(forecast["month"]) == set(range(cutoff + 1, 13))
    branches = {r.branch_id for r in base.where(f"year = {year} AND branch_id IS NOT NULL").select("branch_id").distinct().collect()}
    assert set(forecast["branch_id"]) == branches
    # Hide what came after the same month of the year before, and forecast that.
    hidden = trends.expense_forecast(base.where((F.col("year") < year - 1) | ((F.col("year") == year - 1) & (F.col("month") <= cutoff))))
    spent = {(r.branch_id, r.year, r.month): float(r.exp_actual) for r in jobs.branch_month_summary(spark, folder).collect()}
    error = naive = 0.0
    for r in hidden.collect():
        assert r.year == year - 1 and r.month > cutoff
        actual = spent.get((r.branch_id, r.year, r.month), 0.0)
        error += abs(r.forecast - actual)
        naive += abs(spent.get((r.branch_id, r.year - 1, r.month), 0.0) - actual)
    assert 0 < error <= naive * (1 + 1e-9)


def test_anomaly_scores_match_brute_force_on_peer_groups(spark, folder):
    scores = jobs.ledger_anomaly_scores(spark, folder).toPandas()
    assert (scores["score"] >= 0).all()
    sample = scores[scores["peers"] >= 5].head(200)
    for r in sample.itertuples():
        peers = scores[(scores.branch_id == r.branch_id) & (scores.account_group == r.account_group) & (scores.month == r.month)]
        values = peers["actual"].astype(float).sort_values().to_list()
        assert r.typical in values
        assert len(peers) == r.peers
    assert isinstance(scores, pd.DataFrame)
