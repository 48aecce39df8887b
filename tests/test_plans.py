"""Plan shape and partitioning properties: pushdown, no Python in the core
report, no Cartesian products, and results independent of partitioning."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.config import load_rules
from ledgerlens.operators import facts, summaries
from ledgerlens.sources import tables

from .helpers import assert_same_rows

CORE = ["branch_summary", "month_summary", "branch_month_summary", "region_summary", "year_kpis",
        "account_group_summary", "classification_audit", "ledger_facts", "enrich_ledger"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name", CORE)
def test_core_plans_stay_in_the_jvm(spark, folder, name):
    plan = plan_of(getattr(jobs, name)(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name}: {node}"


def test_scan_reads_only_needed_columns_and_pushes_year_filter(spark, folder):
    df = jobs.branch_summary(spark, folder)
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    ledger_scans = [line for line in formatted.splitlines() if line.startswith("ReadSchema") and "account_group" in line]
    assert ledger_scans and all("loaded_at" not in s and "source_file" not in s for s in ledger_scans)
    assert "IsNotNull(year)" in formatted


def test_repartitioned_inputs_give_the_same_report(spark, folder):
    ledger = tables.read_ledger(spark, folder)
    directory = tables.read_directory(spark, folder)
    rules = load_rules(tables.read_rules_table(spark, folder))
    plain = summaries.branch_summary(facts.report_base(ledger, directory, rules))
    shuffled = summaries.branch_summary(
        facts.report_base(ledger.repartition(13, "sheet_row"), directory.repartition(3).orderBy(F.rand(1)), rules)
    )
    assert_same_rows(plain.toPandas(), shuffled.toPandas())


def test_results_hold_without_broadcast_joins(spark, folder):
    """The shuffled-join path (a directory too large to broadcast) gives the same answers."""
    expected = {name: getattr(jobs, name)(spark, folder).toPandas() for name in ("enrich_ledger", "branch_summary")}
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    old = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        df = jobs.enrich_ledger(spark, folder)
        assert "SortMergeJoin" in plan_of(df)
        assert_same_rows(df.toPandas(), expected["enrich_ledger"])
        assert_same_rows(jobs.branch_summary(spark, folder).toPandas(), expected["branch_summary"])
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.mark.parametrize("name", ["top_overspending_branches", "audit_sample"])
def test_top_k_windows_limit_before_the_shuffle(spark, folder, name):
    assert "WindowGroupLimit" in plan_of(getattr(jobs, name)(spark, folder))
