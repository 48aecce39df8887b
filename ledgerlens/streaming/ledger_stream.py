"""Keeping report figures current while ledger rows and directory lines land.

Each job reads its source folder as a file stream, keeps its state in a
streaming aggregation, and merges the rows that a micro-batch changed into the
result (``foreachBatch``), so the work of a batch follows what arrived. Progress
and state live in a checkpoint under the cluster's shared ``spark.checkpoint.dir``:
a restart resumes after the last committed batch, and a replayed batch
publishes the same rows again, so rows are neither lost nor counted twice. State
is bounded by the grouping keys (years × months × branches × groups), not by
the number of rows.

Jobs run with ``availableNow`` triggers: they process everything present and
stop, which suits scheduled runs; the same plans run continuously with a
processing-time trigger.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ReportRules
from ..functions import total
from ..operators import facts, kpis, quality
from ..operators.directory import LATEST_BRANCHES_SQL, is_excluded
from ..operators.facts import FACTS_CTE_SQL
from ..operators.kpis import YEAR_KPIS_SQL
from ..operators.quality import LATE_ENTRIES_SQL
from ..operators.summaries import BRANCH_MONTH_SUMMARY_SQL, side_measures
from ..sources.tables import DIRECTORY_COLUMNS, LEDGER_COLUMNS, branch_scan, ledger_scan
from ..storage import KeyedTable

LEDGER_DDL = ", ".join(f"{c} {t}" for c, t in LEDGER_COLUMNS.items())
DIRECTORY_DDL = ", ".join(f"{c} {t}" for c, t in DIRECTORY_COLUMNS.items())


def read_stream(spark: SparkSession, folder: str, pattern: str, ddl: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(ddl).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(folder)


def ledger_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    return ledger_scan(read_stream(spark, folder, pattern, LEDGER_DDL, max_files))


def directory_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    return branch_scan(read_stream(spark, folder, pattern, DIRECTORY_DDL, max_files))


def run_updates(aggregated: DataFrame, keys: Sequence[str], state_dir: str) -> DataFrame:
    """Run a streaming aggregation to the end of its input and return the result by ``keys``."""
    result = KeyedTable(aggregated.sparkSession, os.path.join(state_dir, "result"), aggregated.schema, keys)
    query = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(lambda changed, batch: result.write(batch, changed))
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return result.read()


def kept_entries(stream: DataFrame, directory: DataFrame, rules: ReportRules) -> DataFrame:
    """Streamed entries of the reported years, branches attached, exclusions applied."""
    return (
        facts.attach_branches(stream.where(facts.year_filter(rules)), directory, rules)
        .where(~is_excluded(rules))
        .withColumn("is_revenue", facts.is_revenue(rules))
    )


def stream_branch_month_totals(stream: DataFrame, directory: DataFrame, rules: ReportRules, state_dir: str) -> DataFrame:
    """Branch-by-month totals kept current as entries land; equals the batch section."""
    aggregated = (
        kept_entries(stream, directory, rules)
        .where(F.col("branch_id").isNotNull() & F.col("month").isNotNull())
        .groupBy("year", "branch_id", "month")
        .agg(*side_measures(with_presence=False))
    )
    return run_updates(aggregated, ["year", "branch_id", "month"], state_dir)


def stream_comparable_months(stream: DataFrame, directory: DataFrame, rules: ReportRules, state_dir: str) -> DataFrame:
    """Months as they become comparable, with the landing time of their first sale."""
    aggregated = (
        kept_entries(stream, directory, rules)
        .where(F.col("is_revenue") & (F.col("actual") > 0) & F.col("month").isNotNull())
        .groupBy("year", "month")
        .agg(F.min("loaded_at").alias("first_loaded_at"))
    )
    return run_updates(aggregated, ["year", "month"], state_dir)


def stream_year_kpis(stream: DataFrame, directory: DataFrame, rules: ReportRules, state_dir: str) -> DataFrame:
    """Headline figures kept current as entries land.

    What is kept current are the entries' totals by year, month, branch and raw
    group. The figures are made from those when they are read, so a month that
    turns comparable later revises earlier totals.
    """
    totals = facts.entry_totals(stream.where(facts.year_filter(rules)))
    current = run_updates(totals, facts.LEDGER_KEYS, state_dir)
    return kpis.year_kpis(facts.base_from_totals(current, directory, rules))


def utc_day(ts: str = "loaded_at"):
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(quality.MICROS_PER_DAY)).cast("int"))


def stream_daily_arrivals(stream: DataFrame, state_dir: str) -> DataFrame:
    """Rows, files and amounts per UTC day of arrival.

    State is kept per (day, file) so the distinct file count per day is exact.
    """
    per_file = stream.groupBy(utc_day().alias("day"), "source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("actual").alias("actual"), F.sum("budget").alias("budget")
    )

    current = run_updates(per_file, ["day", "source_file"], state_dir)
    return current.groupBy("day").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("files"),
        total("actual").alias("actual"),
        total("budget").alias("budget"),
    )


def stream_late_entries(stream: DataFrame, state_dir: str, days: int = 45) -> DataFrame:
    """Late-landing entries raised as they arrive, per year, month and branch."""
    aggregated = (
        quality.late_flags(stream.where(F.col("month").between(1, 12) & F.col("year").isNotNull()), days)
        .where(F.col("is_late"))
        .groupBy("year", "month", "branch_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            total("actual").alias("actual"),
            F.max(F.floor(F.col("delay_micros") / F.lit(quality.MICROS_PER_DAY))).cast("bigint").alias("max_delay_days"),
        )
    )
    return run_updates(aggregated, ["year", "month", "branch_id"], state_dir)


def stream_directory_state(stream: DataFrame, state_dir: str) -> DataFrame:
    """Current directory kept as lines arrive in any order: a key keeps its largest row_no."""
    fields = [c for c in DIRECTORY_COLUMNS if c != "branch_id"]
    aggregated = (
        stream.where(F.col("branch_id").isNotNull())
        .groupBy("branch_id")
        .agg(F.max(F.struct(*fields)).alias("line"))
    )
    current = run_updates(aggregated, ["branch_id"], state_dir)
    return current.select("branch_id", *[F.col(f"line.{c}").alias(c) for c in fields])


# Reference SQL (DuckDB) for the final state after all rows arrived, used by the tests.

STREAM_BRANCH_MONTH_TOTALS_SQL = BRANCH_MONTH_SUMMARY_SQL

STREAM_COMPARABLE_MONTHS_SQL = FACTS_CTE_SQL + """
SELECT year, month, min(loaded_at) AS first_loaded_at
FROM facts WHERE is_revenue AND actual > 0 AND month IS NOT NULL GROUP BY year, month
"""

STREAM_YEAR_KPIS_SQL = YEAR_KPIS_SQL

STREAM_DAILY_ARRIVALS_SQL = """
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS day, count(*) AS rows, count(DISTINCT source_file) AS files,
  coalesce(sum(actual), 0) AS actual, coalesce(sum(budget), 0) AS budget
FROM ledger_entries GROUP BY 1
"""

STREAM_LATE_ENTRIES_SQL = LATE_ENTRIES_SQL

STREAM_DIRECTORY_STATE_SQL = LATEST_BRANCHES_SQL
