"""Report outputs: the multi-year JSON document and flat section tables by year.

Every export validates first and writes nothing when a problem comes back.
The report base is written once to the shared checkpoint folder, so the sections
and figures derived from it do not read the ledger again, and a lost executor
does not send the job back to the raw scan.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ReportRules
from ..operators import facts, kpis, quality, summaries
from ..storage import ReplacedTables, materialize
from . import report

SECTION_QUERIES = {
    "year_kpis": kpis.year_kpis,
    "branch_summary": summaries.branch_summary,
    "month_summary": summaries.month_summary,
    "branch_month_summary": summaries.branch_month_summary,
    "region_summary": summaries.region_summary,
    "auditor_summary": summaries.auditor_summary,
    "account_group_summary": summaries.account_group_summary,
    "branch_account_group_summary": summaries.branch_account_group_summary,
}


class ReportValidationError(RuntimeError):
    """The ledger cannot produce a report; nothing was written."""

    def __init__(self, problems: list[tuple[int | None, str]]):
        self.problems = problems
        listed = ", ".join(f"{problem}({year})" for year, problem in problems)
        super().__init__(f"report not written: {listed}")


COUNTS_SCHEMA = "section string, year int, rows bigint"
STATUS_SCHEMA = "path string, written boolean, active_year int, years array<int>, problems array<string>"


def validated_base(ledger: DataFrame, directory: DataFrame, rules: ReportRules) -> DataFrame:
    """Stored report base, after checking that the report may run."""
    base = materialize(facts.report_base(ledger, directory, rules))
    # At most two problems per year and one more.
    problems = quality.ledger_validation(ledger, base, rules).collect()
    if problems:
        raise ReportValidationError([(p["year"], p["problem"]) for p in problems])
    return base


def budget_report_export(
    ledger: DataFrame, directory: DataFrame, rules: ReportRules, path: str
) -> DataFrame:
    """Validate, build every year's report and write the multi-year JSON document.

    Each export makes a new folder in ``path``; earlier ones stay. Its part
    files, one after the other in the order of their names, are the document.
    Returns one status row that names the folder.
    """
    reports = materialize(report.year_report(validated_base(ledger, directory, rules)))
    written = os.path.join(path, f"document-{uuid.uuid4().hex}")
    report.multi_year_document(reports).orderBy("place").select("line").write.text(written)
    # One row per report year.
    return reports.where(F.col("part") == report.META).agg(
        F.lit(written).alias("path"),
        F.lit(True).alias("written"),
        F.max("year").alias("active_year"),
        F.array_sort(F.collect_set("year")).alias("years"),
        F.array().cast("array<string>").alias("problems"),
    )


def refused_export(spark: SparkSession, path: str, refused: ReportValidationError) -> DataFrame:
    """The status row of an export that wrote nothing, with the reasons."""
    problems = [f"{problem}({year})" for year, problem in refused.problems]
    return spark.createDataFrame([(path, False, None, [], problems)], STATUS_SCHEMA)


def section_tables(spark: SparkSession, target: str) -> ReplacedTables:
    """The eight section tables under ``target``, partitioned by year and replaced together."""
    return ReplacedTables(spark, target, "year", "int")


def read_section(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A section as last written, all years."""
    written = spark.read.parquet(os.path.join(target, name)).drop("run").schema
    return section_tables(spark, target).read(name, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in written))


def write_report_sections(
    ledger: DataFrame, directory: DataFrame, rules: ReportRules, target: str
) -> DataFrame:
    """Write the eight report tables under ``target``, partitioned by year.

    All eight are replaced as a whole in one commit, so a stop leaves the old
    set or the new one. Returns rows per written table and year.
    """
    base = validated_base(ledger, directory, rules)
    section_tables(ledger.sparkSession, target).replace({name: query(base) for name, query in SECTION_QUERIES.items()})
    return written_counts(ledger.sparkSession, target)


def written_counts(spark: SparkSession, target: str) -> DataFrame:
    """Current rows per section and year."""
    tables = section_tables(spark, target)
    counts = [
        tables.read(name, "year int").groupBy("year").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("section"), "year", "rows")
        for name in SECTION_QUERIES
    ]
    return reduce(DataFrame.unionByName, counts)


def report_year_refresh(
    ledger: DataFrame, directory: DataFrame, rules: ReportRules, target: str, year: int
) -> DataFrame:
    """Recompute one year's sections and replace only that year's rows, in one commit.

    Validation covers ``year`` alone. Other years' files are not touched, also
    where a section has no rows for the year any more.
    """
    spark = ledger.sparkSession
    base = validated_base(ledger, directory, rules.with_year(int(year)))
    replaced = spark.createDataFrame([(int(year),)], "year int")
    section_tables(spark, target).replace({name: query(base) for name, query in SECTION_QUERIES.items()}, replaced)
    sections = spark.createDataFrame([(name, int(year)) for name in SECTION_QUERIES], "section string, year int")
    return sections.join(written_counts(spark, target), ["section", "year"], "left").fillna(0, "rows")
