"""The whole report for every upload folder at once.

Each folder brings its own two workbooks. They are typed, checked and reported
in the same few jobs for all folders, keyed by folder, so the number of jobs
does not grow with the folders and a bad folder changes no other one's report.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ReportRules
from ..operators import facts, kpis, quality
from ..sources import workbooks
from ..storage import ReplacedTables, materialize, write_text_by_key
from . import landing, report

SCOPE = ["folder"]
FIGURES = ("period", "branch_count", "rev_actual", "exp_actual", "result")
STATUS = {
    "folder": "string",
    "problems": "array<string>",
    "years": "array<int>",
    "active_year": "int",
    "period": "string",
    "branch_count": "bigint",
    "rev_actual": "double",
    "exp_actual": "double",
    "result": "double",
}
STATUS_SCHEMA = ", ".join(f"{c} {t}" for c, t in STATUS.items()) + ", path string"


def _problems(choices: DataFrame, totals: DataFrame, base: DataFrame, rules: ReportRules) -> DataFrame:
    """``(folder, problems)`` for every folder: the workbooks it lacks or, with both found, what its data lack."""
    complete = choices.where("ledger_path IS NOT NULL AND directory_path IS NOT NULL").select("folder")
    found = quality.ledger_validation(totals, base, rules, complete).join(complete, "folder", "left_semi")
    found = found.groupBy("folder").agg(F.array_sort(F.collect_set("problem")).alias("found"))
    missing = [F.when(F.col(f"{kind}_path").isNull(), F.lit(f"no_{kind}")) for kind in sorted(workbooks.KINDS)]
    return choices.join(found, "folder", "left").select(
        "folder", F.concat(F.array_compact(F.array(*missing)), F.coalesce("found", F.array().cast("array<string>"))).alias("problems")
    )


def folder_report_export(
    files: DataFrame, sheet_rows: DataFrame, directory_rows: DataFrame, rules: ReportRules, target: str
) -> DataFrame:
    """Write the multi-year document of every folder whose data allow a report; one status row per folder.

    ``target`` gets the typed rows and the rejected ones of both kinds of
    workbook (``ledgers``, ``directories``), a new folder of documents, and the
    status rows with each document's ``path``. The status is committed last, so
    it never names half a document. A document is the text of its part files,
    one after the other in the order of their names.
    """
    spark = files.sparkSession
    ledgers, documents = os.path.join(target, "ledgers"), os.path.join(target, f"documents-{uuid.uuid4().hex}")
    landing.folder_ledger_ingest(files, sheet_rows, rules, ledgers)
    directory = landing.folder_directory_ingest(files, directory_rows, rules, os.path.join(target, "directories"))

    choices = workbooks.choose_workbooks(files, rules).select("folder", "ledger_path", "directory_path")
    by_workbook = facts.entry_totals(landing.read_landed(spark, ledgers), ["source_file"])
    # A folder has one ledger workbook, so its entries are added up already.
    totals = materialize(by_workbook.join(choices.select("folder", F.col("ledger_path").alias("source_file")), "source_file"))
    base = materialize(facts.base_from_totals(totals, directory, rules, SCOPE))
    problems = materialize(_problems(choices, totals, base, rules))

    valid = base.join(problems.where(F.size("problems") == 0), "folder", "left_semi")
    # A partition column that may be null would be sorted again by itself, which mixes up a document's lines.
    valid = valid.withColumn("folder", F.coalesce("folder", F.lit("")))
    reports = materialize(report.year_report(valid, SCOPE)).withColumn("folder", F.coalesce("folder", F.lit("")))
    lines = report.multi_year_document(reports, SCOPE)
    write_text_by_key(lines.orderBy("folder", "place").select("folder", "line"), documents)

    years = kpis.year_kpis(valid, SCOPE).groupBy("folder").agg(
        F.array_sort(F.collect_list("year")).alias("years"), F.max(F.struct("year", *FIGURES)).alias("active")
    )
    status = problems.join(years, "folder", "left").select(
        "folder", "problems", "years", F.col("active.year").alias("active_year"), *[f"active.{c}" for c in FIGURES],
        F.when(F.size("problems") == 0, F.lit(documents)).alias("path"),
    )
    published = ReplacedTables(spark, os.path.join(target, "status"), "folder")
    published.replace({"documents": status})
    return published.read("documents", STATUS_SCHEMA).select(*STATUS)
