"""Job entry points: each reads the input tables from a folder and returns a DataFrame.

Every function takes ``(spark, folder)`` where ``folder`` holds the tables as
``<name>.parquet``. Optional keyword parameters mirror each job's settings.
The returned DataFrames are lazy; nothing is collected here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from .config import ReportRules, load_rules
from .operators import analytics, approx, closing, history, reconciliation, trends
from .operators import directory as dir_ops
from .operators import facts as fact_ops
from .operators import kpis as kpi_ops
from .operators import quality
from .operators import summaries as sec
from .plans import export, folder_reports, landing, report, workbook_shares
from .sources import sheets, tables, workbooks
from .storage import is_folder, materialize, state_path
from .streaming import ledger_stream, live_report


def rules_of(spark: SparkSession, folder: str, year: int | None = None) -> ReportRules:
    return load_rules(tables.read_rules_table(spark, folder), year)


def base_of(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    rules = rules_of(spark, folder, year)
    return fact_ops.report_base(
        tables.read_ledger(spark, folder), tables.read_directory(spark, folder), rules
    )


# Directory -----------------------------------------------------------------


def latest_branches(spark: SparkSession, folder: str) -> DataFrame:
    return dir_ops.latest_branches(tables.read_directory(spark, folder))


def branch_report_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return dir_ops.branch_report_attributes(tables.read_directory(spark, folder), rules_of(spark, folder))


def directory_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return dir_ops.directory_key_conflicts(tables.read_directory(spark, folder))


# Entries -------------------------------------------------------------------


def enrich_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return fact_ops.enrich_ledger(
        tables.read_ledger(spark, folder), tables.read_directory(spark, folder), rules_of(spark, folder)
    )


def ledger_facts(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    return fact_ops.ledger_facts(
        tables.read_ledger(spark, folder), tables.read_directory(spark, folder), rules_of(spark, folder, year)
    )


def comparable_months(spark: SparkSession, folder: str) -> DataFrame:
    return fact_ops.comparable_months(base_of(spark, folder))


# Sections ------------------------------------------------------------------


def branch_summary(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    return sec.branch_summary(base_of(spark, folder, year))


def branch_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return sec.branch_ranking(base_of(spark, folder))


def month_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sec.month_summary(base_of(spark, folder))


def branch_month_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sec.branch_month_summary(base_of(spark, folder))


def region_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sec.region_summary(base_of(spark, folder))


def auditor_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sec.auditor_summary(base_of(spark, folder))


def supervisor_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sec.supervisor_summary(base_of(spark, folder))


def state_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sec.state_summary(base_of(spark, folder))


def manager_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sec.manager_summary(base_of(spark, folder))


def account_group_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sec.account_group_summary(base_of(spark, folder))


def branch_account_group_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sec.branch_account_group_summary(base_of(spark, folder))


def region_month_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sec.region_month_summary(base_of(spark, folder))


def branch_group_variance(spark: SparkSession, folder: str) -> DataFrame:
    return sec.branch_group_variance(base_of(spark, folder))


# Headline figures ----------------------------------------------------------


def comparable_totals(spark: SparkSession, folder: str) -> DataFrame:
    return kpi_ops.comparable_totals(base_of(spark, folder))


def group_reclassification_impact(spark: SparkSession, folder: str) -> DataFrame:
    return kpi_ops.group_reclassification_impact(base_of(spark, folder))


def annual_budget(spark: SparkSession, folder: str) -> DataFrame:
    return kpi_ops.annual_budget(base_of(spark, folder))


def period_label(spark: SparkSession, folder: str) -> DataFrame:
    return kpi_ops.period_label(base_of(spark, folder))


def year_kpis(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    return kpi_ops.year_kpis(base_of(spark, folder, year))


def ledger_years(spark: SparkSession, folder: str) -> DataFrame:
    return kpi_ops.ledger_years(tables.read_ledger(spark, folder))


def active_year(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    return kpi_ops.active_year(tables.read_ledger(spark, folder), ReportRules(year=year))


# Data quality --------------------------------------------------------------


def ledger_validation(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    rules = rules_of(spark, folder, year)
    ledger = tables.read_ledger(spark, folder)
    base = fact_ops.report_base(ledger, tables.read_directory(spark, folder), rules)
    return quality.ledger_validation(ledger, base, rules)


def classification_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.classification_audit(tables.read_ledger(spark, folder), rules_of(spark, folder))


def account_group_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.account_group_variants(tables.read_ledger(spark, folder), rules_of(spark, folder))


def duplicate_ledger_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_ledger_rows(tables.read_ledger(spark, folder))


def unmapped_branches(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unmapped_branches(tables.read_ledger(spark, folder), tables.read_directory(spark, folder))


def invalid_month_entries(spark: SparkSession, folder: str) -> DataFrame:
    return quality.invalid_month_entries(tables.read_ledger(spark, folder))


def null_field_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_field_counts(tables.read_ledger(spark, folder))


def late_entries(spark: SparkSession, folder: str, days: int = 45) -> DataFrame:
    return quality.late_entries(tables.read_ledger(spark, folder), days)


def file_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.file_load_summary(tables.read_ledger(spark, folder))


def revenue_reversals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.revenue_reversals(
        tables.read_ledger(spark, folder), tables.read_directory(spark, folder), rules_of(spark, folder)
    )


def excluded_entries_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.excluded_entries_report(
        tables.read_ledger(spark, folder), tables.read_directory(spark, folder), rules_of(spark, folder)
    )


# Analyses ------------------------------------------------------------------


def branch_period_summary(
    spark: SparkSession, folder: str, year: int = 2025, from_month: int = 1, to_month: int = 6
) -> DataFrame:
    return analytics.branch_period_summary(base_of(spark, folder), year, from_month, to_month)


def branch_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.branch_year_over_year(base_of(spark, folder))


def top_overspending_branches(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return analytics.top_overspending_branches(base_of(spark, folder), k)


def region_branch_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.region_branch_rollup(base_of(spark, folder))


def region_auditor_cube(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.region_auditor_cube(base_of(spark, folder))


def branch_month_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.branch_month_pivot(base_of(spark, folder))


def budget_attainment(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.budget_attainment(base_of(spark, folder))


def branch_ytd_running(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.branch_ytd_running(base_of(spark, folder))


def branch_budget_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.branch_budget_alerts(base_of(spark, folder))


def expense_mix_share(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.expense_mix_share(base_of(spark, folder))


# Reconciliation, history and closing ------------------------------------------


def section_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return reconciliation.section_reconciliation(base_of(spark, folder))


def double_booked_entries(spark: SparkSession, folder: str) -> DataFrame:
    return reconciliation.double_booked_entries(tables.read_ledger(spark, folder))


def published_report_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.published_report_history(
        tables.read_ledger(spark, folder), tables.read_directory(spark, folder), rules_of(spark, folder)
    )


def report_change_causes(
    spark: SparkSession,
    folder: str,
    start: dt.datetime = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc),
    end: dt.datetime = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc),
) -> DataFrame:
    return history.report_change_causes(
        tables.read_ledger(spark, folder), tables.read_directory(spark, folder), rules_of(spark, folder), start, end
    )


def workbook_withdrawal_impact(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store every workbook's share of the report; the headline figures without each of them."""
    target = target or state_path(spark, "workbook_shares", folder)
    workbook_shares.store_shares(tables.read_ledger(spark, folder), target, everything=True)
    return workbook_shares.withdrawal_impact(
        workbook_shares.read_shares(spark, target), tables.read_directory(spark, folder), rules_of(spark, folder)
    )


def year_end_outlook(spark: SparkSession, folder: str) -> DataFrame:
    return closing.year_end_outlook(base_of(spark, folder))


def expense_accruals(
    spark: SparkSession, folder: str, as_of: dt.datetime = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
) -> DataFrame:
    facts = fact_ops.ledger_facts(
        tables.read_ledger(spark, folder), tables.read_directory(spark, folder), rules_of(spark, folder), "loaded_at"
    )
    return closing.expense_accruals(facts, as_of)


def full_cost_results(spark: SparkSession, folder: str, head_office: int = 1) -> DataFrame:
    return closing.full_cost_results(shared_base(spark, folder), head_office)


# Approximate summaries, sampling and trends ----------------------------------


def approx_branch_ratio_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_branch_ratio_quantiles(base_of(spark, folder))


def approx_branches_per_group(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_branches_per_group(base_of(spark, folder))


def approx_top_expense_groups(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_expense_groups(base_of(spark, folder))


def audit_sample(spark: SparkSession, folder: str, k: int = 25, seed: int = 7) -> DataFrame:
    facts = fact_ops.ledger_facts(
        tables.read_ledger(spark, folder), tables.read_directory(spark, folder), rules_of(spark, folder), "source_file", "sheet_row"
    )
    return trends.audit_sample(facts, k, seed)


def revenue_trend_smoothing(spark: SparkSession, folder: str) -> DataFrame:
    return trends.revenue_trend_smoothing(base_of(spark, folder))


def expense_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return trends.expense_forecast(shared_base(spark, folder))


def ledger_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    rules = rules_of(spark, folder)
    entries = (
        fact_ops.attach_branches(
            tables.read_ledger(spark, folder).where(fact_ops.year_filter(rules)),
            tables.read_directory(spark, folder),
            rules,
        )
        .where(~dir_ops.is_excluded(rules))
    )
    return trends.ledger_anomaly_scores(entries)


# Workbooks and landing -------------------------------------------------------


def choose_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    return workbooks.choose_workbooks(tables.read_workbook_files(spark, folder), rules_of(spark, folder))


def workbook_choice_errors(spark: SparkSession, folder: str) -> DataFrame:
    return workbooks.workbook_choice_errors(tables.read_workbook_files(spark, folder), rules_of(spark, folder))


def sheet_ledger_scan(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.sheet_ledger_scan(tables.read_sheet_rows(spark, folder))


def sheet_ledger_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.sheet_ledger_quarantine(tables.read_sheet_rows(spark, folder))


def quarantine_by_folder(spark: SparkSession, folder: str) -> DataFrame:
    return landing.quarantine_by_folder(
        tables.read_workbook_files(spark, folder), tables.read_sheet_rows(spark, folder), rules_of(spark, folder)
    )


def ledger_landing_write(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    target = target or state_path(spark, "ledger_landing", folder)
    return landing.ledger_landing_write(tables.read_ledger(spark, folder), target)


def folder_ledger_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    target = target or state_path(spark, "folder_ingest", folder)
    return landing.folder_ledger_ingest(
        tables.read_workbook_files(spark, folder), tables.read_sheet_rows(spark, folder), rules_of(spark, folder), target
    )


def folder_directory_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write every upload folder's branch directory and its rejected rows; the directory as written."""
    target = target or state_path(spark, "folder_directories", folder)
    return landing.folder_directory_ingest(
        tables.read_workbook_files(spark, folder), tables.read_directory_sheet_rows(spark, folder), rules_of(spark, folder), target
    )


def company_directory(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write one directory of all upload folders' branches; the directory as written."""
    target = target or state_path(spark, "company_directory", folder)
    return landing.company_directory(
        tables.read_workbook_files(spark, folder), tables.read_directory_sheet_rows(spark, folder), rules_of(spark, folder), target
    )


def branch_directory_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    target = target or state_path(spark, "directory_upsert", folder)
    return landing.branch_directory_upsert(tables.read_directory(spark, folder), target)


# Report document and exports -------------------------------------------------


def shared_base(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """The report base stored once, for jobs that derive several sections from it."""
    return materialize(base_of(spark, folder, year))


def year_report(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    return report.year_report(shared_base(spark, folder, year))


def multi_year_document(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    return report.multi_year_document(materialize(year_report(spark, folder, year)))


def budget_report_export(
    spark: SparkSession, folder: str, path: str | None = None, year: int | None = None
) -> DataFrame:
    """Write the multi-year JSON document to a new folder in ``path``; one status row (nothing written on a problem)."""
    path = path or state_path(spark, "report_document", folder)
    try:
        return export.budget_report_export(
            tables.read_ledger(spark, folder), tables.read_directory(spark, folder), rules_of(spark, folder, year), path
        )
    except export.ReportValidationError as refused:
        return export.refused_export(spark, path, refused)


def folder_report_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write a JSON document for every upload folder that allows one; problems or headline figures per folder."""
    return folder_reports.folder_report_export(
        tables.read_workbook_files(spark, folder),
        tables.read_sheet_rows(spark, folder),
        tables.read_directory_sheet_rows(spark, folder),
        rules_of(spark, folder),
        target or state_path(spark, "folder_reports", folder),
    )


def report_sections_write(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the eight section tables by year; rows per written table and year (none on a problem)."""
    target = target or state_path(spark, "report_sections", folder)
    try:
        return export.write_report_sections(
            tables.read_ledger(spark, folder), tables.read_directory(spark, folder), rules_of(spark, folder), target
        )
    except export.ReportValidationError:
        return spark.createDataFrame([], export.COUNTS_SCHEMA)


def report_year_refresh(
    spark: SparkSession, folder: str, year: int | None = None, target: str | None = None
) -> DataFrame:
    """Refresh one year's section partitions; the year defaults to the latest ledger year.

    Returns the new row count per section, or no rows when validation refuses the year.
    """
    target = target or state_path(spark, "report_sections", folder)
    ledger = tables.read_ledger(spark, folder)
    if year is None:
        year = kpi_ops.active_year(ledger, ReportRules()).first()["active_year"]
    try:
        return export.report_year_refresh(
            ledger, tables.read_directory(spark, folder), rules_of(spark, folder), target, int(year)
        )
    except export.ReportValidationError:
        return spark.createDataFrame([], export.COUNTS_SCHEMA)


# Streaming -------------------------------------------------------------------


def _stream_source(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """The folder to watch and the files to take: a table's part files, or the one file it is."""
    path = tables.table_path(folder, name)
    return (path, "*.parquet") if is_folder(spark, path) else (folder, f"{name}.parquet")


def _stream_state(spark: SparkSession, job: str, folder: str) -> str:
    return state_path(spark, job, folder)


def stream_branch_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    stream = ledger_stream.ledger_stream(spark, *_stream_source(spark, folder, "ledger_entries"))
    return ledger_stream.stream_branch_month_totals(
        stream, tables.read_directory(spark, folder), rules_of(spark, folder),
        _stream_state(spark, "stream_branch_month_totals", folder),
    )


def stream_comparable_months(spark: SparkSession, folder: str) -> DataFrame:
    stream = ledger_stream.ledger_stream(spark, *_stream_source(spark, folder, "ledger_entries"))
    return ledger_stream.stream_comparable_months(
        stream, tables.read_directory(spark, folder), rules_of(spark, folder),
        _stream_state(spark, "stream_comparable_months", folder),
    )


def stream_year_kpis(spark: SparkSession, folder: str) -> DataFrame:
    stream = ledger_stream.ledger_stream(spark, *_stream_source(spark, folder, "ledger_entries"))
    return ledger_stream.stream_year_kpis(
        stream, tables.read_directory(spark, folder), rules_of(spark, folder),
        _stream_state(spark, "stream_year_kpis", folder),
    )


def stream_daily_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    stream = ledger_stream.ledger_stream(spark, *_stream_source(spark, folder, "ledger_entries"))
    return ledger_stream.stream_daily_arrivals(stream, _stream_state(spark, "stream_daily_arrivals", folder))


def stream_late_entries(spark: SparkSession, folder: str, days: int = 45) -> DataFrame:
    stream = ledger_stream.ledger_stream(spark, *_stream_source(spark, folder, "ledger_entries"))
    return ledger_stream.stream_late_entries(stream, _stream_state(spark, "stream_late_entries", folder), days)


def stream_directory_state(spark: SparkSession, folder: str) -> DataFrame:
    stream = ledger_stream.directory_stream(spark, *_stream_source(spark, folder, "branch_directory"))
    return ledger_stream.stream_directory_state(stream, _stream_state(spark, "stream_directory_state", folder))


def stream_live_report(spark: SparkSession, folder: str) -> DataFrame:
    return live_report.stream_live_report(
        ledger_stream.ledger_stream(spark, *_stream_source(spark, folder, "ledger_entries")),
        ledger_stream.directory_stream(spark, *_stream_source(spark, folder, "branch_directory")),
        rules_of(spark, folder),
        _stream_state(spark, "stream_live_report", folder),
    )
