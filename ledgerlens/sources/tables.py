"""Readers for the report's input tables, presenting fixed names and types.

Every reader selects only the columns the report uses, so Parquet scans read
just those columns, and casts them to the declared types. A missing column
fails here, before any job runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEDGER_COLUMNS = {
    "source_file": "string",
    "sheet_row": "bigint",
    "year": "int",
    "month": "int",
    "branch_id": "bigint",
    "account_group": "string",
    "actual": "decimal(18,4)",
    "budget": "decimal(18,4)",
    "loaded_at": "timestamp",
}

DIRECTORY_COLUMNS = {
    "row_no": "bigint",
    "branch_id": "bigint",
    "code": "string",
    "store": "string",
    "region": "string",
    "auditor": "string",
    "manager": "string",
    "supervisor": "string",
    "state": "string",
}

RULE_COLUMNS = {"rule_id": "bigint", "rule_kind": "string", "rule_value": "string"}

FILE_COLUMNS = {
    "file_path": "string",
    "folder": "string",
    "file_name": "string",
    "size_bytes": "bigint",
    "modified_at": "timestamp",
}

SHEET_COLUMNS = {
    "file_path": "string",
    "sheet_index": "int",
    "row_no": "bigint",
    "year_cell": "string",
    "month_cell": "string",
    "branch_cell": "string",
    "group_cell": "string",
    "actual_cell": "string",
    "budget_cell": "string",
    "memo_cell": "string",
}

DIRECTORY_SHEET_COLUMNS = {
    "file_path": "string",
    "sheet_index": "int",
    "row_no": "bigint",
    "branch_cell": "string",
    "code_cell": "string",
    "store_cell": "string",
    "region_cell": "string",
    "auditor_cell": "string",
    "manager_cell": "string",
    "supervisor_cell": "string",
    "state_cell": "string",
}

ATTRIBUTES = ("store", "region", "auditor", "manager", "supervisor", "state")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def conform(df: DataFrame, columns: dict[str, str], table: str) -> DataFrame:
    """Select ``columns`` by name and cast them; fail early on a missing one."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{table}: missing required columns {missing}")
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in columns.items()])


def ledger_scan(df: DataFrame) -> DataFrame:
    """The ledger under fixed names and types (amounts as ``decimal(18,4)``)."""
    return conform(df, LEDGER_COLUMNS, "ledger")


def branch_scan(df: DataFrame) -> DataFrame:
    """The branch directory under fixed names and types; ``row_no`` orders its lines."""
    return conform(df, DIRECTORY_COLUMNS, "branch directory")


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_scan(spark.read.parquet(table_path(folder, "ledger_entries")))


def read_directory(spark: SparkSession, folder: str) -> DataFrame:
    return branch_scan(spark.read.parquet(table_path(folder, "branch_directory")))


def read_rules_table(spark: SparkSession, folder: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(folder, "report_rules")), RULE_COLUMNS, "report rules")


def read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(folder, "workbook_files")), FILE_COLUMNS, "workbook files")


def read_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(folder, "sheet_rows")), SHEET_COLUMNS, "sheet rows")


def read_directory_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows = spark.read.parquet(table_path(folder, "directory_sheet_rows"))
    return conform(rows, DIRECTORY_SHEET_COLUMNS, "directory sheet rows")
