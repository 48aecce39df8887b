"""Typing raw workbook cells into ledger rows and directory lines, and quarantining rows that do not type.

Cells arrive as text, one row per sheet row. A cell is missing when it is null
or, once stripped, empty, a spreadsheet null marker or an error value (text
starting with ``#``). Number cells must be plain decimal text (sign, point
decimals and exponent allowed); ids, years and months must be integral.
Typing is a per-row projection, so it runs fully parallel on the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import strip_label
from ..functions.labels import WHITESPACE_SQL
from .tables import ATTRIBUTES

# Cell texts read as missing values, besides empty text and "#..." error cells.
NULL_MARKERS = ("NA", "N/A", "n/a", "NaN", "nan", "-NaN", "NULL", "null", "None", "<NA>", "#N/A")

NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# (output column, cell column, integral type or None for amounts), in fault-report order.
NUMERIC_CELLS = (
    ("year", "year_cell", "int"),
    ("month", "month_cell", "int"),
    ("branch_id", "branch_cell", "bigint"),
    ("actual", "actual_cell", None),
    ("budget", "budget_cell", None),
)


def cell_present(cell: str) -> Column:
    s = strip_label(F.col(cell))
    return (
        F.col(cell).isNotNull()
        & (s != "")
        & ~s.isin(list(NULL_MARKERS))
        & ~s.startswith("#")
    )


def typed_number(cell: str, int_type: str | None) -> tuple[Column, Column]:
    """The cell's number, null if missing, and whether it types (true if missing); amounts have no ``int_type``."""
    present = cell_present(cell)
    text = strip_label(F.col(cell))
    well_formed = text.rlike(NUMBER_PATTERN)
    if int_type is None:
        value = text.try_cast("decimal(18,4)")
    else:
        exact = text.try_cast("decimal(38,18)")
        value = F.when(exact == F.floor(exact), exact.try_cast(int_type))
    return F.when(present & well_formed, value), ~present | (well_formed & value.isNotNull())


def present_text(cell: str) -> Column:
    """The cell's raw text, null if missing."""
    return F.when(cell_present(cell), F.col(cell))


def typed_cells(rows: DataFrame) -> DataFrame:
    """Add typed columns and, per number column, ``_ok_<name>`` (false when a present cell fails)."""
    out = rows
    for name, cell, int_type in NUMERIC_CELLS:
        value, ok = typed_number(cell, int_type)
        out = out.withColumn(f"_v_{name}", value).withColumn(f"_ok_{name}", ok)
    return out.withColumn("_group", present_text("group_cell"))


def first_sheet(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("sheet_index") == 0)


def all_ok() -> Column:
    ok = F.lit(True)
    for name, _, _ in NUMERIC_CELLS:
        ok = ok & F.col(f"_ok_{name}")
    return ok


def sheet_ledger_scan(rows: DataFrame) -> DataFrame:
    """First-sheet rows that type cleanly, as ledger rows (repeats kept)."""
    typed = typed_cells(first_sheet(rows)).where(all_ok())
    return typed.select(
        F.col("file_path").alias("source_file"),
        F.col("row_no").alias("sheet_row"),
        F.col("_v_year").alias("year"),
        F.col("_v_month").alias("month"),
        F.col("_v_branch_id").alias("branch_id"),
        F.col("_group").alias("account_group"),
        F.col("_v_actual").alias("actual"),
        F.col("_v_budget").alias("budget"),
    )


def sheet_ledger_quarantine(rows: DataFrame) -> DataFrame:
    """First-sheet rows with a number cell that does not type, naming the first bad column."""
    typed = typed_cells(first_sheet(rows)).where(~all_ok())
    bad_column = F.lit(None).cast("string")
    bad_value = F.lit(None).cast("string")
    for name, cell, _ in reversed(NUMERIC_CELLS):
        failed = ~F.col(f"_ok_{name}")
        bad_column = F.when(failed, F.lit(name)).otherwise(bad_column)
        bad_value = F.when(failed, F.col(cell)).otherwise(bad_value)
    return typed.select("file_path", "row_no", bad_column.alias("bad_column"), bad_value.alias("bad_value"))


def sheet_directory_scan(rows: DataFrame) -> DataFrame:
    """First-sheet rows with a branch id, as directory lines with the raw text of their other cells."""
    branch_id, _ = typed_number("branch_cell", "bigint")
    texts = [present_text(f"{name}_cell").alias(name) for name in ("code", *ATTRIBUTES)]
    return first_sheet(rows).select("file_path", "row_no", branch_id.alias("branch_id"), *texts).where("branch_id IS NOT NULL")


def sheet_directory_quarantine(rows: DataFrame) -> DataFrame:
    """First-sheet rows whose branch cell is neither missing nor a whole number."""
    _, ok = typed_number("branch_cell", "bigint")
    return first_sheet(rows).where(~ok).select(
        "file_path", "row_no", F.lit("branch_id").alias("bad_column"), F.col("branch_cell").alias("bad_value")
    )


# Reference SQL (DuckDB) over the raw tables, used by the tests -------------------


def _cell_sql(cell: str) -> str:
    text = f"trim({cell}, {WHITESPACE_SQL})"
    markers = ", ".join(f"'{m}'" for m in NULL_MARKERS)
    present = f"({cell} IS NOT NULL AND {text} <> '' AND {text} NOT IN ({markers}) AND NOT starts_with({text}, '#'))"
    return text, present


def _number_sql(text: str, int_type: str | None) -> str:
    if int_type is None:
        return f"TRY_CAST({text} AS DECIMAL(18,4))"
    exact = f"TRY_CAST({text} AS DECIMAL(38,18))"
    return f"CASE WHEN {exact} = floor({exact}) THEN TRY_CAST({exact} AS {'INTEGER' if int_type == 'int' else 'BIGINT'}) END"


def _typed_sql() -> str:
    cols = []
    for name, cell, int_type in NUMERIC_CELLS:
        text, present = _cell_sql(cell)
        formed = f"regexp_matches({text}, '{NUMBER_PATTERN}')"
        value = _number_sql(text, int_type)
        cols.append(f"CASE WHEN {present} AND {formed} THEN {value} END AS v_{name}")
        cols.append(f"(NOT {present} OR ({formed} AND {value} IS NOT NULL)) AS ok_{name}")
    _, group_present = _cell_sql("group_cell")
    cols.append(f"CASE WHEN {group_present} THEN group_cell END AS v_group")
    return "WITH typed AS (SELECT *, " + ",\n  ".join(cols) + " FROM sheet_rows WHERE sheet_index = 0)\n"


_ALL_OK_SQL = " AND ".join(f"ok_{name}" for name, _, _ in NUMERIC_CELLS)

SHEET_LEDGER_SCAN_SQL = _typed_sql() + f"""
SELECT file_path AS source_file, row_no AS sheet_row, v_year AS year, v_month AS month,
  v_branch_id AS branch_id, v_group AS account_group, v_actual AS actual, v_budget AS budget
FROM typed WHERE {_ALL_OK_SQL}
"""

SHEET_LEDGER_QUARANTINE_SQL = _typed_sql() + """
SELECT file_path, row_no,
  CASE WHEN NOT ok_year THEN 'year' WHEN NOT ok_month THEN 'month' WHEN NOT ok_branch_id THEN 'branch_id'
       WHEN NOT ok_actual THEN 'actual' ELSE 'budget' END AS bad_column,
  CASE WHEN NOT ok_year THEN year_cell WHEN NOT ok_month THEN month_cell WHEN NOT ok_branch_id THEN branch_cell
       WHEN NOT ok_actual THEN actual_cell ELSE budget_cell END AS bad_value
FROM typed WHERE NOT (""" + _ALL_OK_SQL + ")\n"


def _directory_lines_sql() -> str:
    text, present = _cell_sql("branch_cell")
    branch_id = f"CASE WHEN {present} AND regexp_matches({text}, '{NUMBER_PATTERN}') THEN {_number_sql(text, 'bigint')} END"
    cells = [f"CASE WHEN {_cell_sql(f'{name}_cell')[1]} THEN {name}_cell END AS {name}" for name in ("code", *ATTRIBUTES)]
    return f"SELECT file_path, row_no, {branch_id} AS branch_id, {', '.join(cells)} FROM directory_sheet_rows WHERE sheet_index = 0"


#: Lines of all directory workbooks, also of those without a usable branch id.
DIRECTORY_LINES_SQL = _directory_lines_sql()
