"""Workbook choice and cell typing on small made-up listings and cells."""

import datetime as dt
from decimal import Decimal

from ledgerlens.config import rules_from_rows
from ledgerlens.sources import sheets, workbooks

RULES = rules_from_rows(
    [
        (1, "ledger_file", "Expense_Map.xlsx"),
        (2, "ledger_hint", "Expense"),
        (3, "directory_file", "Branch_Regions.xlsx"),
        (4, "directory_hint", "region"),
    ]
)

# Made-up upload folders, one situation each.
FILES = [
    ("/up/a/Expense_Map.xlsx", "/up/a", "Expense_Map.xlsx"),  # exact name beside a similar one
    ("/up/a/expense map old.xlsx", "/up/a", "expense map old.xlsx"),
    ("/up/a/Branch_Regions.xlsx", "/up/a", "Branch_Regions.xlsx"),
    ("/up/b/EXPENSE_MAP (1).xlsx", "/up/b", "EXPENSE_MAP (1).xlsx"),  # similar names only
    ("/up/b/an expense.xlsx", "/up/b", "an expense.xlsx"),
    ("/up/b/~$Expense_Map.xlsx", "/up/b", "~$Expense_Map.xlsx"),  # lock file never counts
    ("/up/b/Regions of branches.xlsx", "/up/b", "Regions of branches.xlsx"),
    ("/up/c/~$Expense_Map.xlsx", "/up/c", "~$Expense_Map.xlsx"),  # only a lock file
    ("/up/d/expense.csv", "/up/d", "expense.csv"),  # not a workbook
    ("/up/d/notes.xlsx", "/up/d", "notes.xlsx"),
    ("/up/e/expense_map.xlsx", "/up/e", "expense_map.xlsx"),  # case differs from the exact name
]


def listing(spark):
    t = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(p, f, n, 1, t) for p, f, n in FILES],
        "file_path string, folder string, file_name string, size_bytes bigint, modified_at timestamp",
    )


def test_choose_workbooks(spark):
    got = {r.folder: r for r in workbooks.choose_workbooks(listing(spark), RULES).collect()}
    assert (got["/up/a"].ledger_path, got["/up/a"].ledger_exact, got["/up/a"].matches_ledger) == ("/up/a/Expense_Map.xlsx", True, 2)
    assert got["/up/a"].directory_exact is True
    assert (got["/up/b"].ledger_path, got["/up/b"].ledger_exact, got["/up/b"].matches_ledger) == ("/up/b/EXPENSE_MAP (1).xlsx", False, 2)
    assert (got["/up/b"].directory_path, got["/up/b"].directory_exact) == ("/up/b/Regions of branches.xlsx", False)
    assert (got["/up/c"].ledger_path, got["/up/c"].ledger_exact, got["/up/c"].matches_ledger) == (None, None, 0)
    assert got["/up/d"].ledger_path is None
    assert (got["/up/e"].ledger_path, got["/up/e"].ledger_exact) == ("/up/e/expense_map.xlsx", False)


def test_choice_errors(spark):
    got = sorted((r.folder, r.kind, list(r.other_xlsx)) for r in workbooks.workbook_choice_errors(listing(spark), RULES).collect())
    assert got == [
        ("/up/c", "directory", []),
        ("/up/c", "ledger", []),
        ("/up/d", "directory", ["notes.xlsx"]),
        ("/up/d", "ledger", ["notes.xlsx"]),
        ("/up/e", "directory", ["expense_map.xlsx"]),
    ]


# Made-up sheet rows: (row_no, year, month, branch, group, actual, budget).
CELLS = [
    (2, "2025", "3", "17", "02-RENT", "1234.5", "1000"),
    (3, "2025.0", " 4 ", "17.0", " padded group ", "1e3", "-2.5E-2"),
    (4, "NULL", "N/A", "", "N/D", "NaN", "#REF!"),  # null markers; N/D stays text
    (5, "2025", "Mar", "17", "x", "1", "1"),  # word in a number cell
    (6, "2025", "3", "17.5", "x", "1", "1"),  # non-integral id
    (7, "2025", "13", "17", "x", "1.234,56", "1"),  # comma decimals; month 13 is not a fault
    (8, "2025", "3", "17", "x", "12345.67895", "0.00005"),  # half-up to 4 places
    (8, "2025", "3", "17", "x", "12345.67895", "0.00005"),  # repeated row stays repeated
]


def sheet(spark):
    rows = [("f.xlsx", 0, r, y, m, b, g, a, bu, None) for r, y, m, b, g, a, bu in CELLS]
    rows.append(("f.xlsx", 1, 2, "x", "x", "x", "x", "x", "x", None))  # summary sheet is ignored
    return spark.createDataFrame(
        rows,
        "file_path string, sheet_index int, row_no bigint, year_cell string, month_cell string, branch_cell string, "
        "group_cell string, actual_cell string, budget_cell string, memo_cell string",
    )


def test_sheet_scan_types_cells(spark):
    got = sorted(tuple(r) for r in sheets.sheet_ledger_scan(sheet(spark)).collect())
    assert got == [
        ("f.xlsx", 2, 2025, 3, 17, "02-RENT", Decimal("1234.5000"), Decimal("1000.0000")),
        ("f.xlsx", 3, 2025, 4, 17, " padded group ", Decimal("1000.0000"), Decimal("-0.0250")),
        ("f.xlsx", 4, None, None, None, "N/D", None, None),
        ("f.xlsx", 8, 2025, 3, 17, "x", Decimal("12345.6790"), Decimal("0.0001")),
        ("f.xlsx", 8, 2025, 3, 17, "x", Decimal("12345.6790"), Decimal("0.0001")),
    ]


def test_sheet_quarantine_names_first_bad_column(spark):
    got = sorted(tuple(r) for r in sheets.sheet_ledger_quarantine(sheet(spark)).collect())
    assert got == [
        ("f.xlsx", 5, "month", "Mar"),
        ("f.xlsx", 6, "branch_id", "17.5"),
        ("f.xlsx", 7, "actual", "1.234,56"),
    ]
