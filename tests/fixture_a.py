"""A small made-up ledger, directory and rule set with one edge case per row.

The rows are invented for the tests; expected answers were worked out by hand.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

LEDGER_SCHEMA = pa.schema(
    [
        ("source_file", pa.string()),
        ("sheet_row", pa.int64()),
        ("year", pa.int32()),
        ("month", pa.int32()),
        ("branch_id", pa.int64()),
        ("account_group", pa.string()),
        ("actual", pa.decimal128(18, 4)),
        ("budget", pa.decimal128(18, 4)),
        ("loaded_at", pa.timestamp("us", tz="UTC")),
    ]
)

DIRECTORY_SCHEMA = pa.schema(
    [
        ("row_no", pa.int64()),
        ("branch_id", pa.int64()),
        ("code", pa.string()),
        ("store", pa.string()),
        ("region", pa.string()),
        ("auditor", pa.string()),
        ("manager", pa.string()),
        ("supervisor", pa.string()),
        ("state", pa.string()),
    ]
)

RULES_SCHEMA = pa.schema([("rule_id", pa.int64()), ("rule_kind", pa.string()), ("rule_value", pa.string())])

DIRECTORY = [
    (1, 1, "OLD", "Old store", "South", "AUD_B", "MGR_0", "SUP_1", "GO"),  # overwritten by row 2
    (2, 1, "AAA", "Store 1", "North", "AUD_A", None, "SUP_1", "GO"),  # wins, its null manager too
    (3, 2, None, "Store 2", "North", "AUD_A", "MGR_2", "SUP_1", "GO"),  # code F2, excluded
    (4, 3, None, "São João", "North", "AUD_A", "MGR_3", "SUP_1", "MT"),  # code F3, kept
    (5, 4, "DDD", "Store 4", "South", "AUD_B", "MGR_4", "SUP_2", "MT"),  # revenue only
    (6, 5, "EEE", "Store 5", "West", "AUD_C", "MGR_5", "SUP_2", "TO"),  # expense only
    (7, 6, " xxx ", "Store 6", "North", "AUD_A", "MGR_6", "SUP_2", "TO"),  # padded excluded code
    (8, 7, "GGG", "Store 7", " closed ", "AUD_A", "MGR_7", "SUP_2", "TO"),  # padded excluded region
]

LEDGER = [
    (2025, 1, 1, "01-SALES", 800, 1000),
    (2025, 1, 1, "02-RENT", 1, 0),  # zero budget; 1/800 = 0.125% rounds to 0.12
    (2025, 2, 1, "01-SALES", 0, 500),  # February has no positive sale: a gap
    (2025, 2, 1, "02-RENT", 70, 60),
    (2025, 3, 3, " 01-sales ", 100, 0),  # revenue once normalised
    (2025, 3, 3, "01-SALES", -100, 0),  # March nets to 0 and still counts
    (2025, 3, 3, None, 30, 20),  # null group is expense
    (2025, 4, 4, "01-SALES", 200, 250),  # revenue-only month, region and auditor
    (2025, 1, 5, "02-rent", 40, 50),  # raw label kept apart from 02-RENT
    (2025, 1, 5, "03-FUEL", None, 10),  # all-null actual sums to 0
    (2025, 2, 2, "01-SALES", 999, 999),  # excluded branches must not make
    (2025, 2, 6, "01-SALES", 999, 999),  # February comparable
    (2025, 2, 7, "01-SALES", 999, 999),
    (2025, 2, 99, "01-SALES", 999, 999),  # branch missing from the directory
    (None, 1, 1, "02-RENT", 5, 5),  # seen by the audit only
    (2026, 1, 1, "01-SALES", 0, 1200),  # budget-only year
    (2026, 1, 1, "02-RENT", 0, 300),
]

RULES = [
    (1, "revenue_group", "01-SALES"),
    (2, "excluded_code", "F2"),
    (3, "excluded_code", "F33"),
    (4, "excluded_code", "XXX"),
    (5, "excluded_region", "CLOSED"),
    (6, "excluded_region", "N/D"),
    (7, "missing_label", "N/D"),
    (8, "code_prefix", "F"),
]


def _dec(v):
    return None if v is None else Decimal(v).quantize(Decimal("0.0001"))


def ledger_rows(rows):
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    out = []
    for i, (y, m, b, g, a, bu) in enumerate(rows):
        out.append(("made-up/ledger.xlsx", i + 2, y, m, b, g, _dec(a), _dec(bu), base + dt.timedelta(hours=i)))
    return out


def _write(folder: str, name: str, schema: pa.Schema, rows) -> None:
    columns = list(zip(*rows)) if rows else [[] for _ in schema]
    table = pa.Table.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(columns, schema)], schema=schema)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def write_fixture(folder: str, ledger=None, directory=None, rules=None) -> str:
    """Write the three tables as ``<name>.parquet`` into ``folder``."""
    os.makedirs(folder, exist_ok=True)
    _write(folder, "ledger_entries", LEDGER_SCHEMA, ledger_rows(LEDGER if ledger is None else ledger))
    _write(folder, "branch_directory", DIRECTORY_SCHEMA, DIRECTORY if directory is None else directory)
    _write(folder, "report_rules", RULES_SCHEMA, RULES if rules is None else rules)
    return folder
