"""Double bookings on entries made up for the test."""

import datetime as dt
from decimal import Decimal

from ledgerlens.operators.reconciliation import double_booked_entries
from ledgerlens.sources.tables import LEDGER_COLUMNS


def test_copies_postings_and_sets(spark):
    day = [dt.datetime(2026, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 9)]
    rows = [
        ("a", 2, 2025, 1, 1, "02-RENT", 10, 0, day[0]),
        ("a", 2, 2025, 1, 1, "02-RENT", 10, 0, day[0]),  # landed again: the same posting
        ("a", 3, 2025, 1, 1, " 02-rent\t", 10, 99, day[3]),  # another row, the budget does not matter
        ("b", 2, 2025, 1, 1, "02-RENT", 10, 0, day[2]),  # another workbook
        ("b", 3, 2025, 1, 1, "02-RENT", 11, 0, day[0]),  # other amount
        ("b", 4, 2025, 2, 1, "02-RENT", 10, 0, day[0]),  # other month
        ("c", 2, 2025, 3, 1, "01-SALES", -5, 0, day[0]),
        ("c", 3, 2025, 3, 1, "01-SALES", -5, 0, day[1]),
        *[("d", i, 2025, 4, 1, "03-FUEL", 0, 7, day[0]) for i in (2, 3)],  # nothing booked
        *[("e", i, 2025, None, 1, "03-FUEL", 4, 7, day[0]) for i in (2, 3)],
        *[("e", i, 2025, 5, 1, None, 4, 7, day[0]) for i in (4, 5)],
        *[("f", 2, 2025, 6, 1, "03-FUEL", 4, 7, day[0]) for _ in range(3)],  # one row that landed three times
    ]
    rows = [(*r[:6], Decimal(r[6]), Decimal(r[7]), r[8]) for r in rows]
    ledger = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in LEDGER_COLUMNS.items()))
    got = double_booked_entries(ledger).collect()
    assert sorted((r.month, r.label, r.actual, r.postings, r.files, r.excess, r.last_loaded_at.day) for r in got) == [
        (1, "02-RENT", 10, 3, 2, 20, 4),
        (3, "01-SALES", -5, 2, 1, -5, 2),
    ]
