"""Every report section kept current while ledger rows and directory lines keep arriving.

Both tables are read by one stream. A batch adds its entries to the stored
totals, replaces the directory lines it brings, and then makes the sections
anew for the years it touched: those of its entries, and those in which a
branch with a new line has entries. Rows of a section that came out different
are published, the others are left alone.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..config import ReportRules
from ..functions.money import TOTAL
from ..operators import facts, summaries
from ..operators.directory import latest_branches
from ..sources.tables import DIRECTORY_COLUMNS
from ..storage import KeyedTable, materialize
from .ledger_stream import DIRECTORY_DDL

SECTION_KEYS = {"section": "string", "year": "int", "branch_id": "bigint", "month": "int", "label": "string"}
#: Each section with the column that its label holds.
SECTIONS = {
    summaries.branch_summary: None,
    summaries.month_summary: None,
    summaries.branch_month_summary: None,
    summaries.region_summary: "region",
    summaries.auditor_summary: "auditor",
    summaries.account_group_summary: "account_group",
    summaries.branch_account_group_summary: "account_group",
}
SECTION_DDL = ", ".join(f"{c} {t}" for c, t in (SECTION_KEYS | {m: TOTAL for m in summaries.MEASURES}).items())
TOTALS_DDL = (
    "year int, month int, branch_id bigint, account_group string, actual decimal(28,4), budget decimal(28,4),"
    " actual_entries bigint, entries bigint, has_positive boolean"
)


def all_sections(base: DataFrame) -> DataFrame:
    """The rows of all seven sections under the same columns; keys and measures that a section lacks are null."""

    def rows(section, label: str | None) -> DataFrame:
        found = section(base)
        present = {"section": F.lit(section.__name__), "label": F.col(label) if label else F.lit(None)}
        present |= {c: F.col(c) for c in found.columns if c not in present}
        return found.select(
            *[present.get(c, F.lit(None)).cast(t).alias(c) for c, t in SECTION_KEYS.items()],
            *[present.get(m, F.lit(None)).cast(TOTAL).alias(m) for m in summaries.MEASURES],
        )

    return reduce(DataFrame.unionByName, [rows(*item) for item in SECTIONS.items()])


def changed_rows(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new`` that ``old`` lacks or has with other values, and the keys only ``old`` has, marked ``gone``."""
    values = [c for c in new.columns if c not in keys]
    both = old.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    row = F.struct(*values)
    sides = both.groupBy(*keys).agg(F.max(F.when(~F.col("is_new"), row)).alias("old"), F.max(F.when(F.col("is_new"), row)).alias("new"))
    return sides.where(~F.col("old").eqNullSafe(F.col("new"))).select(*keys, "new.*", F.col("new").isNull().alias("gone"))


def arrivals(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Rows of both tables in one, with what the report needs of an entry or with a ``line``."""
    needed = entries.select(*facts.LEDGER_KEYS, "actual", "budget")
    return needed.unionByName(lines.select(F.struct(*DIRECTORY_COLUMNS).alias("line")), allowMissingColumns=True)


class LiveReport:
    """The stored totals, directory lines and section rows, and how a batch changes them."""

    def __init__(self, spark: SparkSession, rules: ReportRules, state_dir: str):
        self._rules = rules

        def table(name: str, ddl: str, keys) -> KeyedTable:
            return KeyedTable(spark, os.path.join(state_dir, name), StructType.fromDDL(ddl), keys)

        self._totals = table("totals", TOTALS_DDL, facts.LEDGER_KEYS)
        self._lines = table("lines", DIRECTORY_DDL, ["branch_id"])
        self.sections = table("sections", SECTION_DDL, list(SECTION_KEYS))

    def add(self, batch: int, entries: DataFrame, lines: DataFrame) -> None:
        """Take in a batch. Everything is made from what was stored before it, so it may be repeated."""
        self.take_in(batch, arrivals(entries, lines))

    def take_in(self, batch: int, arrived: DataFrame) -> None:
        """:meth:`add` for the :func:`arrivals` of a batch, which are read once."""
        reported = arrived.where(F.col("line").isNotNull() | facts.year_filter(self._rules))
        # A line is a group of its own.
        found = materialize(facts.entry_totals(reported, ["line"]))
        arrived, lines = found.where("line IS NULL").drop("line"), found.where("line IS NOT NULL").select("line.*")
        # At most one row for each year of the ledger, here and below.
        years = [r["year"] for r in arrived.select("year").distinct().collect()]
        before = self._totals.read(batch).where(F.col("year").isin(years))
        sums = before.withColumn("touched", F.lit(False)).unionByName(arrived.withColumn("touched", F.lit(True)))
        sums = sums.groupBy(*facts.LEDGER_KEYS).agg(
            *[F.sum(c).alias(c) for c in ("actual", "budget", "actual_entries", "entries")],
            *[F.bool_or(c).alias(c) for c in ("has_positive", "touched")],
        )
        self._totals.write(batch, sums.where("touched"))

        known = self._lines.read(batch)
        latest = latest_branches(known.unionByName(lines)).select(*DIRECTORY_COLUMNS)
        new_lines = materialize(changed_rows(known, latest, ["branch_id"]))
        self._lines.write(batch, new_lines)

        totals = self._totals.read(batch + 1)
        moved = totals.where(~F.col("year").isin(years)).join(new_lines.select("branch_id"), "branch_id", "left_semi")
        years = sorted({*years, *(r["year"] for r in moved.select("year").distinct().collect())})
        if not years:
            return
        in_years = F.col("year").isin(years)
        base = materialize(facts.base_from_totals(totals.where(in_years), self._lines.read(batch + 1), self._rules))
        self.sections.write(batch, changed_rows(self.sections.read(batch).where(in_years), all_sections(base), list(SECTION_KEYS)))


def stream_live_report(entries: DataFrame, lines: DataFrame, rules: ReportRules, state_dir: str) -> DataFrame:
    """Take in all that has arrived in both streams and return the sections' rows."""
    spark = entries.sparkSession
    live = LiveReport(spark, rules, state_dir)
    query = (
        arrivals(entries, lines)
        .writeStream.foreachBatch(lambda arrived, batch: live.take_in(batch, arrived))
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return live.sections.read()
