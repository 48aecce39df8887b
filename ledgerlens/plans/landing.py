"""Landing ledger rows and directory lines into tables that reruns leave unchanged.

A landed workbook replaces all rows that the table has of it, in one commit (see
:class:`~ledgerlens.storage.ReplacedTables`). Landing again, also after a stop at
any point, gives the same table, and other workbooks' rows are not rewritten.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ReportRules
from ..operators.directory import LOOKUP_COLUMNS, disputed_attributes, latest_branches
from ..sources import sheets, workbooks
from ..sources.tables import DIRECTORY_COLUMNS, LEDGER_COLUMNS
from ..storage import ReplacedTables, table_exists

LANDED_SCHEMA = ", ".join(f"{c} {t}" for c, t in LEDGER_COLUMNS.items())
QUARANTINE_SCHEMA = "source_file string, row_no bigint, bad_column string, bad_value string"


def landed_tables(spark: SparkSession, target: str) -> ReplacedTables:
    """The tables under ``target``: ``ledger`` by year and, for uploads, ``quarantine``."""
    return ReplacedTables(spark, target, "source_file")


def read_landed(spark: SparkSession, target: str) -> DataFrame:
    """The landed ledger as it is now."""
    return landed_tables(spark, target).read("ledger", LANDED_SCHEMA)


def ledger_landing_write(ledger: DataFrame, target: str) -> DataFrame:
    """Land ``ledger`` rows per source file into ``target``; summarise the final table."""
    spark = ledger.sparkSession
    landed_tables(spark, target).replace({"ledger": ledger.select(*LEDGER_COLUMNS)}, ledger.select("source_file"))
    return read_landed(spark, target).groupBy("source_file", "year").agg(
        F.count(F.lit(1)).alias("rows"), F.max("loaded_at").alias("last_loaded_at")
    )


def folder_ledger_ingest(
    files: DataFrame, sheet_rows: DataFrame, rules: ReportRules, target: str
) -> DataFrame:
    """Per landing folder: choose the ledger workbook, type its first sheet, land the
    typed rows and the rejected rows under ``target``, both in one commit.

    Rows of other workbooks in the folder are ignored. Typed rows take the
    workbook's modification time as ``loaded_at``, so reruns write identical rows.
    The tables are replaced as a whole, so a workbook that is chosen no longer leaves them.
    """
    spark = files.sparkSession
    chosen = (
        workbooks.choose_workbooks(files, rules)
        .where(F.col("ledger_path").isNotNull())
        .select("folder", F.col("ledger_path"))
    )
    modified = files.select(F.col("file_path").alias("ledger_path"), F.col("modified_at"))
    chosen = chosen.join(modified, "ledger_path", "left")
    picked_rows = sheet_rows.join(
        chosen.select(F.col("ledger_path").alias("file_path")), "file_path", "left_semi"
    )
    typed = (
        sheets.sheet_ledger_scan(picked_rows)
        .join(chosen.select(F.col("ledger_path").alias("source_file"), F.col("modified_at").alias("loaded_at")), "source_file")
        .select(*LEDGER_COLUMNS)
    )
    rejected = sheets.sheet_ledger_quarantine(picked_rows).select(
        F.col("file_path").alias("source_file"),
        "row_no",
        "bad_column",
        "bad_value",
    )
    landed = landed_tables(spark, target)
    landed.replace({"ledger": typed, "quarantine": rejected})
    loaded = (
        landed.read("ledger", LANDED_SCHEMA)
        .groupBy(F.col("source_file").alias("ledger_path"))
        .agg(F.count(F.lit(1)).alias("loaded"))
    )
    quarantined = (
        landed.read("quarantine", QUARANTINE_SCHEMA)
        .groupBy(F.col("source_file").alias("ledger_path"))
        .agg(F.count(F.lit(1)).alias("quarantined"))
    )
    return (
        chosen.join(loaded, "ledger_path", "left")
        .join(quarantined, "ledger_path", "left")
        .select(
            "folder",
            "ledger_path",
            F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded"),
            F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined"),
        )
    )


FOLDER_DIRECTORY = {"folder": "string", "branch_id": "bigint", "row_no": "bigint"} | {c: "string" for c in LOOKUP_COLUMNS}
FOLDER_DIRECTORY_SCHEMA = ", ".join(f"{c} {t}" for c, t in FOLDER_DIRECTORY.items())


def folder_directory_ingest(files: DataFrame, sheet_rows: DataFrame, rules: ReportRules, target: str) -> DataFrame:
    """Per landing folder: choose the directory workbook, type its first sheet and keep each branch's latest line.

    The table ``directory`` under ``target`` and the rejected rows in
    ``quarantine`` are replaced as a whole in one commit, so a stop at any point
    leaves the old pair or the new one. Returns the directory as written.
    """
    chosen = workbooks.choose_workbooks(files, rules).where(F.col("directory_path").isNotNull())
    chosen = chosen.select("folder", F.col("directory_path").alias("file_path"))
    lines = sheets.sheet_directory_scan(sheet_rows).join(chosen, "file_path")
    rejected = sheets.sheet_directory_quarantine(sheet_rows).join(chosen, "file_path")
    written = ReplacedTables(files.sparkSession, target, "folder")
    written.replace(
        {
            "directory": latest_branches(lines, ["folder"]).select(*FOLDER_DIRECTORY),
            "quarantine": rejected.select("folder", F.col("file_path").alias("source_file"), "row_no", "bad_column", "bad_value"),
        }
    )
    return written.read("directory", FOLDER_DIRECTORY_SCHEMA).select(*FOLDER_DIRECTORY)


COMPANY_DIRECTORY_SCHEMA = (
    "branch_id bigint, folder string, " + ", ".join(f"{c} string" for c in LOOKUP_COLUMNS) + ", folders bigint, disputed array<string>"
)


def company_directory(files: DataFrame, sheet_rows: DataFrame, rules: ReportRules, target: str) -> DataFrame:
    """Merge all folders' branch directories into one under ``target``, each branch as its most recent folder has it.

    A folder is as recent as its directory workbook; of equally recent ones the
    smaller name counts. ``disputed`` lists the attributes on which folders disagree.
    """
    lines = folder_directory_ingest(files, sheet_rows, rules, os.path.join(target, "folders"))
    chosen = workbooks.choose_workbooks(files, rules).select("folder", F.col("directory_path").alias("file_path"))
    dated = chosen.join(files.select("file_path", "modified_at"), "file_path").select("folder", "modified_at")
    line = F.struct("folder", *LOOKUP_COLUMNS)
    latest = F.min_by(line, F.struct(-F.unix_micros("modified_at"), F.col("folder"))).alias("line")
    merged = disputed_attributes(lines.join(dated, "folder"), ["branch_id"], latest, F.count("*").alias("folders"))
    written = ReplacedTables(files.sparkSession, os.path.join(target, "company"), "branch_id", "bigint")
    written.replace({"directory": merged.select("branch_id", "line.*", "folders", "disputed")})
    return written.read("directory", COMPANY_DIRECTORY_SCHEMA)


# Directory upsert ------------------------------------------------------------

BATCH_SIZE = 1000
DIRECTORY_SCHEMA = ", ".join(f"{c} {t}" for c, t in DIRECTORY_COLUMNS.items())
PROGRESS_SCHEMA = "version bigint, batch bigint, snapshot string"
STATE_COLUMNS = ("branch_id", "row_no", *LOOKUP_COLUMNS)


def branch_directory_upsert(directory: DataFrame, target: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Merge directory lines into a current-state table under ``target``.

    A line applies if its key is new or its ``row_no`` is larger than the key's
    in the state. That alone decides, so lines may arrive in any order, also
    inside a batch that was applied before, and replaying lines changes nothing.
    Each commit writes a new snapshot (a folder in ``state``) and then logs it with
    the batches ``floor(row_no / batch_size)`` it took lines from; a snapshot
    without a log entry is ignored, so a stop at any point is safe.
    """
    spark = directory.sparkSession
    progress_path, state_dir = os.path.join(target, "progress"), os.path.join(target, "state")
    lines = directory.where(F.col("row_no").isNotNull() & F.col("branch_id").isNotNull())
    current, version = spark.createDataFrame([], DIRECTORY_SCHEMA), -1
    if table_exists(spark, progress_path):
        log = spark.read.schema(PROGRESS_SCHEMA).parquet(progress_path)
        version, snapshot = log.agg(F.max("version"), F.max_by("snapshot", "version")).first()
        current = spark.read.schema(DIRECTORY_SCHEMA).parquet(os.path.join(state_dir, snapshot))
    applied = current.select("branch_id", F.col("row_no").alias("applied"))
    newer = F.coalesce(F.col("row_no") > F.col("applied"), F.lit(True))
    pending = lines.join(applied, "branch_id", "left").where(newer).select(*DIRECTORY_COLUMNS)
    if version >= 0 and pending.isEmpty():
        return current.select(*STATE_COLUMNS)
    snapshot = f"{version + 1}-{uuid.uuid4().hex}"
    path = os.path.join(state_dir, snapshot)
    merged = latest_branches(current.unionByName(pending))
    merged.select(*DIRECTORY_COLUMNS).write.parquet(path)
    batch = F.floor(F.col("row_no") / F.lit(batch_size)).cast("bigint").alias("batch")
    log = pending.select(F.lit(version + 1).cast("bigint").alias("version"), batch, F.lit(snapshot).alias("snapshot")).distinct()
    log.coalesce(1).write.mode("append").parquet(progress_path)
    return spark.read.schema(DIRECTORY_SCHEMA).parquet(path).select(*STATE_COLUMNS)


def quarantine_by_folder(files: DataFrame, sheet_rows: DataFrame, rules: ReportRules) -> DataFrame:
    """Rejected first-sheet rows of each folder's chosen ledger workbook, per bad column,
    so uploaders know what to fix."""
    chosen = (
        workbooks.choose_workbooks(files, rules)
        .where(F.col("ledger_path").isNotNull())
        .select("folder", F.col("ledger_path").alias("file_path"))
    )
    picked = sheet_rows.join(chosen.select("file_path"), "file_path", "left_semi")
    return (
        sheets.sheet_ledger_quarantine(picked)
        .join(chosen, "file_path")
        .groupBy("folder", F.col("file_path").alias("ledger_path"), "bad_column")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("row_no").alias("first_row_no"))
    )


FOLDER_DIRECTORY_SQL = workbooks.CHOICES_CTE_SQL + f"""
, lines AS ({sheets.DIRECTORY_LINES_SQL}),
numbered AS (
  SELECT folder, lines.*, row_number() OVER (PARTITION BY folder, branch_id ORDER BY row_no DESC) AS n
  FROM lines JOIN per_folder ON file_path = coalesce(d_exact_path, d_sim_path)
  WHERE branch_id IS NOT NULL
)
SELECT {', '.join(FOLDER_DIRECTORY)} FROM numbered WHERE n = 1
"""

COMPANY_DIRECTORY_SQL = f"""
WITH lines AS ({FOLDER_DIRECTORY_SQL}),
dated AS (
  SELECT l.*, row_number() OVER (PARTITION BY branch_id ORDER BY modified_at DESC, l.folder) AS n
  FROM lines l JOIN ({workbooks.CHOOSE_WORKBOOKS_SQL}) c ON l.folder = c.folder JOIN workbook_files w ON w.file_path = c.directory_path
),
counts AS (
  SELECT branch_id, count(*) AS folders,
    list_filter([{', '.join(f"CASE WHEN count(DISTINCT coalesce({c}, chr(0))) > 1 THEN '{c}' END" for c in LOOKUP_COLUMNS)}],
                lambda x: x IS NOT NULL) AS disputed
  FROM lines GROUP BY branch_id
)
SELECT d.branch_id, folder, {', '.join(LOOKUP_COLUMNS)}, folders, disputed FROM dated d JOIN counts c ON d.branch_id = c.branch_id WHERE n = 1
"""

QUARANTINE_BY_FOLDER_SQL = workbooks.CHOICES_CTE_SQL + f"""
, chosen AS (
  SELECT folder, coalesce(l_exact_path, l_sim_path) AS ledger_path FROM per_folder
  WHERE coalesce(l_exact_path, l_sim_path) IS NOT NULL
),
bad AS ({sheets.SHEET_LEDGER_QUARANTINE_SQL})
SELECT c.folder, c.ledger_path, b.bad_column, count(*) AS rows, min(b.row_no) AS first_row_no
FROM bad b JOIN chosen c ON b.file_path = c.ledger_path
GROUP BY c.folder, c.ledger_path, b.bad_column
"""
