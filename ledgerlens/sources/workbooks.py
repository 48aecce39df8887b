"""Choosing which uploaded workbook of each landing folder to read.

Per folder and kind (ledger or directory) the expected file name wins when it
is present; otherwise an ``.xlsx`` whose lower-cased name, without spaces or
underscores, contains the kind's hint is taken, the smallest path first.
Office lock files (``~$...``) never count. Everything is one aggregation per
folder over the file listing, so it scales with the number of folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import ReportRules

KINDS = ("ledger", "directory")


def is_candidate() -> Column:
    name = F.col("file_name")
    return name.endswith(".xlsx") & ~name.startswith("~$")


def name_key() -> Column:
    """File name lower-cased with spaces and underscores removed."""
    return F.regexp_replace(F.lower(F.col("file_name")), "[ _]", "")


def _kind_rules(rules: ReportRules, kind: str) -> tuple[str | None, str | None]:
    if kind == "ledger":
        return rules.ledger_file, rules.ledger_hint
    return rules.directory_file, rules.directory_hint


def _kind_flags(rules: ReportRules, kind: str) -> tuple[Column, Column]:
    expected, hint = _kind_rules(rules, kind)
    exact = (F.col("file_name") == F.lit(expected)) if expected is not None else F.lit(False)
    similar = name_key().contains(F.lit(hint.lower())) if hint is not None else F.lit(False)
    cand = is_candidate()
    return cand & exact, cand & similar


def folder_choices(files: DataFrame, rules: ReportRules) -> DataFrame:
    """One row per folder: chosen path, exact flag and match count per kind, plus
    the sorted candidate names (for error messages)."""
    aggs = []
    for kind in KINDS:
        exact, similar = _kind_flags(rules, kind)
        aggs += [
            F.min(F.when(exact, F.col("file_path"))).alias(f"_{kind}_exact"),
            F.min(F.when(similar, F.col("file_path"))).alias(f"_{kind}_similar"),
            F.count_if(exact | similar).alias(f"matches_{kind}"),
        ]
    aggs.append(F.array_sort(F.collect_list(F.when(is_candidate(), F.col("file_name")))).alias("other_xlsx"))
    grouped = files.groupBy("folder").agg(*aggs)
    cols = [F.col("folder")]
    for kind in KINDS:
        ex, sim = F.col(f"_{kind}_exact"), F.col(f"_{kind}_similar")
        cols += [
            F.coalesce(ex, sim).alias(f"{kind}_path"),
            F.when(ex.isNotNull(), F.lit(True)).when(sim.isNotNull(), F.lit(False)).alias(f"{kind}_exact"),
            F.col(f"matches_{kind}"),
        ]
    return grouped.select(*cols, "other_xlsx")


def choose_workbooks(files: DataFrame, rules: ReportRules) -> DataFrame:
    """Per landing folder, the ledger and directory workbook a run would read."""
    return folder_choices(files, rules).select(
        "folder", "ledger_path", "ledger_exact", "matches_ledger", "directory_path", "directory_exact"
    )


def workbook_choice_errors(files: DataFrame, rules: ReportRules) -> DataFrame:
    """Folders missing a ledger or directory workbook, with the ``.xlsx`` names found."""
    choices = folder_choices(files, rules)
    missing = F.array(
        *[F.when(F.col(f"{kind}_path").isNull(), F.lit(kind)) for kind in KINDS]
    )
    return (
        choices.select("folder", "other_xlsx", F.explode(missing).alias("kind"))
        .where(F.col("kind").isNotNull())
        .select("folder", "kind", "other_xlsx")
    )


# Reference SQL (DuckDB) over the raw tables, used by the tests -------------------

CHOICES_CTE_SQL = """
WITH r AS (
  SELECT max(CASE WHEN rule_kind = 'ledger_file' THEN rule_value END) AS ledger_file,
         max(CASE WHEN rule_kind = 'ledger_hint' THEN lower(rule_value) END) AS ledger_hint,
         max(CASE WHEN rule_kind = 'directory_file' THEN rule_value END) AS directory_file,
         max(CASE WHEN rule_kind = 'directory_hint' THEN lower(rule_value) END) AS directory_hint
  FROM report_rules
),
f AS (
  SELECT w.*, (w.file_name LIKE '%.xlsx' AND NOT starts_with(w.file_name, '~$')) AS cand,
    replace(replace(lower(w.file_name), ' ', ''), '_', '') AS key
  FROM workbook_files w
),
flags AS (
  SELECT f.*,
    cand AND file_name = (SELECT ledger_file FROM r) AS l_exact,
    cand AND contains(key, (SELECT ledger_hint FROM r)) AS l_sim,
    cand AND file_name = (SELECT directory_file FROM r) AS d_exact,
    cand AND contains(key, (SELECT directory_hint FROM r)) AS d_sim
  FROM f
),
per_folder AS (
  SELECT folder,
    min(file_path) FILTER (WHERE l_exact) AS l_exact_path, min(file_path) FILTER (WHERE l_sim) AS l_sim_path,
    count(*) FILTER (WHERE l_exact OR l_sim) AS matches_ledger,
    min(file_path) FILTER (WHERE d_exact) AS d_exact_path, min(file_path) FILTER (WHERE d_sim) AS d_sim_path,
    coalesce(list_sort(list(file_name) FILTER (WHERE cand)), []) AS other_xlsx
  FROM flags GROUP BY folder
)
"""

CHOOSE_WORKBOOKS_SQL = CHOICES_CTE_SQL + """
SELECT folder, coalesce(l_exact_path, l_sim_path) AS ledger_path,
  CASE WHEN l_exact_path IS NOT NULL THEN true WHEN l_sim_path IS NOT NULL THEN false END AS ledger_exact,
  matches_ledger,
  coalesce(d_exact_path, d_sim_path) AS directory_path,
  CASE WHEN d_exact_path IS NOT NULL THEN true WHEN d_sim_path IS NOT NULL THEN false END AS directory_exact
FROM per_folder
"""

WORKBOOK_CHOICE_ERRORS_SQL = CHOICES_CTE_SQL + """
SELECT folder, 'ledger' AS kind, other_xlsx FROM per_folder WHERE l_exact_path IS NULL AND l_sim_path IS NULL
UNION ALL
SELECT folder, 'directory' AS kind, other_xlsx FROM per_folder WHERE d_exact_path IS NULL AND d_sim_path IS NULL
"""

