"""The dashboard document: per-year reports and the multi-year wrapper.

Field names follow the dashboard's document format (Portuguese keys). Branches
grow with the data, so no row or task holds a whole section: a report is one
row for each record, with its place in the order in which the dashboard lists
them, and the document is a table of text lines. Written in order, the lines
make one JSON document.

``scope`` names the further keys of a base that holds many reports; each of
their values gets a document of its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators import kpis, summaries

MEASURE_FIELDS = (
    ("rev_actual", "FAT_REAL"),
    ("rev_budget", "FAT_PREV"),
    ("exp_actual", "DESP_REAL"),
    ("exp_budget", "DESP_PREV"),
)

META_FIELDS = (
    ("period", "periodo"),
    ("year", "ano"),
    ("branch_count", "filiais_count"),
    ("rev_actual", "tot_fat_real"),
    ("rev_budget", "tot_fat_prev"),
    ("exp_actual", "tot_desp_real"),
    ("exp_budget", "tot_desp_prev"),
    ("rev_budget_year", "tot_fat_prev_ano"),
    ("exp_budget_year", "tot_desp_prev_ano"),
    ("exp_ratio", "perc_desp_real"),
    ("exp_ratio_budget", "perc_desp_plan"),
    ("result", "resultado"),
    ("rev_var", "dev_fat"),
    ("exp_var", "dev_desp"),
)

#: Parts of a year's report, in order: the headline figures and the seven sections.
META = "meta"
SECTION_NAMES = ("filiais", "meses", "filiais_mes", "regionais", "auditores", "grupos", "grupos_filial")
PARTS = (META, *SECTION_NAMES)

#: What records are ordered by inside their section; a section leaves those it does not use null.
PLACE = {"amount": "decimal(38,4)", "number": "bigint", "month": "int", "label": "string"}


def _amount(c: str) -> Column:
    return F.col(c).cast("double")


def _measures() -> list[Column]:
    return [_amount(src).alias(dst) for src, dst in MEASURE_FIELDS]


def _records(scope: Sequence[str], df: DataFrame, part: str, record: list[Column], **place: Column) -> DataFrame:
    """``(*scope, year, part_no, part, place, record)`` with each row of ``df`` as a JSON record."""
    keys = [place.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in PLACE.items()]
    return df.select(
        *scope,
        "year",
        F.lit(PARTS.index(part)).alias("part_no"),
        F.lit(part).alias("part"),
        F.struct(*keys).alias("place"),
        F.to_json(F.struct(*record), {"ignoreNullFields": "false"}).alias("record"),
    )


def year_report(base: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Every year's headline figures and sections, one row for each JSON record.

    Order by ``year, part_no, place`` to list them as the dashboard does. A
    section without records has no rows.
    """
    meta = [F.col(src).alias(dst) for src, dst in META_FIELDS]
    branches = [
        F.col("branch_id").alias("ID_FILIAL"),
        F.col("code").alias("SIGLA"),
        F.col("store").alias("LOJA"),
        F.col("region").alias("REGIONAL"),
        F.col("auditor").alias("AUDITOR"),
        F.col("manager").alias("GERENTE"),
        F.col("supervisor").alias("SUPERVISOR"),
        F.col("state").alias("ESTADO"),
        *_measures(),
        F.col("exp_ratio").alias("PERC_DESP"),
        F.col("rev_var").alias("DESVIO_FAT"),
        F.col("exp_var").alias("DESVIO_DESP"),
    ]
    months = [F.col("month").alias("MES"), *_measures(), F.col("month_name").alias("NOME"), F.col("exp_ratio").alias("PERC_DESP")]
    branch_months = [F.col("branch_id").alias("ID_FILIAL"), F.col("month").alias("MES"), *_measures()]
    regions = [F.col("region").alias("REGIONAL"), *_measures(), F.col("exp_ratio").alias("PERC_DESP")]
    auditors = [F.col("auditor").alias("AUDITOR"), *_measures(), F.col("exp_ratio").alias("PERC_DESP")]
    expense = [_amount("exp_actual").alias("DESP_REAL"), _amount("exp_budget").alias("DESP_PREV")]
    groups = [F.col("account_group").alias("GRUPO_CONTA"), *expense, F.col("exp_var").alias("DESVIO")]
    branch_groups = [F.col("branch_id").alias("ID_FILIAL"), F.col("account_group").alias("GRUPO_CONTA"), *expense]
    branch, month, group = F.col("branch_id"), F.col("month"), F.col("account_group")
    records = partial(_records, scope)
    parts = [
        records(kpis.year_kpis(base, scope), META, meta),
        records(summaries.branch_summary(base, scope), "filiais", branches, amount=-F.col("rev_actual"), number=branch),
        records(summaries.month_summary(base, scope), "meses", months, month=month),
        records(summaries.branch_month_summary(base, scope), "filiais_mes", branch_months, number=branch, month=month),
        records(summaries.region_summary(base, scope), "regionais", regions, label=F.col("region")),
        records(summaries.auditor_summary(base, scope), "auditores", auditors, label=F.col("auditor")),
        records(summaries.account_group_summary(base, scope), "grupos", groups, number=F.col("position")),
        records(summaries.branch_account_group_summary(base, scope), "grupos_filial", branch_groups, number=branch, label=group),
    ]
    return reduce(DataFrame.unionByName, parts)


def _line(at_root: bool, part_no: int, step: int, text: Column) -> Column:
    return F.struct(F.lit(at_root).alias("at_root"), F.lit(part_no).alias("part_no"), F.lit(step).alias("step"), text.alias("line"))


def _frame(at_root: bool, head: Column) -> list[Column]:
    """The lines around the records of one report: ``head`` and the figures, then each section's brackets."""
    lines = [_line(at_root, 0, 0, F.concat(head, F.lit(f'"{META}":'), F.col("record")))]
    for no, name in enumerate(SECTION_NAMES, 1):
        lines += [_line(at_root, no, 0, F.lit(f',"{name}":[')), _line(at_root, no, 2, F.lit("]"))]
    return [*lines, _line(at_root, len(PARTS), 0, F.lit("}"))]


def multi_year_document(reports: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """``(*scope, place, line)``: the lines of one JSON document, to be written in the order of ``place``.

    The document holds the multi-year flag, the active (latest) year, a map from
    year to report, and the active year's report again at the root. ``reports``
    is read several times, so pass a stored :func:`year_report`. Without any
    year there are no lines.
    """
    # One row per report year.
    years = Window.partitionBy(*scope)
    metas = reports.where(F.col("part") == META).select(
        *scope, "year", "record", F.min("year").over(years).alias("first_year"), F.max("year").over(years).alias("active_year")
    )
    opening = F.concat(F.lit('{"_multi_ano":true,"ano_ativo":'), F.col("active_year").cast("string"), F.lit(',"anos":{'))
    head = F.concat(
        F.when(F.col("year") == F.col("first_year"), opening).otherwise(F.lit(",")),
        F.lit('"'), F.col("year").cast("string"), F.lit('":{'),
    )
    under_year, at_root = F.array(*_frame(False, head)), F.array(*_frame(True, F.lit("},")))
    is_active = F.col("year") == F.col("active_year")
    frame = metas.select(
        *scope, "year", F.explode(F.when(is_active, F.concat(under_year, at_root)).otherwise(under_year)).alias("f")
    ).select(*scope, "year", "f.*", F.lit(None).cast(reports.schema["place"].dataType).alias("record_place"))

    records = reports.where(F.col("part") != META)
    # One row per year and section: its first record, which no comma precedes.
    starts = records.groupBy(*scope, "year", "part_no").agg(F.min("place").alias("start"))
    starts = starts.join(metas.select(*scope, "year", "active_year"), [*scope, "year"])
    listed = (
        records.join(starts if scope else F.broadcast(starts), [*scope, "year", "part_no"])
        .withColumn("at_root", F.explode(F.when(is_active, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
        .select(
            *scope, "year", "at_root", "part_no", F.lit(1).alias("step"),
            F.concat(F.when(F.col("place") == F.col("start"), "").otherwise(","), F.col("record")).alias("line"),
            F.col("place").alias("record_place"),
        )
    )
    return frame.unionByName(listed).select(
        *scope, F.struct("at_root", "year", "part_no", "step", F.col("record_place").alias("record")).alias("place"), "line"
    )
