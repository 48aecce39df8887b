"""Writes: per-file landing, folder ingest, directory upsert, report exports.
Every write is rerun to check that a second run leaves the same tables."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.operators import directory as dir_ops
from ledgerlens.plans import export, landing, report
from ledgerlens.sources import sheets, tables, workbooks
from ledgerlens.storage import ReplacedTables

from .fixture_a import write_fixture
from .helpers import assert_same_rows

LEDGER_COLS = list(tables.LEDGER_COLUMNS)


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def written_document(path: str) -> dict:
    """The part files one after the other."""
    return json.loads("".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(f"{path}/part-*"))))


def test_landing_twice_equals_input_and_relanding_replaces_one_file(spark, odd, tmp_path):
    target = str(tmp_path / "landed")
    ledger = tables.read_ledger(spark, odd)
    first = jobs.ledger_landing_write(spark, odd, target=target).toPandas()
    second = jobs.ledger_landing_write(spark, odd, target=target).toPandas()
    assert_same_rows(first, second)
    landed = landing.read_landed(spark, target).select(*LEDGER_COLS)
    assert_same_rows(landed.toPandas(), ledger.toPandas())
    # Re-land one workbook with changed amounts: only its rows change.
    one = ledger.select("source_file").distinct().orderBy("source_file").first()[0]
    changed = ledger.where(F.col("source_file") == one).withColumn("actual", F.lit(1).cast("decimal(18,4)"))
    landing.ledger_landing_write(changed, target)
    landed = landing.read_landed(spark, target).select(*LEDGER_COLS)
    expected = ledger.where(F.col("source_file") != one).unionByName(changed)
    assert_same_rows(landed.toPandas(), expected.toPandas())
    # A year that the new version of a workbook lacks is gone.
    year = changed.agg(F.max("year")).first()[0]
    landing.ledger_landing_write(changed.where(F.col("year") != year).unionByName(changed.limit(1).withColumn("year", F.lit(1999))), target)
    assert landing.read_landed(spark, target).where((F.col("source_file") == one) & (F.col("year") == year)).isEmpty()


def test_a_stop_before_the_commit_changes_nothing(spark, tmp_path, monkeypatch):
    tables_ = ReplacedTables(spark, str(tmp_path / "t"), "k")
    old = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, v int")
    tables_.replace({"x": old, "y": old})
    new = spark.createDataFrame([("a", 9)], "k string, v int")

    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(type(old), "coalesce", stop)  # the commit is the only write that is made a single file
        with pytest.raises(KeyboardInterrupt):
            tables_.replace({"x": new, "y": new}, new)
    for name in "xy":
        assert sorted(tables_.read(name, "k string, v int").collect()) == [("a", 1), ("a", 2), ("b", 3)]
    tables_.replace({"x": new, "y": new.limit(0)}, new)
    assert sorted(tables_.read("x", "k string, v int").collect()) == [("a", 9), ("b", 3)]
    assert tables_.read("y", "k string, v int").collect() == [("b", 3)]


def test_a_corrected_upload_leaves_the_quarantine(spark, odd, tmp_path):
    files, rules = tables.read_workbook_files(spark, odd), jobs.rules_of(spark, odd)
    rows, target = tables.read_sheet_rows(spark, odd), str(tmp_path / "ingest")
    first = landing.folder_ledger_ingest(files, rows, rules, target).toPandas()
    assert first["quarantined"].sum() > 0
    bad = sheets.sheet_ledger_quarantine(rows).select("file_path", "row_no")
    after = landing.folder_ledger_ingest(files, rows.join(bad, ["file_path", "row_no"], "left_anti"), rules, target).toPandas()
    assert after["quarantined"].sum() == 0 and after["loaded"].sum() == first["loaded"].sum()


def test_folder_ingest_is_rerunnable_and_accounts_for_every_row(spark, odd, tmp_path):
    target = str(tmp_path / "ingest")
    first = jobs.folder_ledger_ingest(spark, odd, target=target).toPandas()
    second = jobs.folder_ledger_ingest(spark, odd, target=target).toPandas()
    assert_same_rows(first, second)
    rules = jobs.rules_of(spark, odd)
    chosen = workbooks.choose_workbooks(tables.read_workbook_files(spark, odd), rules).where("ledger_path IS NOT NULL")
    rows = tables.read_sheet_rows(spark, odd).where("sheet_index = 0")
    picked = rows.join(chosen.select(F.col("ledger_path").alias("file_path")), "file_path", "left_semi")
    assert first["loaded"].sum() + first["quarantined"].sum() == picked.count()
    assert first["loaded"].sum() == sheets.sheet_ledger_scan(picked).count()
    assert len(first) == chosen.count()


def test_directory_upsert_any_batch_grouping_and_replay(spark, odd, tmp_path):
    target = str(tmp_path / "upsert")
    directory = tables.read_directory(spark, odd)
    expected = dir_ops.latest_branches(directory).toPandas()
    # Later lines first, from the middle of a batch on, then everything: older lines must not win.
    late = directory.where(F.col("row_no") >= 25)
    landing.branch_directory_upsert(late, target, batch_size=10)
    state = landing.branch_directory_upsert(directory, target, batch_size=10)
    assert_same_rows(state.toPandas(), expected)
    replay = landing.branch_directory_upsert(directory, target, batch_size=10)
    assert_same_rows(replay.toPandas(), expected)
    versions = spark.read.parquet(os.path.join(target, "progress")).select("version").distinct().count()
    assert versions == 2
    # The directory grows inside batches that were applied.
    grown = str(tmp_path / "grown")
    for part in (0, 1, 2):
        state = landing.branch_directory_upsert(directory.where(F.col("row_no") % 3 <= part), grown)
    assert_same_rows(state.toPandas(), expected)


def test_json_export_reads_back_with_document_names(spark, tmp_path):
    folder = write_fixture(str(tmp_path / "in"))
    out = str(tmp_path / "doc")
    status = jobs.budget_report_export(spark, folder, path=out).first()
    assert status["written"] and status["years"] == [2025, 2026] and status["problems"] == []
    assert os.path.dirname(status["path"]) == out
    doc = written_document(status["path"])
    assert doc["_multi_ano"] is True and doc["ano_ativo"] == 2026
    assert sorted(doc["anos"].keys()) == ["2025", "2026"]
    assert doc["meta"]["periodo"] == "2026"
    y25 = doc["anos"]["2025"]
    assert [b["ID_FILIAL"] for b in y25["filiais"]] == [1, 4, 3]
    assert list(y25["filiais"][0]) == [
        "ID_FILIAL", "SIGLA", "LOJA", "REGIONAL", "AUDITOR", "GERENTE", "SUPERVISOR", "ESTADO",
        "FAT_REAL", "FAT_PREV", "DESP_REAL", "DESP_PREV", "PERC_DESP", "DESVIO_FAT", "DESVIO_DESP",
    ]
    assert [g["GRUPO_CONTA"] for g in y25["grupos"]] == ["02-rent", "02-RENT", "03-FUEL"]
    assert y25["meta"]["perc_desp_real"] == 7.1
    assert "São João" in {b["LOJA"] for b in y25["filiais"]}
    assert list(doc) == ["_multi_ano", "ano_ativo", "anos", *report.PARTS]
    assert doc["anos"]["2026"]["filiais"] == [] and {n: doc[n] for n in report.PARTS} == doc["anos"]["2026"]
    # A second export leaves the first one in place.
    again = jobs.budget_report_export(spark, folder, path=out).first()["path"]
    assert again != status["path"] and written_document(again) == written_document(status["path"])


def test_document_lists_every_record_in_order(spark, data_root, tmp_path):
    """Written by many tasks, no row of which holds more than one record."""
    folder = os.path.join(data_root, "sf0.01")
    doc = written_document(jobs.budget_report_export(spark, folder, path=str(tmp_path)).first()["path"])
    branches = jobs.branch_summary(spark, folder).orderBy(F.desc("rev_actual"), "branch_id").collect()
    months = jobs.branch_month_summary(spark, folder).orderBy("branch_id", "month").collect()
    groups = jobs.branch_account_group_summary(spark, folder).orderBy("branch_id", "account_group").collect()
    for year, report_ in doc["anos"].items():
        assert list(report_) == list(report.PARTS) and report_["meta"]["ano"] == int(year)
        assert [(b["ID_FILIAL"], b["FAT_REAL"]) for b in report_["filiais"]] == [
            (r.branch_id, float(r.rev_actual)) for r in branches if r.year == int(year)
        ]
        assert [(b["ID_FILIAL"], b["MES"]) for b in report_["filiais_mes"]] == [(r.branch_id, r.month) for r in months if r.year == int(year)]
        assert [(b["ID_FILIAL"], b["GRUPO_CONTA"]) for b in report_["grupos_filial"]] == [
            (r.branch_id, r.account_group) for r in groups if r.year == int(year)
        ]
    rows = jobs.year_report(spark, folder)
    assert all(isinstance(json.loads(r.record), dict) for r in rows.collect())


def test_odd_sample_is_refused(spark, odd, tmp_path):
    problems = {r["problem"] for r in jobs.ledger_validation(spark, odd).collect()}
    assert problems == {"bad_month"}
    assert jobs.report_sections_write(spark, odd, target=str(tmp_path / "sections")).count() == 0
    assert not os.path.exists(str(tmp_path / "sections"))
    status = jobs.budget_report_export(spark, odd, path=str(tmp_path / "doc")).first()
    assert not status["written"] and status["problems"] and not os.path.exists(str(tmp_path / "doc"))


def test_sections_write_rerun_and_single_year_refresh(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    target = str(tmp_path / "sections")
    first = jobs.report_sections_write(spark, folder, target=target).toPandas()
    again = jobs.report_sections_write(spark, folder, target=target).toPandas()
    assert_same_rows(first, again)
    expected = jobs.branch_summary(spark, folder).groupBy("year").count().collect()
    got = {int(r["year"]): int(r["rows"]) for _, r in first[first["section"] == "branch_summary"].iterrows()}
    assert got == {r["year"]: r["count"] for r in expected}
    before_2024 = export.read_section(spark, target, "branch_summary").where("year = 2024").toPandas()
    refreshed = jobs.report_year_refresh(spark, folder, year=2025, target=target).toPandas()
    assert sorted(refreshed["section"]) == sorted(export.SECTION_QUERIES)
    after = export.read_section(spark, target, "branch_summary")
    assert_same_rows(after.where("year = 2024").toPandas(), before_2024)
    full = jobs.branch_summary(spark, folder).where("year = 2025").toPandas()
    assert_same_rows(after.where("year = 2025").select(*full.columns).toPandas(), full)


def test_export_refuses_bad_month_without_writing(spark, tmp_path):
    from .fixture_a import LEDGER

    folder = write_fixture(str(tmp_path / "in"), ledger=LEDGER + [(2025, 0, 1, "01-SALES", 5, 0)])
    target = str(tmp_path / "sections")
    tables_ = jobs.tables
    with pytest.raises(export.ReportValidationError, match="bad_month"):
        export.write_report_sections(
            tables_.read_ledger(spark, folder), tables_.read_directory(spark, folder), jobs.rules_of(spark, folder), target
        )
    assert not os.path.exists(target)
