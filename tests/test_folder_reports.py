"""Directory uploads and the reports of many upload folders at once."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens import jobs, storage
from ledgerlens.operators import facts, kpis, quality
from ledgerlens.plans import export, folder_reports, landing
from ledgerlens.sources import tables, workbooks
from ledgerlens.storage import ReplacedTables, write_text_by_key

from .helpers import assert_same_rows


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def inputs(spark, odd):
    return {
        "files": tables.read_workbook_files(spark, odd),
        "sheet_rows": tables.read_sheet_rows(spark, odd),
        "directory_rows": tables.read_directory_sheet_rows(spark, odd),
        "rules": jobs.rules_of(spark, odd),
    }


def document(path: str) -> dict:
    return json.loads("".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(f"{glob.escape(path)}/part-*"))))


def test_directory_ingest_survives_a_stop_and_repeated_rows(spark, inputs, tmp_path, monkeypatch):
    files, rows, rules, target = inputs["files"], inputs["directory_rows"], inputs["rules"], str(tmp_path / "d")

    def quarantine():
        schema = "folder string, " + landing.QUARANTINE_SCHEMA
        return ReplacedTables(spark, target, "folder").read("quarantine", schema).toPandas()

    first, rejected = landing.folder_directory_ingest(files, rows, rules, target).toPandas(), quarantine()
    assert len(first) and len(rejected) and not first.duplicated(["folder", "branch_id"]).any()

    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(type(rows), "coalesce", stop)  # the commit is the only write that is made a single file
        with pytest.raises(KeyboardInterrupt):
            landing.folder_directory_ingest(files, rows.limit(5), rules, target)
    assert_same_rows(quarantine(), rejected)
    again = landing.folder_directory_ingest(files, rows.unionByName(rows).repartition(7), rules, target).toPandas()
    assert_same_rows(again, first)
    assert_same_rows(quarantine().drop_duplicates(), rejected.drop_duplicates())


def test_a_workbook_that_is_chosen_no_longer_leaves_the_tables(spark, inputs, tmp_path):
    files, rows, rules, target = inputs["files"], inputs["sheet_rows"], inputs["rules"], str(tmp_path / "l")
    landing.folder_ledger_ingest(files, rows, rules, target)
    gone = landing.read_landed(spark, target).select("source_file").first()[0]
    landing.folder_ledger_ingest(files.where(F.col("file_path") != gone), rows, rules, target)
    assert landing.read_landed(spark, target).where(F.col("source_file") == gone).isEmpty()


@pytest.fixture(scope="module")
def reported(spark, inputs, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("reports"))
    return target, folder_reports.folder_report_export(*inputs.values(), target).toPandas()


def test_each_folder_is_reported_as_if_alone(spark, inputs, reported, tmp_path):
    target, status = reported
    files, rules = inputs["files"], inputs["rules"]
    assert set(status["folder"]) == {r[0] for r in files.select("folder").distinct().collect()}
    paths = ReplacedTables(spark, f"{target}/status", "folder").read("documents", "folder string, path string").toPandas()
    written = {f: os.path.join(p, d) for f, p in paths.dropna().itertuples(index=False) for d in os.listdir(p) if d.endswith(f.replace("/", "%2F"))}
    choices = {r["folder"]: r for r in workbooks.choose_workbooks(files, rules).collect()}
    by_problem = {tuple(r.problems): r.folder for r in status.itertuples()}
    assert {("no_ledger",), ("no_directory",), ()} <= set(by_problem)
    valid = status[status["problems"].str.len() == 0]
    # The largest reports, and one folder for every combination of problems.
    for folder in [*valid.sort_values("branch_count")["folder"].tail(2), *by_problem.values()]:
        row, choice = status[status["folder"] == folder].iloc[0], choices[folder]
        if not choice["ledger_path"] or not choice["directory_path"]:
            expected = [f"no_{kind}" for kind in ("directory", "ledger") if not choice[f"{kind}_path"]]
            assert list(row["problems"]) == expected and folder not in written
            continue
        ledger = landing.read_landed(spark, f"{target}/ledgers").where(F.col("source_file") == choice["ledger_path"])
        directory = ReplacedTables(spark, f"{target}/directories", "folder").read("directory", landing.FOLDER_DIRECTORY_SCHEMA)
        directory = directory.where(F.col("folder") == folder)
        base = facts.report_base(ledger, directory, rules)
        problems = sorted({r["problem"] for r in quality.ledger_validation(ledger, base, rules).collect()})
        assert list(row["problems"]) == problems and (folder in written) == (not problems)
        if problems:
            assert row[["years", "period"]].isna().all()
            continue
        alone = export.budget_report_export(ledger, directory, rules, str(tmp_path)).first()
        assert document(written[folder]) == document(alone["path"])
        active = kpis.year_kpis(base).orderBy(F.desc("year")).first()
        assert list(row["years"]) == alone["years"] and row["active_year"] == active["year"]
        assert [row[c] for c in folder_reports.FIGURES] == [active[c] for c in folder_reports.FIGURES]


def test_a_bad_folder_changes_no_other_row(spark, inputs, reported, tmp_path):
    _, status = reported
    spoiled = status[status["problems"].str.len() == 0]["folder"].iloc[0]
    rows = inputs["sheet_rows"]
    # Words made up in place of the years of one folder's workbooks.
    bad = rows.withColumn("year_cell", F.when(F.col("file_path").startswith(spoiled + "/"), F.lit("soon")).otherwise(F.col("year_cell")))
    got = folder_reports.folder_report_export(*(inputs | {"sheet_rows": bad}).values(), str(tmp_path)).toPandas()
    assert list(got[got["folder"] == spoiled]["problems"].iloc[0]) == ["no_year"]
    assert_same_rows(got[got["folder"] != spoiled], status[status["folder"] != spoiled])


def test_documents_cost_no_process_each(reported):
    # Hadoop's local file system starts processes for the permissions of a new file and leaves a checksum beside it.
    files = [f for path in glob.glob(f"{glob.escape(reported[0])}/documents-*") for _, _, names in os.walk(path) for f in names]
    assert any(f.startswith("part-") for f in files) and not [f for f in files if f.endswith(".crc")]


def test_text_by_key_is_laid_out_as_spark_does(spark, tmp_path, monkeypatch):
    # Made-up names with every character that a partition's folder may not hold as it is.
    keys = ["", "/a b/c", "/a b/c%2F", "x=1:y", "".join(map(chr, range(1, 128))), "São~é", "last"]
    rows = [(k, n, None if n == 5 else f"{k.strip()[:3]} {n} ç") for k in keys for n in range(40)]
    lines = spark.createDataFrame(rows, "key string, n int, line string").repartition(5).orderBy("key", "n").select("key", "line")

    def texts(path):
        assert all(not f.startswith(".part") or f.endswith(".crc") for _, _, names in os.walk(path) for f in names)
        found = {d: sorted(glob.glob(f"{glob.escape(os.path.join(path, d))}/part-*")) for d in os.listdir(path) if "=" in d}
        return {d: b"".join(open(f, "rb").read() for f in parts) for d, parts in found.items()}

    write_text_by_key(lines, str(tmp_path / "tasks"))
    with monkeypatch.context() as m:
        m.setattr(storage, "mounted_path", lambda *_: None)  # as for a store that only Spark reaches
        write_text_by_key(lines, str(tmp_path / "spark"))
    got = texts(tmp_path / "tasks")
    assert len(got) == len(keys) and got == texts(tmp_path / "spark")
