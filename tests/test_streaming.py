"""Streaming jobs: rows arriving in any order and batch size, with restarts, end
equal to the batch result; replays neither lose nor repeat rows."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens import jobs
from ledgerlens.config import load_rules
from ledgerlens.operators import directory as dir_ops
from ledgerlens.operators import facts
from ledgerlens.sources import tables
from ledgerlens.storage import KeyedTable
from ledgerlens.streaming import ledger_stream as ls
from ledgerlens.streaming import live_report

from .helpers import assert_same_rows


def split_table(src: str, dst: str, parts: int, seed: int = 3) -> list[str]:
    """Write ``src`` shuffled into ``parts`` files under ``dst``; return their paths."""
    table = pq.read_table(src)
    import numpy as np

    order = np.random.default_rng(seed).permutation(table.num_rows)
    table = table.take(order)
    os.makedirs(dst, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dst, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _static(spark, folder):
    return tables.read_directory(spark, folder), load_rules(tables.read_rules_table(spark, folder))


def test_branch_month_totals_with_restart_equals_batch(spark, odd, tmp_path):
    landing = str(tmp_path / "landing")
    all_parts = str(tmp_path / "all")
    paths = split_table(os.path.join(odd, "ledger_entries.parquet"), all_parts, 6)
    os.makedirs(landing)
    directory, rules = _static(spark, odd)
    state = str(tmp_path / "state")
    # First run sees half the files, in batches of two files.
    for p in paths[:3]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    first = ls.stream_branch_month_totals(ls.ledger_stream(spark, landing, max_files=2), directory, rules, state)
    assert first.count() > 0
    # The rest lands; the restarted job resumes from its checkpoint.
    for p in paths[3:]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    final = ls.stream_branch_month_totals(ls.ledger_stream(spark, landing, max_files=2), directory, rules, state)
    expected = jobs.branch_month_summary(spark, odd)
    assert_same_rows(final.toPandas(), expected.toPandas())
    # A rerun with nothing new leaves the result as it is.
    again = ls.stream_branch_month_totals(ls.ledger_stream(spark, landing, max_files=2), directory, rules, state)
    assert_same_rows(again.toPandas(), expected.toPandas())


def test_year_kpis_revise_when_months_become_comparable(spark, odd, tmp_path):
    landing = str(tmp_path / "landing")
    paths = split_table(os.path.join(odd, "ledger_entries.parquet"), str(tmp_path / "all"), 4, seed=11)
    os.makedirs(landing)
    directory, rules = _static(spark, odd)
    state = str(tmp_path / "state")
    os.link(paths[0], os.path.join(landing, "a.parquet"))
    ls.stream_year_kpis(ls.ledger_stream(spark, landing), directory, rules, state)
    for i, p in enumerate(paths[1:]):
        os.link(p, os.path.join(landing, f"b{i}.parquet"))
    final = ls.stream_year_kpis(ls.ledger_stream(spark, landing, max_files=1), directory, rules, state)
    assert_same_rows(final.toPandas(), jobs.year_kpis(spark, odd).toPandas())


def test_other_streams_equal_batch(spark, odd, tmp_path):
    landing = str(tmp_path / "landing")
    split_table(os.path.join(odd, "ledger_entries.parquet"), landing, 5, seed=5)
    directory, rules = _static(spark, odd)
    months = ls.stream_comparable_months(ls.ledger_stream(spark, landing, max_files=2), directory, rules, str(tmp_path / "m"))
    assert sorted((r.year, r.month) for r in months.collect()) == sorted(
        (r.year, r.month) for r in jobs.comparable_months(spark, odd).collect()
    )
    late = ls.stream_late_entries(ls.ledger_stream(spark, landing, max_files=2), str(tmp_path / "l"))
    assert_same_rows(late.toPandas(), jobs.late_entries(spark, odd).toPandas())
    daily = ls.stream_daily_arrivals(ls.ledger_stream(spark, landing, max_files=3), str(tmp_path / "d"))
    ledger = tables.read_ledger(spark, odd)
    assert daily.agg({"rows": "sum"}).first()[0] == ledger.count()


def test_directory_state_keeps_largest_row_no_in_any_order(spark, odd, tmp_path):
    landing = str(tmp_path / "landing")
    split_table(os.path.join(odd, "branch_directory.parquet"), landing, 4, seed=9)
    state = ls.stream_directory_state(ls.directory_stream(spark, landing, max_files=1), str(tmp_path / "s"))
    expected = dir_ops.latest_branches(tables.read_directory(spark, odd))
    assert_same_rows(state.toPandas(), expected.toPandas())


@pytest.mark.parametrize("name", ["stream_daily_arrivals", "stream_directory_state"])
def test_tables_of_many_files_stream_like_one_file(spark, odd, tmp_path, name):
    folder = str(tmp_path)
    for table in ("ledger_entries", "branch_directory"):
        split_table(os.path.join(odd, f"{table}.parquet"), os.path.join(folder, f"{table}.parquet"), 3)
    job = getattr(jobs, name)
    assert_same_rows(job(spark, folder).toPandas(), job(spark, odd).toPandas())


def batch_sections(spark, folder):
    return live_report.all_sections(jobs.shared_base(spark, folder)).toPandas()


def test_live_report_of_mixed_arrivals_equals_batch(spark, odd, tmp_path):
    """Directory lines before, between and after the entries they describe, with a restart."""
    entries = split_table(os.path.join(odd, "ledger_entries.parquet"), str(tmp_path / "e"), 3, seed=2)
    lines = split_table(os.path.join(odd, "branch_directory.parquet"), str(tmp_path / "l"), 4, seed=4)
    rules, state = _static(spark, odd)[1], str(tmp_path / "state")
    for name in ("entries", "lines"):
        os.makedirs(tmp_path / name)

    def run():
        ledger = ls.ledger_stream(spark, str(tmp_path / "entries"), max_files=1)
        directory = ls.directory_stream(spark, str(tmp_path / "lines"), max_files=2)
        return live_report.stream_live_report(ledger, directory, rules, state)

    os.link(lines[0], tmp_path / "lines/0.parquet")
    assert run().isEmpty()
    for i in (0, 1):
        os.link(entries[i], tmp_path / f"entries/{i}.parquet")
    assert not run().isEmpty()
    os.link(entries[2], tmp_path / "entries/2.parquet")
    for i in (1, 2, 3):
        os.link(lines[i], tmp_path / f"lines/{i}.parquet")
    expected = batch_sections(spark, odd)
    assert_same_rows(run().toPandas(), expected)
    assert_same_rows(run().toPandas(), expected)


def test_the_live_report_reads_what_arrives_once(spark, odd, tmp_path):
    read = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(branch_id):
        read.add(1)
        return branch_id

    ledger = ls.ledger_stream(spark, odd, "ledger_entries.parquet").withColumn("branch_id", counted("branch_id"))
    directory = ls.directory_stream(spark, odd, "branch_directory.parquet")
    live_report.stream_live_report(ledger, directory, _static(spark, odd)[1], str(tmp_path))
    assert read.value == tables.read_ledger(spark, odd).count()


def test_live_report_of_missing_keys_and_repeated_lines(spark, odd, tmp_path):
    rules = _static(spark, odd)[1]
    sale = rules.revenue_groups[0]
    rows = [(2025, 1, 1, sale, 5), (2025, 1, 1, sale, 5), (2025, None, 1, None, 2), (2025, 1, None, None, 3), (None, 1, 1, sale, 7), (2025, 1, 2, "x", None)]
    ledger = spark.createDataFrame(rows, "year int, month int, branch_id bigint, account_group string, actual int")
    ledger = ledger.withColumns({"actual": F.col("actual").cast("decimal(18,4)"), "budget": F.lit(1).cast("decimal(18,4)")})
    first, later = [(1, 1, "north"), (1, 1, "north"), (2, None, "south")], [(4, 1, None), (3, 1, "west"), (5, 2, "east")]

    def lines(of):
        found = spark.createDataFrame(of, "row_no bigint, branch_id bigint, region string")
        return found.withColumns({c: F.lit(None).cast(t) for c, t in tables.DIRECTORY_COLUMNS.items() if c not in found.columns})

    live = live_report.LiveReport(spark, rules, str(tmp_path))
    for batch, (entries, of) in enumerate([(ledger, first), (ledger, first), (ledger.limit(0), later)]):
        live.add(batch, entries, lines(of))
        now = facts.report_base(ledger.unionByName(ledger) if batch else ledger, lines(first + later if batch == 2 else first), rules)
        assert_same_rows(live.sections.read().toPandas(), live_report.all_sections(now).toPandas(), tol=0)


def test_a_repeated_batch_of_the_live_report_changes_nothing(spark, odd, tmp_path):
    ledger, directory = tables.read_ledger(spark, odd), tables.read_directory(spark, odd)
    live = live_report.LiveReport(spark, _static(spark, odd)[1], str(tmp_path))
    one = ledger.where("year = 2025 AND month = 3")
    live.add(0, ledger.where("NOT (year <=> 2025 AND month <=> 3)"), directory)
    live.add(1, one, directory.limit(0))
    live.add(1, one, directory.limit(0))
    expected = batch_sections(spark, odd)
    assert_same_rows(live.sections.read().toPandas(), expected)
    # The second batch published rows of its year only, and only those that changed.
    published = spark.read.parquet(str(tmp_path / "sections/rows")).where("run >= '000000000001'")
    assert {r["year"] for r in published.select("year").distinct().collect()} == {2025}
    assert published.where("section = 'branch_month_summary' AND month <> 3").isEmpty()


def test_keyed_tables_keep_the_latest_row_of_a_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "WHOLE_EVERY", 3)
    schema = StructType.fromDDL("k int, v string")
    table = KeyedTable(spark, str(tmp_path), schema, ["k"])
    assert table.read().isEmpty()
    for batch in range(9):
        rows = [(batch % 4, f"b{batch}", False), (None, f"n{batch}", batch == 8), (7, None, batch > 0)]
        table.write(batch, spark.createDataFrame(rows, "k int, v string, gone boolean"))
    assert sorted(table.read().collect()) == [(0, "b8"), (1, "b5"), (2, "b6"), (3, "b7")]
    assert {tuple(r) for r in table.read(before=2).collect()} == {(0, "b0"), (1, "b1"), (None, "n1")}
