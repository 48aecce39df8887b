"""Hand-derived answers on the small made-up fixture (one edge case per row)."""

import os

import pytest

from ledgerlens import jobs

from .fixture_a import LEDGER, write_fixture


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_fixture(str(tmp_path_factory.mktemp("fixture_a")))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_branch_summary(spark, folder):
    df = jobs.branch_summary(spark, folder)
    got = rows(df, "year", "branch_id", "code", "rev_actual", "rev_budget", "exp_actual", "exp_budget", "exp_ratio", "rev_var", "exp_var")
    assert [(y, b, c, float(ra), float(rb), float(ea), float(eb), r, v1, v2) for y, b, c, ra, rb, ea, eb, r, v1, v2 in got] == [
        (2025, 1, "AAA", 800.0, 1000.0, 1.0, 0.0, 0.12, -20.0, 0.0),
        (2025, 3, "F3", 0.0, 0.0, 30.0, 20.0, 0.0, 0.0, 50.0),
        (2025, 4, "DDD", 200.0, 250.0, 0.0, 0.0, 0.0, -20.0, 0.0),
    ]
    first = [r for r in df.collect() if r["branch_id"] == 1][0]
    assert first["region"] == "North" and first["manager"] == "N/D"
    assert [r["store"] for r in df.collect() if r["branch_id"] == 3] == ["São João"]


def test_month_summary(spark, folder):
    got = rows(jobs.month_summary(spark, folder), "year", "month", "month_name", "rev_actual", "rev_budget", "exp_actual", "exp_budget", "exp_ratio")
    assert [(y, m, n, float(a), float(b), float(c), float(d), r) for y, m, n, a, b, c, d, r in got] == [
        (2025, 1, "Jan", 800, 1000, 41, 60, 5.12),
        (2025, 2, "Fev", 0, 500, 70, 60, 0.0),
        (2025, 3, "Mar", 0, 0, 30, 20, 0.0),
        (2026, 1, "Jan", 0, 1200, 0, 300, 0.0),
    ]


def test_branch_month_summary(spark, folder):
    got = rows(jobs.branch_month_summary(spark, folder), "year", "branch_id", "month", "rev_actual", "rev_budget", "exp_actual", "exp_budget")
    assert [tuple(float(x) if i > 2 else x for i, x in enumerate(r)) for r in got] == [
        (2025, 1, 1, 800, 1000, 1, 0),
        (2025, 1, 2, 0, 500, 70, 60),
        (2025, 3, 3, 0, 0, 30, 20),
        (2025, 4, 4, 200, 250, 0, 0),
        (2025, 5, 1, 0, 0, 40, 60),
        (2026, 1, 1, 0, 1200, 0, 300),
    ]


def test_region_and_auditor(spark, folder):
    for job, key in ((jobs.region_summary, "region"), (jobs.auditor_summary, "auditor")):
        got = rows(job(spark, folder), "year", key, "rev_actual", "rev_budget", "exp_actual", "exp_budget", "exp_ratio")
        expected_key = "North" if key == "region" else "AUD_A"
        assert [(y, k, float(a), float(b), float(c), float(d), r) for y, k, a, b, c, d, r in got] == [
            (2025, expected_key, 800, 1000, 31, 20, 3.88)
        ]


def test_account_groups(spark, folder):
    got = rows(jobs.account_group_summary(spark, folder), "year", "account_group", "exp_actual", "exp_budget", "exp_var", "position")
    assert [(y, g, float(a), float(b), v, p) for y, g, a, b, v, p in got] == [
        (2025, "02-RENT", 1, 0, 0.0, 2),
        (2025, "02-rent", 40, 50, -20.0, 1),
        (2025, "03-FUEL", 0, 10, -100.0, 3),
    ]
    got = rows(jobs.branch_account_group_summary(spark, folder), "year", "branch_id", "account_group", "exp_actual", "exp_budget")
    assert [(y, b, g, float(a), float(c)) for y, b, g, a, c in got] == [
        (2025, 1, "02-RENT", 1, 0),
        (2025, 5, "02-rent", 40, 50),
        (2025, 5, "03-FUEL", 0, 10),
    ]


def test_year_kpis(spark, folder):
    got = {r["year"]: r.asDict() for r in jobs.year_kpis(spark, folder).collect()}
    y25 = got[2025]
    assert y25["period"] == "Jan-Abr 2025" and y25["branch_count"] == 3
    assert (y25["rev_actual"], y25["rev_budget"], y25["exp_actual"], y25["exp_budget"]) == (1000, 1250, 71, 80)
    assert (y25["rev_budget_year"], y25["exp_budget_year"]) == (1750, 140)
    assert (y25["exp_ratio"], y25["exp_ratio_budget"], y25["result"]) == (7.1, 6.4, 929)
    assert (y25["rev_var"], y25["exp_var"]) == (-20.0, -11.25)
    y26 = got[2026]
    assert y26["period"] == "2026" and y26["branch_count"] == 0
    assert (y26["rev_budget_year"], y26["exp_budget_year"], y26["rev_actual"], y26["exp_ratio"]) == (1200, 300, 0, 0)


def test_classification_audit(spark, folder):
    got = rows(jobs.classification_audit(spark, folder), "account_group", "kind", "entries", "actual")
    assert [(g, k, n, float(a)) for g, k, n, a in got] == [
        (" 01-sales ", "RECEITA", 1, 100),
        ("01-SALES", "RECEITA", 9, 4896),
        ("02-RENT", "DESPESA", 4, 76),
        ("02-rent", "DESPESA", 1, 40),
        ("03-FUEL", "DESPESA", 0, 0),
    ]


def test_comparable_months_and_active_year(spark, folder):
    assert rows(jobs.comparable_months(spark, folder), "year", "month") == [(2025, 1), (2025, 3), (2025, 4)]
    assert jobs.active_year(spark, folder).first()["active_year"] == 2026
    assert jobs.ledger_validation(spark, folder).count() == 0


def test_no_revenue_year_fails_and_writes_nothing(spark, tmp_path):
    ledger = [r for r in LEDGER if not (r[0] == 2026 and r[3] == "01-SALES")]
    folder = write_fixture(str(tmp_path / "in"), ledger=ledger)
    assert rows(jobs.ledger_validation(spark, folder), "year", "problem") == [(2026, "no_revenue")]
    out = str(tmp_path / "out")
    status = jobs.budget_report_export(spark, folder, path=out).first()
    assert not status["written"] and status["problems"] == ["no_revenue(2026)"]
    assert not os.path.exists(out)
    # Selecting 2025 alone is valid; the audit still sees 2026.
    assert jobs.ledger_validation(spark, folder, year=2025).count() == 0
    assert jobs.active_year(spark, folder, year=2025).first()["active_year"] == 2025


def test_missing_selected_year_and_no_years(spark, tmp_path):
    folder = write_fixture(str(tmp_path / "a"))
    assert rows(jobs.ledger_validation(spark, folder, year=2030), "year", "problem") == [(2030, "no_revenue")]
    empty = write_fixture(str(tmp_path / "b"), ledger=[(None, 1, 1, "01-SALES", 5, 5)])
    assert rows(jobs.ledger_validation(spark, empty), "year", "problem") == [(None, "no_year")]


def test_null_month_expense_counts_only_in_annual_budget(spark, tmp_path):
    folder = write_fixture(str(tmp_path / "in"), ledger=LEDGER + [(2025, None, 1, "02-RENT", 7, 9)])
    y25 = [r for r in jobs.year_kpis(spark, folder).collect() if r["year"] == 2025][0]
    assert y25["exp_budget_year"] == 149 and y25["exp_actual"] == 71
    assert jobs.ledger_validation(spark, folder).count() == 0


def test_positive_revenue_in_bad_month_fails(spark, tmp_path):
    folder = write_fixture(str(tmp_path / "in"), ledger=LEDGER + [(2025, 13, 1, "01-SALES", 5, 0)])
    assert rows(jobs.ledger_validation(spark, folder), "year", "problem") == [(2025, "bad_month")]


def test_tab_and_no_break_space_padding_is_still_revenue(spark, tmp_path):
    ledger = [r if r[3] != "01-SALES" or r[1] != 4 else (*r[:3], "\t01-SALES ", *r[4:]) for r in LEDGER]
    folder = write_fixture(str(tmp_path / "in"), ledger=ledger)
    got = rows(jobs.branch_summary(spark, folder), "branch_id")
    assert got == [(1,), (3,), (4,)]
