"""Scalar helpers: label matching, month names, rounding and percentages."""

from decimal import Decimal

from ledgerlens.config import rules_from_rows
from ledgerlens.functions import WHITESPACE, matches_any, month_name, normalize_label, pct, round_amount


def test_normalize_strips_python_whitespace(spark):
    values = ["\xa001-Sales\t", " 01-sales ", "01- SALES", "　01-sales ", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(normalize_label("s")).collect()]
    assert got == [v.strip(WHITESPACE).upper() if v is not None else None for v in values]
    flags = [r[0] for r in df.select(matches_any("s", [" 01-SALES"])).collect()]
    assert flags == [True, True, False, True, False]


def test_month_name_is_null_outside_1_to_12(spark):
    df = spark.createDataFrame([(m,) for m in (0, 1, 4, 12, 13, None)], "m int")
    assert [r[0] for r in df.select(month_name("m")).collect()] == [None, "Jan", "Abr", "Dez", None, None]


def test_pct_ties_to_even_and_zero_denominator(spark):
    rows = [
        (Decimal("1"), Decimal("800")),  # 0.125 -> 0.12
        (Decimal("3"), Decimal("800")),  # 0.375 -> 0.38
        (Decimal("1.015"), Decimal("100")),  # 1.015 -> 1.02 (exact decimal tie, even)
        (Decimal("5"), Decimal("0")),  # zero denominator -> 0
        (Decimal("-1"), Decimal("-800")),  # negative denominator used as is
        (Decimal("0"), Decimal("-3")),  # no negative zero
    ]
    df = spark.createDataFrame(rows, "n decimal(18,4), d decimal(18,4)")
    got = [r[0] for r in df.select(pct("n", "d")).collect()]
    assert got == [0.12, 0.38, 1.02, 0.0, 0.12, 0.0]
    assert str(got[-1]) == "0.0"


def test_round_amount_ties_to_even(spark):
    df = spark.createDataFrame([(Decimal("0.125"),), (Decimal("0.135"),), (Decimal("-2.005"),)], "a decimal(18,4)")
    assert [r[0] for r in df.select(round_amount("a")).collect()] == [0.12, 0.14, -2.0]


def test_rules_from_rows_keeps_lists_and_last_single_value():
    rules = rules_from_rows(
        [
            (3, "excluded_code", " f7 "),
            (1, "revenue_group", "01-X"),
            (4, "code_prefix", "F"),
            (9, "code_prefix", "G"),
            (2, "excluded_code", "ZZ"),
        ]
    )
    assert rules.revenue_groups == ("01-X",)
    assert rules.excluded_codes == ("ZZ", " f7 ")
    assert rules.code_prefix == "G"
    assert rules.missing_label == "N/D"


def test_literal_rules_fold_into_plan(spark):
    df = spark.createDataFrame([("a",)], "account_group string")
    plan = df.select(matches_any("account_group", ["x", "y", "z"]).alias("r"))._jdf.queryExecution().optimizedPlan().toString()
    assert "IN (X,Y,Z)" in plan


def test_percentages_near_a_tie_are_exact(spark):
    from decimal import ROUND_HALF_EVEN, Decimal, localcontext

    from ledgerlens.functions.money import pct

    pairs = [("123450000000.0001", "1000000000000"), ("123450000000", "1000000000000"), ("123449999999.9999", "1000000000000")]
    pairs += [("123550000000", "1000000000000"), ("-123450000000.0001", "1000000000000"), ("1", "3"), ("5", "-3"), ("7", "0")]
    rows = [(Decimal(n), Decimal(d)) for n, d in pairs]
    for kind in ("decimal(28,4)", "decimal(38,4)"):
        got = spark.createDataFrame(rows, f"n {kind}, d {kind}").select(pct("n", "d")).collect()
        with localcontext(prec=80):
            want = [float((n / d * 100).quantize(Decimal("0.01"), ROUND_HALF_EVEN)) if d else 0.0 for n, d in rows]
        assert [r[0] for r in got] == want
