"""Report rules: which account groups are revenue, which branches are left out,
how missing attributes are labelled and how workbooks are recognised.

The rules live in a small table (``rule_id, rule_kind, rule_value``) so each
business can keep its own. They are read once per job and become literals in
the query plans, where Catalyst folds them into ``IN`` sets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

# Month labels used by the report header and the month section, January first.
MONTH_NAMES = ("Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez")

# The rules table never grows with the ledger; anything larger is a wrong input.

MULTI_VALUED = ("revenue_group", "excluded_code", "excluded_region")
SINGLE_VALUED = (
    "missing_label",
    "code_prefix",
    "ledger_file",
    "ledger_hint",
    "directory_file",
    "directory_hint",
)


@dataclass(frozen=True)
class ReportRules:
    """Settings of one report run.

    ``revenue_groups``, ``excluded_codes`` and ``excluded_regions`` are matched
    after normalisation (outer white space stripped, upper-cased) on both sides.
    ``year`` selects one report year; ``None`` reports every ledger year.
    """

    revenue_groups: tuple[str, ...] = ()
    excluded_codes: tuple[str, ...] = ()
    excluded_regions: tuple[str, ...] = ("N/D",)
    missing_label: str = "N/D"
    code_prefix: str = "F"
    ledger_file: str | None = None
    ledger_hint: str | None = None
    directory_file: str | None = None
    directory_hint: str | None = None
    year: int | None = None

    def with_year(self, year: int | None) -> "ReportRules":
        return ReportRules(**{**self.__dict__, "year": year})


def rules_from_rows(rows) -> ReportRules:
    """Build rules from ``(rule_id, rule_kind, rule_value)`` tuples.

    Multi-valued kinds keep every value (ordered by ``rule_id``); for a
    single-valued kind given twice the higher ``rule_id`` wins.
    """
    multi: dict[str, list[str]] = {k: [] for k in MULTI_VALUED}
    single: dict[str, str] = {}
    for rule_id, kind, value in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        if kind is None or value is None:
            continue
        kind = kind.strip()
        if kind in multi:
            multi[kind].append(value)
        elif kind in SINGLE_VALUED:
            single[kind] = value
    return ReportRules(
        revenue_groups=tuple(multi["revenue_group"]),
        excluded_codes=tuple(multi["excluded_code"]),
        excluded_regions=tuple(multi["excluded_region"]),
        missing_label=single.get("missing_label", "N/D"),
        code_prefix=single.get("code_prefix", "F"),
        ledger_file=single.get("ledger_file"),
        ledger_hint=single.get("ledger_hint"),
        directory_file=single.get("directory_file"),
        directory_hint=single.get("directory_hint"),
    )


def load_rules(rules_df: DataFrame, year: int | None = None) -> ReportRules:
    """Read the rules table into a :class:`ReportRules`.

    The table is configuration, written by hand: a few rows that do not grow with the data.
    """
    rows = rules_df.select("rule_id", "rule_kind", "rule_value").collect()
    return rules_from_rows([tuple(r) for r in rows]).with_year(year)
