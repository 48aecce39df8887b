"""Text helpers: label normalisation and month names, as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import MONTH_NAMES

# Characters that Python's str.strip() treats as white space: ASCII controls
# \t \n \v \f \r, the separators \x1c-\x1f, space, NEL, no-break space and the
# Unicode space separators, line and paragraph separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_label(c: Column | str) -> Column:
    """Remove white space (tabs and no-break spaces included) at both ends."""
    return F.trim(F.col(c) if isinstance(c, str) else c, F.lit(WHITESPACE))


def normalize_label(c: Column | str) -> Column:
    """Matching form of a label: stripped and upper-cased. Used for matching only;
    grouping and output keep the raw text."""
    return F.upper(strip_label(c))


def normalized_set(values) -> list[str]:
    """Normalise rule values on the driver the same way :func:`normalize_label` does."""
    return sorted({v.strip(WHITESPACE).upper() for v in values if v is not None})


def matches_any(c: Column | str, values) -> Column:
    """True when the normalised label equals one of ``values`` (normalised); never null."""
    wanted = normalized_set(values)
    if not wanted:
        return F.lit(False)
    return F.coalesce(normalize_label(c).isin(wanted), F.lit(False))


def month_name(c: Column | str) -> Column:
    """Month label for 1..12, null for any other value (0, 13 or null)."""
    m = F.col(c) if isinstance(c, str) else c
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.when(m.between(1, 12), F.element_at(names, m))


# The same character set as a SQL expression, for reference queries in DuckDB.
WHITESPACE_SQL = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


def normalize_sql(expr: str) -> str:
    """SQL twin of :func:`normalize_label`."""
    return f"upper(trim({expr}, {WHITESPACE_SQL}))"
