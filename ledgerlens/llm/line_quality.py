"""Line-first cleaning: drop bad lines, then reject documents that lose too much text.

Each line is judged by itself. Navigation is words strung together by
separators, noise is symbols or shouted marks on the words, a long line without
any sentence end is no prose, and boilerplate is a short line with a stock
phrase of web pages. A document goes if the dropped lines held more than
``max_lost`` of its words, or if it is short or repeats itself.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.staging import unused_name
from ledgerlens.llm.wordhash import mixed, word_hashes

MIN_WORDS = 50
#: Share of a document's words that may lie in repeated three-word windows.
MAX_REPEATED = 0.5
#: Share of a document's words that dropped lines may take.
MAX_LOST = 0.5

#: Words from which on a line needs a sentence end somewhere.
PROSE_WORDS = 12
#: Words up to which a stock phrase makes a line boilerplate.
BOILERPLATE_WORDS = 25

_SEPARATORS = frozenset("| || / // - -- * > >> < << » « › ‹ • · → ←".split())
_SENTENCE_END = re.compile(r"[.!?…。！？؟।:;]")
_NOISE = re.compile(r"[#*$%&|<>]|!!|\?\?|!\?")
_BOILERPLATE = re.compile(
    r"all rights reserved|terms of (?:use|service)|privacy policy|cookie (?:policy|settings)|we use cookies"
    r"|accept (?:all )?cookies|enable javascript|sign up for our newsletter|subscribe to our newsletter"
    r"|click here to|share (?:this )?on (?:facebook|twitter)|skip to (?:main )?content|back to top"
    r"|alle rechte vorbehalten|datenschutzerklärung|tous droits réservés|mentions légales"
    r"|todos los derechos reservados|política de privacidad",
    re.IGNORECASE,
)
_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\r\x0b\x0c"


def bad_line(line: str) -> bool:
    """Whether a line is navigation, noise, wordless prose or boilerplate."""
    words = line.split()
    n = len(words)
    if n >= 4 and sum(w in _SEPARATORS for w in words) >= n / 4:
        return True
    if n >= 3 and sum(1 for w in words if _NOISE.search(w)) >= n / 2:
        return True
    if n >= PROSE_WORDS and not _SENTENCE_END.search(line):
        return True
    return n <= BOILERPLATE_WORDS and _BOILERPLATE.search(line) is not None


def _in_repeated_windows(text: bytes) -> int:
    """Words inside three-word windows that the text holds more than once."""
    words = word_hashes(text)[0]
    if len(words) < 4:
        return 0
    factor = np.uint64(0x9E3779B97F4A7C15)
    windows = mixed((words[:-2] * factor + words[1:-1]) * factor + words[2:])
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    found = np.zeros(len(words), bool)
    for at in (order[1:][same], order[:-1][same]):
        for shift in range(3):
            found[at + shift] = True
    return int(found.sum())


def measures(text: str | None, good: list[str] | None = None) -> tuple[int, int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and the words in bad lines.

    The lines that are not bad are added to ``good``, where it is given.
    """
    text = text or ""
    data = text.encode()
    seen: set[str] = set()
    n_words = repeated = lost = 0
    for line in text.split("\n"):
        n, bad = len(line.encode().split()), bad_line(line)
        if n:
            n_words += n
            repeated += line in seen
            seen.add(line)
            lost += n * bad
        if good is not None and not bad:
            good.append(line)
    spaces = len(data) - len(data.translate(None, _SPACES))
    symbols = len(data) - len(data.translate(None, _SYMBOLS))
    return n_words, len(text) - spaces, symbols, repeated, _in_repeated_windows(data), lost


_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words")


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in _MEASURES]))
def _measured(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measures(t) for t in texts], columns=_MEASURES, dtype="int64")


@F.pandas_udf(T.StructType([*[T.StructField(name, T.LongType()) for name in _MEASURES], T.StructField("cleaned", T.StringType())]))
def _measured_and_cleaned(texts: pd.Series) -> pd.DataFrame:
    """The measures, and the text without its bad lines if that takes words away."""
    rows = []
    for text in texts:
        good: list[str] = []
        found = measures(text, good)
        rows.append((*found, "\n".join(good) if found[-1] else None))
    return pd.DataFrame(rows, columns=[*_MEASURES, "cleaned"]).astype(dict.fromkeys(_MEASURES, "int64"))


def _verdict(m: Column, max_lost: float) -> Column:
    """The measures ``m`` with ``base_failed``, ``kept`` and the words in bad lines."""
    failed = (m["n_words"] < MIN_WORDS) | (m["n_repeat_words"] > MAX_REPEATED * m["n_words"])
    return F.struct(
        *[m[measure].alias(measure) for measure in _MEASURES[:-1]],
        failed.alias("base_failed"),
        (~failed & (m["n_lost_words"] <= max_lost * m["n_words"])).alias("kept"),
        m["n_lost_words"].alias("n_lost_words"),
    )


def quality(docs: DataFrame, max_lost: float = MAX_LOST) -> DataFrame:
    """``docs`` with a struct ``quality``: the measures, ``base_failed``, ``kept`` and the words in bad lines.

    Words are runs without ASCII white space. ``n_dup_lines`` counts lines with
    a word that equal an earlier line, ``n_repeat_words`` the words in
    three-word windows that occur again. Null and empty texts have no words,
    so they fail. Repeated rows are judged alike; other columns pass through,
    but for one that is already called ``quality``.
    """
    measured = unused_name(docs, "_measured")
    return docs.withColumn(measured, _measured("text")).withColumn("quality", _verdict(F.col(measured), max_lost)).drop(measured)


def clean(docs: DataFrame, max_lost: float = MAX_LOST) -> DataFrame:
    """The documents that pass, without their bad lines; the columns stay the same.

    ``n_chars``, where there is one, follows the cleaned text.
    """
    judged = unused_name(docs, "judged")
    m = F.col(judged)
    kept = docs.withColumn(judged, _measured_and_cleaned("text")).filter(_verdict(m, max_lost)["kept"])
    out = kept.withColumn("text", F.coalesce(m["cleaned"], "text")).drop(judged)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
