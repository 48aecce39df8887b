"""Secrets in versioned texts, scanned once per distinct content.

Every version of a file or document is addressed by the SHA-256 of its text. A
ledger holds which content was scanned under which version of the rules, and
what was found. A run scans only contents and rule versions the ledger lacks and
joins the findings back to every path that has, or had, that content. All of
it is DataFrame expressions.

Positions are code points with the end exclusive. Matches of a rule are leftmost
and do not overlap; a match that is too short is dropped after it was made.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.staging import staged
from ledgerlens.operators.skew import join_group_stats
from ledgerlens.storage import table_exists


class Rule(NamedTuple):
    """One kind of secret: a pattern, and what the matched text must satisfy."""

    kind: str
    pattern: str
    #: Group whose length counts, 0 for the whole match.
    group: int
    min_length: int


#: Change this whenever a rule changes; contents are then scanned again.
RULES_VERSION = "2"

#: In the order in which spans with the same start are listed.
RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}", 0, 40),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 0, 0),
)

LEDGER_SCHEMA = "blob string, rules_version string, spans array<struct<start: int, rank: int, kind: string, end: int>>"


def _lengths(text: Column, rule: Rule) -> Column:
    """For each match of a rule the characters since the one before, of the match and of what counts of it."""
    pattern = F.lit(rule.pattern)
    pieces = F.split(text, rule.pattern, -1)
    matches = F.arrays_zip(
        F.slice(pieces, 1, F.size(pieces) - 1).alias("piece"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("counted"),
    )
    lengths = F.transform(
        matches, lambda m: F.struct(F.length(m["piece"]).alias("gap"), F.length(m["match"]).alias("size"), F.length(m["counted"]).alias("counted"))
    )
    return F.when(text.rlike(rule.pattern), lengths)


def scan(contents: DataFrame) -> DataFrame:
    """``(blob, spans)`` for each row of ``contents(blob, text)``: all rules' spans, by start and then by the rules' order.

    A match's place is the sum of the lengths before it, so the work grows with
    the matches of a text and not with their square.
    """
    found = F.array(*[F.struct(F.lit(i).alias("rank"), _lengths(F.col("text"), rule).alias("matches")) for i, rule in enumerate(RULES)])
    matches = (
        contents.select("blob", F.explode_outer(F.filter(found, lambda r: F.size(r["matches"]) > 0)).alias("found"))
        .select("blob", "found.rank", F.posexplode_outer("found.matches").alias("place", "m"))
        .repartition("blob")
    )
    before = Window.partitionBy("blob", "rank").orderBy("place")
    end = F.sum(F.col("m.gap") + F.col("m.size")).over(before).cast("int")
    kinds, least = F.lit([r.kind for r in RULES]), F.lit([r.min_length for r in RULES])
    placed = matches.withColumn("end", end).select(
        "blob",
        F.when(
            F.col("m.counted") >= F.element_at(least, F.col("rank") + 1),
            F.struct((F.col("end") - F.col("m.size")).alias("start"), "rank", F.element_at(kinds, F.col("rank") + 1).alias("kind"), "end"),
        ).alias("span"),
    )
    return placed.groupBy("blob").agg(F.array_sort(F.collect_list("span")).alias("spans"))


def blob_of(text: Column) -> Column:
    """The address of a content; null is the empty text."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


class SecretLedger:
    """What was scanned under which version of the rules, kept in a table that runs add to."""

    def __init__(self, spark: SparkSession, path: str, rules_version: str = RULES_VERSION):
        self._spark, self._path, self._version = spark, path, rules_version

    def read(self) -> DataFrame:
        """One row for each content scanned under this version of the rules."""
        if not table_exists(self._spark, self._path):
            return self._spark.createDataFrame([], LEDGER_SCHEMA)
        rows = self._spark.read.schema(LEDGER_SCHEMA).parquet(self._path)
        # Runs at the same time may both have scanned a content.
        return rows.filter(F.col("rules_version") == self._version).dropDuplicates(["blob"])

    def add(self, docs: DataFrame, versions: DataFrame) -> int:
        """Scan the contents of ``docs(doc_id, text)`` that the ledger lacks, each once; returns how many there were.

        ``versions`` has each row's ``doc_id`` and ``blob``.
        """
        seen = self.read().select("blob")
        unseen = versions.groupBy("blob").agg(F.min("doc_id").alias("doc_id")).join(seen, "blob", "left_anti")
        unseen = staged(unseen, "unseen-contents")
        count = unseen.count()
        if count:
            texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", blob_of(F.col("text")))
            same = (texts["blob"] == unseen["blob"]) & texts["doc_id"].eqNullSafe(unseen["doc_id"])
            chosen = texts.join(unseen, same, "left_semi")
            found = scan(chosen.select("blob", "text")).select("blob", F.lit(self._version).alias("rules_version"), "spans")
            found.write.mode("append").parquet(self._path)
        return count


def find_secrets(docs: DataFrame, ledger: SecretLedger) -> DataFrame:
    """``(doc_id, blob, spans)`` for each row of ``docs(doc_id, text)``, found through the ledger.

    Only contents that the ledger does not know under its version of the rules
    are scanned; a later run over more or changed documents scans what is new.
    Repeated rows and equal texts share one scan and all get its findings. Null
    texts count as empty and have none. Rows without doc_id are scanned too.
    Other columns are ignored.
    """
    versions = staged(docs.select("doc_id", blob_of(F.col("text")).alias("blob")), "versions")
    ledger.add(docs, versions)
    counts = versions.groupBy("blob").agg(F.count("*").alias("n"))
    findings = ledger.read().select("blob", "spans").join(counts, "blob")
    # Thousands of documents can share a content, so those are dealt to several tasks.
    return join_group_stats(versions, findings, ["blob"], "n", ["doc_id"]).select("doc_id", "blob", "spans")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
