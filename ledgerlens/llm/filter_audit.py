"""What each of five document filters removes, alone and in any order with the others.

A document fails a fixed set of filters whatever the order, so it is enough to
count documents by the set they fail. From that follow, for each of the 32
coalitions of filters, the documents it removes; and from differences of
coalitions follows what a filter removes at any step of any order. Its fair
share (Shapley value) is the solution of a weighted least squares problem over
the coalitions, solved in fractions.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.staging import StageFolder

FILTERS = "ABCDE"
_ALL = 2 ** len(FILTERS) - 1
ORDERS = ["".join(order) for order in permutations(FILTERS)]
#: Words are runs without these characters.
_SPACES = r"[ \t-\r]+"


def failed_by_text(text: Column) -> Column:
    """The filters that ``text`` fails by itself, as a sum of 1 (A), 2 (B), 4 (C) and 8 (D).

    A: under 100 words. B: fewer than 80% of the words are different.
    C: over 10% of the characters are capitals A to Z. D: holds one of ``#$%&*|``.
    """
    words = F.filter(F.split(text, _SPACES), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    fails = [
        F.size(words) < 100,
        100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        100 * capitals.cast("long") > 10 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]
    return sum((fail.cast("int") * 2**i for i, fail in enumerate(fails)), F.lit(0))


def _solve(matrix: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]]:
    """Solve for several right sides at once by elimination."""
    rows = [a + b for a, b in zip(matrix, right)]
    size = len(rows)
    for i in range(size):
        pivot = next(r for r in range(i, size) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [v / rows[i][i] for v in rows[i]]
        for r in range(size):
            if r != i and rows[r][i]:
                rows[r] = [v - rows[r][i] * w for v, w in zip(rows[r], rows[i])]
    return [row[size:] for row in rows]


def shapley_weights(players: int = len(FILTERS)) -> list[list[Fraction]]:
    """For each player the weight of every coalition's worth in its Shapley value.

    The values minimise the squared distance between each coalition's worth and
    the sum of its members' values, weighted by the Shapley kernel, under the
    condition that all values add up to the worth of the whole. The normal
    equations with a multiplier for the condition are linear in the worths, so
    they are solved once, with one right side for each coalition.
    """
    whole = 2**players - 1
    kernel = [Fraction(0)] * (whole + 1)
    for coalition in range(1, whole):
        members = coalition.bit_count()
        kernel[coalition] = Fraction(players - 1, comb(players, members) * members * (players - members))

    def both(i: int, j: int) -> Fraction:
        return sum((w for c, w in enumerate(kernel) if c >> i & 1 and c >> j & 1), Fraction(0))

    matrix = [[both(i, j) for j in range(players)] + [Fraction(1)] for i in range(players)]
    matrix.append([Fraction(1)] * players + [Fraction(0)])
    right = [[w * (c >> i & 1) for c, w in enumerate(kernel)] for i in range(players)]
    right.append([Fraction(c == whole) for c in range(whole + 1)])
    return _solve(matrix, right)[:players]


def failed_sets(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, failed, n, good, toxic)``: documents by language and by the set of filters they fail.

    Filter E, 16 in ``failed``, is failed by a text that a smaller doc_id has too.
    """
    spark = docs.sparkSession
    tables = StageFolder(spark, "filter-audit")
    text = F.coalesce("text", F.lit(""))
    judged = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("content"), failed_by_text(text).alias("failed")
    )
    judged = tables.write("judged", judged)
    # Found again by doc_id, which has no hot values, instead of joining all copies of a text with their first one.
    first = judged.groupBy("content").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    known = labels.filter("doc_id is not null").groupBy("doc_id").agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("is_good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("is_toxic"),
    )
    repeats = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    counted = (
        judged.join(first, ["doc_id", "content"], "left")
        .join(known, "doc_id", "left")
        .groupBy("part", (F.col("failed") + 16 * repeats.cast("int")).alias("failed"))
        .agg(F.count("*").alias("n"), F.count_if("is_good").alias("good"), F.count_if("is_toxic").alias("toxic"))
    )
    counted = tables.write("counted", counted)
    tables.drop("judged")
    return counted


def _dot(values: str, weights: list[int]) -> Column:
    """The sum of the values times their weights."""
    products = F.zip_with(values, F.lit(weights), lambda v, w: v * w)
    return F.aggregate(products, F.lit(0).cast("long"), lambda total, p: total + p)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts per language, order of the filters and step; see the module's text.

    ``docs(doc_id, text, lang)`` may have more columns. Null texts are empty
    and null languages form the part with an empty name. Rows that repeat a
    doc_id are separate documents, none of which makes the other a copy; a
    document without doc_id is nobody's copy. A document with several labels
    counts as good or toxic if one of them says so. No documents, no rows.
    """

    def removed(measure: str) -> Column:
        """How many documents each coalition removes, in the order of the coalitions."""
        fails = [F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(c) != 0, F.col(measure))), F.lit(0)) for c in range(_ALL + 1)]
        return F.array(*fails).alias(measure)

    # One row for each language.
    parts = failed_sets(docs, labels).groupBy("part").agg(F.sum("n").alias("total"), *[removed(m) for m in ("n", "good", "toxic")])
    shares = [[int(weight * len(ORDERS)) for weight in weights] for weights in shapley_weights()]
    steps = (
        parts.withColumn("shapley", F.array(*[_dot("n", share) for share in shares]))
        .withColumn("filter_order", F.explode(F.lit(ORDERS)))
        .withColumn("step", F.explode(F.lit(list(range(1, len(FILTERS) + 1)))))
    )

    def coalition(letters: Column) -> Column:
        return sum((F.when(F.instr(letters, name) > 0, 2**i).otherwise(0) for i, name in enumerate(FILTERS)), F.lit(0))

    name = F.substring("filter_order", F.col("step"), F.lit(1))
    own, before = coalition(name), coalition(F.substring("filter_order", F.lit(1), F.col("step") - 1))

    def worth(measure: str, of: Column) -> Column:
        return F.element_at(measure, of + 1)

    def here(measure: str) -> Column:
        return worth(measure, before + own) - worth(measure, before)

    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - worth("n", before + own)).alias("kept"),
        here("n").alias("removed"),
        (worth("n", own) - here("n")).alias("redundant"),
        (worth("n", F.lit(_ALL)) - worth("n", _ALL - own)).alias("unique_fails"),
        here("good").alias("good_lost"),
        here("toxic").alias("toxic_lost"),
        F.element_at("shapley", F.instr(F.lit(FILTERS), name)).alias("shapley"),
    )
