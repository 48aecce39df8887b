"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are put in a fixed shuffled order and cut into blocks of
equally many words. The points of a golden-ratio sequence, mapped through the
cumulative target weights, say which source each slot of the schedule draws
from; the r-th slot of a source takes its r-th block, starting over after the
last. Any stretch of the schedule thus holds the sources close to their weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.staging import running_total, staged, unused_name

#: Words of a block.
BLOCK = 4096

#: Weights of the sources in code-point order, repeating; null comes last.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words.
SHARE = 1.5
#: How often a source may be used at most.
MAX_EPOCHS = 2

#: Slots ranked together. Ranks of earlier stretches are added from their counts.
_STRETCH = 1 << 16

_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights=WEIGHTS, share=SHARE, max_epochs=MAX_EPOCHS) -> DataFrame:
    """``sizes(source, source_size)`` with ``source_no`` and ``target``, the words to take.

    A target above ``max_epochs`` times its source's size stops there and the
    excess goes to the other sources by weight, again and again until all fit.
    """
    everything = Window.partitionBy()
    number = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    # Sources fill up in this order. The first one that still fits, with all before it full, sets the level.
    by_room = everything.orderBy(F.col("most") / F.col("weight"), "source_no")
    full = F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(full, F.lit(0.0))
    fits = F.col("most") >= F.col("level") * F.col("weight")
    return (
        sizes.withColumn("source_no", number)
        .withColumns({"weight": weight, "most": F.col("source_size") * F.lit(float(max_epochs))})
        .withColumn("level", left / open_weight)
        .withColumn("fit", F.max(F.when(fits, F.col("level"))).over(everything))
        .withColumn("target", F.least("most", F.coalesce(F.col("fit") * F.col("weight"), F.col("most"))))
        .select("source", "source_no", "source_size", "target")
    )


def schedule(targets: DataFrame, block: int = BLOCK) -> DataFrame:
    """The slots in order: ``(slot, source_no, block_no, words)``.

    Slot ``i`` takes the point ``i`` times the golden ratio, modulo 1. Points
    miss a source's share by a few slots at most; those come at the end, so
    that each source gives its target to the word. The last block of a source
    is taken in part. Sources are few, one row each.
    """
    ordered = Window.partitionBy().orderBy("source_no")
    total = F.sum("target").over(Window.partitionBy())
    per_pass = F.ceil(F.col("source_size") / block)
    passes = F.floor(F.col("words") / F.col("source_size"))
    ranges = (
        targets.withColumn("words", F.round("target").cast("long"))
        .filter("words > 0")
        .withColumns(
            {
                "high": F.sum("target").over(ordered.rowsBetween(Window.unboundedPreceding, 0)) / total,
                "per_pass": per_pass,
                "slots": passes * per_pass + F.ceil((F.col("words") - passes * F.col("source_size")) / block),
            }
        )
        .drop("source")
    )
    ranges = staged(ranges, "source-ranges")
    n = ranges.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    point = F.col("slot") * F.lit(0.6180339887498949)
    highs = ranges.agg(F.sort_array(F.collect_list(F.struct("high", "source_no")))).scalar()
    drawn = (
        targets.sparkSession.range(n)
        .withColumnRenamed("id", "slot")
        .withColumns({"point": point - F.floor(point), "highs": highs})
        .withColumn("source_no", F.filter("highs", lambda s: s["high"] > F.col("point"))[0]["source_no"])
        .filter("source_no is not null")
        .select("slot", "source_no", F.floor(F.col("slot") / _STRETCH).alias("stretch"))
    )
    earlier = Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = drawn.groupBy("source_no", "stretch").agg(F.count("*").alias("n"))
    starts = stretches.select("source_no", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("source_no", "stretch").orderBy("slot")) - 1
    ranked = drawn.withColumn("inside", inside).join(starts, ["source_no", "stretch"])
    missed = (
        ranges.join(stretches.groupBy("source_no").agg(F.sum("n").alias("drawn")), "source_no", "left")
        .withColumn("drawn", F.coalesce("drawn", F.lit(0)))
        .filter("drawn < slots")
        .select("source_no", F.explode(F.expr("sequence(drawn, slots - 1)")).alias("rank"))
        .select((F.col("rank") + n).alias("slot"), "source_no", "rank")
    )
    every = ranked.select("slot", "source_no", (F.col("inside") + F.col("start")).alias("rank")).unionByName(missed)
    taken_before = F.floor(F.col("rank") / F.col("per_pass")) * F.col("source_size") + F.col("block_no") * block
    in_block = F.least(F.lit(block), F.col("source_size") - F.col("block_no") * block)
    return (
        every.join(F.broadcast(ranges.select("source_no", "source_size", "per_pass", "slots", "words")), "source_no")
        .filter("rank < slots")
        .withColumn("block_no", F.col("rank") % F.col("per_pass"))
        .select("slot", "source_no", "block_no", F.least(in_block, F.col("words") - taken_before).alias("words"))
    )


def mix(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for each row of ``docs(doc_id, text, source)``.

    ``size`` counts runs without ASCII white space (null texts have none), and
    ``taken`` is how many words the mix takes from the row, repeats counted. A
    null source is a source of its own. Repeated rows are taken one by one, and
    rows without words take none. The order is a hash of the row, so the same
    rows give the same mix. Other columns are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    sized = staged(docs.select("doc_id", "source", size.alias("size")), "sizes")
    targets = staged(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
    numbered = sized.withColumnRenamed("source", "name").join(
        F.broadcast(targets), F.col("name").eqNullSafe(F.col("source"))
    ).select("doc_id", "size", "source_no", "source_size", "target")
    placed = running_total(numbered.filter("size > 0"), ["source_no"], F.col("size"), [F.col("doc_id"), F.col("size")], "since")
    last = F.col("since") + F.col("size") - 1
    pieces = placed.withColumn("block_no", F.explode(F.sequence(F.floor(F.col("since") / block), F.floor(last / block))))
    start = F.greatest(F.lit(0), F.col("since") - F.col("block_no") * block)
    stop = F.least(F.coalesce("words", F.lit(0)), last + 1 - F.col("block_no") * block)
    columns = ["doc_id", "size", "source_size", "target"]
    taken = (
        pieces.join(schedule(targets, block), ["source_no", "block_no"], "left")
        .groupBy(*columns, "source_no", "since")
        .agg(F.coalesce(F.sum(F.greatest(F.lit(0), stop - start)), F.lit(0)).cast("long").alias("taken"))
    )
    return taken.select(*columns, "taken").unionByName(
        numbered.filter("size = 0").select(*columns, F.lit(0).cast("long").alias("taken"))
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix uses them: each as often as its taken words fill it, rounded.

    Columns stay the same. Documents without words and those without doc_id
    stay as they are. Rows that share a doc_id share the first one's figures.
    """
    mix_of = unused_name(docs, "mix")
    taken = mix(docs).filter("doc_id is not null").groupBy("doc_id").agg(F.max(F.struct("size", "taken")).alias(mix_of))
    size, words = F.col(f"{mix_of}.size"), F.col(f"{mix_of}.taken")
    copies = F.when(F.coalesce(size, F.lit(0)) == 0, 1).otherwise(F.round(words / size))
    return (
        docs.join(taken, "doc_id", "left")
        .withColumn(mix_of, F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
        .select(*[f"`{c}`" for c in docs.columns])
    )
