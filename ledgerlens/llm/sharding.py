"""Shards of equally many documents that keep linked documents together.

Balanced label propagation: documents start dealt out evenly, and in each round
move towards a shard that holds many of their neighbours. A move needs a
document going the other way, either one that gains too or one without
neighbours, so the shards' sizes never change. It ends when rounds no longer
bring neighbours together. All of it is DataFrame expressions; rounds are joined
to tables of at most shards x shards rows.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.staging import running_total, staged

SHARDS = 40
#: Rounds in a row without gain after which it ends. Each draws other shards to gather at.
PATIENCE = 2


def _parts(nodes: DataFrame) -> DataFrame:
    """``near``: how many of each team are in each shard."""
    return nodes.filter("team is not null").groupBy("team", "shard").agg(F.count("*").alias("near"))


def _strays(nodes: DataFrame) -> int:
    """How many nodes are not where most of their team is."""
    outside = _parts(nodes).groupBy("team").agg((F.sum("near") - F.max("near")).alias("outside"))
    return outside.agg(F.coalesce(F.sum("outside"), F.lit(0))).first()[0]


def _wishes(nodes: DataFrame, number: int) -> DataFrame:
    """``nodes`` with ``wish``: the shard where their team gathers in this round, if it is not their own.

    A team draws one of its shards by lot, each as likely as it is full of the
    team. Were it always the fullest, hardly anybody would leave that one, and
    those who want to get there would find nobody to swap with.
    """
    counts = _parts(nodes)
    lot = (F.xxhash64("team", "shard", F.lit(number)).bitwiseAND(F.lit((1 << 52) - 1)) + 1) / F.lit(float(1 << 52))
    rank = F.struct((F.log(lot) / F.col("near")).alias("lot"), "shard")
    ranked = counts.withColumn("rank", rank)
    best = ranked.groupBy("team").agg(F.max("rank").alias("best"))
    wish = ranked.join(best, "team").filter("best > rank").select("team", "shard", F.col("best.shard").alias("wish"))
    return nodes.join(wish, ["team", "shard"], "left")


def _moves(wishing: DataFrame) -> DataFrame:
    """Who may move: of those in ``origin`` with ``wish``, ranks from ``low`` to below ``high`` go to ``to``."""
    wanted = wishing.filter("wish is not null").groupBy("shard", "wish").agg(F.count("*").alias("n"))
    free = wishing.filter("team is null").groupBy(F.col("shard").alias("wish")).agg(F.count("*").alias("free"))
    back = wanted.select(F.col("wish").alias("shard"), F.col("shard").alias("wish"), F.col("n").alias("back"))
    by_wish = Window.partitionBy("wish")
    pairs = (
        wanted.join(back, ["shard", "wish"], "left")
        .join(free, "wish", "left")
        .fillna(0, ["back", "free"])
        .withColumn("short", F.greatest(F.lit(0), F.col("n") - F.col("back")))
        .withColumn("asked", F.sum("short").over(by_wish))
        .withColumn("given", F.when(F.col("asked") <= F.col("free"), F.col("short")).otherwise(F.floor(F.col("short") * F.col("free") / F.col("asked"))))
        .withColumn("until", F.sum("given").over(by_wish.orderBy("shard")))
    )
    nobody = F.lit(None).cast("int")
    linked = pairs.select(
        F.col("shard").alias("origin"), F.col("wish").alias("wished"), F.lit(0).cast("long").alias("low"),
        F.least("n", F.col("back") + F.col("given")).alias("high"), F.col("wish").alias("to"),
    )
    unlinked = pairs.select(
        F.col("wish").alias("origin"), nobody.alias("wished"), (F.col("until") - F.col("given")).alias("low"),
        F.col("until").alias("high"), F.col("shard").alias("to"),
    )
    return linked.unionByName(unlinked).filter("high > low")


def balanced_shards(nodes: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``nodes`` with ``shard``, from 0 on, and ``slot``, gapless from 0 in each shard.

    ``nodes`` has a ``node`` id and a ``team``, null or a key that linked nodes
    share. Shards hold equally many rows, or one more. A team larger than half a
    shard counts as several teams of that size.
    """
    one, node = F.lit(1), [F.col("node")]
    dealt = running_total(nodes, [], one, node, "place").withColumn("shard", (F.col("place") % shards).cast("int")).drop("place")
    dealt = staged(dealt, "shards")
    most = max(2, dealt.count() // (2 * shards))
    sizes = dealt.filter("team is not null").groupBy("team").agg(F.count("*").alias("members")).filter("members > 1")
    # There are at most two such teams a shard. Without them, no team fills a task of the other join.
    hot = F.broadcast(sizes.filter(F.col("members") > most).select("team"))
    large = running_total(dealt.join(hot, "team"), ["team"], one, node, "place").withColumn(
        "team", F.concat_ws("/", "team", F.floor(F.col("place") / most).cast("string"))
    )
    others = (
        dealt.join(hot, "team", "left_anti")
        .join(sizes.filter(F.col("members") <= most), "team", "left")
        .withColumn("team", F.when(F.col("members").isNotNull(), F.col("team")))
    )
    state = staged(others.drop("members").unionByName(large.drop("place")), "shards")
    best, fewest, idle = state, _strays(state), 0
    for number in count():
        if not fewest or idle == PATIENCE:
            break
        wishing = staged(_wishes(state, number), "shard-wishes")
        # Nodes with a wish and those without neighbours line up; the others stay.
        movable = "wish is not null or team is null"
        moves = staged(_moves(wishing), "shard-moves")
        # Those of a team go one after the other, so that most teams move as a whole.
        alone = F.coalesce("team", F.col("node").cast("string"))
        lined = running_total(wishing.filter(movable), ["shard", "wish"], one, node, "place", alone)
        here = (F.col("shard") == F.col("origin")) & F.col("wish").eqNullSafe(F.col("wished"))
        moved = (
            lined.join(F.broadcast(moves), here & (F.col("place") >= F.col("low")) & (F.col("place") < F.col("high")), "left")
            .withColumn("shard", F.coalesce("to", "shard"))
            .select(*state.columns)
        )
        state = staged(moved.unionByName(wishing.filter(f"not ({movable})").select(*state.columns)), "shards")
        strays = _strays(state)
        idle = 0 if strays < fewest else idle + 1
        if strays < fewest:
            best, fewest = state, strays
    return running_total(best, ["shard"], one, node, "slot").drop("team")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``(doc_id, size, text_crc32, law, shard, slot, grown_shard)`` for each row of ``docs(doc_id, text)``.

    Documents with equal texts are linked. ``size`` is the text's UTF-8 bytes
    and 16 more. Null texts have no bytes and no links; empty ones are equal
    texts. ``law`` says what is even: the rows. Adding a shard deals all
    anew, so ``grown_shard`` is null. Repeated rows count as copies, and other
    columns are ignored.
    """
    nodes = docs.select(
        F.col("doc_id").alias("node"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.sha2("text", 256).alias("team"),
    )
    return balanced_shards(nodes, shards).select(
        F.col("node").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
