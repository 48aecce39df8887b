"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's 64-bit fingerprint is the bitwise majority of the hashes of its
word shingles, so similar texts differ in few bits. Two fingerprints link if
they differ in at most ``radius`` bits, and linked fingerprints form groups.

Candidate pairs come from covering masks. Every bit position gets a non-zero
code of ``radius + 1`` bits, and there is one table for every non-zero code
``v``: it keeps the positions whose code has an odd overlap with ``v``. The
codes of any ``radius`` positions leave at least one ``v`` orthogonal to all of
them, so that table ignores exactly the bits in which the pair differs. Every
pair within the radius therefore collides in some table; none is left to chance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.staging import staged
from ledgerlens.operators.skew import join_group_stats

#: Most fingerprints compared with each other in one go; larger buckets are cut into such blocks.
BLOCK = 1024

#: Shingles whose bits are counted together, which bounds the memory for very long texts.
_CHUNK = 1 << 16

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8).reshape(-1, 1), axis=1).astype(np.int64)


def fingerprint_of(text: str | None, shingle: int) -> int:
    """Majority bits of the shingles' XXH64 (seed 42), as a signed 64-bit integer.

    A-Z are lower-cased, words are runs without ASCII white space, and repeated
    shingles count each time. A text with fewer words than a shingle is one
    shingle; one without words (or null) has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    if len(words) > shingle:
        starts = [0, *(stops[: len(words) - shingle] + 1).tolist()]
        stops = stops[shingle - 1 :].tolist()
    else:
        starts, stops = [0], [len(line)]
    digest, ones = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for i in range(0, len(starts), _CHUNK):
        part = b"".join([digest(line[a:b], 42) for a, b in zip(starts[i : i + _CHUNK], stops[i : i + _CHUNK])])
        columns = np.frombuffer(part, np.uint8).reshape(-1, 8)
        for byte in range(8):
            ones[byte * 8 : byte * 8 + 8] += np.bincount(columns[:, byte], minlength=256) @ _BITS_OF_BYTE
    return int(np.packbits(2 * ones > len(starts)).view(">i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """:func:`fingerprint_of` as a column."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return fingerprints(text)


def covering_masks(radius: int) -> list[int]:
    """One mask per table, as signed 64-bit integers; see the module's text."""
    tables = range(1, 1 << (radius + 1))
    codes = [1 + i % len(tables) for i in range(64)]
    masks = [sum(1 << i for i, code in enumerate(codes) if (code & v).bit_count() & 1) for v in tables]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _linked_to(radius: int):
    @F.pandas_udf("array<long>")
    def linked(cells: pd.Series) -> pd.Series:
        """For each fingerprint of a cell one it links to, so that all links' groups stay connected."""
        out = []
        for cell in cells:
            left, found = np.arange(len(cell)), cell.copy()
            while len(left):
                edge, left = left[:1], left[1:]
                while len(edge) and len(left):
                    at, edge = edge[0], edge[1:]
                    near = np.bitwise_count(cell[left] ^ cell[at]) <= radius
                    found[left[near]] = cell[at]
                    edge, left = np.append(edge, left[near]), left[~near]
            out.append(found)
        return pd.Series(out)

    return linked


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct fingerprints within ``radius`` bits.

    A bucket is compared in cells of about :data:`BLOCK` fingerprints. A larger
    bucket becomes several blocks and each pair of blocks a cell of its own, so
    it spreads over many tasks and no pair is left out. A cell returns at most
    one edge for each fingerprint.
    """
    tables = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("of"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                for i, m in enumerate(covering_masks(radius))
            ]
        )
    )
    keyed = prints.select("fingerprint", tables.alias("bucket")).select("fingerprint", "bucket.*")
    shared = keyed.groupBy("of", "bits").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("n"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    cells = (
        keyed.join(shared.filter("n > 1"), ["of", "bits"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .groupBy("of", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list("fingerprint").alias("cell"))
        .filter(F.size("cell") > 1)
    )
    return (
        cells.select("cell", _linked_to(radius)("cell").alias("linked"))
        .select(F.explode(F.arrays_zip("cell", "linked")).alias("edge"))
        .select(F.col("edge.cell").alias("a"), F.col("edge.linked").alias("b"))
        .filter("a <> b")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``docs(doc_id, text)``.

    ``component_id`` is the least doc_id reachable over links, the document
    itself included, and ``fingerprint`` is 16 hexadecimal digits. Null and
    empty texts have fingerprint zero and link like any other. Rows repeated
    in ``docs`` are repeated here. A null doc_id never names a component, and
    other columns are ignored.
    """
    prints = staged(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "distinct-fingerprints")
    grouped = connected_components(links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(grouped, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    rooted = staged(rooted, "rooted-fingerprints")
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"), F.count("*").alias("members"))
    named = join_group_stats(rooted, least, ["root"], "members", ["fingerprint"]).select("fingerprint", "component_id", "n")
    named = staged(named, "named-fingerprints")
    # Thousands of copies can share a fingerprint, so those are dealt to several tasks.
    return join_group_stats(prints, named, ["fingerprint"], "n", ["doc_id"]).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
