"""Passages that repeat across documents, by content-defined chunking.

A text is cut where the gear hash of the last sixteen bytes is the least of a
window, so a passage is cut in the same places wherever it stands, also after
insertions before it, and no window inside it goes without a cut. Chunks are
deduplicated by digest, short ones together with those after them: the document
with the least id keeps a chunk, and others lose stretches of chunks held by
earlier documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm import wordhash
from ledgerlens.llm.staging import staged
from ledgerlens.operators.skew import join_group_stats

#: Every window of 2 ** WINDOW_BITS bytes has a cut; about half as many bytes lie between cuts.
WINDOW_BITS = 6
#: Shorter chunks are too common to tell anything alone; they count together with those after them.
MIN_CHUNK = 16
#: Bytes from which on a stretch of repeated chunks counts as a repeated passage.
MIN_PASSAGE = 100

_rng = np.random.default_rng(42)
_GEAR = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES = _rng.integers(0, 1 << 63, 256, dtype=np.uint64)
#: Bytes cut together, so that long texts need little memory.
_PART = 1 << 20


def _cuts(data: np.ndarray) -> np.ndarray:
    """Positions after which the gear hash of the last sixteen bytes is the least of a window."""
    window = 1 << WINDOW_BITS
    found = []
    for start in range(0, len(data), _PART):
        since = max(0, start - window - 16)
        h = _GEAR[data[since : start + _PART + window]]
        if len(h) < window:
            continue
        for width in (1, 2, 4, 8):
            h[width:] = h[width:] + (h[:-width] << np.uint64(width))
        least = h
        for bit in range(WINDOW_BITS):
            least = np.minimum(least[: -(1 << bit)], least[1 << bit :])
        # The greatest minimum of the windows around a position is its own hash if it is the least of one.
        most = np.pad(least, window - 1)
        for bit in range(WINDOW_BITS):
            most = np.maximum(most[: -(1 << bit)], most[1 << bit :])
        low = h == most
        # In a run of equal bytes every position would be a cut; only the first one is.
        low[1:] &= h[1:] != h[:-1]
        at = np.flatnonzero(low) + since + 1
        found.append(at[(at > start) & (at <= start + _PART)])
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def chunks(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and 64-bit digests of a text's chunks, in UTF-8 bytes."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    if not len(data):
        return (np.zeros(0, np.int64),) * 3
    cuts = _cuts(data)
    starts = np.concatenate([[0], cuts[cuts < len(data)]])
    ends = np.append(starts[1:], len(data))
    # Eight bytes at a time: each chunk's digest mixes its bytes with their place in the chunk.
    digests = np.empty(len(starts), np.uint64)
    for i in range(0, len(starts), _PART // 32):
        own = slice(i, i + _PART // 32)
        base = starts[own][0]
        part = data[base : ends[own][-1]]
        place = np.arange(base, base + len(part)) - np.repeat(starts[own], (ends - starts)[own])
        mixed = (_CODES[part] + place.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
        digests[own] = np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), starts[own] - base)
    return starts, ends, digests.view(np.int64)


def spans(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each chunk, with as many after it as make up :data:`MIN_CHUNK` bytes: starts, ends and digests."""
    starts, stops, digests = chunks(text)
    digests = digests.view(np.uint64)
    ends, joined, last = stops.copy(), digests.copy(), np.arange(len(starts))
    short = np.flatnonzero(ends - starts < MIN_CHUNK)
    while len(short := short[last[short] + 1 < len(starts)]):
        last[short] += 1
        joined[short] = wordhash.mixed(joined[short] * np.uint64(0x9E3779B97F4A7C15) + digests[last[short]])
        ends[short] = stops[last[short]]
        short = short[ends[short] - starts[short] < MIN_CHUNK]
    whole = ends - starts >= MIN_CHUNK
    return starts[whole], ends[whole], joined.view(np.int64)[whole]


def _chunk_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for i in range(0, len(batch), 256):
            part = batch.iloc[i : i + 256]
            found = [spans(text) for text in part["text"]]
            sizes = [len(s) for s, _, _ in found]
            starts, ends, digests = (np.concatenate(x) for x in zip(*found))
            yield pd.DataFrame(
                {"doc_id": np.repeat(part["doc_id"].to_numpy(), sizes), "since": starts, "size": ends - starts, "digest": digests}
            )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, since, until, first_doc_id)``: passages that an earlier document holds too.

    Positions are UTF-8 bytes, the end exclusive. A passage is a stretch of
    chunks, each in some document with a smaller doc_id, of at least
    :data:`MIN_PASSAGE` bytes. Up to two windows and 30 bytes at a passage's ends
    may go unseen, so all are found that are longer by as much, save where one
    character fills a window. ``first_doc_id`` is the least such document of its
    first chunk. Null and empty texts have none; rows without doc_id are left
    out, and repeated rows count as one document. Other columns are ignored.
    """
    rows = (
        docs.select("doc_id", "text")
        .filter("doc_id is not null and text is not null")
        .mapInPandas(_chunk_rows, "doc_id long, since long, size long, digest long")
    )
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"), F.count("*").alias("n"))
    shared = staged(firsts.filter("first_doc_id < last_doc_id").drop("last_doc_id"), "shared-chunks")
    # A license line can stand in a third of all documents, so common chunks are dealt to several tasks.
    again = join_group_stats(rows, shared, ["digest"], "n", ["doc_id", "since"]).drop("n").filter("first_doc_id < doc_id").distinct()
    in_order = Window.partitionBy("doc_id").orderBy("since")
    # Stretches with gaps shorter than a chunk that counts are one passage.
    apart = F.col("since") - F.lag("until").over(in_order) >= MIN_CHUNK
    return (
        again.withColumn("until", F.col("since") + F.col("size"))
        .withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("passage", F.sum("apart").over(in_order))
        .groupBy("doc_id", "passage")
        .agg(F.min("since").alias("since"), F.max("until").alias("until"), F.min_by("first_doc_id", "since").alias("first_doc_id"))
        .drop("passage")
        .filter(F.col("until") - F.col("since") >= MIN_PASSAGE)
    )


def repeats_by_document(docs: DataFrame) -> DataFrame:
    """One row for each document that repeats earlier ones: bytes, passages and whom it repeats."""
    return (
        repeated_passages(docs)
        .groupBy("doc_id")
        .agg(
            F.sum(F.col("until") - F.col("since")).alias("n_repeated"),
            F.count("*").alias("n_passages"),
            F.sort_array(F.collect_list(F.struct("since", "until"))).alias("passages"),
            F.sort_array(F.collect_set("first_doc_id")).alias("first_doc_ids"),
        )
    )
