"""Removing byte strings that an earlier document holds, by distributed prefix doubling.

Strings that start at two positions are equal up to some length exactly if
their names for that length are equal, and a name for twice the length comes
from two names side by side. Spark groups positions by name at growing lengths;
positions whose name is unique drop out, and the rest are named anew, until the
names span the threshold.

Most positions need no name of their own. Each window of :data:`LENGTH` bytes is
filed under the least 16-byte name inside it, its seed, which is the same
wherever the window occurs, and neighbouring windows mostly share it. Such a run
of windows is first looked up as a whole. Where it occurs in part, at the ends of
repeated passages, names of 32 bytes around the seed sort out most of the rest,
and only then are single windows named.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.staging import StageFolder

#: Bytes of the repeated strings that are removed.
LENGTH = 50
#: Bytes of the names that windows are filed under.
_SEED = 16
#: Seeds are handled in so many slices, one after the other, which keeps the space for shuffles low.
SLICES = 2
#: Windows named together, so that long texts need little memory.
_PART = 1 << 20
#: Bits that hold a place in a part.
_PLACE = np.uint64((1 << 21) - 1)

_CODES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    x = left * np.uint64(0x9E3779B97F4A7C15)
    x += right
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xC2B2AE3D27D4EB4F)
    x ^= x >> np.uint64(32)
    return x


def names(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit names of the strings of 16 and of :data:`LENGTH` bytes from each position on."""
    x, length, short = _CODES[data], 1, None
    while 2 * length <= LENGTH:
        x, length = _joined(x[:-length], x[length:]), 2 * length
        if length == _SEED:
            short = x
    rest = LENGTH - length
    return short, _joined(x[:-rest], x[rest:]) if rest else x


def _least_in_window(x: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while 2 * done <= width:
        x, done = np.minimum(x[:-done], x[done:]), 2 * done
    rest = width - done
    return np.minimum(x[:-rest], x[rest:]) if rest else x


#: Bytes of short texts that are named together.
_TOGETHER = 1 << 17


class _Named(NamedTuple):
    """Names of one or more pieces of texts that lie one after the other."""

    text: np.ndarray  # of each piece the number of its text,
    start: np.ndarray  # the window in the text where it starts,
    n: np.ndarray  # its windows,
    low: np.ndarray  # and its bounds and first window among the names
    high: np.ndarray
    first: np.ndarray
    short: np.ndarray
    full: np.ndarray


def _named(texts: Sequence[bytes]) -> Iterator[_Named]:
    """All windows of the texts. Long texts are cut, with a few more bytes on both sides, and short ones put together."""
    rows: list[tuple[int, ...]] = []
    pieces: list[bytes] = []
    size = 0

    def done() -> _Named:
        text, start, n, low, high, first = np.array(rows, np.int64).T
        return _Named(text, start, n, low, high, first, *names(np.frombuffer(b"".join(pieces), np.uint8)))

    for i, text in enumerate(texts):
        for start in range(0, len(text) - LENGTH + 1, _PART):
            before = min(start, _SEED)
            piece = text[start - before : start + _PART + LENGTH - 1 + _SEED]
            if rows and size + len(piece) > _TOGETHER:
                yield done()
                rows, pieces, size = [], [], 0
            rows.append((i, start, min(_PART, len(text) - LENGTH + 1 - start), size, size + len(piece), size + before))
            pieces.append(piece)
            size += len(piece)
    if rows:
        yield done()


def _within(sizes: np.ndarray) -> np.ndarray:
    """0 to n - 1 for each n of ``sizes``, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def runs(texts: Sequence[bytes]) -> tuple[np.ndarray, ...]:
    """``text, seed, whole, since, n, sides``: runs of windows filed under one name.

    ``text`` is the number of the run's text and ``whole`` names all bytes of a
    run. ``sides`` holds a few bits of the names before and after the seed (0
    where the text has none), or is -1 where the seed occurs more than once.
    """
    out: list[tuple[np.ndarray, ...]] = []
    for named in _named(texts):
        short, full = named.short, named.full
        # The place in the lowest bits makes the first of equal names the least.
        placed = (short & ~_PLACE) | np.arange(len(short), dtype=np.uint64)
        window, piece = np.repeat(named.first, named.n) + _within(named.n), np.repeat(np.arange(len(named.n)), named.n)
        at = (_least_in_window(placed, LENGTH - _SEED + 1)[window] & _PLACE).view(np.int64)
        seed = short[at]
        new = (seed[1:] != seed[:-1]) | (piece[1:] != piece[:-1])
        first = np.flatnonzero(np.concatenate([[True], new]))
        sizes = np.diff(np.append(first, len(seed)))
        if sizes.max() > LENGTH:  # the first and last window of a run must overlap
            cuts = -(-sizes // LENGTH)
            first = np.repeat(first, cuts) + LENGTH * _within(cuts)
            sizes = np.diff(np.append(first, len(seed)))
        last, piece = first + sizes - 1, piece[first]
        whole = _joined(full[window[first]], full[window[last]]) + sizes.astype(np.uint64)
        left, right = at[first] - _SEED, at[first] + _SEED
        bits = (short >> np.uint64(50)).astype(np.int32) + 1
        sides = np.where(left >= named.low[piece], bits[left], 0) << 15
        sides |= np.where(right + _SEED <= named.high[piece], bits[np.minimum(right, len(bits) - 1)], 0)
        sides[at[first] != at[last]] = -1
        since = window[first] - named.first[piece] + named.start[piece]
        out.append((named.text[piece], seed[first].view(np.int64), whole.view(np.int64), since, sizes, sides))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 6


#: Documents whose rows leave a task together.
_SMALL = 256


def _run_rows(part: int):
    """A function for ``mapInPandas``: the runs whose seeds belong to slice ``part``."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), _SMALL):
                own = batch.iloc[i : i + _SMALL]
                text, seed, whole, since, n, sides = runs([text.encode() for text in own["text"]])
                mine = np.flatnonzero(seed % SLICES == part)
                doc_id = own["doc_id"].to_numpy()[text[mine]]
                columns = {"seed": seed, "whole": whole, "since": since, "n": n, "sides": sides}
                yield pd.DataFrame({"doc_id": doc_id} | {name: x[mine] for name, x in columns.items()})

    return rows


def _windows(texts: Sequence[bytes], places: Sequence[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """``text, since, window, seed`` of every window in each text's runs ``since, n, seed``."""
    since, n, seed = (np.concatenate(x).astype(np.int64) for x in zip(*places))
    # One number orders the runs by text and place.
    key = (np.repeat(np.arange(len(texts)), [len(p[0]) for p in places]) << 32) + since
    order = np.argsort(key)
    key, n, seed = key[order], n[order], seed[order]
    for named in _named(texts):
        starts = (named.text << 32) + named.start
        own = slice(*np.searchsorted(key, [starts[0], starts[-1] + _PART]))
        size = n[own]
        piece = np.repeat(np.searchsorted(starts, key[own], "right") - 1, size)
        at = np.repeat(key[own], size) + _within(size) - starts[piece]
        there = np.flatnonzero(at < named.n[piece])  # a text that shares another's doc_id may be shorter
        at, piece = at[there], piece[there]
        window = named.full[named.first[piece] + at].view(np.int64)
        yield named.text[piece], named.start[piece] + at, window, np.repeat(seed[own], size)[there]


def _window_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for i in range(0, len(batch), _SMALL):
            own = batch.iloc[i : i + _SMALL]
            places = list(zip(own["since"], own["n"], own["seed"]))
            for text, since, window, seed in _windows([text.encode() for text in own["text"]], places):
                yield pd.DataFrame({"doc_id": own["doc_id"].to_numpy()[text], "window": window, "seed": seed, "since": since})


def _doubtful(single: DataFrame) -> DataFrame:
    """Runs that may share a window with another document's run.

    A common window has the seed in both and at least 34 more bytes, so the 16
    bytes on one side of the seed agree as well.
    """
    side = F.explode(F.array(F.col("sides").bitwiseAND(F.lit(32767 << 15)), F.col("sides").bitwiseAND(F.lit(32767))))
    sided = single.filter("sides > 0").withColumn("side", side).filter("side > 0")
    shared = sided.groupBy("seed", "side").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    alike = sided.join(shared, ["seed", "side"], "left_semi")
    recurring = single.groupBy("seed").agg(F.min("sides").alias("least")).filter("least < 0")
    return alike.select(*single.columns).unionByName(single.join(recurring, "seed", "left_semi"))


def _shared_runs(texts: DataFrame, part: int) -> DataFrame:
    """Runs that an earlier document holds as a whole, and those whose seed occurs in other runs of other documents.

    ``holder`` is the first document with the whole run.
    """
    placed = texts.mapInPandas(_run_rows(part), "doc_id long, seed long, whole long, since int, n int, sides int")
    by_seed = Window.partitionBy("seed")
    # Partitioned by seed, the rows of a run are together as well, so they are shuffled once.
    held = placed.repartition("seed").withColumn("holder", F.min("doc_id").over(Window.partitionBy("seed", "whole")))
    held = held.withColumns({"first": F.min("holder").over(by_seed), "last": F.max("holder").over(by_seed)})
    return held.filter("holder < doc_id or first < last").drop("whole", "first", "last")


def repeated_strings(docs: DataFrame) -> DataFrame:
    """``(doc_id, since, until)``: byte ranges whose every :data:`LENGTH` bytes an earlier document holds.

    Ranges may overlap. Together they cover exactly the bytes inside strings of
    :data:`LENGTH` bytes that also start in a document with a smaller doc_id.
    """
    texts = docs.select("doc_id", "text").filter(f"doc_id is not null and octet_length(text) >= {LENGTH}")
    tables = StageFolder(texts.sparkSession, "repeated-strings")
    held = reduce(DataFrame.unionByName, [tables.write(f"held-{part}", _shared_runs(texts, part)) for part in range(SLICES)])
    until = (F.col("since") + F.col("n") + (LENGTH - 1)).alias("until")
    whole = tables.write("whole", held.filter("holder < doc_id").select("doc_id", "since", until))

    # What is left are runs in their first document. Look closer where they may overlap in part.
    doubtful = _doubtful(held.filter("holder = doc_id").drop("holder"))
    place = F.struct("since", "n", F.col("seed").bitwiseAND(F.lit(0x7FFFFFFF)).cast("int").alias("seed"))
    places = tables.write("places", doubtful.groupBy("doc_id").agg(F.collect_set(place).alias("places")))
    tables.drop(*[f"held-{part}" for part in range(SLICES)])
    windows = texts.join(places.select("doc_id", "places.since", "places.n", "places.seed"), "doc_id")
    windows = windows.mapInPandas(_window_rows, "doc_id long, window long, seed int, since int")
    first = F.min("doc_id").over(Window.partitionBy("window", "seed"))
    in_part = windows.withColumn("first", first).filter("first < doc_id")
    in_part = tables.write("in-part", in_part.select("doc_id", "since", (F.col("since") + LENGTH).alias("until")))
    tables.drop("places")
    return whole.unionByName(in_part)


def covered(since: np.ndarray, until: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes below ``size`` that the ranges cover."""
    order = np.argsort(since, kind="stable")
    since, until = since[order], np.maximum.accumulate(np.minimum(until[order], size))
    new = np.concatenate([[True], since[1:] > until[:-1]])
    return since[new], until[np.append(new[1:], True)]


def _kept_fields():
    return T.StructType(
        [T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()), T.StructField("kept_sha256", T.StringType())]
    )


@F.pandas_udf(_kept_fields())
def _without(texts: pd.Series, since: pd.Series, until: pd.Series) -> pd.DataFrame:
    rows = []
    for text, a, b in zip(texts, since, until):
        data = (text or "").encode()
        starts, ends = covered(np.asarray(a), np.asarray(b), len(data))
        digest, at = hashlib.sha256(), 0
        for start, end in zip(starts.tolist(), ends.tolist()):
            digest.update(data[at:start])
            at = end
        digest.update(data[at:])
        rows.append((int((ends - starts).sum()), len(starts), digest.hexdigest()))
    return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept_sha256"])


def removal_report(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)`` for each row of ``docs(doc_id, text)``.

    Sizes are UTF-8 bytes. ``n_spans`` counts maximal removed runs, and the
    digest is of the bytes that stay. Null texts are empty. Rows without
    doc_id are neither earlier nor later than others and stay whole; rows that
    share one are copies of one document. Other columns are ignored.
    """
    removed = repeated_strings(docs).groupBy("doc_id").agg(F.collect_list(F.struct("since", "until")).alias("ranges"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    joined = texts.join(removed, "doc_id", "left").withColumn("n_bytes", F.octet_length("text").cast("long"))
    touched = joined.filter("ranges is not null").withColumn("kept", _without("text", "ranges.since", "ranges.until"))
    whole = joined.filter("ranges is null").select(
        "doc_id", "n_bytes", F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"),
    )
    return touched.select("doc_id", "n_bytes", "kept.*").unionByName(whole)
