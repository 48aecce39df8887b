"""Exact many-to-one joins of rows to per-group statistics when some groups are huge.

Joining every row back to its group's statistics is a shuffled join on the
group key: a group holding a large share of the rows would land in one task.
``join_group_stats`` spreads such hot groups over several salt buckets:

* a group is hot when it holds more than ``total / parts`` rows, so there are
  fewer than ``parts`` hot groups and their list is safe to broadcast;
* a hot group with ``n`` rows gets ``ceil(n · parts / total)`` buckets; each of
  its rows picks a bucket from a hash of its own columns (deterministic, so a
  recomputed task routes every row the same way);
* the statistics side repeats each hot group's row once per bucket, so it grows
  by fewer than ``2 · parts`` rows in all.

Every row still meets exactly its own group's statistics row: the result is
the same as the plain equi-join.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shuffle_parts(df: DataFrame) -> int:
    """The session's shuffle partition count (at least 1)."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def join_group_stats(
    rows: DataFrame,
    stats: DataFrame,
    keys: Sequence[str],
    count_col: str,
    salt_cols: Sequence[str],
    parts: int | None = None,
) -> DataFrame:
    """Inner-join ``rows`` to ``stats`` (one row per ``keys``) with hot groups salted.

    ``count_col`` holds each group's row count in ``stats``; ``salt_cols`` are
    columns of ``rows`` whose hash picks a row's bucket.
    """
    keys = list(keys)
    parts = int(parts or shuffle_parts(rows))
    total = stats.agg(F.sum(count_col)).scalar()
    buckets = F.greatest(F.lit(1), F.ceil(F.col(count_col) * F.lit(parts) / total)).cast("int")
    sized = stats.withColumn("_buckets", buckets)
    # Fewer than ``parts`` groups can each hold more than total/parts rows.
    hot = sized.where(F.col("_buckets") > 1).select(*keys, "_buckets")
    salted_rows = (
        rows.join(F.broadcast(hot), keys, "left")
        .withColumn(
            "_salt",
            F.pmod(F.xxhash64(*salt_cols), F.coalesce(F.col("_buckets"), F.lit(1)).cast("long")).cast("int"),
        )
        .drop("_buckets")
    )
    salted_stats = sized.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1))).drop("_buckets")
    return salted_rows.join(salted_stats, [*keys, "_salt"]).drop("_salt")
