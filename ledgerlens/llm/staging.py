"""Written stage tables and ordered running totals shared by the operators."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


class StageFolder:
    """A new folder in the shared folder for tables that a job writes and, where it can, drops again.

    A written table cuts the lineage: a lost executor costs a re-read, not a
    recomputation. Drop a table only when nothing reads it any more, that is
    when all that was made from it is written too.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._path = f"{shared_folder(spark)}/stage-tables/{name}-{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def write(self, name: str, df: DataFrame, settings: dict[str, str] | None = None) -> DataFrame:
        """Write ``df`` and return it as read again. The shuffle files behind it are released at once.

        ``settings`` of the session hold while it is planned and written.
        """
        conf = self._spark.conf
        settings = {_RELEASE_SHUFFLES: "true"} | (settings or {})
        before = {key: conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                conf.set(key, value)
            df.write.parquet(f"{self._path}/{name}")
        finally:
            for key, value in before.items():
                if value is None:
                    conf.unset(key)
                else:
                    conf.set(key, value)
        self._written.add(name)
        return self._spark.read.schema(df.schema).parquet(f"{self._path}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables that :meth:`write` wrote here."""
        context = self._spark.sparkContext
        for name in names:
            self._written.remove(name)
            path = context._jvm.org.apache.hadoop.fs.Path(f"{self._path}/{name}")
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a single table that stays; see :class:`StageFolder`."""
    return StageFolder(df.sparkSession, name).write("table", df)


#: Slices a group's order is cut into, so that no group is ordered in one task.
SLICES = 1024


def running_total(
    df: DataFrame, keys: Sequence[str], value: Column, order: Sequence[Column], name: str, together: Column | None = None
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of each group.

    The order is by a hash of ``order`` and then ``order`` itself, a fixed
    shuffle of the rows. Each group is cut into :data:`SLICES` hash ranges;
    totals of earlier ranges are added to the running total inside a range.
    ``value`` must not be null. Rows equal in ``keys`` and ``order`` follow
    one another in no fixed order. Rows equal in ``together``, where that is
    given, are not parted by others.
    """
    keys, shuffled = list(keys), [*order]
    if together is not None:
        shuffled, order = [together], [together, *order]
    hashed = df.withColumns({"_hash": F.xxhash64(*shuffled), "_value": value.cast("long")}).withColumn(
        "_slice", F.shiftrightunsigned("_hash", 54).cast("int")
    )
    by_key = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        hashed.groupBy(*keys, "_slice")
        .agg(F.sum("_value").alias("_sum"))
        .select(
            *[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)],
            F.col("_slice").alias("_of"),
            F.coalesce(F.sum("_sum").over(by_key), F.lit(0)).alias("_start"),
        )
    )
    inside = (
        Window.partitionBy(*keys, "_slice")
        .orderBy("_hash", *order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    same = F.col("_slice") == F.col("_of")
    for i, key in enumerate(keys):
        same = same & F.col(key).eqNullSafe(F.col(f"_key_{i}"))
    return (
        hashed.withColumn("_before", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
        .join(starts, same)
        .withColumn(name, F.col("_before") + F.col("_start"))
        .drop("_hash", "_slice", "_value", "_before", "_of", "_start", *[f"_key_{i}" for i in range(len(keys))])
    )


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name
