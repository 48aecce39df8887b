"""Where jobs keep state: the cluster's shared checkpoint folder.

Streaming progress, directory snapshots and copies that cut lineage live under
``spark.checkpoint.dir``, which a cluster points at shared storage. The folder
is read from the session; jobs never pick a machine-local folder themselves.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType


def checkpoint_root(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; fails when the cluster names none."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.removeprefix("file:")


#: Part of every state folder's name; raise it when the stored format changes.
STATE_VERSION = 4


def state_path(spark: SparkSession, job: str, key: str) -> str:
    """A stable folder for ``job`` keyed by ``key`` (e.g. the input folder).

    The same job over the same input resumes from its state until
    :data:`STATE_VERSION` changes.
    """
    digest = hashlib.sha1(f"{key}|{STATE_VERSION}".encode("utf-8")).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "ledgerlens", job, digest)


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read again.

    This cuts the lineage, so a lost executor costs a re-read, and what is
    derived from it reads only the columns it needs.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "ledgerlens", "staged", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable table (probed through Spark's own reader)."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as err:  # the reader raises when the path is missing or empty
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder of part files rather than one file."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(at).isDirectory()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as tasks can open it if it is on a mounted disk, none if only Spark reaches its store."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = at.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(at).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _text_files(path: str, key: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes the sorted ``(key, line)`` rows of a task, one file for each key; needs nothing of this package on the workers."""
    escaped = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = f"part-{TaskContext.get().partitionId():05d}.txt"
        rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
        for value, lines in groupby(rows, lambda row: row[0] or ""):
            # Named as Spark's own writers name a partition.
            name = escaped.sub(lambda c: f"%{ord(c[0]):02X}", value) or "__HIVE_DEFAULT_PARTITION__"
            folder = os.path.join(path, f"{key}={name}")
            os.makedirs(folder, exist_ok=True)
            # Readers skip hidden files, so a task that stops halfway leaves no half document.
            hidden = os.path.join(folder, f".{part}-{uuid.uuid4().hex}")
            with open(hidden, "w", encoding="utf-8", newline="") as out:
                out.writelines(f"{line or ''}\n" for _, line in lines)
            os.replace(hidden, os.path.join(folder, part))
        yield from ()

    return write


def write_text_by_key(lines: DataFrame, path: str) -> None:
    """Write sorted ``(key, line)`` rows as text under ``path``, in a folder for each key as ``partitionBy`` makes them.

    On a mounted disk the tasks open the files themselves. Spark's writer may
    start processes there to set the permissions of each file, which takes far
    longer than writing a short one.
    """
    key = lines.columns[0]
    mounted = mounted_path(lines.sparkSession, path)
    if mounted is None:
        lines.write.partitionBy(key).text(path)
    else:
        lines.mapInArrow(_text_files(mounted, key), lines.schema).write.format("noop").mode("append").save()


class ReplacedTables:
    """Tables under one folder in which each run replaces all rows of some keys at once.

    A run writes its rows and its list of keys to new folders and then adds one
    line to the log of commits. That line is a single file, and readers only see
    runs that have one, so a stop at any point leaves the old rows or the new
    ones. A key whose new version has no rows keeps none. Other keys' rows are
    never rewritten. One run writes at a time; superseded rows stay on disk.
    """

    LOG_SCHEMA = "number bigint, run string, whole boolean"

    def __init__(self, spark: SparkSession, path: str, key: str, key_type: str = "string"):
        self._spark, self._path, self._key = spark, path, key
        self._key_schema = f"{key} {key_type}"

    def _at(self, name: str) -> str:
        return os.path.join(self._path, name)

    def replace(self, tables: dict[str, DataFrame], keys: DataFrame | None = None) -> None:
        """Put ``tables`` in place of all rows of ``keys``, or of everything if there are no keys."""
        number = 0
        if table_exists(self._spark, self._at("commits")):
            log = self._spark.read.schema(self.LOG_SCHEMA).parquet(self._at("commits"))
            number = log.agg(F.max("number")).first()[0] + 1
        run = f"r{uuid.uuid4().hex}"
        for name, rows in tables.items():
            by_year = ["year"] if "year" in rows.columns else []
            rows.write.partitionBy(*by_year).parquet(os.path.join(self._at(name), f"run={run}"))
        listed = self._spark.createDataFrame([], self._key_schema) if keys is None else keys.select(self._key).distinct()
        listed.write.parquet(os.path.join(self._at("keys"), f"run={run}"))
        commit = self._spark.createDataFrame([(number, run, keys is None)], self.LOG_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(self._at("commits"))

    def read(self, name: str, schema: str) -> DataFrame:
        """The current rows of a table with the columns of ``schema``, which must hold the key."""
        read = self._spark.read
        log = read.schema(self.LOG_SCHEMA).parquet(self._at("commits"))
        whole = log.where("whole").agg(F.max(F.struct("number", "run"))).first()[0]
        live = log.where(F.col("number") > (whole["number"] if whole else -1))
        keys = read.schema(f"{self._key_schema}, run string").parquet(self._at("keys"))
        latest = keys.join(live, "run").groupBy(self._key).agg(F.max_by("run", "number").alias("latest"))
        rows = read.schema(f"{schema}, run string").parquet(self._at(name))
        # At most one name for each commit since the last one of everything; other runs' files are not read.
        runs = {r["latest"] for r in latest.select("latest").distinct().collect()}
        if not runs:
            return rows.where(F.col("run") == (whole["run"] if whole else "")).drop("run")
        rows = rows.where(F.col("run").isin([*runs, *([whole["run"]] if whole else [])]))
        current = F.col("run") == F.coalesce("latest", F.lit(whole["run"] if whole else None))
        return rows.join(latest, self._key, "left").where(current).drop("run", "latest")


class KeyedTable:
    """A table of which each batch writes only the rows that are new, changed or gone.

    Of the rows of a key the latest batch's counts, unless it is marked
    ``gone``. Every :attr:`WHOLE_EVERY` batches the table is written as a whole,
    so readers meet few runs and the cost of a batch stays that of its changes.
    A run counts once the log names it. A batch that is repeated after a stop
    brings the same rows again and changes nothing.
    """

    WHOLE_EVERY = 20

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]):
        self._spark, self._schema, self._keys = spark, schema, list(keys)
        self._rows, self._log = os.path.join(path, "rows"), os.path.join(path, "runs")
        self._columns = schema.fieldNames()

    def _runs(self, before: int | None) -> list[str]:
        """The last run of everything and those after it, up to the batch ``before``."""
        if not table_exists(self._spark, self._log):
            return []
        log = self._spark.read.schema("run string, whole boolean").parquet(self._log)
        if before is not None:
            log = log.where(F.col("run") < f"{before:012d}")
        whole = log.where("whole").agg(F.max("run")).first()[0]
        # Fewer than twice WHOLE_EVERY names.
        return [r["run"] for r in log.where(F.col("run") >= (whole or "")).collect()]

    def _add(self, run: str, rows: DataFrame, whole: bool) -> None:
        by_year = ["year"] if "year" in self._keys else []
        rows.write.partitionBy(*by_year).parquet(os.path.join(self._rows, f"run={run}"))
        self._spark.createDataFrame([(run, whole)], "run string, whole boolean").coalesce(1).write.mode("append").parquet(self._log)

    def write(self, batch: int, rows: DataFrame) -> None:
        """Add the changes of ``batch``; rows with a true column ``gone`` remove their key."""
        gone = F.col("gone") if "gone" in rows.columns else F.lit(False)
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self._schema]
        self._add(f"{batch:012d}-0-{uuid.uuid4().hex}", rows.select(*columns, gone.alias("gone")), False)
        if len(self._runs(None)) > self.WHOLE_EVERY:
            self._add(f"{batch:012d}-1-{uuid.uuid4().hex}", self.read().withColumn("gone", F.lit(False)), True)

    def read(self, before: int | None = None) -> DataFrame:
        """The rows as they are now, or as they were before a batch."""
        runs = self._runs(before)
        if not runs:
            return self._spark.createDataFrame([], self._schema)
        schema = StructType([*self._schema, StructField("gone", BooleanType()), StructField("run", StringType())])
        rows = self._spark.read.schema(schema).parquet(self._rows).where(F.col("run").isin(runs))
        if len(runs) > 1:
            values = [c for c in [*self._columns, "gone"] if c not in self._keys]
            rows = rows.groupBy(*self._keys).agg(F.max_by(F.struct(*values), "run").alias("row")).select(*self._keys, "row.*")
        return rows.where("NOT gone").select(*self._columns)
