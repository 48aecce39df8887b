"""Turns raw documents into a clean, mixed and sharded training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the stage
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import decontamination, line_quality, mixing, sharding, simhash
from ledgerlens.llm.queries import RADIUS, SHINGLE, table
from ledgerlens.llm.staging import shared_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop bad lines, and the documents that are short, repetitive or mostly bad lines.

    Null and empty texts are short. Rows are judged one by one, repeated ones alike.
    """
    return line_quality.clean(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each near-duplicate group.

    Documents without doc_id stay. Rows that share a doc_id stay or go together.
    """
    groups = simhash.near_duplicates(docs, SHINGLE, RADIUS)
    surplus = groups.filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain benchmark passages.

    Null and empty documents contain none, and null and empty items are in no document.
    """
    return decontamination.without_leaks(docs, table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents so that the sources have their target weights.

    Documents without source are a source of their own. Those without words or
    without doc_id stay as they are; rows that share a doc_id are repeated alike.
    """
    return mixing.mixed_documents(docs)


def sharding_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every row of the mix its shard and its place there, equal texts together.

    Null texts have no links and fill the gaps; repeated rows are copies like any other.
    """
    return sharding.shard_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near dedup", near_dedup),
    ("decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
    ("sharding", sharding_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        result = stage(spark, docs, sf_dir)

        result.write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
