"""The operators applied to whole tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    article_text,
    chunk_dedup,
    filter_audit,
    line_quality,
    mixing,
    secrets,
    sharding,
    simhash,
    suffix_dedup,
    toxicity,
    url_reputation,
    whitening,
)
from ledgerlens.llm.staging import shared_folder

#: Words of a SimHash shingle, and bits in which near duplicates may differ.
SHINGLE, RADIUS = 4, 4


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return simhash.near_duplicates(table(spark, folder, "documents"), SHINGLE, RADIUS)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts, all spans, and a digest of the three basic kinds' spans.

    The ledger stays in the shared folder, so a later run scans only new contents.
    """
    ledger = secrets.SecretLedger(spark, f"{shared_folder(spark)}/secret-ledger")
    found = secrets.find_secrets(table(spark, folder, "documents"), ledger)
    basic = ("assign", "access", "hex")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in basic],
        F.sha2(secrets.listed(F.filter("spans", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
        secrets.listed(F.col("spans")).alias("spans"),
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte strings that earlier documents hold."""
    return suffix_dedup.removal_report(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place in it."""
    return sharding.shard_documents(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, rule and verdict."""
    pages = table(spark, folder, "pages")
    outcomes = url_reputation.page_outcomes(pages, table(spark, folder, "documents"), table(spark, folder, "labels"))
    return url_reputation.filter_urls(pages.select("page_id", "url"), outcomes)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into the mix."""
    return mixing.mix(table(spark, folder, "documents"))


def line_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measures and verdict."""
    return line_quality.quality(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "quality.*")


def repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat passages of earlier ones, with the passages' places."""
    return chunk_dedup.repeats_by_document(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, from a classifier that never saw the held-out third's labels."""
    docs = table(spark, folder, "documents").select("doc_id", "lang", "text")

    def held_out(doc_id: str):
        return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1

    known = table(spark, folder, "labels").filter(~held_out("doc_id"))
    scored = toxicity.score_toxicity(docs, known)
    return scored.select(
        "doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score", "predicted", "toxic_for_lang"
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's article, without menus, adverts and other surroundings."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return article_text.extract_articles(pages).withColumn("n_chars", F.length("text").cast("long"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its 32 leading components, scaled to variance one."""
    return whitening.whiten(table(spark, folder, "embeddings"), "vec_id", "embedding")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five document filters removes at each step of each order, by language."""
    return filter_audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))
