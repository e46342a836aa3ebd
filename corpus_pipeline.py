"""Prepare a document collection for language-model training, stage by stage.

Each stage reads what the one before it wrote: quality rules, exact copies,
near copies, the mix of sources and the tokens.  All but the last keep the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import byte_bpe, exact_dedup, mixing, quality_rules, simhash
from adpulse.llm.jobs import MERGE_RANKS, vocabulary
from adpulse.session import numbered, saved
from adpulse.sources.tables import read_table


def _first_of_each(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """One document of every group in ``[row, group]``: the smallest id, NULL last, then the smallest row number."""
    ids = rows.select("row", F.col("doc.doc_id").alias("doc_id"))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    first = groups.join(ids, "row").groupBy("group").agg(F.min(order).alias("first")).select("first.row")
    return rows.join(first, "row", "left_semi").select("doc.*")


def _texts(rows: DataFrame) -> DataFrame:
    """The texts under their row numbers, which unlike ids are never repeated or missing."""
    return rows.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text"))


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that are not prose and documents that fail the quality rules."""
    return quality_rules.cleaned_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    rows = numbered(docs)
    found = exact_dedup.exact_duplicates(_texts(rows))
    return _first_of_each(rows, found.select(F.col("doc_id").alias("row"), F.col("keep_id").alias("group")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    rows = numbered(docs)
    found = simhash.near_duplicates(_texts(rows))
    return _first_of_each(rows, found.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by the weights of their sources, some of them twice."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as tokens and check them by decoding."""
    return byte_bpe.round_trip_digests(docs, vocabulary(MERGE_RANKS))


STAGES = [("quality_rules", clean), ("exact_dedup", drop_copies), ("near_dedup", drop_near_copies),
          ("mixing", mix), ("encoding", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
