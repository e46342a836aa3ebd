"""Jobs over a folder of tables: each applies one operator to the whole table.

The vocabulary files are looked up in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import (byte_bpe, collocations, exact_dedup, lm_scoring, mixing, personal_data, quality_classifier,
                         quality_rules, repeated_passages, simhash, token_counts, word_bpe)
from adpulse.sources.tables import read_table

MERGE_RANKS = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
# One document in five is left out of training, by a checksum of its id.
FOLDS, HELD_OUT_FOLD = 5, 1


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def score_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; one in five is held out from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    return lm_scoring.score_documents(read_table(spark, tables_dir, "documents"), fold == HELD_OUT_FOLD)


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all sources to their target weights."""
    return mixing.plan_mix(read_table(spark, tables_dir, "documents"))


def find_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find exact copies of texts and the row that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are close."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locate personal data in every document."""
    return personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the line and document rules to every document."""
    return quality_rules.judge_documents(read_table(spark, tables_dir, "documents"))


def classify_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate every document from its text and its site, learning from the labelled ones."""
    return quality_classifier.classify_quality(read_table(spark, tables_dir, "documents"),
                                               read_table(spark, tables_dir, "labels"))


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens of every document."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), vocabulary(WORD_VOCABULARY))


def encode_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    return byte_bpe.round_trip_digests(read_table(spark, tables_dir, "documents"), vocabulary(MERGE_RANKS))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages that occur more than once in the collection."""
    return repeated_passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"))


def encode_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with word-end BPE and decode it again."""
    return word_bpe.round_trip_digests(read_table(spark, tables_dir, "documents"), vocabulary(WORD_VOCABULARY))


def mine_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the phrases of each language whose words belong together."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))
