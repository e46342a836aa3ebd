"""Side dictionaries: the tab-separated app catalog and the stop-word list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Catalog line layout: the app name is field 1 and the app id field 4.
CATALOG_NAME_FIELD = 1
CATALOG_ID_FIELD = 4
CATALOG_MIN_FIELDS = 5


def read_app_catalog_text(spark: SparkSession, path: str) -> DataFrame:
    """Read catalog text files as ``[line_no, line]``.

    ``line_no`` orders lines by file, block and position inside the block,
    so "the last line wins" stays well defined when files are split.
    """
    return spark.read.text(path).select(
        F.struct(F.col("_metadata.file_path"), F.col("_metadata.file_block_start"),
                 F.monotonically_increasing_id()).alias("line_no"),
        F.col("value").alias("line"),
    )


def scan_app_dict(catalog: DataFrame, line_col: str = "line",
                  order_col: str = "line_no") -> DataFrame:
    """``[appid, appname]``: one name per app id, the latest line winning.

    Lines are split at every tab; lines with fewer than five fields are
    ignored.  Names are kept unchanged, empty ones included.  The result is
    one row per distinct id, aggregated partially before the shuffle.
    """
    fields = F.split(F.col(line_col), "\t", -1)
    parsed = (catalog
              .select(F.col(order_col).alias("_pos"), fields.alias("_f"))
              .where(F.size("_f") >= CATALOG_MIN_FIELDS)
              .select(F.get("_f", CATALOG_ID_FIELD).alias("appid"),
                      F.get("_f", CATALOG_NAME_FIELD).alias("appname"), "_pos"))
    return parsed.groupBy("appid").agg(F.max_by("appname", "_pos").alias("appname"))


def read_stopwords_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a stop-word file, one untrimmed word per line, as ``[word]``."""
    return spark.read.text(path).select(F.col("value").alias("word"))


def scan_stopwords(words: DataFrame, word_col: str = "word") -> DataFrame:
    """``[word]``: the distinct exact words (no trimming or case folding)."""
    return words.select(F.col(word_col).alias("word")).where(F.col("word").isNotNull()).distinct()
