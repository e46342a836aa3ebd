"""Exact duplicates by merging runs of text digests up a tree.

Documents are dealt into runs of a few thousand rows.  Every run reduces its
digests to one row each with the smallest document id, then groups of runs
merge, level by level, until one run covers the collection.  The answer walks
back down the same tree.  A text repeated in a third of all documents
therefore never meets in one task: at each level a digest has at most
``fan_in`` rows, and at the bottom only the copies of its own run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.session import saved

RUN_ROWS = 4096
FAN_IN = 16
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: str = "text") -> Column:
    """The text with every run of ASCII white space as one space; NULL as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, " ")


def exact_duplicates(docs: DataFrame, run_rows: int = RUN_ROWS, fan_in: int = FAN_IN) -> DataFrame:
    """``[doc_id, keep_id, group_size, kept, text_sha256]``, one row per input row.

    Texts are equal when they agree after white-space runs become one space;
    NULL equals empty.  The SHA-256 digest is verified with the text's byte
    length and a second, independent hash, so rows merge only when all three
    agree.  Among equal texts the smallest ``doc_id`` stays; rows that repeat
    that very id share its fate, and a NULL id stays only if its whole group
    has none.
    """
    text = docs.select("doc_id", normalised().alias("_t"))
    rows = saved(text.select("doc_id", F.sha2("_t", 256).alias("text_sha256"),
                             F.octet_length("_t").alias("_bytes"), F.xxhash64("_t").alias("_check")),
                 "digests")
    same = ["text_sha256", "_bytes", "_check"]
    runs = max(1, -(-rows.count() // run_rows))
    rows = rows.withColumn("_run", F.pmod(F.xxhash64("doc_id"), F.lit(runs)))
    levels = [rows.groupBy("_run", *same).agg(F.min("doc_id").alias("keep_id"),
                                              F.count(F.lit(1)).alias("group_size"))]
    while runs > 1:
        runs = -(-runs // fan_in)
        merged = levels[-1].withColumn("_run", F.floor(F.col("_run") / fan_in))
        levels.append(merged.groupBy("_run", *same).agg(F.min("keep_id").alias("keep_id"),
                                                        F.sum("group_size").alias("group_size")))
    answer = levels.pop()
    for level in reversed(levels):
        children = level.select("_run", *same, F.floor(F.col("_run") / fan_in).alias("_parent"))
        answer = (children.join(answer.withColumnRenamed("_run", "_parent"), ["_parent", *same])
                  .drop("_parent"))
    return (rows.join(answer, ["_run", *same])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
