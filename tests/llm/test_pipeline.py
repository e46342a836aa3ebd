"""The stages from raw documents to tokens, on odd rows and with columns named like the operators' own."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from adpulse.llm import mixing, quality_rules
from pyspark.sql import functions as F

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, "
          "_id long, doc string, copy string, size string, bits long, kept string")


def prose(seed, sentences=12):
    rnd = random.Random(seed)
    words = [a + b for a in ("ri", "sto", "clou", "fie", "hou", "wa", "mo", "li") for b in ("ver", "ne", "d", "ld", "se")]
    return "\n".join(" ".join(rnd.choice(words) for _ in range(10)) + "." for _ in range(sentences))


def table(spark, texts, first=0):
    rows = [(first + i, t, None, None if i % 7 == 0 else "s{}".format(i % 3), None, i % 2, "a", None, "b", i, "no")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture()
def odd(spark):
    """Made-up texts: prose, copies of it, near copies, and rows that no rule keeps."""
    good = [prose(i) for i in range(20)]
    near = prose(0, 400)
    return table(spark, good + [good[3], good[3].replace(" ", "  ")] + [near, near.replace("river", "rivers", 1)]
                 + [None, "", " \n", "short", "w" * 9000, "ja " * 300])


def through(spark, docs, until):
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        if name == until:
            return docs


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_stages_keep_clean_documents_and_one_of_each_copy(spark, odd):
    cleaned = through(spark, odd, "quality_rules")
    assert cleaned.schema.names == odd.schema.names and ids(cleaned) == list(range(24))
    assert cleaned.where(F.length("text") != F.col("n_chars")).count() == 0
    single = through(spark, odd, "exact_dedup")
    assert single.schema.names == odd.schema.names and ids(single) == [i for i in range(24) if i not in (20, 21)]
    assert ids(through(spark, odd, "near_dedup")) == [i for i in range(23) if i not in (20, 21)]


def test_mixed_rows_are_the_documents_themselves(spark, odd):
    before = {r.doc_id: r for r in through(spark, odd, "near_dedup").collect()}
    after = through(spark, odd, "mixing").collect()
    assert after and all(r == before[r.doc_id] for r in after)
    assert max(sum(r.doc_id == i for r in after) for i in before) <= 2


def test_line_cleaning_judges_repeated_and_missing_ids_by_their_text(spark):
    docs = table(spark, [prose(1), "no", prose(2)]).withColumn("doc_id", F.lit(None).cast("long"))
    assert sorted(r.text for r in quality_rules.cleaned_documents(docs).collect()) == sorted([prose(1), prose(2)])


def test_rows_with_repeated_or_missing_ids_count_one_by_one(spark):
    again, other, unnamed = prose(1), prose(2), [prose(3), prose(4), prose(4)]
    docs = table(spark, [again] * 3 + [other] + unnamed).withColumn("source", F.lit("s")).withColumn(
        "doc_id", F.when(F.col("text").isin(again, other), 7).cast("long"))
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        left = stage(spark, docs, "").collect()
        assert sorted(r.text for r in left) == sorted([again, other, *unnamed[:2]])
    # Three equal rows, taken once or twice each.
    mixed = [r.text for r in mixing.mixed_documents(docs).collect()]
    assert 3 <= mixed.count(again) <= 6 and len(mixed) == 11
    assert all(1 <= mixed.count(t) <= 2 for t in (other, unnamed[0]))


def test_whole_run_over_a_folder(spark, odd, tmp_path):
    odd.write.parquet(str(tmp_path / "documents.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.where("n_tokens > 0").count() == out.count() > 0


def test_empty_table(spark, odd, tmp_path):
    odd.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
