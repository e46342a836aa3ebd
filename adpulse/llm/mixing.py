"""Mix sources to target weights with exact quotas and no repeated draw.

Every source is a stream of its documents in a random but repeatable order,
and the mix takes the stream up to the source's target, starting over once at
most.  Documents stay whole, so a source ends at the document boundary nearest
to its target.  The stream is cut into blocks.  A splitting tree deals each source's
exact number of blocks to the output shards: at every node a multivariate
hypergeometric draw decides how many blocks of each source go left, as if all
blocks had been shuffled and dealt.  Shards get disjoint blocks and shuffle
their own documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.session import saved

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 4096
SHARD_WORDS = 4_000_000
SEED = 17
WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, share: float = TOTAL_SHARE,
            most: float = MOST_REPEATS) -> list[float]:
    """Words to take from each source: by weight, never above ``most`` times its size.

    What a full source cannot take is shared again by weight among the others
    until none is above its bound.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    out = [0.0] * len(sizes)
    free = set(range(len(sizes)))
    left = share * sum(sizes)
    while free:
        per_weight = left / sum(weight[i] for i in free)
        full = {i for i in free if weight[i] * per_weight >= most * sizes[i]}
        for i in full or free:
            out[i] = float(most * sizes[i]) if full else weight[i] * per_weight
        if not full:
            break
        left -= sum(out[i] for i in full)
        free -= full
    return out


def deal_blocks(blocks: list[int], shards: int, first: int = 0, last: int | None = None,
                seed: int = SEED) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Which blocks of every source the shards from ``first`` to before ``last`` get.

    Yields the shard, and per source its first block and the one after its
    last.  All shards together get every block once and hold equally many, to
    within one.  A node's draw depends on its place in the tree alone, so any
    range of shards can be worked out by itself.
    """
    total, last = sum(blocks), shards if last is None else last
    open_ = [(0, shards, np.zeros(len(blocks), np.int64), np.array(blocks, dtype=np.int64))]
    while open_:
        low, high, start, quota = open_.pop()
        if high <= first or low >= last:
            continue
        if high - low == 1:
            yield low, start, start + quota
            continue
        middle = (low + high) // 2
        size = total * middle // shards - total * low // shards
        draw = np.random.default_rng([seed, low, high])
        left = draw.multivariate_hypergeometric(quota, size, method="marginals")
        open_ += [(low, middle, start, left), (middle, high, start + left, quota - left)]


def block_owners(spark: SparkSession, blocks: list[int], shards: int, seed: int = SEED) -> DataFrame:
    """``[_source, _b, _shard]``: the shard of every block, dealt in parallel."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_pylist()
            for shard, low, high in deal_blocks(blocks, shards, ids[0], ids[-1] + 1, seed):
                yield pa.RecordBatch.from_pydict({
                    "_source": pa.array(range(len(blocks)), pa.int32()),
                    "_shard": pa.array([shard] * len(blocks), pa.int64()), "_low": low, "_high": high})

    ranges = spark.range(shards).mapInArrow(deal, "_source int, _shard long, _low long, _high long")
    return (ranges.where("_low < _high")
            .select("_source", "_shard", F.explode(F.sequence("_low", F.col("_high") - 1)).alias("_b")))


def _before(*keys, order):
    return Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def _sum_before(column: str, *keys, order) -> Column:
    return F.coalesce(F.sum(column).over(_before(*keys, order=order)), F.lit(0))


def _sized(docs: DataFrame, *payload: Column) -> DataFrame:
    """``[doc_id, source, size, _text, *payload]``: words of every row, and a hash of its text."""
    words = F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(WORD)).cast("long")
    return docs.select("doc_id", "source", words.alias("size"), F.xxhash64("text").alias("_text"), *payload)


def _placed(docs: DataFrame, payload: tuple[Column, ...], weights: tuple[int, ...], share: float, most: float,
            block_words: int, shard_words: int, seed: int) -> DataFrame:
    """The rows of ``docs`` with what the mix takes of them and where that goes.

    A source's documents are dealt into buckets of about one block.  Sizes
    alone decide where every bucket starts in its source's stream and which
    shards get it; then the rows meet their bucket, carrying ``payload`` along.
    """
    spark = docs.sparkSession
    light = saved(_sized(docs), "sizes")
    found = light.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-8", "surrogatepass")))
    sizes = [r["size"] for r in found]
    goal = targets(sizes, weights, share, most)
    blocks = [math.ceil(g / block_words) for g in goal]
    shards = max(1, math.ceil(sum(goal) / shard_words))
    sources = F.broadcast(spark.createDataFrame(
        [(i, r["source"], r["size"], g, max(1, math.ceil(r["size"] / block_words)))
         for i, (r, g) in enumerate(zip(found, goal))],
        "_source int, _name string, source_size long, target double, _buckets long"))
    groups = F.ceil(F.sqrt("_buckets"))
    bucket = ["_source", "_group", "_bucket"]

    def dealt(rows: DataFrame) -> DataFrame:
        return (rows.join(sources, F.col("source").eqNullSafe(F.col("_name")))
                .withColumn("_order", F.xxhash64(F.coalesce("doc_id", "_text"), F.lit(seed)))
                .withColumn("_bucket", F.pmod("_order", "_buckets"))
                .withColumn("_group", F.pmod("_bucket", groups)))

    # Running totals go up three steps (rows in a bucket, buckets in a group,
    # groups in a source), so no task sorts a whole source.
    starts = dealt(light).groupBy(*bucket, "source_size").agg(F.sum("size").alias("_words"))
    group = starts.groupBy("_source", "_group").agg(F.sum("_words").alias("_words"))
    group = group.select("_source", "_group", _sum_before("_words", "_source", order=["_group"]).alias("_in_source"))
    starts = (starts.withColumn("_in_group", _sum_before("_words", "_source", "_group", order=["_bucket"]))
              .join(group, ["_source", "_group"])
              .select(*bucket, "source_size", (F.col("_in_group") + F.col("_in_source")).alias("_start")))
    owners = block_owners(spark, blocks, shards, seed)
    for name, start in (("first_shard", F.col("_start")), ("second_shard", F.col("_start") + F.col("source_size"))):
        side = owners.select("_source", F.col("_shard").alias(name), "_b")
        starts = starts.withColumn("_b", F.floor(start / block_words)).join(side, ["_source", "_b"], "left").drop("_b")

    inside = dealt(_sized(docs, *payload)).withColumn(
        "_inside", _sum_before("size", *bucket, order=["_order", "doc_id", "_text"]))
    rows = (inside.join(starts.drop("source_size"), bucket)
            .withColumn("_at", F.col("_start") + F.col("_inside")))

    def part(start: Column) -> Column:
        end = start + F.col("size")
        nearer = start + end <= 2 * F.col("target")
        return F.when(nearer & (end <= most * F.col("source_size")), F.col("size")).otherwise(F.lit(0).cast("long"))

    rows = rows.withColumns({"first_taken": part(F.col("_at")),
                             "second_taken": part(F.col("_at") + F.col("source_size"))})
    return rows.withColumns({"first_shard": F.when(F.col("first_taken") > 0, F.col("first_shard")),
                             "second_shard": F.when(F.col("second_taken") > 0, F.col("second_shard"))})


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = TOTAL_SHARE,
             most: float = MOST_REPEATS, block_words: int = BLOCK_WORDS,
             shard_words: int = SHARD_WORDS, seed: int = SEED) -> DataFrame:
    """What the mix takes from every document and where it puts it.

    Returns ``[doc_id, size, source_size, target, taken, first_taken,
    second_taken, first_shard, second_shard]``, one row per input row.  Sizes are words; a NULL text
    has none.  Sources take ``weights`` in turn in code-point order, NULL
    being a source of its own, last.  The plan holds one row per source on the
    driver, as a list of weights does.  Every document is taken whole, 0 to
    ``most`` times; the one that its source's target falls into is taken if
    that ends nearer to the target and within ``most`` times the source's size.
    The same rows give the same mix; rows that agree in id and text are alike to it.
    """
    return _placed(docs, (), weights, share, most, block_words, shard_words, seed).select(
        "doc_id", "size", "source_size", "target", (F.col("first_taken") + F.col("second_taken")).alias("taken"),
        "first_taken", "second_taken", "first_shard", "second_shard")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = TOTAL_SHARE,
                    most: float = MOST_REPEATS, block_words: int = BLOCK_WORDS,
                    shard_words: int = SHARD_WORDS, seed: int = SEED) -> DataFrame:
    """The mix itself: ``docs``' own columns, a document as often as it is taken.

    Rows of one shard lie together in random order.  Each row is taken by
    itself, also where ids are repeated or missing.
    """
    row = F.struct(*(F.col("`{}`".format(c)) for c in docs.columns)).alias("_doc")
    rows = _placed(docs, (row,), weights, share, most, block_words, shard_words, seed)
    copies = F.filter(F.array(
        F.struct(F.col("first_taken").alias("taken"), F.col("first_shard").alias("shard"), F.lit(1).alias("turn")),
        F.struct(F.col("second_taken").alias("taken"), F.col("second_shard").alias("shard"), F.lit(2).alias("turn"))),
        lambda copy: copy["taken"] > 0)
    return (rows.select("_doc", "_order", F.explode(copies).alias("_copy"))
            .repartition("_copy.shard")
            .sortWithinPartitions("_copy.shard", F.xxhash64("_order", "_copy.turn", F.lit(seed + 1)))
            .select("_doc.*"))
