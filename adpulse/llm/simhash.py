"""SimHash near-duplicates by joining a binary trie of fingerprints with itself.

Two fingerprints within the error budget agree exactly on at least one of
``budget + 1`` equal parts, so each part in turn comes first in a rotated copy
of the fingerprint and the rotated copies are dealt by it.  Inside a task all
copies that share a first part form a trie.  Pairs of trie nodes are walked
down together, one bit at a time, adding up the differing bits, and a pair is
dropped once it exceeds the budget.  Equal fingerprints are joined before the
walk, and a walk reports one link per fingerprint, not every pair.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from adpulse.llm.batches import map_documents, utf8
from adpulse.operators.graph import connected_components
from adpulse.operators.joins import join_unique
from adpulse.session import saved

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# A first part shared by more fingerprints than this is split by its next bits.
NODE_ROWS = 100_000
SPLIT_BITS = 8
# Node pairs and fingerprints that one step of a walk handles at once.
WALK_PAIRS = 2_000_000
WALK_ROWS = 200_000

# For every byte, its eight bits as eight small counters in one number.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()


def majority_bits(hashes: np.ndarray) -> int:
    """The number whose bits are set where over half of ``hashes`` have them set."""
    lanes = _SPREAD[hashes.astype(">u8").view(np.uint8).reshape(-1, 8)]
    counts = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(lanes), 255):
        # A counter holds up to 255, so that many rows add up without a carry.
        counts += np.ascontiguousarray(lanes[i:i + 255].sum(axis=0, dtype=np.uint64)).view(np.uint8)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles, repeats included; 0 without a word."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    return majority_bits(np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64))


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``[doc_id, bits]``: one signed 64-bit SimHash per row; NULL counts as empty."""
    def make():
        return lambda part: {"doc_id": part["doc_id"], "bits": np.array(
            [fingerprint(t, shingle_words) for t in utf8(part)], dtype=np.uint64).view(np.int64)}

    return map_documents(docs.select("doc_id", "text"), make, {"doc_id": "long", "bits": "long"})


class TrieWalk:
    """Walk a trie of sorted distinct numbers with itself and link what is near.

    ``group`` keeps apart numbers that must not meet.  ``link`` holds, for each
    number, the smallest position it is connected to so far.
    """

    def __init__(self, group: np.ndarray, value: np.ndarray, depth: int, budget: int):
        self.depth, self.budget = depth, budget
        self.link = np.arange(len(value))
        # nodes[d]: index of the trie node of each number at depth d.
        new = np.ones(len(value), bool)
        new[1:] = group[1:] != group[:-1]
        change = np.zeros(len(value), np.uint64)
        change[1:] = value[1:] ^ value[:-1]
        self.left, self.right = {}, {}
        self.first = self._nodes(new, change, depth)
        above = self.first
        for d in range(depth, BITS):
            below = self._nodes(new, change, d + 1)
            bit = (value >> np.uint64(BITS - 1 - d) & np.uint64(1)).astype(bool)
            count = above[-1] + 1
            self.left[d], self.right[d] = np.full(count, -1), np.full(count, -1)
            self.left[d][above[~bit]] = below[~bit]
            self.right[d][above[bit]] = below[bit]
            above = below

    @staticmethod
    def _nodes(new: np.ndarray, change: np.ndarray, depth: int) -> np.ndarray:
        differs = change >> np.uint64(BITS - depth) != 0 if depth else np.zeros(len(change), bool)
        return np.cumsum(new | differs) - 1

    def run(self, a: np.ndarray, b: np.ndarray, errors: np.ndarray) -> np.ndarray:
        """Start from node pairs at the first depth; returns the links found."""
        open_ = [(self.depth, a, b, errors)]
        while open_:
            d, a, b, errors = open_.pop()
            if len(a) > WALK_PAIRS:
                half = len(a) // 2
                open_ += [(d, a[:half], b[:half], errors[:half]), (d, a[half:], b[half:], errors[half:])]
                continue
            if d == BITS:
                self._join(a[a != b], b[a != b])
                continue
            la, ra, lb, rb = self.left[d][a], self.right[d][a], self.left[d][b], self.right[d][b]
            cross = a != b
            pairs = [(la, lb, errors, None), (ra, rb, errors, None), (la, rb, errors + 1, None),
                     (ra, lb, errors + 1, cross)]
            kept = []
            for x, y, e, also in pairs:
                ok = (x >= 0) & (y >= 0) & (e <= self.budget)
                ok = ok & also if also is not None else ok
                kept.append((x[ok], y[ok], e[ok]))
            open_.append((d + 1, *(np.concatenate(column) for column in zip(*kept))))
        return self.link

    def _join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Connect pairs of numbers: hook roots to smaller roots, then shorten paths."""
        while len(a):
            ra, rb = self.link[a], self.link[b]
            apart = ra != rb
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.link, np.maximum(ra, rb), np.minimum(ra, rb))
            while True:
                shorter = self.link[self.link]
                if (shorter == self.link).all():
                    break
                self.link = shorter


def _walk(rows: pa.Table, budget: int) -> pa.Table:
    """Links among complete groups: ``[a, b]`` with the fingerprints' own bits."""
    part, one, two = (rows[c].to_numpy() for c in ("part", "one", "two"))
    turned, bits = rows["turned"].to_numpy().view(np.uint64), rows["bits"].to_numpy()
    step = BITS // (budget + 1)
    out = []
    for split in (False, True):
        chosen = (one >= 0) == split
        if not chosen.any():
            continue
        p, x, y, v, own = (c[chosen] for c in (part, one, two, turned, bits))
        head = v >> np.uint64(BITS - step)
        order = np.lexsort((v, y, x, head, p))
        p, x, y, v, own, head = (c[order] for c in (p, x, y, v, own, head))
        new = np.ones(len(v), bool)
        new[1:] = (p[1:] != p[:-1]) | (head[1:] != head[:-1]) | (x[1:] != x[:-1]) | (y[1:] != y[:-1])
        group = np.cumsum(new) - 1
        walk = TrieWalk(group, v, step + SPLIT_BITS * split, budget)
        start = np.flatnonzero(new)
        end = np.append(start[1:], len(v)) - 1
        a, b = walk.first[start], walk.first[end]
        errors = np.bitwise_count(x[start] ^ y[start]).astype(np.int64) if split else np.zeros(len(a), np.int64)
        # A split group of two branches may hold only one of them here.
        full = (a != b) == (x[start] != y[start])
        link = walk.run(a[full], b[full], errors[full])
        linked = link != np.arange(len(link))
        out.append(pa.table({"a": own[link[linked]], "b": own[linked]}))
    return pa.concat_tables(out)


def near_links(distinct: DataFrame, budget: int = MAX_DISTANCE) -> DataFrame:
    """``[a, b]``: links that connect all distinct ``bits`` within ``budget`` of each other.

    Every two fingerprints within the budget are connected, directly or over
    others of the same task; each task returns fewer links than it has rows.
    """
    parts = budget + 1
    step = BITS // parts
    turned = F.when(F.col("part") == 0, F.col("bits")).otherwise(
        F.expr("shiftleft(bits, cast(part * {0} as int)) | shiftrightunsigned(bits, cast({1} - part * {0} as int))"
               .format(step, BITS)))
    rows = (distinct.select("bits", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
            .withColumn("turned", turned)
            .withColumn("head", F.shiftrightunsigned("turned", BITS - step)))
    # At most parts * 2 ** step heads exist, which bounds this broadcast.
    heavy = (rows.groupBy("part", "head").agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") > NODE_ROWS).select("part", "head", F.lit(True).alias("_heavy")))
    branch = F.shiftrightunsigned("turned", BITS - step - SPLIT_BITS).bitwiseAND(F.lit(2 ** SPLIT_BITS - 1))
    near = F.filter(F.sequence(F.lit(0).cast("long"), F.lit(2 ** SPLIT_BITS - 1).cast("long")),
                    lambda other: F.bit_count(other.bitwiseXOR(branch)) <= budget)
    pairs = F.transform(near, lambda other: F.struct(F.least(branch, other).alias("one"),
                                                     F.greatest(branch, other).alias("two")))
    alone = F.array(F.struct(F.lit(-1).cast("long").alias("one"), F.lit(-1).cast("long").alias("two")))
    dealt = (rows.join(F.broadcast(heavy), ["part", "head"], "left")
             .withColumn("_to", F.explode(F.when(F.col("_heavy"), pairs).otherwise(alone)))
             .select("part", "head", "_to.one", "_to.two", "turned", "bits"))

    def walk(batches):
        # Rows arrive sorted by group; complete groups are walked together.
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += batch.num_rows
            if count >= WALK_ROWS:
                rows = pa.Table.from_batches(held)
                keys = [rows[c].to_numpy() for c in ("part", "head", "one", "two")]
                last = np.logical_and.reduce([k == k[-1] for k in keys])
                cut = len(last) - int(last.sum())
                if cut:
                    yield from _walk(rows.slice(0, cut), budget).to_batches()
                held, count = rows.slice(cut).to_batches(), len(last) - cut
        if count:
            yield from _walk(pa.Table.from_batches(held), budget).to_batches()

    key = ["part", "head", "one", "two"]
    return (dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(walk, "a long, b long")
            .distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``[doc_id, fingerprint, component_id]``, one row per input row.

    Texts are lower-cased in A-Z and cut into word shingles; a shorter text is
    one shingle, and one without words has fingerprint zero, which links like
    any other.  Fingerprints that differ in at most ``max_distance`` bits
    (3, 1 or 0) link; ``component_id`` is the smallest ``doc_id`` reachable
    over links.  ``fingerprint`` is 16 lower-case hexadecimal digits.
    """
    rows = saved(fingerprints(docs, shingle_words), "fingerprints")
    distinct = saved(rows.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-bits")
    links = near_links(distinct.select("bits"), max_distance)
    names = distinct.select("bits", "first_id")
    edges = (links.join(names.select(F.col("bits").alias("a"), F.col("first_id").alias("src")), "a")
             .join(names.select(F.col("bits").alias("b"), F.col("first_id").alias("dst")), "b"))
    groups = connected_components(edges.select("src", "dst"))
    labels = saved(names.join(groups.withColumnRenamed("id", "first_id"), "first_id", "left")
                   .select("bits", F.coalesce("component", "first_id").alias("component_id")), "labels")
    return (join_unique(rows, labels, ["bits"], ["doc_id"], "inner")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                    "component_id"))
