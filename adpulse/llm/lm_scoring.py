"""Language-model scores from a byte-context trie (prediction by partial matching).

The model counts, in every training document, which byte follows each context
of up to ``ORDER`` bytes.  A byte is predicted from the longest known context;
a context that never saw it pays an escape, estimated as half a count for each
of its distinct successors (method D), and the next shorter context no longer
considers the bytes already ruled out (symbol exclusion).  Since a shorter
context is asked only where a longer one fails, it counts in how many different
full contexts a byte followed, not how often.

Both the trie and the texts stay distributed.  Documents are dealt into blocks
of bounded size; each block reports every distinct context-and-byte it holds,
once, the trie prices them in parallel, and the prices return to the blocks
that asked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.batches import arrow_schema, ddl, slices, utf8
from adpulse.session import saved

ORDER = 5
# Contexts up to this length form a table that every task holds: it has at most
# 256 ** (TOP + 1) entries, whatever the size of the collection.
TOP = 2
BLOCK_BYTES = 24 << 20
# Positions that are looked up at once, however long a text is.
WINDOW_BYTES = 1 << 19
TRIE_ROWS = 1_000_000
END = b"\n"

REPORT = {"block": "long", "gram": "long", "word": "binary", "n": "long"}
SCORES = {"doc_id": "long", "held_out": "boolean", "n_tokens": "long", "n_known": "long",
          "known_log": "double", "score": "double"}


def plain(text: bytes) -> bytes:
    """Lower-case A-Z and one space between words: the sequence that is scored."""
    return b" ".join(text.lower().split())


def context_grams(texts: list[bytes], order: int = ORDER,
                  window: int = WINDOW_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every context with the byte after it as one number, and the index of its text.

    A text starts after ``order`` end marks and closes with one, so a text of
    ``n`` bytes gives ``n + 1`` numbers.  They come in windows of bounded size.
    """
    raw = np.frombuffer(b"".join(END * order + t + END for t in texts), dtype=np.uint8)
    sizes = np.array([len(t) + 1 for t in texts], dtype=np.int64)
    stop = np.cumsum(sizes + order)
    for at in range(0, len(raw) - order, window):
        part = raw[at:at + window + order]
        grams = np.zeros(len(part) - order, dtype=np.int64)
        for j in range(order + 1):
            grams <<= 8
            grams |= part[j:len(part) - order + j]
        place = np.arange(at, at + len(grams))
        owner = np.searchsorted(stop, place, side="right")
        # Positions of the marks between two texts predict nothing.
        real = place < stop[owner] - order
        yield owner[real], grams[real]


def tokens(texts: list[bytes]) -> pa.ListArray:
    """The words of every text and then one empty word, which stands for its end."""
    return pc.split_pattern(pa.array([t + b" " if t else t for t in texts], pa.binary()), " ")


def _bounded_slices(docs: pa.Table) -> Iterator[pa.Table]:
    """Slices of a block; memory that the one before has freed goes back to the system."""
    for part in slices(docs):
        yield part
        pa.default_memory_pool().release_unused()


def _merge_counts(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    every = np.concatenate(keys)
    if not len(every):
        return every, np.zeros(0, np.int64)
    # A stable sort merges runs that are already sorted.
    order = np.argsort(every, kind="stable")
    every = every[order]
    first = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
    return every[first], np.add.reduceat(np.concatenate(counts)[order], first)


def _count_words(texts: list[bytes], learn: bool) -> pa.Table:
    found = pc.value_counts(tokens(texts).flatten())
    n = found.field("counts")
    return pa.table({"word": found.field("values"), "n": n if learn else pa.array(np.zeros(len(n), np.int64))})


def _sum_words(parts: list[pa.Table]) -> pa.Table:
    return (pa.concat_tables(parts).group_by("word", use_threads=False).aggregate([("n", "sum")])
            .rename_columns({"n_sum": "n"}))


def report_block(docs: pa.Table) -> pa.Table:
    """What one block holds: each distinct gram and word with its count in training texts."""
    grams, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    words = _count_words([], True)
    for part in _bounded_slices(docs):
        texts = [plain(t) for t in utf8(part)]
        held = np.array(part["held_out"].to_pylist(), bool)
        for owner, found in context_grams(texts):
            for learn in (True, False):
                distinct, n = np.unique(found[held[owner] != learn], return_counts=True)
                grams.append(distinct)
                counts.append(n if learn else np.zeros_like(n))
            if len(grams) > 6:
                merged = _merge_counts(grams, counts)
                grams, counts = [merged[0]], [merged[1]]
        words = _sum_words([words] + [_count_words([t for t, h in zip(texts, held) if h != learn], learn)
                                      for learn in (True, False)])
    distinct, n = _merge_counts(grams, counts)
    block = docs["block"][0].as_py()
    schema = arrow_schema(REPORT)
    return pa.concat_tables([
        pa.table({"block": np.full(len(distinct), block), "gram": distinct,
                  "word": pa.nulls(len(distinct), pa.binary()), "n": n}, schema=schema),
        pa.table({"block": np.full(len(words), block), "gram": pa.nulls(len(words), pa.int64()),
                  "word": words["word"], "n": words["n"]}, schema=schema)])


class ContextTrie:
    """Successor counts of all contexts of one length and shorter, as sorted arrays.

    ``follows[k]`` has the numbers ``context << 8 | byte`` for contexts of
    ``k`` bytes, with counts.
    """

    def __init__(self, follows: dict[int, tuple[np.ndarray, np.ndarray]]):
        self.follows = follows
        self.contexts = {}
        self.excluded = {}
        for k, (keys, counts) in follows.items():
            context, first = np.unique(keys >> 8, return_index=True)
            total = np.add.reduceat(counts, first) if len(first) else counts[:0]
            kinds = np.diff(np.append(first, len(keys)))
            self.contexts[k] = (context, total, kinds)
            if k:
                # What the next shorter context counted for these same bytes.
                parent = ((keys >> 8 & (1 << 8 * (k - 1)) - 1) << 8) | (keys & 255)
                above, above_counts = follows[k - 1]
                same = above_counts[np.searchsorted(above, parent)] if len(keys) else counts
                self.excluded[k] = np.add.reduceat(same, first) if len(first) else counts[:0]

    @staticmethod
    def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(table):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
        return at, table[at] == keys

    def log10_prices(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of each gram's last byte after its context."""
        price = np.zeros(len(grams))
        open_ = np.ones(len(grams), bool)
        lost, lost_kinds = np.zeros(len(grams)), np.zeros(len(grams))
        for k in sorted(self.follows, reverse=True):
            context = grams >> 8 & (1 << 8 * k) - 1
            names, total, kinds = self.contexts[k]
            if not len(names):
                continue
            at, known = self._find(names, context)
            left, left_kinds = total[at] - lost, kinds[at] - lost_kinds
            key, seen = self._find(self.follows[k][0], context << 8 | grams & 255)
            hit = open_ & known & seen
            price[hit] += np.log10((self.follows[k][1][key[hit]] - 0.5) / left[hit])
            open_ &= ~hit
            escape = open_ & known & (left_kinds > 0)
            price[escape] += np.log10(left_kinds[escape] / (2 * left[escape]))
            lost_kinds = np.where(known, kinds[at], 0)
            if k:
                lost = np.where(known, self.excluded[k][at], 0)
        # A byte that no context ever saw: equal shares among the unseen ones.
        price[open_] -= np.log10(np.maximum(256 - lost_kinds[open_], 1))
        return price


def _shorten(keys: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts over contexts cut to their last ``length`` bytes."""
    return _merge_counts([keys & (1 << 8 * (length + 1)) - 1], [counts])


def price_grams(grams: DataFrame, order: int = ORDER) -> DataFrame:
    """``[gram, price]`` for ``[gram, n]`` with one row per gram; ``n`` may be 0.

    Grams meet by the last three bytes of their context, with all longer
    contexts that end in them, and take shorter contexts from the broadcast
    top of the trie.
    """
    width = 1 << 8 * (TOP + 1)
    top = (grams.where("n > 0").groupBy(F.pmod("gram", F.lit(width)).alias("gram"))
           .agg(F.count(F.lit(1)).alias("n")).toPandas().sort_values("gram"))
    shared = grams.sparkSession.sparkContext.broadcast(
        (top["gram"].to_numpy(np.int64), top["n"].to_numpy(np.int64)))

    def price(batches):
        upper = {TOP: shared.value}
        for k in range(TOP - 1, -1, -1):
            upper[k] = _shorten(*upper[k + 1], k)

        def finish(rows: pd.DataFrame) -> pa.RecordBatch:
            keys, counts = rows["gram"].to_numpy(), rows["n"].to_numpy()
            seen = counts > 0
            follows = dict(upper)
            follows[order] = _merge_counts([keys[seen]], [counts[seen]])
            lower = follows[order][0], np.ones_like(follows[order][1])
            for k in range(order - 1, TOP, -1):
                lower = follows[k] = _shorten(*lower, k)
            return pa.RecordBatch.from_pydict(
                {"gram": keys, "price": ContextTrie(follows).log10_prices(keys)})

        # Rows arrive sorted by branch; a branch is priced once it is complete.
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch.to_pandas())
            if sum(map(len, held)) >= TRIE_ROWS:
                rows = pd.concat(held)
                last = rows["branch"].to_numpy() == rows["branch"].iloc[-1]
                if not last.all():
                    yield finish(rows[~last])
                held = [rows[last]]
        if held:
            yield finish(pd.concat(held))

    branch = F.shiftrightunsigned("gram", 8).bitwiseAND(F.lit(width - 1))
    return (grams.select("gram", "n", branch.alias("branch")).repartition("branch")
            .sortWithinPartitions("branch").mapInArrow(price, "gram long, price double"))


def score_block(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Sum the returned prices over each text of one block."""
    grams = answers.filter(answers["gram"].is_valid())
    known, prices = pd.Index(grams["gram"].to_numpy()), grams["value"].to_numpy()
    words = answers.filter(answers["word"].is_valid())
    names, counts = words["word"].combine_chunks(), words["value"].to_numpy()
    del answers, grams, words
    logs = np.log10(counts + 0.5)
    out = []
    for part in _bounded_slices(docs):
        texts = [plain(t) for t in utf8(part)]
        score = np.zeros(len(texts))
        for owner, found in context_grams(texts):
            score += np.bincount(owner, prices[known.get_indexer(found)], len(texts))
        listed = tokens(texts)
        at = pc.index_in(listed.flatten(), names).to_numpy()
        start = listed.offsets.to_numpy()[:-1]
        out.append(pa.table({
            "doc_id": part["doc_id"], "held_out": part["held_out"],
            "n_tokens": listed.value_lengths().cast(pa.int64()),
            "n_known": np.add.reduceat((counts[at] > 0).astype(np.int64), start),
            "known_log": np.add.reduceat(logs[at], start), "score": score,
        }, schema=arrow_schema(SCORES)))
    return pa.concat_tables(out) if out else arrow_schema(SCORES).empty_table()


def score_documents(docs: DataFrame, held_out: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every whole text with a model learnt from the rows not ``held_out``.

    Returns ``[doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score]``, one row per input row.  A text is its words, lower-cased in A-Z
    and joined by one space, and then an end mark; a NULL text has the end
    mark alone.  ``score`` is the log10 probability of that sequence under the
    byte-context trie, ``base_score`` that of a smoothed word-frequency model
    learnt from the same documents, as a yardstick.  A NULL ``held_out``
    counts as false.  With no training document every byte is equally likely.
    """
    size = docs.agg(F.sum(F.octet_length("text")).alias("b")).collect()[0]["b"] or 0
    blocks = max(1, -(-size // block_bytes))
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"))
    report = saved(rows.groupBy("block").applyInArrow(report_block, ddl(REPORT)), "contexts")

    grams = saved(report.where("gram is not null").groupBy("gram").agg(F.sum("n").alias("n")), "grams")
    words = saved(report.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")), "words")
    known = words.where("n > 0").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds"))
    total, kinds = (x or 0 for x in known.collect()[0])

    answers = (report.where("gram is not null").select("block", "gram").join(price_grams(grams), "gram")
               .select("block", "gram", F.lit(None).cast("binary").alias("word"),
                       F.col("price").alias("value"))
               .unionByName(report.where("word is not null").select("block", "word").join(words, "word")
                            .select("block", F.lit(None).cast("long").alias("gram"), "word",
                                    F.col("n").cast("double").alias("value"))))
    scored = (rows.groupBy("block").cogroup(answers.groupBy("block"))
              .applyInArrow(score_block, ddl(SCORES)))
    share = math.log10(total + 0.5 * (kinds + 1))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known",
                         F.lit(total).cast("long").alias("train_tokens"),
                         (F.col("known_log") - F.col("n_tokens") * F.lit(share)).alias("base_score"),
                         "score")
