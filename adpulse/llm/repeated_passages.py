"""Remove passages that repeat, found by doubling the length of their windows.

A passage counts once its word window occurs twice anywhere.  Counting every
window of every text would move far more data than the texts hold, so short
windows go first: of each full-length window only its smallest short window
(by hash) is counted.  Equal full windows have equal smallest short windows,
so a window whose short one is unique is unique as well and is dropped.  What
is left is extended to twice the length, until the full length is reached or
nothing is left.  The last step counts complete windows, so the result is
exact.
"""

from __future__ import annotations

import functools
import hashlib

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from adpulse.llm.batches import map_documents, utf8
from adpulse.operators.joins import is_small
from adpulse.session import saved

WINDOW_WORDS = 35
CACHED_WORDS = 400_000
# Odd multipliers of the two rolling hashes.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class WordHashes(dict):
    """Hash per word, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxh64_intdigest(word)
        return value


_words = WordHashes()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(29)


@functools.lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2 ** 64."""
    def row(x):
        factors = np.full(size + 1, x, np.uint64)
        factors[0] = 1
        return np.cumprod(factors)
    return row(base), row(pow(base, -1, 1 << 64))


def window_hashes(words: np.ndarray, length: int, which: int = 0) -> np.ndarray:
    """One hash per window of ``length`` words; ``which`` picks one of two independent ones."""
    up, down = _powers(BASES[which], 1 << max(10, len(words).bit_length()))
    terms = (_mixed(words) if which else words) * up[:len(words)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
    return _mixed((sums[length:] - sums[:-length]) * down[:len(words) - length + 1])


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return best(values[:-rest], values[rest:]) if rest else values


def lengths(window: int, doublings: int) -> list[int]:
    """Window lengths from short to full, each at most twice the one before."""
    return [-(-window // 2 ** k) for k in range(doublings, -1, -1)]


def smallest(words: np.ndarray, length: int, window: int) -> np.ndarray:
    """For every full window, the smallest hash among its windows of ``length`` words."""
    return sliding(np.minimum, window_hashes(words, length), window - length + 1)


def candidates(words: np.ndarray, length: int, window: int,
               shorter: tuple[int, np.ndarray] | None = None) -> tuple[np.ndarray, ...]:
    """Windows of one text to count at one length: name, hash, second hash, occurrences.

    A short window is named by its hash, a full one by its first word's
    position.  ``shorter`` has the previous length and its hashes that repeat;
    full windows whose smallest short hash is not among them are left out.
    """
    found = window_hashes(words, length)
    open_ = np.ones(len(words) - window + 1, bool)
    if shorter is not None:
        open_ = np.isin(smallest(words, shorter[0], window), shorter[1])
    if length == window:
        at = np.flatnonzero(open_)
        return at, found[at], window_hashes(words, length, 1)[at], np.ones(len(at), np.int64)
    # A short window is chosen if it is the smallest of some full window over it.
    low = np.where(open_, smallest(words, length, window), np.uint64(0))
    edge = np.zeros(window - length, np.uint64)
    chosen = found == sliding(np.maximum, np.concatenate([edge, low, edge]), window - length + 1)
    value, n = np.unique(found[chosen], return_counts=True)
    return value, value, np.zeros_like(value), n


COUNTED = {"doc_id": "long", "name": "long", "a": "long", "b": "long", "apart": "long", "n": "long"}


def _count_rows(docs: DataFrame, length: int, window: int, shorter: int | None) -> DataFrame:
    """The candidate windows of every document, ready to be counted by ``a, b, apart``.

    Windows that repeat within one slice of documents are known to repeat, so
    only the first speaks for them in the count (``apart`` 0); the others are
    kept apart.  A passage in very many documents thus never meets in one task.
    """
    def make():
        def work(part):
            rows = []
            before = part["found"].to_pylist() if shorter else None
            for i, (doc, text) in enumerate(zip(part["doc_id"].to_pylist(), utf8(part))):
                words = text.split()
                if len(words) < window:
                    continue
                known = (shorter, np.array(before[i], np.int64).view(np.uint64)) if shorter else None
                found = candidates(word_hashes(words), length, window, known)
                rows.append((np.full(len(found[0]), doc), *(c.view(np.int64) for c in found)))
            if not rows:
                return {name: [] for name in COUNTED}
            doc, name, a, b, n = (np.concatenate(c) for c in zip(*rows))
            _, first, where = np.unique(a, return_index=True, return_inverse=True)
            total = np.bincount(where, n).astype(np.int64)[where]
            apart = np.where(first[where] == np.arange(len(a)), 0, doc | 1)
            return {"doc_id": doc, "name": name, "a": a, "b": b, "apart": apart, "n": np.minimum(total, 2)}
        return work

    return map_documents(docs, make, COUNTED)


def _repeated(rows: DataFrame) -> DataFrame:
    """``[doc_id, found]``: the names of each document's windows that occur twice or more overall."""
    everywhere = F.sum("n").over(Window.partitionBy("a", "b", "apart"))
    return (rows.withColumn("_all", everywhere).where("_all > 1")
            .groupBy("doc_id").agg(F.collect_list("name").alias("found")))


def _with_found(texts: DataFrame, found: DataFrame, others: bool) -> DataFrame:
    """Add ``found`` to the texts that have it, and keep the ``others`` if asked to.

    While the list of documents with findings is small enough to broadcast, no
    other text is moved.
    """
    ids = found.select("doc_id")
    if not is_small(ids):
        return texts.join(found.hint("shuffle_hash"), "doc_id", "left" if others else "inner")
    ids = F.broadcast(ids)
    out = texts.join(ids, "doc_id", "left_semi").join(found.hint("shuffle_hash"), "doc_id")
    if others:
        none = F.lit(None).cast("array<bigint>").alias("found")
        out = out.unionByName(texts.join(ids, "doc_id", "left_anti").select("*", none))
    return out


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS, doublings: int = 1) -> DataFrame:
    """``[doc_id, found]``: where the full windows start that occur more than once.

    Documents without such a window have no row.
    """
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    found, before = None, None
    for length in lengths(window, doublings):
        rows = texts if found is None else _with_found(texts, found, others=False)
        found = saved(_repeated(_count_rows(rows, length, window, before)), "repeated")
        before = length
    return found


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, doublings: int = 1,
                             with_text: bool = False) -> DataFrame:
    """``[doc_id, n_words, n_removed, kept_sha256]``, one row per input row.

    Removes every word that lies in a window of ``window`` consecutive words
    which also occurs at another place, in the same document or elsewhere;
    all copies go, and windows are judged on the input.  ``kept_sha256`` is
    the digest of the remaining words joined by one space, which ``with_text``
    adds as ``kept_text``.  NULL and short texts stay as they are, and so do
    rows whose ``doc_id`` is NULL.
    """
    found = repeated_windows(docs, window, doublings)
    columns = {"doc_id": "long", "n_words": "long", "n_removed": "long", "kept_sha256": "string"}
    if with_text:
        columns["kept_text"] = "string"

    def make():
        def work(part):
            out = {name: [] for name in columns}
            for text, known in zip(utf8(part), part["found"].to_pylist()):
                words = text.split()
                kept = words
                if known:
                    edges = np.zeros(max(len(words), max(known) + window) + 1, np.int64)
                    np.add.at(edges, known, 1)
                    np.add.at(edges, np.array(known) + window, -1)
                    kept = [w for w, inside in zip(words, np.cumsum(edges).tolist()) if not inside]
                joined = b" ".join(kept)
                out["n_words"].append(len(words))
                out["n_removed"].append(len(words) - len(kept))
                out["kept_sha256"].append(hashlib.sha256(joined).hexdigest())
                if with_text:
                    out["kept_text"].append(joined.decode("utf-8"))
            return {**out, "doc_id": part["doc_id"]}
        return work

    return map_documents(_with_found(docs.select("doc_id", "text"), found, others=True), make, columns)
