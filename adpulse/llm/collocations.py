"""Word sequences that belong together, found by sampling first and counting once.

A sample of the documents proposes the frequent phrases.  One pass over all
documents then counts, exactly, every phrase whose beginning and end were both
proposed: the proposals and their negative border.  If a phrase on the border
turns out to be frequent, the phrases around it were never counted; it joins the
proposals and another pass counts what that adds, until nothing new is frequent.

The tasks know the proposals as a bitmap of fixed size.  Phrases that share a
bit only make them count more than needed; counts always go by the words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from adpulse.llm.batches import map_documents, utf8
from adpulse.operators.joins import join_unique
from adpulse.session import saved

LONGEST = 4
SUPPORT = 30
SAMPLED = 8
KEPT = 2000
CONTAINED_PERCENT = 80
SCORE_UNITS = 2_000_000
UNKNOWN_LANGUAGE = "und"

FILTER_BITS = 1 << 26
# Text whose phrases are counted together before they leave the task.
COUNTED_BYTES = 4 << 20
# Ranked first among a part of the phrases, so that no task sorts all of a language.
RANKED_PARTS = 256

# Signs that end a piece become full stops, tabs become spaces.
_SIGNS = bytes.maketrans(b",;:!?\n\v\f\r\t", b"." * 9 + b" ")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def tokens(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """Word numbers of all texts in a row, -1 between pieces, and the words they stand for."""
    row = b".".join(texts).lower().translate(_SIGNS).replace(b".", b" . ")
    coded = pc.split_pattern(pa.array([row], pa.large_string()), pattern=" ").flatten().dictionary_encode()
    words, ids = coded.dictionary, coded.indices.to_numpy()
    apart, nothing = (pc.index(words, pa.scalar(sign, words.type)).as_py() for sign in (".", ""))
    ids = ids[ids != nothing]
    return np.where(ids == apart, -1, ids), words


class Windows:
    """The phrases of one language at every place of a row of words, one length after another."""

    def __init__(self, lang: str, ids: np.ndarray, words: pa.Array):
        seed = xxh64_intdigest(lang.encode("utf-8"))
        hashes = np.fromiter((xxh64_intdigest(w, seed) for w in words.cast(pa.large_binary()).to_pylist()),
                             np.uint64, len(words))
        self.ids, self.words = ids, hashes[ids]
        self.length, self.hash = 1, self.words
        self.whole = ids >= 0

    def longer(self) -> None:
        n = self.length
        self.hash = (self.hash[:-1] ^ self.hash[:-1] >> np.uint64(31)) * _STEP + self.words[n:]
        self.whole = self.whole[:-1] & (self.ids[n:] >= 0)
        self.length += 1

    def bits(self) -> np.ndarray:
        mixed = (self.hash ^ self.hash >> np.uint64(29)) * _STEP
        return (mixed >> np.uint64(32)).astype(np.int64) % FILTER_BITS


def _set(bitmap: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _different(ids: np.ndarray, words: pa.Array, at: np.ndarray, length: int) -> tuple[pa.Array, np.ndarray]:
    """The different phrases that start at some places, and how often each does."""
    key, shorter = ids[at].astype(np.int64), []
    for i in range(1, length):
        if i > 1:
            # Number the beginnings anew, so that they fit one number with the next word.
            known, key = np.unique(key, return_inverse=True)
            shorter.append(known)
        key = key * len(words) + ids[at + i]
    key, n = np.unique(key, return_counts=True)
    parts = []
    while True:
        parts.append(words.take(pa.array(key % len(words))))
        key = key // len(words)
        if not shorter:
            break
        key = shorter.pop()[key]
    parts.append(words.take(pa.array(key)))
    return pc.binary_join_element_wise(*parts[::-1], pa.scalar(" ", words.type)), n


def _counted(lang: str, texts: list[bytes], longest: int, bitmap: np.ndarray,
             before: np.ndarray | None) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Phrases of some texts and their numbers; the empty phrase stands for all words.

    ``bitmap`` has the proposals, and ``before`` those of the pass before this
    one, whose phrases are left out.
    """
    ids, words = tokens(texts)
    windows = Windows(lang, ids, words)
    if before is None:
        n = np.bincount(ids[windows.whole], minlength=len(words))
        seen = np.flatnonzero(n)
        yield words.take(pa.array(seen)), n[seen]
        yield pa.array([""], words.type), np.array([n.sum()])
    open_, closed = windows.whole, windows.whole & (before is not None)
    for length in range(2, longest + 1):
        if len(ids) < length:
            return
        bits = windows.bits()
        windows.longer()
        open_ = open_ & _set(bitmap, bits)
        open_ = open_[:-1] & open_[1:] & windows.whole
        if before is None:
            at = np.flatnonzero(open_)
        else:
            closed = closed & _set(before, bits)
            closed = closed[:-1] & closed[1:] & windows.whole
            at = np.flatnonzero(open_ & ~closed)
        if len(at):
            yield _different(ids, words, at, length)


def phrase_counts(docs: DataFrame, longest: int, bitmap: np.ndarray, before: np.ndarray | None = None) -> DataFrame:
    """``[lang, phrase, n]`` over all texts, see :func:`_counted`."""
    # Mostly zeros, so packed they take little room where they are sent and kept.
    packed = [None if b is None else zlib.compress(b.tobytes(), 1) for b in (bitmap, before)]
    shared = docs.sparkSession.sparkContext.broadcast(packed)

    def make():
        bitmaps = [None if b is None else np.frombuffer(zlib.decompress(b), np.uint8) for b in shared.value]

        def work(part):
            # What the slice before this one needed goes back to the system.
            pa.default_memory_pool().release_unused()
            texts, langs = utf8(part), part["lang"].to_pylist()
            out = [(pa.array([], pa.string()), pa.array([], pa.string()), pa.array([], pa.int64()))]
            for lang in sorted(set(langs)):
                chosen = [t for t, own in zip(texts, langs) if own == lang]
                for phrases, n in _counted(lang, chosen, longest, *bitmaps):
                    out.append((pa.array([lang]).take(pa.array(np.zeros(len(n), np.int64))),
                                phrases.cast(pa.string()), pa.array(n, pa.int64())))
            return dict(zip(("lang", "phrase", "n"), map(pa.concat_arrays, zip(*out))))
        return work

    rows = map_documents(docs, make, {"lang": "string", "phrase": "string", "n": "long"}, limit=COUNTED_BYTES)
    return rows.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _bits_of(lang: str, phrases: list[str]) -> np.ndarray:
    """The bit of every phrase, all of them laid out in one row with gaps."""
    ids, words = tokens([p.encode("utf-8") for p in phrases])
    starts = np.flatnonzero((ids >= 0) & np.append(True, ids[:-1] < 0))
    ends = np.flatnonzero((ids >= 0) & np.append(ids[1:] < 0, True)) + 1
    out, windows = np.zeros(len(starts), np.int64), Windows(lang, ids, words)
    while True:
        own = ends - starts == windows.length
        out[own] = windows.bits()[starts[own]]
        if windows.length >= (ends - starts).max():
            return out
        windows.longer()


def _bit_positions(phrases: DataFrame) -> DataFrame:
    """``[bit]`` of every phrase, as the counting tasks see it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"]
            for lang in langs.unique().to_pylist():
                own = batch["phrase"].filter(pc.equal(langs, lang)).to_pylist()
                yield pa.RecordBatch.from_pydict({"bit": _bits_of(lang, own)})

    return phrases.select("lang", "phrase").mapInArrow(run, "bit long")


def _bitmap(bits: DataFrame) -> np.ndarray:
    """The bits that are set, as one array of ``FILTER_BITS`` bits however many rows there are."""
    position = F.col("bit") + 1
    parts = (bits.groupBy(F.bitmap_bucket_number(position).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(position)).alias("bits")).collect())
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts:
        piece = np.frombuffer(bytes(row["bits"]), np.uint8)
        out[(row["part"] - 1) * len(piece):][:len(piece)] = piece
    return out


def _closed_counts(docs: DataFrame, support: int, longest: int,
                   bitmap: np.ndarray) -> tuple[list[DataFrame], np.ndarray]:
    """Frequent phrases, one table per pass, and the proposals at the end.

    Passes go on until every frequent phrase that a longer one can hold was
    proposed, so that the longer one was counted.
    """
    found, before = [], None
    while True:
        counts = phrase_counts(docs, longest, bitmap, before).where((F.col("n") >= support) | (F.col("phrase") == ""))
        found.append(saved(counts, "phrases"))
        border = _bitmap(_bit_positions(
            found[-1].where((F.col("phrase") != "") & (F.size(F.split("phrase", " ")) < longest))))
        if not (border & ~bitmap).any():
            return found, bitmap
        bitmap, before = bitmap | border, bitmap


def frequent_phrases(docs: DataFrame, support: int = SUPPORT, longest: int = LONGEST,
                     sampled: int = SAMPLED) -> DataFrame:
    """``[lang, phrase, n]``: every phrase of up to ``longest`` words that occurs ``support`` times.

    The empty phrase has the number of all words of its language.  One in
    ``sampled`` documents proposes phrases; the result does not depend on which.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text", "doc_id")
    sample = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(sampled)) == 0)
    # Half of all phrases at the limit are rarer in the sample than expected, so ask for a bit less.
    expected = support / sampled
    _, proposed = _closed_counts(sample, max(2, int(expected - expected ** 0.5)), longest,
                                 np.zeros(FILTER_BITS // 8, np.uint8))
    found, _ = _closed_counts(docs, support, longest, proposed)
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _words(first, count):
    return F.array_join(F.slice("words", first, count), " ")


def collocations(docs: DataFrame, support: int = SUPPORT, longest: int = LONGEST, kept: int = KEPT,
                 contained_percent: int = CONTAINED_PERCENT, sampled: int = SAMPLED) -> DataFrame:
    """``[lang, rank, phrase, a, l, r, n, score]``: the phrases whose words most belong together.

    Texts are lower-cased in A-Z and cut into pieces at ``.,;:!?`` and line ends.
    A phrase of 2 to ``longest`` words that occurs ``a`` times, ``support`` at
    least, is cut in two where its parts (``l`` and ``r`` occurrences) fit worst;
    ``score`` is its share of theirs in millionths of a half.  Phrases that mostly
    occur inside one longer phrase are left out.  Each language gives its first
    ``kept``; NULL is the language ``und``.  ``n`` counts its words.

    Repeated rows and ids count each time; NULL, empty and short texts have no
    phrase.
    """
    counts = frequent_phrases(docs, support, longest, sampled)
    split = counts.where(F.col("phrase") != "").withColumn("words", F.split("phrase", " "))
    size = F.size("words")
    candidates = split.where(size > 1)

    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), "words",
                             F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _words(F.lit(1), F.col("k")).alias("left"),
                       _words(F.col("k") + 1, size - F.col("k")).alias("right"))
    single = counts.select("lang", "phrase", "n")
    for side, name in (("left", "l"), ("right", "r")):
        cuts = join_unique(cuts, single.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)),
                           ["lang", side], ["phrase"], "inner")
    whole = "cast({} as decimal(20, 0))".format
    score = F.expr("({} * {}) div ({} + {})".format(whole(SCORE_UNITS), whole("a"), whole("l"), whole("r")))
    scored = cuts.select("lang", "phrase", "a", F.struct(score.alias("score"), "k", "l", "r").alias("cut"))

    # Every part of a longer candidate, with how often that one occurs.
    inside = (candidates.where(size > 2)
              .select("lang", "words", F.col("n").alias("longer"), F.explode(F.sequence(F.lit(2), size - 1)).alias("k"))
              .withColumn("start", F.explode(F.sequence(F.lit(1), size - F.col("k") + 1)))
              .select("lang", _words(F.col("start"), F.col("k")).alias("phrase"), "longer"))
    best = (scored.unionByName(inside, allowMissingColumns=True).groupBy("lang", "phrase")
            .agg(F.max("a").alias("a"), F.min("cut").alias("cut"), F.max("longer").alias("longer"))
            .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * contained_percent))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    for group in (["lang", part], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))
                               ).where(F.col("rank") <= kept)
    totals = counts.where(F.col("phrase") == "").select("lang", "n")
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
