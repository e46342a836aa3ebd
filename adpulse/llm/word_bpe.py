"""BPE with word ends: merge rules applied to all words of a partition together.

The distinct words of a stretch of documents are laid out as one row of
symbols, and an index lists the places of every pair of neighbours.  The rules
then run once, in the order of their rank: each takes its pair's list, merges
all its places at once and moves the neighbours' new pairs to the lists of their
own rules.  Only rules whose pair occurs are ever looked at.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from adpulse.llm.batches import map_documents, utf8

# Text whose words share one pair index.
INDEX_BYTES = 32 << 20
# How lower-case text is split into words: contractions, letters, single digits, other signs.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"""
# Letters on which all versions of Unicode agree; they have no marks to compose.
_latin = re.compile(r"[\0-\u024F]*").fullmatch
# A symbol that no rule mentions, between two words.
GAP = 0


def byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Bytes that print as Latin-1 stand for themselves, the others for the
    characters from 256 on.
    """
    printed = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printed else next(others)) for b in range(256)]


def distinct(at: np.ndarray) -> np.ndarray:
    """``at`` in ascending order, without repeats."""
    at = np.sort(at, kind="stable")
    return at[np.append(True, at[1:] != at[:-1])] if len(at) > 1 else at


def pieces(texts: list[bytes]) -> dict[bytes, None]:
    """The different pieces between white space, in order of appearance.

    Frequent pieces come early, so what is kept about them lies together in
    memory, which makes looking them up much faster.
    """
    return dict.fromkeys(chain.from_iterable(map(bytes.split, texts)))


class PairIndex:
    """Symbols in a row, with the places of every pair that a rule can merge.

    ``pairs`` has one sorted number per rule (see :meth:`key`); ``rank`` and
    ``made`` give that rule's rank and the symbol it makes.
    """

    def __init__(self, symbols: np.ndarray, pairs: np.ndarray, rank: np.ndarray, made: np.ndarray):
        self.symbols, self.pairs, self.rank, self.made = symbols, pairs, rank, made
        self.after = np.arange(1, len(symbols) + 1)
        self.before = np.arange(-1, len(symbols) - 1)
        self.places: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        self.add(np.arange(len(symbols) - 1))

    @staticmethod
    def key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def add(self, at: np.ndarray) -> None:
        """List the pairs that start at these places under their rules."""
        wanted = self.key(self.symbols[at], self.symbols[self.after[at]])
        rule = np.searchsorted(self.pairs, wanted)
        rule[rule == len(self.pairs)] = 0
        known = self.pairs[rule] == wanted
        at, rule = at[known], rule[known]
        if len(rule) > 1:
            order = np.argsort(rule, kind="stable")
            at, rule = at[order], rule[order]
            cuts = np.flatnonzero(rule[1:] != rule[:-1]) + 1
            groups = zip(rule[np.append(0, cuts)].tolist(), np.split(at, cuts))
        else:
            groups = zip(rule.tolist(), [at])
        for one, places in groups:
            if one not in self.places:
                self.places[one] = []
                heapq.heappush(self.active, (int(self.rank[one]), one))
            self.places[one].append(places)

    def merge_all(self) -> None:
        while self.active:
            _, rule = heapq.heappop(self.active)
            self._merge(rule, distinct(np.concatenate(self.places.pop(rule))))

    def _merge(self, rule: int, at: np.ndarray) -> None:
        symbols, after, before = self.symbols, self.after, self.before
        left, right = int(self.pairs[rule]) >> 32, int(self.pairs[rule]) & 0xFFFFFFFF
        # Earlier merges may have used a listed place.
        at = at[symbols[at] == left]
        at = at[symbols[after[at]] == right]
        if left == right and len(at) > 1:
            # In a run of equal symbols every second pair overlaps the one before.
            new = np.append(True, after[at[:-1]] != at[1:])
            count = np.arange(len(at))
            at = at[(count - np.maximum.accumulate(np.where(new, count, 0))) % 2 == 0]
        if not len(at):
            return
        used = after[at]
        beyond = after[used]
        symbols[at], symbols[used] = self.made[rule], -1
        after[at], before[beyond] = beyond, at
        self.add(np.concatenate([before[at], at]))


class WordBpe:
    """Encoder and decoder for one ``tokenizers`` definition of kind BPE.

    The definition must lower-case texts, split them without white space (Latin
    ones by ``pattern``), code words as bytes, and list each rule after those that
    make its parts.
    """

    def __init__(self, definition: str, pattern: str = SPLIT_PATTERN):
        whole = json.loads(definition)
        self.library = Tokenizer.from_str(definition)
        if self.library.decoder is not None:
            raise ValueError("the definition has a decoder of its own")
        self.split = regex.compile(pattern).findall
        model = whole["model"]
        vocab: dict[str, int] = model["vocab"]
        end = model.get("end_of_word_suffix") or ""
        self.added = {t["content"]: t["id"] for t in whole["added_tokens"]}
        self.special = re.compile("({})".format("|".join(
            map(re.escape, sorted(self.added, key=len, reverse=True)))) if self.added else "(?!)")
        self.tokens = {i: t for t, i in (vocab | self.added).items()}
        # Symbols are ids plus one, so that the gap has a number of its own.
        self.inside = np.array([vocab[c] + 1 for c in byte_letters()])
        self.last = np.array([vocab[c + end] + 1 for c in byte_letters()])
        rules = [r if isinstance(r, list) else r.split(" ") for r in model["merges"]]
        made: dict[str, int] = {}
        for rank, (a, b) in enumerate(rules):
            made[a + b] = rank
        if any(made.get(part, -1) >= rank for rank, rule in enumerate(rules) for part in rule):
            raise ValueError("a merge rule comes before one that makes its parts")
        ids = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in rules], np.int64).reshape(-1, 3) + 1
        keys = PairIndex.key(ids[:, 0], ids[:, 1])
        order = np.argsort(keys)
        self.rules = keys[order], order, ids[order, 2]

    def encode_words(self, words: list[str]) -> list[tuple[int, ...]]:
        """Token ids of words that the splitting step returned."""
        if not words:
            return []
        # No word holds a line feed.
        letters = np.frombuffer("\n".join(["", *words, ""]).encode("utf-8"), np.uint8)
        symbols = self.inside[letters]
        gaps = np.flatnonzero(letters == ord("\n"))
        symbols[gaps[1:] - 1] = self.last[letters[gaps[1:] - 1]]
        symbols[gaps] = GAP
        index = PairIndex(symbols, *self.rules)
        index.merge_all()
        left = index.symbols[index.symbols >= 0]
        ids, cuts = tuple((left - 1).tolist()), np.flatnonzero(left == GAP).tolist()
        return [ids[a + 1:b] for a, b in zip(cuts, cuts[1:])]

    def _parts(self, piece: bytes) -> tuple[str | int, ...]:
        """The words of a piece of text and the ids of special strings in it."""
        text = piece.decode("utf-8")
        if self.special.search(text):
            return tuple(chain.from_iterable([self.added[t]] if t in self.added else self._words(t)
                                             for t in self.special.split(text)))
        return tuple(self._words(text))

    def _words(self, text: str) -> list[str]:
        if _latin(text):
            return self.split(text.lower())
        text = self.library.normalizer.normalize_str(text)
        return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def encode_pieces(self, pieces: Iterable[bytes]) -> dict[bytes, tuple[int, ...]]:
        """Token ids of pieces of text without white space, all through one pair index."""
        parts = {piece: self._parts(piece) for piece in pieces}
        words = [w for w in dict.fromkeys(chain.from_iterable(parts.values())) if isinstance(w, str)]
        known: dict[str | int, tuple[int, ...]] = dict(zip(words, self.encode_words(words)))
        known.update((i, (i,)) for i in self.added.values())
        return {piece: known[p[0]] if len(p) == 1 else tuple(chain.from_iterable(map(known.__getitem__, p)))
                for piece, p in parts.items()}

    def encode(self, texts: list[bytes]) -> Iterator[list[int]]:
        """Token ids of whole texts."""
        known = self.encode_pieces(pieces(texts))
        return (list(chain.from_iterable(map(known.__getitem__, text.split()))) for text in texts)

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens joined by one space, as definitions without a decoder have it."""
        return " ".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(maxsize=1)
def codec(definition: str) -> WordBpe:
    """One codec per vocabulary and worker."""
    return WordBpe(definition)


def _map_codes(docs: DataFrame, tokenizer_file: str, columns: dict[str, str],
               work: Callable[[WordBpe, pa.RecordBatch], dict]) -> DataFrame:
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def make():
        bpe = codec(definition.value)
        return lambda part: {"doc_id": part["doc_id"], **work(bpe, part)}

    return map_documents(docs.select("doc_id", "text"), make, {"doc_id": "long", **columns}, limit=INDEX_BYTES)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``[doc_id, ids]``: the token ids of every whole text, without begin or end tokens.

    Special strings inside a text count as special tokens.  A NULL, empty or
    blank text gives no id; repeated rows and repeated or NULL ids are coded one
    by one.
    """
    return _map_codes(docs, tokenizer_file, {"ids": "array<long>"},
                      lambda bpe, part: {"ids": list(bpe.encode(utf8(part)))})


def decode_documents(coded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``[doc_id, text]`` from ``[doc_id, ids]``: the text that the ids stand for; NULL as no ids."""
    definition = coded.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def decode(batches):
        bpe = codec(definition.value)
        for batch in batches:
            texts = [bpe.decode(ids or ()) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())})

    return coded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``[doc_id, n_tokens, ids_sha256, decoded_sha256]``, one row per input row.

    Encodes each whole text as :func:`encode_documents` does, decodes the ids
    again and gives digests of both: of the decimal ids joined by one space, and
    of the decoded text in UTF-8.
    """
    def work(bpe: WordBpe, part: pa.RecordBatch) -> dict:
        texts = utf8(part)
        known = bpe.encode_pieces(pieces(texts))
        # Both forms of a text are those of its pieces joined by one space.
        listed = {p: " ".join(map(str, ids)).encode("ascii") for p, ids in known.items()}
        decoded = {p: bpe.decode(ids).encode("utf-8") for p, ids in known.items()}
        out = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        for text in texts:
            found = text.split()
            ids = b" ".join(map(listed.__getitem__, found))
            out["n_tokens"].append(ids.count(b" ") + bool(ids))
            out["ids_sha256"].append(hashlib.sha256(ids).hexdigest())
            out["decoded_sha256"].append(hashlib.sha256(b" ".join(map(decoded.__getitem__, found))).hexdigest())
        return out

    return _map_codes(docs, tokenizer_file,
                      {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}, work)
