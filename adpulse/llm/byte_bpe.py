"""Byte-level BPE: encode by longest match with backtracking, and decode.

A token sequence is what the merge rules give exactly when every pair of
neighbouring tokens is, so an encoder need not replay the merges over a long
piece.  It walks the piece with the longest vocabulary match first and steps
back when two neighbours do not fit.  The prefix before a position has only
one valid encoding, so a position found dead is never tried again and the work
grows with the length of the piece.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Callable, Iterable
from itertools import chain
from pathlib import Path

import ahocorasick
import regex
from pyspark.sql import DataFrame

from adpulse.llm.batches import map_documents

# How texts are split before encoding: contractions, letters, digits, other
# signs, white space.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
CACHED_PIECES = 400_000
CACHED_PIECE_CHARS = 64


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 text and a number."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in content.splitlines() if line.strip())}


class PieceCache(dict):
    """Token ids per short piece of text, remembered up to a bound.

    At the bound the later half goes: frequent pieces are met early.
    """

    def __init__(self, encode: Callable[[bytes], list[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> list[int]:
        found = self.encode(piece.encode("utf-8"))
        if len(piece) <= CACHED_PIECE_CHARS:
            if len(self) >= CACHED_PIECES:
                for _ in range(len(self) // 2):
                    self.popitem()
            self[piece] = tuple(found)
        return found


class ByteBpe:
    """Encoder and decoder for one rank table."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        # The next shorter token that starts like a token, if any.
        self.shorter = {rank: next((ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ranks), None)
                        for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        # One character per byte, since the automaton works on text.
        self.matches = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.matches.add_word(token.decode("latin-1"), rank)
        self.matches.make_automaton()
        self.fits = functools.lru_cache(maxsize=200_000)(self._fits)
        self.pieces = PieceCache(self.encode_piece)

    def merge(self, piece: bytes) -> list[int]:
        """Replay the merge rules: join the neighbours of lowest rank, leftmost first."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        never = len(self.ranks)

        def rank(at: int) -> int:
            return self.ranks.get(parts[at] + parts[at + 1], never)

        ranks = [rank(at) for at in range(len(parts) - 1)]
        while ranks and (lowest := min(ranks)) < never:
            at = ranks.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at < len(ranks):
                ranks[at] = rank(at)
            if at:
                ranks[at - 1] = rank(at - 1)
        return [self.ranks[p] for p in parts]

    def _fits(self, left: int, right: int) -> bool:
        return self.merge(self.tokens[left] + self.tokens[right]) == [left, right]

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        letters = piece.decode("latin-1")
        # Mostly the longest matches one after another already fit.
        path = [token for _, token in self.matches.iter_long(letters)]
        if all(map(self.fits, path, path[1:])):
            return path
        return self._backtrack(letters)

    def _backtrack(self, piece: str) -> list[int]:
        dead = bytearray(len(piece) + 1)
        path: list[int] = []
        at, token = 0, self._longest(piece, 0)
        while True:
            while token is not None and (dead[at + self.sizes[token]] or path and not self.fits(path[-1], token)):
                token = self.shorter[token]
            if token is None:
                # No token leads on from here: give the last one up for a shorter one.
                dead[at] = 1
                token = path.pop()
                at -= self.sizes[token]
                token = self.shorter[token]
                continue
            path.append(token)
            at += self.sizes[token]
            if at == len(piece):
                return path
            token = self._longest(piece, at)

    def _longest(self, piece: str, at: int) -> int:
        """The longest token at one place; there is one, since every byte is a token."""
        return next(self.matches.iter_long(piece, at))[1]

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.pieces.__getitem__, self.split(text))))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def codec(content: bytes, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """One codec per vocabulary and worker."""
    return ByteBpe(read_ranks(content), pattern)


def encode_documents(docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``[doc_id, ids]``: the token ids of every whole text; NULL and empty give no id."""
    content = docs.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())

    def make():
        bpe = codec(content.value, pattern)
        return lambda part: {"doc_id": part["doc_id"],
                             "ids": [bpe.encode(t or "") for t in part["text"].to_pylist()]}

    return map_documents(docs.select("doc_id", "text"), make,
                         {"doc_id": "long", "ids": "array<long>"})


def round_trip_digests(docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``[doc_id, n_tokens, ids_sha256, decoded_sha256]``, one row per input row.

    Encodes each whole text, decodes the ids again and gives digests of both:
    of the decimal ids joined by one space, and of the decoded bytes.  Storing
    these instead of the ids lets two encoders be compared cheaply.
    """
    content = docs.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())

    def make():
        bpe = codec(content.value, pattern)
        names = {rank: str(rank) for rank in bpe.tokens}

        def work(part):
            out = {"doc_id": part["doc_id"], "n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
            for text in part["text"].to_pylist():
                ids = bpe.encode(text or "")
                listed = " ".join(map(names.__getitem__, ids)).encode("ascii")
                out["n_tokens"].append(len(ids))
                out["ids_sha256"].append(hashlib.sha256(listed).hexdigest())
                out["decoded_sha256"].append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            return out
        return work

    return map_documents(docs.select("doc_id", "text"), make,
                         {"doc_id": "long", "n_tokens": "long", "ids_sha256": "string",
                          "decoded_sha256": "string"})
