"""Token counts from a broadcast table of frequent words and a cache of the rest.

The vocabulary must drop white space, so that the tokens of a text are the
tokens of its white-space separated pieces put together.  Most pieces are
found in a small table of frequent words that every task holds; the others are
encoded where they occur and remembered by the worker.  Nothing is shuffled.
"""

from __future__ import annotations

import functools
import json
import os
from pathlib import Path

from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from adpulse.llm.batches import map_documents, utf8

CACHED_PIECES = 400_000


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(definition)


def piece_lengths(tokenizer: Tokenizer, pieces: list[bytes]) -> dict[bytes, int]:
    """Tokens of each piece, with the library's own handling of special strings."""
    coded = tokenizer.encode_batch_fast([p.decode("utf-8") for p in pieces], add_special_tokens=False)
    return dict(zip(pieces, map(len, coded)))


def frequent_pieces(definition: str) -> list[bytes]:
    """The plain words that the vocabulary holds whole.

    A vocabulary keeps a word whole because it is frequent, so the table needs
    no pass over the documents and has a fixed size.  The list only decides
    what is looked up fast; counts never depend on it.
    """
    model = json.loads(definition)["model"]
    end = model.get("end_of_word_suffix") or ""
    return [token.removesuffix(end).encode("ascii") for token in model["vocab"]
            if token.endswith(end) and token.isascii() and token != end]


# Piece lengths kept by one Python worker between its tasks, per vocabulary.
_worker_caches: dict[str, dict[bytes, int]] = {}


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """``[doc_id, n_bytes, n_tokens, over_limit]``, one row per input row.

    ``tokenizer_file`` is a ``tokenizers`` definition that drops white space.
    Texts count whole, without begin, end or padding tokens; a NULL or empty
    text has no token.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    common = piece_lengths(_tokenizer(definition), frequent_pieces(definition))
    shared = spark.sparkContext.broadcast((definition, common))

    def make():
        definition, common = shared.value
        tokenizer = _tokenizer(definition)
        cache = _worker_caches.setdefault(definition, {})

        def work(part):
            texts = utf8(part)
            pieces = [t.split() for t in texts]
            rare = set().union(*pieces).difference(common)
            missing = [p for p in rare if p not in cache]
            if len(cache) + len(missing) > CACHED_PIECES:
                cache.clear()
                missing = list(rare)
            cache.update(piece_lengths(tokenizer, missing))
            known = common | {p: cache[p] for p in rare}
            counts = [sum(map(known.__getitem__, p)) for p in pieces]
            return {"doc_id": part["doc_id"], "n_bytes": [len(t) for t in texts],
                    "n_tokens": counts, "over_limit": [c > limit for c in counts]}
        return work

    return map_documents(docs.select("doc_id", "text"), make,
                         {"doc_id": "long", "n_bytes": "long", "n_tokens": "long",
                          "over_limit": "boolean"})
