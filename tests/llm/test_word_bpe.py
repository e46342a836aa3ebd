"""Word-end BPE against the library that the vocabulary is made for."""

from __future__ import annotations

import hashlib
import json
import os
import random
from pathlib import Path

import numpy as np
import pytest
from adpulse.llm import word_bpe
from helpers_llm import documents, odd_texts
from tokenizers import Tokenizer

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


@pytest.fixture(scope="module")
def codec():
    return word_bpe.codec(Path(VOCABULARY).read_text(encoding="utf-8"))


def same(codec, library, texts):
    got = list(codec.encode([t.encode("utf-8") for t in texts]))
    wanted = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert got == wanted
    assert [codec.decode(ids) for ids in got] == [library.decode(ids, skip_special_tokens=False) for ids in wanted]


def test_every_character_splits_like_the_library(codec, library):
    same(codec, library, ["q" + chr(c) + "w" for c in range(0x110000) if not 0xD800 <= c < 0xE000])


def test_random_and_special_texts(codec, library):
    rnd = random.Random(3)
    made = ["".join(rnd.choice("abAB' .é1<|endoftext|>") for _ in range(60)) for _ in range(3000)]
    same(codec, library, made + ["a<|endoftext|>b", "aaaaaaa aaaa aaa", "ΑΣ Σ", "x́ I'LL İ", "<|startoftext|>" * 2])


def test_equal_neighbours_merge_from_the_left():
    # Symbols 1 1 1 1 1 with one rule (1, 1) -> 2, twice, between gaps.
    row = np.array([0, 1, 1, 1, 1, 1, 0, 1, 1, 0])
    index = word_bpe.PairIndex(row, word_bpe.PairIndex.key(np.array([1]), np.array([1])), np.array([0]), np.array([2]))
    index.merge_all()
    assert index.symbols[index.symbols >= 0].tolist() == [0, 2, 2, 1, 0, 2, 0]


def test_rules_out_of_order_are_refused():
    definition = json.loads(Path(VOCABULARY).read_text(encoding="utf-8"))
    definition["model"]["merges"].reverse()
    with pytest.raises(ValueError):
        word_bpe.WordBpe(json.dumps(definition))


def test_documents_match_library_and_decode(spark, library):
    texts = odd_texts()
    docs = documents(spark, texts)
    rows = sorted(word_bpe.round_trip_digests(docs, VOCABULARY).collect())
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    coded = word_bpe.encode_documents(docs, VOCABULARY)
    ids = {r.doc_id: r.ids for r in coded.collect()}
    decoded = {r.doc_id: r.text for r in word_bpe.decode_documents(coded, VOCABULARY).collect()}
    for row, text in zip(rows, texts):
        wanted = library.encode(text or "", add_special_tokens=False).ids
        back = library.decode(wanted, skip_special_tokens=False)
        assert ids[row.doc_id] == wanted and decoded[row.doc_id] == back and row.n_tokens == len(wanted)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, wanted)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(back.encode("utf-8")).hexdigest()


def test_empty_table(spark):
    assert word_bpe.round_trip_digests(documents(spark, [""]).limit(0), VOCABULARY).collect() == []
