"""The codec against a public BPE library, and exact round trips."""

from __future__ import annotations

import hashlib
import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from adpulse.llm import byte_bpe
from adpulse.llm.jobs import MERGE_RANKS, vocabulary
from helpers_llm import documents, odd_texts


@pytest.fixture(scope="module")
def both():
    with open(vocabulary(MERGE_RANKS), "rb") as f:
        content = f.read()
    ranks = byte_bpe.read_ranks(content)
    library = tiktoken.Encoding("same", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return byte_bpe.codec(content), library


@settings(max_examples=300, deadline=None)
@given(text=st.one_of(st.text(max_size=60), st.text("abehinorst ", max_size=200), st.text("aAé\n 1!", max_size=80)))
def test_same_ids_as_library(both, text):
    codec, library = both
    assert codec.encode(text) == library.encode_ordinary(text)
    assert codec.decode(codec.encode(text)) == text.encode("utf-8")


def test_long_pieces(both):
    codec, library = both
    for text in ("a" * 3000, "abcab" * 500, "=" * 999, "antidisestablishmentarianism" * 40):
        assert codec.encode(text) == library.encode_ordinary(text)


def test_digests_of_documents(spark, both):
    texts = odd_texts()
    path = os.path.join(vocabulary(MERGE_RANKS))
    got = {r.doc_id: r for r in byte_bpe.round_trip_digests(documents(spark, texts), path).collect()}
    ids = {r.doc_id: r.ids for r in byte_bpe.encode_documents(documents(spark, texts), path).collect()}
    for i, text in enumerate(texts):
        want = both[1].encode_ordinary(text or "")
        assert ids[i] == want and got[i].n_tokens == len(want)
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, want)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
