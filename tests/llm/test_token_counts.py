"""Token counts against encoding whole texts with the library."""

from __future__ import annotations

from tokenizers import Tokenizer

from adpulse.llm import token_counts
from adpulse.llm.jobs import WORD_VOCABULARY, vocabulary
from helpers_llm import documents, odd_texts


def test_same_counts_as_whole_texts(spark):
    texts = odd_texts() + ["a<|endoftext|>b <|startoftext|>", "é ́x", "İstanbul ΣΑΣ ΌΣ\x1c\x85z", "don't can'T I'LL"]
    whole = Tokenizer.from_file(vocabulary(WORD_VOCABULARY))
    got = token_counts.count_tokens(documents(spark, texts), vocabulary(WORD_VOCABULARY), 100).collect()
    assert len(got) == len(texts)
    for r in got:
        text = texts[r.doc_id] or ""
        n = len(whole.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 100), text[:50]


def test_frequent_words_are_plain_and_many():
    with open(vocabulary(WORD_VOCABULARY), encoding="utf-8") as file:
        words = token_counts.frequent_pieces(file.read())
    assert len(words) > 10_000 and {b"the", b"river"} <= set(words) and len(b" ".join(words).split()) == len(words)


def test_empty_table(spark):
    assert token_counts.count_tokens(documents(spark, []), vocabulary(WORD_VOCABULARY)).collect() == []
