"""Repeated passages against a dictionary of all windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from adpulse.llm import repeated_passages
from helpers_llm import documents, odd_texts


def expected(texts, window):
    words = [(t or "").encode().split() for t in texts]
    count = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = {}
    for doc, w in enumerate(words):
        covered = set()
        for i in range(len(w) - window + 1):
            if count[tuple(w[i:i + window])] > 1:
                covered.update(range(i, i + window))
        kept = b" ".join(x for i, x in enumerate(w) if i not in covered)
        out[doc] = (len(w), len(covered), hashlib.sha256(kept).hexdigest())
    return out


def passages(seed):
    rnd = random.Random(seed)
    words = ["w{}".format(i) for i in range(40)]
    shared = [[rnd.choice(words) for _ in range(n)] for n in (9, 10, 11, 25, 60)]
    texts = []
    for _ in range(80):
        parts = []
        for _ in range(rnd.randint(1, 4)):
            parts += [rnd.choice(words) for _ in range(rnd.randint(0, 30))] + rnd.choice(shared)
        texts.append(" ".join(parts))
    return texts + ["same word " * 40, "ab " * 10, "ab " * 9, " ".join(words[:10]), " ".join(words[:10])]


def test_matches_dictionary_at_every_number_of_doublings(spark):
    texts = odd_texts() + passages(1)
    want = expected(texts, 10)
    for doublings in (0, 1, 2):
        got = repeated_passages.remove_repeated_passages(documents(spark, texts), 10, doublings).collect()
        assert len(got) == len(texts)
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == want


def test_default_window(spark):
    rnd = random.Random(2)
    line = " ".join("p{}".format(i) for i in range(35))
    texts = [" ".join(str(rnd.random()) for _ in range(50)) + " " + line for _ in range(5)] + [line[:-4]]
    got = repeated_passages.remove_repeated_passages(documents(spark, texts), with_text=True).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == expected(texts, 35)
    assert {r.n_removed for r in got} == {0, 35}
    assert all("p1 " not in r.kept_text for r in got if r.n_removed)


def test_empty_table(spark):
    assert repeated_passages.remove_repeated_passages(documents(spark, [])).collect() == []
