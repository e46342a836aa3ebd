"""The distributed model against one trie walked byte by byte."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import pytest
from adpulse.llm import lm_scoring
from helpers_llm import documents, odd_texts
from pyspark.sql import functions as F


def plain_scores(train, texts, order=lm_scoring.ORDER):
    follows = defaultdict(Counter)
    for text in train:
        raw = b"\n" * order + lm_scoring.plain(text) + b"\n"
        for i in range(order, len(raw)):
            context = raw[i - order:i]
            if raw[i] not in follows[context]:
                for k in range(order):
                    follows[context[order - k:]][raw[i]] += 1
            follows[context][raw[i]] += 1
    out = []
    for text in texts:
        raw = b"\n" * order + lm_scoring.plain(text) + b"\n"
        score = 0.0
        for i in range(order, len(raw)):
            excluded = set()
            for k in range(order, -1, -1):
                seen = {b: n for b, n in follows[raw[i - k:i]].items() if b not in excluded}
                if raw[i] in seen:
                    score += math.log10((seen[raw[i]] - 0.5) / sum(seen.values()))
                    break
                if seen:
                    score += math.log10(len(seen) / (2 * sum(seen.values())))
                excluded |= set(seen)
            else:
                score -= math.log10(256 - len(excluded))
        out.append(score)
    return out


def held(i):
    return zlib.crc32(str(i).encode()) % 5 == 1


@pytest.mark.parametrize("block_bytes", [1 << 25, 3000])
def test_matches_plain_model(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(lm_scoring, "TRIE_ROWS", 100)
    texts = odd_texts()
    fold = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    got = {r.doc_id: r for r in lm_scoring.score_documents(documents(spark, texts), fold, block_bytes).collect()}
    raw = [(t or "").encode() for t in texts]
    want = plain_scores([t for i, t in enumerate(raw) if not held(i)], raw)
    tokens = [t.lower().split() + [b""] for t in raw]
    counts = Counter(w for i, t in enumerate(tokens) if not held(i) for w in t)
    total, kinds = sum(counts.values()), len(counts)
    assert len(got) == len(texts)
    for i, t in enumerate(tokens):
        r = got[i]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held(i), len(t), total)
        assert r.n_known == sum(counts[w] > 0 for w in t)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in t)
        assert abs(r.base_score - base) < 1e-6 * max(1, -base)
        assert abs(r.score - want[i]) < 1e-6 * max(1, -want[i])


def test_without_training_or_rows(spark):
    got = lm_scoring.score_documents(documents(spark, ["ab"]), F.lit(True)).collect()[0]
    assert got.train_tokens == 0 and got.n_known == 0
    assert abs(got.score + 3 * math.log10(256)) < 1e-9
    assert lm_scoring.score_documents(documents(spark, []), F.lit(False)).collect() == []
