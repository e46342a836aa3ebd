"""Phrase mining against counting every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from adpulse.llm.collocations import collocations
from pyspark.sql import functions as F

SUPPORT, LONGEST, KEPT = 6, 4, 40


def plain(rows):
    """The same phrases from complete counts in memory."""
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, LONGEST + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, c in counts.items():
        candidates = {p: a for p, a in c.items() if len(p) > 1 and a >= SUPPORT}
        inside = {p[i:i + size] for p, a in candidates.items() for size in range(2, len(p))
                  for i in range(len(p) - size + 1) if 100 * a >= 80 * c[p[i:i + size]]}
        rated = []
        for p in candidates.keys() - inside:
            score, k = min((2_000_000 * c[p] // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
            rated.append((-score, -c[p], " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(rated)[:KEPT])]
    return sorted(out)


def made_up(seed):
    rnd = random.Random(seed)
    words = ["new", "York", "in", "the", "end", "漢字", "É", "a\x1cb", "of", "course", "x"]
    texts = ["".join(rnd.choice(words) + rnd.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(rnd.randint(1, 60)))
             for _ in range(80)]
    texts += [None, "", " ", ".", texts[0], texts[0], "In The End " * 2000, "w" * 5000]
    return [(rnd.choice(["en", "de", None]), t) for t in texts]


@pytest.mark.parametrize("sampled", [1, 4, 1000])
def test_same_phrases_whatever_the_sample_proposes(spark, sampled):
    rows = made_up(sampled)
    docs = spark.createDataFrame([(i % 50, lang, t, "x") for i, (lang, t) in enumerate(rows)],
                                 "doc_id long, lang string, text string, phrase string")
    got = collocations(docs, SUPPORT, LONGEST, KEPT, sampled=sampled).collect()
    assert sorted(map(tuple, got)) == plain(rows)


def test_scores_do_not_overflow(spark):
    exact = spark.range(1).select(F.expr(
        "(cast(2000000 as decimal(20, 0)) * cast(9000000000000 as decimal(20, 0))) div "
        "(cast(9000000000000 as decimal(20, 0)) + cast(9000000000001 as decimal(20, 0)))"))
    assert exact.first()[0] == 2_000_000 * 9_000_000_000_000 // 18_000_000_000_001


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert collocations(docs).collect() == []
