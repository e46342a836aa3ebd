"""Targets, exact block quotas, and what the mix takes."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from adpulse.llm import mixing
from helpers_llm import documents, odd_texts


def test_targets_share_the_excess():
    assert mixing.targets([100, 100, 100]) == [200.0, 500 / 3, 250 / 3]
    assert mixing.targets([]) == [] and mixing.targets([0, 10]) == [0.0, 15.0]
    sizes = [10, 1000, 3, 500, 70]
    got = mixing.targets(sizes)
    assert abs(sum(got) - 1.5 * sum(sizes)) < 1e-6 and all(g <= 2 * s for g, s in zip(got, sizes))


def test_blocks_are_dealt_exactly():
    blocks = [17, 0, 400, 3]
    got = sorted(mixing.deal_blocks(blocks, 7), key=lambda x: x[0])
    assert [shard for shard, _, _ in got] == list(range(7))
    # Every source's ranges follow each other without a gap or an overlap.
    edge = np.zeros(4, int)
    for _, low, high in got:
        assert (low == edge).all() and (high >= low).all()
        edge = high
    assert edge.tolist() == blocks
    assert np.ptp([(high - low).sum() for _, low, high in got]) <= 1
    some = sorted(mixing.deal_blocks(blocks, 7, 2, 5), key=lambda x: x[0])
    assert [str(x) for x in some] == [str(x) for x in got[2:5]]


def test_plan_meets_targets(spark):
    texts = odd_texts(count=300)
    sources = [None if i % 7 == 0 else "s{}".format(i % 4) for i in range(len(texts))]
    docs = documents(spark, texts, sources)
    options = dict(block_words=50, shard_words=1000)
    rows = mixing.plan_mix(docs, **options).collect()
    assert len(rows) == len(texts)
    size, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").encode().split()) and r.taken in (0, r.size, 2 * r.size)
        assert (r.first_taken > 0) == (r.first_shard is not None)
        size[sources[r.doc_id]] += r.size
        taken[sources[r.doc_id]] += r.taken
    order = sorted((s for s in size if s), key=str.encode) + [None]
    want = dict(zip(order, mixing.targets([size[s] for s in order])))
    for r in rows:
        assert r.source_size == size[sources[r.doc_id]]
        assert abs(r.target - want[sources[r.doc_id]]) < 1e-6
    for s in order:
        # One document more or less would not end nearer to the target.
        once = [r.size for r in rows if sources[r.doc_id] == s and r.size]
        assert taken[s] <= 2 * size[s] and 2 * abs(taken[s] - want[s]) <= max(once)
    assert sorted(rows) == sorted(mixing.plan_mix(docs.repartition(5), **options).collect())

    mixed = mixing.mixed_documents(docs, **options)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        assert r.text == texts[r.doc_id]
        words[r.doc_id] += len(r.text.encode().split())
    assert words == Counter({r.doc_id: r.taken for r in rows if r.taken})


def test_sources_of_one_document_keep_all_of_it(spark):
    texts = [" ".join("{}{}".format(s, i) for i in range(100)) for s in "abc"]
    docs = documents(spark, texts, ["a", "b", "c"])
    assert [r.taken for r in mixing.plan_mix(docs).orderBy("doc_id").collect()] == [200, 200, 100]
    assert sorted(r.text for r in mixing.mixed_documents(docs).collect()) == sorted(texts + texts[:2])
    # Twice the text would be as near to the target, but above the bound.
    assert {r.taken for r in mixing.plan_mix(docs, weights=(1,), most=1.5).collect()} == {100}


def test_empty_table_and_texts(spark):
    assert mixing.plan_mix(documents(spark, [])).collect() == []
    assert [r.taken for r in mixing.plan_mix(documents(spark, [None, ""])).collect()] == [0, 0]
