"""SimHash groups against comparing all pairs."""

from __future__ import annotations

import random

import xxhash
from adpulse.llm import simhash
from helpers_llm import documents, odd_texts


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def all_pairs(prints, distance=3):
    """Smallest index reachable over pairs within the distance."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints[:i]):
                if (a ^ b).bit_count() <= distance and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


def test_documents(spark):
    rnd = random.Random(4)
    base = [rnd.choice("abcdefghij") * 3 for _ in range(400)]
    near = []
    for _ in range(60):
        words = list(base)
        words[rnd.randrange(400)] = "new{}".format(rnd.random())
        near.append(" ".join(words))
    texts = odd_texts() + near
    prints = [plain_fingerprint(t) for t in texts]
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert [got[i].fingerprint for i in range(len(texts))] == ["{:016x}".format(p) for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == all_pairs(prints)


def connected(spark, prints, monkeypatch=None):
    signed = [p - (p >> 63 << 64) for p in prints]
    links = simhash.near_links(spark.createDataFrame([(s,) for s in signed], "bits long")).collect()
    assert len(links) <= 4 * len(prints)
    at = {s: i for i, s in enumerate(signed)}
    label = list(range(len(prints)))
    for _ in prints:
        before = list(label)
        for r in links:
            assert (prints[at[r.a]] ^ prints[at[r.b]]).bit_count() <= 60
            label[at[r.a]] = label[at[r.b]] = min(label[at[r.a]], label[at[r.b]])
        if label == before:
            break
    return label


def test_links_connect_dense_and_sparse_fingerprints(spark, monkeypatch):
    rnd = random.Random(9)
    centres = [rnd.getrandbits(64) for _ in range(12)]
    prints = {0, 7, (1 << 64) - 1}
    for c in centres:
        for _ in range(25):
            prints.add(c ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(0, 5))))
    prints = sorted(prints)
    want = all_pairs(prints)
    assert connected(spark, prints) == want
    # A first part shared by more than five fingerprints is split by its next bits.
    monkeypatch.setattr(simhash, "NODE_ROWS", 5)
    monkeypatch.setattr(simhash, "WALK_PAIRS", 50)
    assert connected(spark, prints) == want


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, [])).collect() == []
