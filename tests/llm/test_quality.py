"""Quality rules against plain counts, and held-out accuracy of rules and classifier."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from adpulse.llm import quality_classifier, quality_rules
from helpers_llm import documents, odd_texts


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def prose(rnd, words=90):
    out, left = [], words
    while left > 0:
        n = rnd.randint(5, 14)
        out.append(" ".join("".join(rnd.choice("aeioulnrst") for _ in range(rnd.randint(2, 8)))
                            for _ in range(n)).capitalize() + rnd.choice(".?!"))
        left -= n
    return "\n".join(" ".join(out[i:i + 3]) for i in range(0, len(out), 3))


def junk(rnd):
    """Made-up junk: link lists, decorated words, shouting, repeats."""
    words = prose(rnd).replace("\n", " ").split()
    return rnd.choice([lambda: " | ".join(words), lambda: " ".join(w + "***" for w in words),
                       lambda: " ".join(w.upper() + "!!" for w in words),
                       lambda: " ".join(w + " " + w + " " + w for w in words)])()


def test_measures(spark):
    texts = odd_texts() + ["a b c\na b c\n\n \na b c d", "#x* <b>|\n" * 3]
    got = {r.doc_id: r for r in quality_rules.judge_documents(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(text or "")
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_rules_tell_prose_from_junk(spark):
    rnd = random.Random(1)
    good, bad = [prose(rnd) for _ in range(60)], [junk(rnd) for _ in range(60)]
    docs = documents(spark, good + bad + ["Licensed under CC BY 4.0.\n" + good[0], None])
    kept = {r.doc_id: r.text for r in quality_rules.cleaned_documents(docs).collect()}
    assert set(kept) == {*range(60), 120}
    assert kept[120] == good[0]


def test_long_lines_may_mention_a_licence():
    rnd = random.Random(3)
    article = prose(rnd).replace("\n", " ") + " The game was released under a new name, with a privacy policy. " + prose(rnd, 40).replace("\n", " ")
    found = quality_rules.judge(article.encode(), cleaned=True)
    assert found["kept"] and found["cleaned"] == article
    notice = "All rights reserved. Terms of use. Privacy policy. Cookie policy. " * 3
    for line in ("This page is released under a free licence.", notice):
        assert quality_rules.line_fault(line.encode()) == "boilerplate"


def test_classifier_on_held_out_documents(spark):
    rnd = random.Random(2)
    truth = [i % 3 > 0 for i in range(600)]
    texts = [prose(rnd) if good else junk(rnd) for good in truth] + [None, ""]
    sources = ["a" if good else "b" for good in truth] + [None, "c"]
    labels = spark.createDataFrame([(i, int(t), 0) for i, t in enumerate(truth) if i % 2], "doc_id long, quality int, toxic int")
    docs = documents(spark, texts, sources)
    rows = {r.doc_id: r for r in quality_classifier.classify_quality(docs, labels).collect()}
    assert len(rows) == len(texts)
    right = [rows[i].kept == truth[i] for i in range(0, 600, 2)]
    assert sum(right) / len(right) > 0.97
    assert rows[1].site_quality > 0.8 > 0.2 > rows[0].site_quality
    # With one document, a site stays near the level above it.
    assert abs(rows[601].site_quality - 2 / 3) < 0.3
    assert quality_classifier.classify_quality(documents(spark, []), labels).collect() == []
    unknown = quality_classifier.classify_quality(documents(spark, texts[:3]), labels.limit(0)).collect()
    assert {round(r.text_quality, 6) for r in unknown} == {0.5}


def plain_site_ratings(rows):
    """Site ratings of ``(host, section, text quality)`` rows, each document's own text left out."""
    overall = sum(p for *_, p in rows) / len(rows)

    def groups(size):
        out = {}
        for row in rows:
            out.setdefault(row[:size], []).append(row[-1])
        return out

    def weight(of, prior):
        within = sum(prior(g) * (1 - prior(g)) for g in of)
        between = sum(len(own) * (sum(own) / len(own) - prior(g)) ** 2 for g, own in of.items())
        total = sum(prior(g) * (1 - prior(g)) * len(own) for g, own in of.items())
        return min(total / (between - within), 1e6) if between > within else 1e6

    hosts, sections = groups(1), groups(2)
    host_weight = weight(hosts, lambda g: overall)

    def host_rating(host, without=()):
        own = hosts[host]
        return (sum(own) - sum(without) + host_weight * overall) / (len(own) - len(without) + host_weight)

    section_weight = weight(sections, lambda g: host_rating(g[:1]))
    return [(sum(sections[row[:2]]) - row[2] + section_weight * host_rating(row[:1], row[2:]))
            / (len(sections[row[:2]]) - 1 + section_weight) for row in rows]


def test_site_ratings_match_plain_version(spark):
    """Sites of one and of many documents, NULL ones, repeated and very long texts."""
    rnd = random.Random(4)
    hosts = [None, "alone", *(rnd.choice("aaab") for _ in range(120))]
    texts = [prose(rnd) if (h == "a") == (rnd.random() < 0.9) else junk(rnd) for h in hosts]
    texts[5], texts[6], texts[7] = texts[4], texts[4], " ".join([texts[8]] * 300)
    docs = documents(spark, texts, hosts)
    labels = spark.createDataFrame([(i, int(h == "a"), 0) for i, h in enumerate(hosts)], "doc_id long, quality int, toxic int")
    got = sorted(quality_classifier.classify_quality(docs, labels).collect())
    want = plain_site_ratings([(h, "en", r.text_quality) for h, r in zip(hosts, got)])
    assert [r.site_quality for r in got] == pytest.approx(want, abs=1e-9)
