"""Exact duplicates against a dictionary of normalised texts."""

from __future__ import annotations

import hashlib
import re

from adpulse.llm import exact_dedup
from helpers_llm import documents, odd_texts


def expected(texts):
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    groups = {}
    for i, t in enumerate(plain):
        groups.setdefault(t, []).append(i)
    return {i: (groups[t][0], len(groups[t]), i == groups[t][0], hashlib.sha256(t.encode()).hexdigest())
            for i, t in enumerate(plain)}


def test_matches_dictionary_on_one_and_many_levels(spark):
    texts = odd_texts() + ["same  text"] * 40
    for rows, fan_in in ((4096, 16), (3, 2)):
        got = exact_dedup.exact_duplicates(documents(spark, texts), rows, fan_in).collect()
        assert len(got) == len(texts)
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == expected(texts)


def test_empty_table(spark):
    assert exact_dedup.exact_duplicates(documents(spark, [])).collect() == []


def test_runs_without_python(spark):
    plan = exact_dedup.exact_duplicates(documents(spark, ["a"]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
