"""Small made-up documents with odd rows, shared by the tests of this folder."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string, block string, size string"


def documents(spark, texts, sources=None):
    """One row per text; extra columns carry names that operators use inside."""
    rows = [(i, t, "en", sources[i] if sources else "s{}".format(i % 3), len(t or ""), "x", "y", "z")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(seed=5, count=60):
    """Random prose with NULL, empty, blank, repeated, very long and non-Latin texts."""
    rnd = random.Random(seed)
    words = ["the", "of", "and", "river", "stone", "cloud", "Ünder", "naïve", "漢字", "it's", "12", "a.b", "end."]
    texts = [" ".join(rnd.choice(words) for _ in range(rnd.randint(1, 80))) for _ in range(count)]
    texts += [None, "", " \t\n ", "x", "a b c d", "tab\tand\nline\x0b end", texts[0], texts[0], texts[1] + " ",
              "w" * 5000, " ".join(rnd.choice(words) for _ in range(4000)), "ja " * 300, "😀 emoji 😀"]
    return texts
