"""Plain spans against the bare patterns, and the spans that context adds.

All addresses, numbers and secrets are made up for these tests.
"""

from __future__ import annotations

import re

from adpulse.llm import personal_data as pii
from helpers_llm import documents, odd_texts
from hypothesis import given, settings
from hypothesis import strategies as st

BARE = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def bare_spans(text):
    out = []
    for kind, pattern in BARE.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m.group().split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and pii.luhn(digits)
                    or kind == "phone" and 10 <= len(digits) <= 15):
                out.append((kind, *m.span()))
    return sorted(out, key=lambda s: (s[1], pii.KINDS.index(s[0])))


@settings(max_examples=1500, deadline=None)
@given(text=st.one_of(st.text("ab.@-%_é ", max_size=40), st.text("0125.+ -()", max_size=60),
                      st.text("4 -0", min_size=14, max_size=40)))
def test_plain_spans_equal_bare_patterns(text):
    plain, every = pii.find_spans(text)
    assert plain == bare_spans(text)
    assert set(plain) <= set(every)


def test_checksums():
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")
    assert pii.mod97("GB82 WEST 1234 5698 7654 32") and not pii.mod97("GB83WEST12345698765432")


def test_added_spans():
    cases = {"4111111111111111 4111111111111111": ["card", "card"], "pay to GB82 WEST 1234 5698 7654 32": ["iban"],
             "call 212-555-0147 now": ["phone"], "part 212-555-0147 now": [],
             "212-555-0143 (mobile)": ["phone"], "212-555-0143" + " so" * 14 + " mobile": [],
             "specifically 212-555-0147": [], "212-555-0143 callous": [],
             "212-555-0143" + " so" * 12 + " callous": [], "home_phone 212-555-0147": ["phone"],
             'token = "1eb9c654e721b4f812088970e66a6345"': ["secret"], "1eb9c654e721b4f812088970e66a6345": []}
    for text, kinds in cases.items():
        assert [s[0] for s in pii.find_spans(text)[1]] == kinds, text


def test_documents(spark):
    texts = odd_texts() + ["é x.y@mail.example.com 10.0.0.1"]
    got = {r.doc_id: r for r in pii.find_personal_data(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    last = got[len(texts) - 1]
    assert (last.n_email, last.n_ip, last.spans) == (1, 1, "email:2:22,ip:23:31")
    assert got[texts.index(None)].spans == "" and pii.find_personal_data(documents(spark, [])).collect() == []
