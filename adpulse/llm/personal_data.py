"""Find personal data: patterns propose spans, checksums and context confirm them.

Plain e-mail addresses, IP addresses, card numbers and phone numbers in
international form always count.  Further spans need a score: a valid checksum
(Luhn for cards, mod 97 for bank accounts) and telling words just before or
after the span raise it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from adpulse.llm.batches import map_documents

KINDS = ("email", "ip", "card", "phone", "iban", "secret")
CONTEXT_CHARS = 40
ACCEPTED = 0.8

Span = tuple[str, int, int]

# Look-behinds and possessive repeats keep the scan linear on long runs; they
# change no match, since a run that fails at its start fails everywhere in it.
_LOCAL = r"[A-Za-z0-9._%+-]"
_EMAIL_HERE = re.compile(_LOCAL + r"++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL = re.compile("(?<!" + _LOCAL + ")" + _EMAIL_HERE.pattern)
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGITS = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_SECRET = re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{20,}")

def _whole(words: str) -> re.Pattern[str]:
    """One of the words or its plural, not inside another word; ``_`` joins names and ends a word too."""
    return re.compile(r"(?<![^\W_])(?:" + words + r")s?(?![^\W_])", re.I)


# Words that raise the score of a span near them.
CONTEXT = {
    "card": _whole("card|visa|credit|debit|(?:kredit)?karten?|carte|tarjeta"),
    "phone": _whole("(?:tele|cell|smart)?phone|tel|call|mobile|fax|telefon(?:nummer)?|telefono|teléfono"),
    "iban": _whole("iban|account|bank|konto(?:nummer)?|compte|cuenta"),
    "secret": _whole("token|secret|password|passwd|api[ _-]?key|credential"),
}
LONGEST_CONTEXT_WORD = 20


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def luhn(digits: str) -> bool:
    """Whether the digits end in their right Luhn check digit."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether a bank account number's letters and digits leave 1 modulo 97."""
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    if "@" not in text:
        return
    at = 0
    # Right after a match, a new address may start inside the run it ended in.
    while found := _EMAIL_HERE.match(text, at) or _EMAIL.search(text, at):
        yield found.span()
        at = found.end()


def plain_spans(text: str) -> list[Span]:
    """E-mail, IP, card and phone spans that need no context."""
    out = [("email", a, b) for a, b in emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.group().split(".")):
            out.append(("ip", *m.span()))
    for m in _DIGITS.finditer(text):
        digits = _digits(m.group())
        if 14 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    if "+" in text:
        out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m.group())) <= 15]
    return out


def _cards_in_run(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Valid numbers made of whole digit groups inside a longer run of groups."""
    groups = [m.span() for m in re.compile("[0-9]+").finditer(text, start, end)]
    i = 0
    while i < len(groups):
        digits = ""
        for j in range(i, len(groups)):
            digits += text[slice(*groups[j])]
            if len(digits) > 19:
                break
            if len(digits) >= 14 and luhn(digits):
                yield groups[i][0], groups[j][1]
                i = j
                break
        i += 1


def proposed_spans(text: str) -> Iterator[tuple[str, int, int, float]]:
    """Further candidates with the score they have without context."""
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() > 14:
            for a, b in _cards_in_run(text, *m.span()):
                # Issuers use numbers that start with 3 to 6.
                yield "card", a, b, 0.8 if text[a] in "3456" else 0.5
    for m in _LOCAL_PHONE.finditer(text):
        yield "phone", *m.span(), 0.5
    for m in _IBAN.finditer(text):
        yield "iban", *m.span(), 0.9 if mod97(m.group()) else 0.2
    for m in _SECRET.finditer(text):
        yield "secret", *m.span(), 0.5


def has_context(text: str, kind: str, start: int, end: int) -> bool:
    """Whether a telling word stands within ``CONTEXT_CHARS`` before or after a span."""
    words, last = CONTEXT[kind], end + CONTEXT_CHARS
    # Look a word further, so that none is taken for whole because the search ends in it.
    return bool(words.search(text, max(0, start - CONTEXT_CHARS), start)) or any(
        m.end() <= last for m in words.finditer(text, end, last + LONGEST_CONTEXT_WORD))


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The plain spans, and all spans; a further span never overlaps another."""
    def place(span: Span) -> tuple[int, int, int]:
        return span[1], KINDS.index(span[0]), span[2]

    plain = sorted(plain_spans(text), key=place)
    every = list(plain)
    taken = bytearray(len(text)) if plain else None
    for _, a, b in plain:
        taken[a:b] = b"\1" * (b - a)
    for kind, a, b, score in proposed_spans(text):
        if has_context(text, kind, a, b):
            score += 0.3
        if score < ACCEPTED:
            continue
        taken = bytearray(len(text)) if taken is None else taken
        if not any(taken[a:b]):
            taken[a:b] = b"\1" * (b - a)
            every.append((kind, a, b))
    return plain, sorted(every, key=place)


def listed(spans: list[Span]) -> str:
    return ",".join("{}:{}:{}".format(*s) for s in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``[doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans]`` per input row.

    The counts and ``base_sha256`` cover the spans that need no context;
    ``spans`` lists all as ``kind:start:end`` in code points, end exclusive.  A
    NULL or empty text has none.
    """
    def make():
        def work(part):
            found = [find_spans(t) if t else ([], []) for t in part["text"].to_pylist()]
            counts = {"n_" + kind: [sum(s[0] == kind for s in plain) for plain, _ in found]
                      for kind in KINDS[:4]}
            return {"doc_id": part["doc_id"], **counts,
                    "base_sha256": [hashlib.sha256(listed(p).encode("ascii")).hexdigest() for p, _ in found],
                    "spans": [listed(every) for _, every in found]}
        return work

    return map_documents(docs.select("doc_id", "text"), make,
                         {"doc_id": "long", "n_email": "long", "n_ip": "long", "n_card": "long",
                          "n_phone": "long", "base_sha256": "string", "spans": "string"})
