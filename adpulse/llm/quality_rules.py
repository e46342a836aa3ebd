"""Clean texts line by line, then reject documents that lose too much.

Every line is judged by itself: is it prose that ends like a sentence, or
navigation, boilerplate, decoration or a run of repeated words?  Failing lines
are removed.  A document is rejected when too few of its words are left, when
it is short, or when it repeats itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.batches import map_documents, slices, utf8

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Share of a document's words that its remaining lines must hold.
MIN_KEPT_SHARE = 0.6
# A line with no more words than this may be a heading, without a full stop.
HEADING_WORDS = 12

# A longer line may mention a licence or a policy, unless such phrases hold this share of its words.
NOTICE_WORDS = 20
NOTICE_SHARE = 0.2

_SYMBOLS = b"#*$%&|<>"
_SEPARATORS = {b"|", "»".encode(), "›".encode(), "·".encode(), b">", b"/"}
_SENTENCE_END = re.compile(r"[.!?…:;。！？](?:[\"'”’»)\]])*(?:\s|$)".encode())
_BOILERPLATE = re.compile(
    rb"(?i)licen[sc]ed under|released under|all rights reserved|terms of (?:use|service)|privacy policy"
    rb"|cookie policy|uses cookies|enable javascript|lorem ipsum|general public license")


def _is_notice(line: bytes, n_words: int) -> bool:
    """Whether stock phrases make the line boilerplate, rather than prose that mentions one."""
    if not _BOILERPLATE.search(line):
        return False
    return n_words <= NOTICE_WORDS or NOTICE_SHARE * n_words <= sum(
        len(m.group().split()) for m in _BOILERPLATE.finditer(line))


def line_fault(line: bytes) -> str | None:
    """Why a line is not prose, or None when it may stay."""
    words = line.split()
    if not words:
        return None
    if _is_notice(line, len(words)):
        return "boilerplate"
    if sum(w in _SEPARATORS for w in words) * 5 >= len(words) and len(words) > 3:
        return "navigation"
    if (len(line) - len(line.translate(None, _SYMBOLS))) * 10 > sum(map(len, words)):
        return "symbols"
    if len(words) >= 5:
        if sum(w.endswith(b"!!") for w in words) * 2 > len(words):
            return "shouting"
        if sum(a == b for a, b in zip(words, words[1:])) * 3 > len(words):
            return "repeated words"
    if len(words) > HEADING_WORDS and not _SENTENCE_END.search(line):
        return "no sentence end"
    return None


def measures(text: bytes) -> dict[str, int]:
    """Plain counts over the whole text."""
    words = text.split()
    seen: set[bytes] = set()
    repeated_lines = 0
    for line in text.split(b"\n"):
        if line.strip():
            repeated_lines += line in seen
            seen.add(line)
    windows = list(zip(words, words[1:], words[2:]))
    repeated_words = 0
    if len(set(windows)) < len(windows):
        counts = Counter(windows)
        end = 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated_words += i + 3 - max(end, i)
                end = i + 3
    return {"n_words": len(words), "word_chars": len(b"".join(words).decode("utf-8")),
            "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
            "n_dup_lines": repeated_lines, "n_repeat_words": repeated_words}


def judge(text: bytes, cleaned: bool = False) -> dict:
    """Measures and verdict for one text, with the remaining lines if asked for."""
    out = measures(text)
    lines = [line for line in text.split(b"\n") if line_fault(line) is None]
    left = sum(len(line.split()) for line in lines)
    out["n_kept_words"] = left
    out["base_failed"] = (out["n_words"] < MIN_WORDS or
                          100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"])
    out["kept"] = not out["base_failed"] and left >= MIN_KEPT_SHARE * out["n_words"]
    if cleaned:
        out["cleaned"] = b"\n".join(lines).decode("utf-8") if out["kept"] else None
    return out


VERDICT = {"doc_id": "long", "n_words": "long", "word_chars": "long", "n_symbols": "long",
           "n_dup_lines": "long", "n_repeat_words": "long", "n_kept_words": "long",
           "base_failed": "boolean", "kept": "boolean"}


def judge_documents(docs: DataFrame) -> DataFrame:
    """The measures, the words left after cleaning and the verdict, one row per input row.

    A NULL text counts as empty and is rejected, as every short text is.
    """
    def make():
        def work(part):
            found = [judge(t) for t in utf8(part)]
            return {name: part[name] if name == "doc_id" else [f[name] for f in found] for name in VERDICT}
        return work

    return map_documents(docs.select("doc_id", "text"), make, VERDICT)


def cleaned_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns and without the failing lines.

    Every row is judged by its own text, so repeated and NULL ids change
    nothing and no row moves.  ``n_chars``, where present, follows the new text.
    """
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for part in slices(batch):
                found = [judge(t, cleaned=True) for t in utf8(part)]
                text = pa.array([f["cleaned"] for f in found], batch.schema.field(at).type)
                yield part.set_column(at, batch.schema.field(at), text).filter(
                    pa.array([f["kept"] for f in found], pa.bool_()))

    out = docs.mapInArrow(clean, docs.schema)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out
