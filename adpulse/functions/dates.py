"""Dates and times read from the text column ``requestdate``.

The log writes ``yyyy-MM-dd HH:mm:ss`` or ``yyyy/MM/dd HH:mm:ss``.  Times stay
text in one spelling: it sorts by time and depends on no time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_TEXT = r"\A[0-9]{4}([-/])[0-9]{2}\1[0-9]{2} ([01][0-9]|2[0-3])"
_SECOND_TEXT = _HOUR_TEXT + r":[0-5][0-9]:[0-5][0-9]\z"


def request_day() -> Column:
    """The date in the first ten characters of ``requestdate``, with ``-`` or ``/``; else NULL."""
    text = F.substring("requestdate", 1, 10)
    return F.coalesce(F.try_to_date(text, "yyyy-MM-dd"), F.try_to_date(text, "yyyy/MM/dd"))


def _stamp(pattern: str, length: int) -> Column:
    text = F.translate(F.substring("requestdate", 1, length), "/", "-")
    return F.when(F.col("requestdate").rlike(pattern) & request_day().isNotNull(), text)


def request_hour() -> Column:
    """``yyyy-MM-dd HH`` when ``requestdate`` starts with a valid date and hour; else NULL."""
    return _stamp(_HOUR_TEXT, 13)


def request_second() -> Column:
    """``yyyy-MM-dd HH:mm:ss`` when ``requestdate`` is exactly a valid time; else NULL."""
    return _stamp(_SECOND_TEXT, 19)
