"""Device identifiers of an event, prefixed by type, in user-id priority order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.functions.text import not_blank
from adpulse.schema import USER_ID_PRIORITY


def _prefixed(column: str, prefix: str) -> Column:
    """``'IM: <value>'`` when the column is not blank, else NULL."""
    c = F.col(column)
    return F.when(not_blank(c), F.concat(F.lit(prefix + ": "), c))


def primary_user_id(priority: list[tuple[str, str]] = USER_ID_PRIORITY) -> Column:
    """The first non-blank identifier by priority, prefixed; NULL when all are blank."""
    return F.coalesce(*[_prefixed(col, prefix) for col, prefix in priority])


def all_user_ids(priority: list[tuple[str, str]] = USER_ID_PRIORITY) -> Column:
    """Every non-blank identifier, prefixed, in priority order; [] when none."""
    return F.array_compact(F.array(*[_prefixed(col, prefix) for col, prefix in priority]))


def has_device_id(priority: list[tuple[str, str]] = USER_ID_PRIORITY) -> Column:
    """Literal pre-filter: some ID column holds a non-empty value.

    Plain comparisons reach the Parquet scan as pushed filters; the exact
    blank test is applied afterwards by :func:`primary_user_id`.
    """
    cond = None
    for col, _ in priority:
        term = F.col(col).isNotNull() & (F.col(col) != F.lit(""))
        cond = term if cond is None else (cond | term)
    return cond
