"""Column expressions for text values as the ad log stores them.

The log keeps numbers, flags and coordinates as text in places and never uses
NULL at ingest, so every job needs the same few definitions: what "blank"
means, how a numeric field is read, how long a word is and how a double is
printed.  All of them are built-in Spark expressions, so they run inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value is blank when it is NULL or consists only of Java white space:
# tab, line breaks, U+001C-U+001F and the Unicode space separators except the
# no-break spaces (U+3000 is blank, U+00A0 is not).  The JVM's own character
# class states exactly that set.
_NON_WHITESPACE = r"\P{javaWhitespace}"


def not_blank(c: Column) -> Column:
    """True when ``c`` holds at least one non-white-space character; never NULL.

    The search stops at the first such character, usually the first one.
    """
    return F.coalesce(c.rlike(_NON_WHITESPACE), F.lit(False))


def is_blank(c: Column) -> Column:
    """True when ``c`` is NULL, empty or only white space; never NULL."""
    return ~not_blank(c)


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units, the way the JVM counts a string (an emoji is 2)."""
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


# Integer text: optional sign and ASCII digits only, nothing around them.
_INT_TEXT = r"\A[+-]?[0-9]+\z"
# Letters that decimal text never holds but Spark's cast would accept in
# spellings of inf/nan and in hexadecimal floats.
_SPECIAL_LETTERS = "[nNiIxX]"
# The only spellings of non-finite values, with optional control characters
# and spaces around them.
_NAN_TEXT = r"\A[\x00-\x20]*[+-]?NaN[\x00-\x20]*\z"
_INF_TEXT = r"\A[\x00-\x20]*[+-]?Infinity[\x00-\x20]*\z"
_NEGATIVE_INF_TEXT = r"\A[\x00-\x20]*-"


def parse_int(c: Column) -> Column:
    """Read log text as a 32-bit integer; anything unparsable or out of range is 0.

    Padding, fractions and overflow are failures, as in strict integer parsing.
    """
    return F.coalesce(F.when(c.rlike(_INT_TEXT), c.try_cast("int")), F.lit(0))


def parse_double(c: Column) -> Column:
    """Read log text as a double; anything unparsable is 0.0.

    Surrounding control characters and spaces are skipped, a trailing
    ``d``/``D``/``f``/``F`` is allowed, exponents may overflow to infinity,
    and only ``NaN`` / ``Infinity`` spell non-finite values (``nan``,
    ``inf`` and hexadecimal floats are not numbers).

    Spark's cast reads decimal and exponent text exactly that way, so text
    without the letters of ``inf``, ``nan`` or hexadecimal forms is simply
    cast; the rest is a number only when it spells ``NaN`` or ``Infinity``.
    """
    special = (F.when(c.rlike(_NAN_TEXT), F.lit(float("nan")))
               .when(c.rlike(_INF_TEXT),
                     F.when(c.rlike(_NEGATIVE_INF_TEXT), F.lit(float("-inf")))
                     .otherwise(F.lit(float("inf"))))
               .otherwise(F.lit(0.0)))
    return F.coalesce(F.when(c.rlike(_SPECIAL_LETTERS), special).otherwise(c.try_cast("double")),
                      F.lit(0.0))


def double_text(c: Column) -> Column:
    """Print a double as the JVM does: ``3.0``, ``2.5``, ``1.0E7``, ``1.0E-4``."""
    return c.cast("double").cast("string")
