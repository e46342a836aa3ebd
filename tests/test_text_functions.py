"""Number parsing, blank tests, UTF-16 lengths and double printing."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from adpulse.functions.text import double_text, not_blank, parse_double, parse_int, utf16_length


def _one_col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v {}".format(kind))
    return [r["o"] for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


def test_integers_parse_strictly(spark):
    got = _one_col(spark, ["+1", "007", " 1", "1.5", "", "2147483648", "-5", "1\r", None, "x"], parse_int)
    assert got == [1, 7, 0, 0, 0, 0, -5, 0, 0, 0]


def test_doubles_parse_like_the_jvm(spark):
    got = _one_col(spark, [" 1.5 ", "1e3", "1d", "NaN", "nan", "inf", "abc", "-Infinity", "2.5\r",
                           ".5", "1.", "", None, "0x10"], parse_double)
    assert got[:3] == [1.5, 1000.0, 1.0]
    assert math.isnan(got[3])
    assert got[4:7] == [0.0, 0.0, 0.0]
    assert got[7] == float("-inf")
    assert got[8:] == [2.5, 0.5, 1.0, 0.0, 0.0, 0.0]


def test_blank_follows_java_whitespace(spark):
    # tab, ideographic space, no-break space, padded text, separator control, empty, NULL
    got = _one_col(spark, ["\t", "　", " ", " a", "\x1c", "", None, " "], not_blank)
    assert got == [False, False, True, True, False, False, False, True]


def test_utf16_length_counts_surrogate_pairs(spark):
    got = _one_col(spark, ["abc", "\U0001F600\U0001F600", "", "ab"], utf16_length)
    assert got == [3, 4, 0, 2]


def test_double_text_matches_jvm_notation(spark):
    got = _one_col(spark, [3.0, 1e7, 2.5, 0.0, 0.0001, 0.001, 9999999.0], double_text, kind="double")
    assert got == ["3.0", "1.0E7", "2.5", "0.0", "1.0E-4", "0.001", "9999999.0"]
