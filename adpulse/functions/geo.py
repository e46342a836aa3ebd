"""Map-cell expressions: the national bounding box and 8-character geohash cells.

A geohash cell is the key under which business areas are cached, so every
event is bucketed into one with plain arithmetic on longs (no per-row codec).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Inclusive bounds of the national bounding box, in decimal degrees.
MIN_LONGITUDE, MAX_LONGITUDE = 73.0, 135.0
MIN_LATITUDE, MAX_LATITUDE = 3.0, 54.0

# Standard geohash base-32 alphabet.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

_CELL_BITS = 20  # bits per axis for an 8-character (40-bit) geohash
_CELL_MAX = (1 << _CELL_BITS) - 1


def in_bounding_box(longitude: Column, latitude: Column) -> Column:
    """True when the point lies inside the box, bounds included; NaN and NULL fail."""
    return F.coalesce(
        longitude.between(MIN_LONGITUDE, MAX_LONGITUDE)
        & latitude.between(MIN_LATITUDE, MAX_LATITUDE)
        & ~F.isnan(longitude) & ~F.isnan(latitude),
        F.lit(False),
    )


def _axis_cell(value: Column, offset: float, span: float) -> Column:
    scaled = F.floor((value + F.lit(offset)) / F.lit(span) * F.lit(float(1 << _CELL_BITS)))
    return F.least(scaled.cast("long"), F.lit(_CELL_MAX).cast("long"))


def _interleave(x: Column, y: Column) -> Column:
    """The 40-bit code with bit i of ``x`` at 2i+1 and bit i of ``y`` at 2i."""
    code = None
    for i in range(_CELL_BITS):
        bits = (F.shiftleft(F.shiftright(x, i).bitwiseAND(F.lit(1)), 2 * i + 1)
                .bitwiseOR(F.shiftleft(F.shiftright(y, i).bitwiseAND(F.lit(1)), 2 * i)))
        code = bits if code is None else code.bitwiseOR(bits)
    return code


def with_geohash(df: DataFrame, longitude: str = "longitude", latitude: str = "latitude",
                 out: str = "geohash") -> DataFrame:
    """Add the 8-character geohash of each in-box point as column ``out``.

    Each axis is cut into 2^20 cells; bits are interleaved from the top with
    longitude first, then written five at a time in the geohash alphabet.
    The cell numbers and the code are separate projections, so each is
    computed once per row and the generated code stays small.  A NULL
    coordinate gives a NULL cell; callers apply :func:`in_bounding_box`
    first (or blank out-of-box points), so no NaN reaches the arithmetic.
    """
    cells = df.withColumns({
        "_gx": _axis_cell(F.col(longitude), 180.0, 360.0),
        "_gy": _axis_cell(F.col(latitude), 90.0, 180.0),
    })
    coded = cells.withColumn("_gcode", _interleave(F.col("_gx"), F.col("_gy")))
    alphabet = F.lit(GEOHASH_ALPHABET)
    chars = [
        alphabet.substr((F.shiftright(F.col("_gcode"), 35 - 5 * k).bitwiseAND(F.lit(31)) + 1)
                        .cast("int"), F.lit(1))
        for k in range(8)
    ]
    known = F.col(longitude).isNotNull() & F.col(latitude).isNotNull()
    return coded.withColumn(out, F.when(known, F.concat(*chars))).drop("_gx", "_gy", "_gcode")


def geohash_axes(geohash: Column) -> tuple[Column, Column]:
    """Column and row of an 8-character cell on the 2^20 by 2^20 grid; NULL for any other text."""
    digits = F.translate(geohash, GEOHASH_ALPHABET, "0123456789abcdefghijklmnopqrstuv")
    bits = F.lpad(F.conv(digits, 32, 2), 2 * _CELL_BITS, "0")
    valid = geohash.rlike(r"\A[{}]{{8}}\z".format(GEOHASH_ALPHABET))
    # The bits of the two axes take turns, longitude first.
    return tuple(F.when(valid, F.conv(F.regexp_replace(bits, "(.)(.)", own), 2, 10).cast("long"))
                 for own in ("$1", "$2"))
