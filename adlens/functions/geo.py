"""Geohash cells and the coordinate box of located events, as Column expressions.

A standard geohash of ``precision`` characters interleaves bisection bits of
longitude and latitude, longitude first, five bits per character. Bisection
with ``value >= middle`` giving a 1 bit is the same as taking the index of the
value on a grid of ``2**bits`` equal steps, which is what is computed here; a
final exact comparison against the grid lines corrects float rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32-character geohash alphabet (no a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# Longitude and latitude bounds of located events, inclusive.
LON_MIN, LON_MAX = 73.0, 135.0
LAT_MIN, LAT_MAX = 3.0, 54.0


def _grid_index(value: Column, low: float, high: float, bits: int) -> Column:
    steps = 1 << bits
    width = (high - low) / steps
    guess = F.floor((value - F.lit(low)) / F.lit(width)).cast("long")
    guess = F.greatest(F.lit(0).cast("long"), F.least(F.lit(steps - 1).cast("long"), guess))
    # Grid lines low + k * width are exact doubles, so these tests are exact.
    lower_line = F.lit(low) + guess.cast("double") * F.lit(width)
    upper_line = F.lit(low) + (guess + 1).cast("double") * F.lit(width)
    return (F.when((value < lower_line) & (guess > 0), guess - 1)
            .when((value >= upper_line) & (guess < steps - 1), guess + 1)
            .otherwise(guess))


def _bits(precision: int) -> tuple[int, int]:
    total_bits = 5 * precision
    return (total_bits + 1) // 2, total_bits // 2


def _geohash_text(lon_idx: Column, lat_idx: Column, precision: int) -> Column:
    """Interleave grid indexes, longitude bit first, and spell 5-bit groups in the alphabet."""
    lon_bits, lat_bits = _bits(precision)
    chars = []
    for char_pos in range(precision):
        value = F.lit(0).cast("long")
        for j in range(5):
            p = 5 * char_pos + j
            if p % 2 == 0:
                src, shift = lon_idx, lon_bits - 1 - p // 2
            else:
                src, shift = lat_idx, lat_bits - 1 - p // 2
            value = value + F.shiftleft(F.shiftright(src, shift).bitwiseAND(F.lit(1)), 4 - j)
        chars.append(F.substr(F.lit(GEOHASH_ALPHABET), value.cast("int") + 1, F.lit(1)))
    return F.concat(*chars)


def geohash(lon: Column, lat: Column, precision: int = 8) -> Column:
    """Standard geohash text of (lon, lat) as one expression; the inputs must be in range.

    Prefer :func:`with_geohash` on tables: it computes the grid indexes once per row.
    """
    lon_bits, lat_bits = _bits(precision)
    return _geohash_text(_grid_index(lon, -180.0, 180.0, lon_bits),
                         _grid_index(lat, -90.0, 90.0, lat_bits), precision)


def with_geohash(df, lon: str, lat: str, out: str, precision: int = 8):
    """Add column ``out``: the geohash of columns ``lon``/``lat``, NULL outside the box.

    The grid indexes are computed in their own projection before the
    characters are assembled from them, so each row scales its coordinates
    once instead of once per geohash bit.
    """
    lon_bits, lat_bits = _bits(precision)
    staged = df.withColumns({
        "_gh_in": in_box(F.col(lon), F.col(lat)),
        "_gh_lon": _grid_index(F.col(lon), -180.0, 180.0, lon_bits),
        "_gh_lat": _grid_index(F.col(lat), -90.0, 90.0, lat_bits),
    })
    text = _geohash_text(F.col("_gh_lon"), F.col("_gh_lat"), precision)
    return (staged.withColumn(out, F.when(F.col("_gh_in"), text))
            .drop("_gh_in", "_gh_lon", "_gh_lat"))


def in_box(lon: Column, lat: Column) -> Column:
    """True when the point lies in the coordinate box of located events."""
    return lon.between(LON_MIN, LON_MAX) & lat.between(LAT_MIN, LAT_MAX)
