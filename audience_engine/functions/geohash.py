"""Geohash cells as plain Spark expressions.

A geohash halves the longitude range [-180, 180] and the latitude range
[-90, 90] alternately, longitude first, and reads the resulting bits five at a
time as base-32 digits.  Halving ``k`` times puts a coordinate in one of
``2**k`` equal cells, so the bits of one axis are simply the index of that
cell.  We compute the index with ``floor`` and then correct it by one against
the cell's exact bounds (all bounds are dyadic fractions, exact in double
precision), which gives the same answer as repeated halving with ">=" for the
upper half, including points on a bound.  A point on the upper edge of the
range falls in the last cell.

Everything stays inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The standard geohash base-32 digits, in value order (no a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _axis_index(v: Column, lo: float, hi: float, bits: int) -> Column:
    n = 1 << bits
    step = (hi - lo) / n
    guess = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(step)), F.lit(0)), F.lit(n - 1))
    cell_lo = guess * F.lit(step) + F.lit(lo)
    fixed = (guess
             - F.when(v < cell_lo, 1).otherwise(0)
             + F.when(v >= cell_lo + F.lit(step), 1).otherwise(0))
    return F.least(F.greatest(fixed, F.lit(0)), F.lit(n - 1)).cast("long")


def _spread_table(positions: list[int]) -> list[int]:
    """For every value of len(positions) bits (MSB first), its bits placed at ``positions``."""
    n = len(positions)
    out = []
    for v in range(1 << n):
        total = 0
        for b, pos in enumerate(positions):
            if (v >> (n - 1 - b)) & 1:
                total |= 1 << pos
        out.append(total)
    return out


def geohash_from_indices(x: Column, y: Column, precision: int = 8) -> Column:
    """Geohash text from the longitude and latitude cell indices.

    Each character takes a run of consecutive bits from each axis (3 and 2,
    alternating); a small literal table spreads each run into its places, so
    every character reads each index once.
    """
    total = 5 * precision
    lon_bits = (total + 1) // 2
    lat_bits = total // 2
    letters = F.array(*[F.lit(ch) for ch in GEOHASH_ALPHABET])
    chars = []
    for i in range(precision):
        bits = range(5 * i, 5 * i + 5)
        parts = []
        for axis, index, width, parity in ((x, None, lon_bits, 0), (y, None, lat_bits, 1)):
            positions = [4 - (j - 5 * i) for j in bits if j % 2 == parity]
            if not positions:
                continue
            ks = [j // 2 for j in bits if j % 2 == parity]
            run = F.shiftright(axis, width - 1 - ks[-1]).bitwiseAND(F.lit((1 << len(ks)) - 1))
            table = F.array(*[F.lit(v) for v in _spread_table(positions)])
            parts.append(F.element_at(table, (run + 1).cast("int")))
        value = parts[0] if len(parts) == 1 else parts[0] + parts[1]
        chars.append(F.element_at(letters, (value + 1).cast("int")))
    return F.concat(*chars)


def _invalid(lon: Column, lat: Column) -> Column:
    return (lon.isNull() | lat.isNull() | F.isnan(lon) | F.isnan(lat)
            | (lon < -180.0) | (lon > 180.0) | (lat < -90.0) | (lat > 90.0))


def _axis_bits(precision: int) -> tuple[int, int]:
    if not 1 <= precision <= 12:
        raise ValueError("geohash precision must be between 1 and 12")
    total = 5 * precision
    return (total + 1) // 2, total // 2


def geohash(longitude: Column | str, latitude: Column | str, precision: int = 8) -> Column:
    """Base-32 geohash of ``precision`` characters; NULL for NULL, NaN or out-of-range input.

    Prefer :func:`with_geohash` on a DataFrame: it computes the two cell
    indices once per row before spelling the characters.
    """
    lon = F.col(longitude) if isinstance(longitude, str) else longitude
    lat = F.col(latitude) if isinstance(latitude, str) else latitude
    lon_bits, lat_bits = _axis_bits(precision)
    x = _axis_index(lon, -180.0, 180.0, lon_bits)
    y = _axis_index(lat, -90.0, 90.0, lat_bits)
    return F.when(_invalid(lon, lat), F.lit(None).cast("string")).otherwise(geohash_from_indices(x, y, precision))


def with_geohash(df: DataFrame, longitude: str = "longitude", latitude: str = "latitude",
                 column: str = "geoHash", precision: int = 8) -> DataFrame:
    """Add the geohash of each row's point as ``column``.

    The cell indices are separate projections, so the optimizer keeps them
    computed once per row and the generated code stays small.
    """
    lon_bits, lat_bits = _axis_bits(precision)
    lon, lat = F.col(longitude), F.col(latitude)
    staged = (df.withColumn("__gh_x", _axis_index(lon, -180.0, 180.0, lon_bits))
                .withColumn("__gh_y", _axis_index(lat, -90.0, 90.0, lat_bits)))
    text = geohash_from_indices(F.col("__gh_x"), F.col("__gh_y"), precision)
    return (staged.withColumn(column, F.when(_invalid(lon, lat), F.lit(None).cast("string")).otherwise(text))
                  .drop("__gh_x", "__gh_y"))


def cell_center(cell: Column, precision: int = 8) -> tuple[Column, Column]:
    """(longitude, latitude) of the middle of a geohash cell with ``precision`` characters."""
    bits = {"lon": F.lit(0).cast("long"), "lat": F.lit(0).cast("long")}
    for i in range(precision):
        digit = F.instr(F.lit(GEOHASH_ALPHABET), F.substring(cell, i + 1, 1)) - 1
        for k in range(5):
            axis = "lon" if (5 * i + k) % 2 == 0 else "lat"
            bits[axis] = bits[axis] * 2 + F.shiftright(digit, 4 - k).bitwiseAND(F.lit(1))
    lon_bits, lat_bits = _axis_bits(precision)
    return ((bits["lon"] + 0.5) * (360.0 / (1 << lon_bits)) - 180.0, (bits["lat"] + 0.5) * (180.0 / (1 << lat_bits)) - 90.0)
