"""Column expressions shared by the operators.

All of them are native Catalyst expressions, so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
# Epoch milliseconds of the years 1 to 9999, the days that a date can name.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999

# The 32 characters of the standard geohash alphabet, in value order.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
_BASE32_DIGITS = "0123456789abcdefghijklmnopqrstuv"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(epoch_ms) -> Column:
    """UTC calendar date of an epoch-millisecond value, independent of the session zone.

    Null for values outside the years 1 to 9999, such as times in nanoseconds.
    """
    ms = _col(epoch_ms)
    days = ((ms - F.pmod(ms, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)).cast("int")
    return F.when(ms.between(FIRST_MS, LAST_MS), F.date_from_unix_date(days))


def on_day(epoch_ms, day) -> Column:
    """Whether an epoch-millisecond value, whatever its size, lies in the UTC day of a date."""
    first = F.unix_date(_col(day)).cast("long") * F.lit(MS_PER_DAY)
    return _col(epoch_ms).between(first, first + F.lit(MS_PER_DAY - 1))


def floor_div(value, size: int) -> Column:
    """Integer floor division of a bigint column by a positive constant."""
    v = _col(value)
    return ((v - F.pmod(v, F.lit(size))) / F.lit(size)).cast("long")


def blank(c) -> Column:
    """True when a string is null or empty after stripping leading and trailing spaces.

    Only the space character is stripped; a tab is kept, so a tab-only value is
    not blank.
    """
    s = _col(c)
    return s.isNull() | (F.trim(s) == F.lit(""))


def ratio_half_up(numerator, denominator, scale: int = 2, percent: bool = False) -> Column:
    """numerator / denominator rounded half up to ``scale`` decimals, exactly.

    Works in integers, so a true tie always rounds up, unlike rounding the
    floating-point quotient.  Null when the denominator is 0 or null.
    """
    n = _col(numerator).cast("decimal(38,0)")
    d = _col(denominator).cast("decimal(38,0)")
    factor = 10 ** scale * (100 if percent else 1)
    scaled = F.lit(2 * factor).cast("decimal(38,0)") * n + d
    div = F.lit(2).cast("decimal(38,0)") * d
    # (scaled - scaled mod div) is an exact multiple of div, so the quotient is exact.
    q = ((scaled - F.pmod(scaled, div)) / div).cast("decimal(38,0)")
    return F.when(d == 0, F.lit(None).cast("double")).otherwise((q / F.lit(10 ** scale)).cast("double"))


def valid_point(lat="latitude", lon="longitude") -> Column:
    """True when both coordinates are non-null, not NaN and within range."""
    la, lo = _col(lat), _col(lon)
    return (la.isNotNull() & lo.isNotNull() & ~F.isnan(la) & ~F.isnan(lo)
            & la.between(-90.0, 90.0) & lo.between(-180.0, 180.0))


def round6(c) -> Column:
    """A coordinate rounded half away from zero to six decimals."""
    return F.round(_col(c), 6)


def _spread_bits(v: Column) -> Column:
    """Move the low 16 bits of ``v`` to the even bit positions (Morton spreading)."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        v = v.bitwiseOR(F.shiftleft(v, shift)).bitwiseAND(F.lit(mask))
    return v


def _cell_index(value: Column, offset: float, span: float, cells: int) -> Column:
    # Multiplying by a power of two is exact and the division is correctly
    # rounded, so a value exactly on a cell edge lands on it; the top edge
    # (the maximum value) belongs to the last cell.
    x = F.floor((value + F.lit(offset)) * F.lit(float(cells)) / F.lit(span)).cast("long")
    return x - (x >= F.lit(cells)).cast("long")


def geohash5(lat="latitude", lon="longitude") -> Column:
    """Standard five-character geohash of a point rounded to six decimals.

    Longitude takes 13 bits and latitude 12, interleaved longitude first; each
    bit halves the interval and takes the upper half at or above the midpoint.
    Null when either coordinate is null, NaN or out of range.

    Unusable points are turned into nulls first and every later step passes
    nulls through, so the whole expression has no conditional branch and
    Spark evaluates each shared part once per row.
    """
    ok = valid_point(lat, lon)
    la = F.when(ok, round6(lat))
    lo = F.when(ok, round6(lon))
    lon_idx = _cell_index(lo, 180.0, 360.0, 8192)
    lat_idx = _cell_index(la, 90.0, 180.0, 4096)
    # Interleave: lon bit 12, lat bit 11, lon bit 11, ...; pad latitude with a low
    # zero bit to 13 bits, interleave 26 bits, then drop the padding bit.
    code = F.shiftright(F.shiftleft(_spread_bits(lon_idx), 1).bitwiseOR(_spread_bits(F.shiftleft(lat_idx, 1))), 1)
    # Base-32 digits of the code (0-9a-v), padded to five and respelled in the
    # geohash alphabet.
    digits = F.lpad(F.conv(code.cast("string"), 10, 32), 5, "0")
    return F.translate(F.lower(digits), _BASE32_DIGITS, GEOHASH_ALPHABET)
