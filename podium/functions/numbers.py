"""Lenient numeric readings of measure text.

Heights and weights arrive as free text (``180``, ``72.5``, ``60-65``,
``72 kg``...). Two readings are used:

* ``lenient_int`` is the validity test of the streaming dimension. It accepts
  only a plain decimal number, truncates the fraction and gives null outside
  the signed 32-bit range, as a non-ANSI string-to-int cast does. It works with
  ANSI mode on because it never lets an invalid cast reach Spark.
* ``lenient_double`` is the reading the averages use: Spark's own
  string-to-double ``try_cast`` (decimal or exponent notation, ``d``/``f``
  suffixes, NaN and Infinity spellings, surrounding white space ignored).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign and surrounding white space:
# digits with an optional point and more digits, or a point with optional digits.
PLAIN_DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d*)\s*$"

# Captures the sign and the digits before the point of a plain decimal number.
_INTEGER_PART_PATTERN = r"^\s*([+-]?)(\d*)"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_plain_decimal(col: Column | str) -> Column:
    """True when the text is a plain decimal number; null input gives false."""
    return F.coalesce(_col(col).rlike(PLAIN_DECIMAL_PATTERN), F.lit(False))


def lenient_int(col: Column | str) -> Column:
    """Integer part of a plain decimal number, as an ``int``; null otherwise.

    ``72.5`` gives 72, ``.5`` and ``.`` give 0, ``-3`` gives -3; exponents,
    NaN, suffixes, ranges, lists, units, decimal commas, empty text and null
    give null, as does an integer part outside the signed 32-bit range.
    """
    c = _col(col)
    sign = F.regexp_extract(c, _INTEGER_PART_PATTERN, 1)
    digits = F.regexp_extract(c, _INTEGER_PART_PATTERN, 2)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(is_plain_decimal(c), whole.try_cast("int"))


def lenient_double(col: Column | str) -> Column:
    """The text read as a double the way the averages read it; junk gives null."""
    return _col(col).try_cast("double")


def exact_long(col: Column | str) -> Column:
    """A double as a ``long`` when it holds an integer value in range; null otherwise.

    Equal ids compare as numbers through this key (``4456.0`` matches
    ``4456``, ``4456.5`` matches nothing), and an integer key hashes and
    partitions without the floating-point normalisation a double key needs.
    """
    c = _col(col)
    whole = c.try_cast("long")
    return F.when(whole.cast("double") == c, whole)


def id_key(df, col: str) -> Column:
    """The numeric id key of column ``col``, whatever its type.

    Message ids decode as doubles, which round integers above 2^53. Every id
    therefore passes through a double, so equal ids meet on both sides.
    """
    return exact_long(F.col(col).try_cast("double"))
