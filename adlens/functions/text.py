"""Text tests and number parsing as Column expressions.

All of these run inside the JVM and take part in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when deciding whether a value is blank:
# tab, line feed, vertical tab, form feed, carriage return, the four
# information separators U+001C..U+001F, space, and the Unicode space, line
# and paragraph separators except the no-break spaces U+00A0, U+2007, U+202F.
WHITESPACE_CLASS = (
    "\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} "
    "\\x{1680}\\x{2000}-\\x{2006}\\x{2008}-\\x{200A}\\x{2028}\\x{2029}\\x{205F}\\x{3000}"
)

NON_BLANK_PATTERN = f"[^{WHITESPACE_CLASS}]"

# Whole-field patterns accepted by the int and double parsers. They end in \z,
# not $, because a Java-regex $ also matches before a final line break, which
# would let "12\r" pass as a number.
INT_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = (
    r"^[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?)\z"
)

# Leading and trailing characters up to U+0020 are ignored by the double parser
# and by the dictionary trim.
_EDGE_CONTROL = r"^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+\z"


def non_blank(col: Column) -> Column:
    """True when the value holds a character other than white space; NULL is blank."""
    return F.coalesce(col.rlike(NON_BLANK_PATTERN), F.lit(False))


def trim_control(col: Column) -> Column:
    """Strip leading and trailing characters up to U+0020 (not Unicode spaces)."""
    return F.regexp_replace(col, _EDGE_CONTROL, "")


def parse_int(col: Column) -> Column:
    """Parse a decimal int: optional sign and ASCII digits only, no spaces.

    Anything else, including values outside the int range, gives 0.
    """
    return F.when(col.rlike(INT_PATTERN),
                  F.coalesce(_try_cast(col, "int"), F.lit(0))).otherwise(F.lit(0))


def _try_cast(col: Column, type_name: str) -> Column:
    return col.try_cast(type_name)


def parse_double(col: Column) -> Column:
    """Parse a decimal double the way a JVM number parser reads a text field.

    Surrounding characters up to U+0020 are ignored; an optional sign, digits
    with an optional fraction and exponent, an optional type suffix
    (``f``, ``F``, ``d``, ``D``), ``NaN`` and ``Infinity`` are accepted.
    Anything else, including ``inf``, hex text and empty text, gives 0.
    """
    trimmed = trim_control(col)
    body = F.regexp_replace(trimmed, r"[fFdD]\z", "")
    return F.when(trimmed.rlike(DOUBLE_PATTERN),
                  F.coalesce(_try_cast(body, "double"), F.lit(0.0))).otherwise(F.lit(0.0))
