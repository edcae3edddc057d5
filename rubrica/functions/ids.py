"""Column expressions for item ids and names (all JVM-side, codegen-friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: ASCII white space, the information
# separators U+001C-U+001F and the Unicode space characters.
WHITESPACE = ("\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B)))
              + "\u2028\u2029\u202f\u205f\u3000")
WHITESPACE_CLASS = "".join(rf"\x{{{ord(c):x}}}" for c in WHITESPACE)  # for use between brackets in a pattern

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_FINISHED = r"^(0|-?[1-9][0-9]*)$"
_PARTS = r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$"
# Longest number that an exponent may write out; ids like 1e999999999 stay text.
MOST_DIGITS = 1000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col) -> Column:
    """Remove surrounding white space, Unicode spaces included (null stays null)."""
    return F.btrim(_c(col), F.lit(WHITESPACE))


def clean_name(col) -> Column:
    """A teacher name as stored: surrounding white space removed, inner characters and case kept."""
    return strip_ws(col)


def canonical_id(col) -> Column:
    """Canonical text form of an item id.

    ``1``, ``1.0``, `` 1.0 ``, ``007`` and ``1e3`` become ``1``, ``1``, ``1``, ``7`` and ``1000``;
    other text (``1.5``, ``Q-12``) is only stripped; blank becomes null. Numbers are
    rewritten digit by digit, so none is rounded.
    """
    stripped = F.nullif(strip_ws(col), F.lit(""))
    return F.when(stripped.rlike(_FINISHED) | ~stripped.rlike(_NUMBER), stripped).otherwise(computed_once(stripped, _written_out))


def computed_once(value: Column, then) -> Column:
    """``then(value)``, computing ``value`` once however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _written_out(text: Column) -> Column:
    """A decimal number as an integer in plain digits, or as it is if it has a fraction or too many digits."""
    sign, whole, fraction, exponent = (F.regexp_extract(text, _PARTS, i) for i in range(1, 5))
    # The value is ``digits`` with ``zeros`` zeros after it, or cut by as many digits that must be zeros.
    parts = F.struct(F.regexp_replace(F.concat(whole, fraction), "^0+", "").alias("digits"),
                     (F.when(exponent == "", F.lit(0)).otherwise(exponent.try_cast("long")) - F.length(fraction)).alias("zeros"),
                     F.when(sign == "-", F.lit("-")).otherwise(F.lit("")).alias("sign"))

    def integer(n: Column) -> Column:
        digits, zeros = n["digits"], n["zeros"]
        last = F.length(F.rtrim(digits, F.lit("0")))
        return (F.when(digits == "", F.lit("0"))
                .when(zeros.between(0, MOST_DIGITS), F.concat(n["sign"], F.rpad(digits, (F.length(digits) + zeros).cast("int"), F.lit("0"))))
                .when((zeros < 0) & (F.length(digits) + zeros >= last),
                      F.concat(n["sign"], F.substring(digits, F.lit(1), (F.length(digits) + zeros).cast("int")))))

    return F.coalesce(computed_once(parts, integer), text)


def id_text(col) -> Column:
    """A long row index as canonical id text."""
    return _c(col).cast("string")


def is_integer_id(col) -> Column:
    return _c(col).rlike("^-?[0-9]+$")


def id_order(col) -> list[Column]:
    """Sort expressions that put integer ids first in numeric order (any length),
    then all other ids in code-point order."""
    c = _c(col)
    is_int = is_integer_id(c)
    neg = is_int & c.startswith("-")
    pos = is_int & ~c.startswith("-")
    magnitude = F.regexp_replace(c, "^-?0*", "")
    size = F.length(magnitude)
    return [
        F.when(is_int, F.lit(0)).otherwise(F.lit(1)).asc(),
        F.when(neg, F.lit(0)).when(pos, F.lit(1)).asc_nulls_last(),
        F.when(neg, -size).when(pos, size).asc_nulls_last(),
        F.when(neg, magnitude).desc_nulls_last(),
        F.when(pos, magnitude).asc_nulls_last(),
        F.when(~is_int, c).asc_nulls_last(),
    ]
