"""Column builders for the text the alert mail and the threshold page exchange."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fractional digits tried when looking for the shortest decimal of a double.
_MAX_FRACTION_DIGITS = 17

# Whitespace that JSON allows around a value.
_JSON_SPACE = "[ \\t\\n\\r]"

# One JSON number literal: optional minus, an integer part without leading zeros, an optional
# fraction and an optional exponent.
JSON_NUMBER_PATTERN = "^-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _without_exponent(text: Column) -> Column:
    """A number such as ``-1.25E-7`` written out with zeros instead of the exponent."""
    part = [F.regexp_extract(text, "^(-?)([0-9])[.]([0-9]+)E(-?[0-9]+)$", i) for i in range(5)]
    exponent = part[4].try_cast("int")
    digits = F.concat(part[2], F.regexp_replace(part[3], "0+$", ""))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    padded = F.rpad(digits, F.greatest(exponent + 1, F.length(digits)), F.lit("0"))
    fraction = F.substring(padded, exponent + 2, F.length(digits))
    large = F.concat(F.substring(padded, F.lit(1), exponent + 1), F.lit("."),
                     F.when(fraction == "", "0").otherwise(fraction))
    return F.when(exponent.isNull(), text).otherwise(
        F.concat(part[1], F.when(exponent < 0, small).otherwise(large)))


def render_double(c: Column) -> Column:
    """The shortest plain decimal that reads back as the same double, with at least one digit
    after the point (``120.0``, ``99.99``). NULL stays NULL.

    The number of fractional digits is the smallest ``k`` for which rounding to ``k`` places
    returns the same double; the value is then printed as a decimal of scale ``k``. Numbers too
    large or too small for that are printed from their text with an exponent, written out.
    """
    out = None
    for k in range(1, _MAX_FRACTION_DIGITS + 1):
        text = c.try_cast(f"decimal(38,{k})").cast("string")
        out = F.when(F.round(c, k) == c, text) if out is None else out.when(F.round(c, k) == c, text)
    return F.coalesce(out, _without_exponent(c.cast("string")))


def render_timestamp(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in the session time zone (UTC in this package), followed by a
    point and six digits only when the fraction of a second is not zero."""
    base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    micros = F.date_format(c, "SSSSSS")
    return F.when(micros == "000000", base).otherwise(F.concat(base, F.lit("."), micros))


def or_none(c: Column) -> Column:
    """Text of a value, or ``None`` for NULL, as the alert mail prints it."""
    return F.coalesce(c, F.lit("None"))


def strip_json_space(c: Column) -> Column:
    return F.regexp_replace(c, f"^{_JSON_SPACE}+|{_JSON_SPACE}+$", "")


def iso_millis(c: Column) -> Column:
    """ISO-8601 UTC text with milliseconds and ``Z``, as the threshold page stamps rules."""
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
