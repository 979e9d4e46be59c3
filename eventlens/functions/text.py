"""String helpers that stay inside Spark's JVM expressions.

Raw feeds in this library are split the way Java's ``String.split`` does it:
trailing empty fields are dropped, inner empty fields stay, an empty string
yields one empty field and a string made only of delimiters yields none.
Spark's ``split`` keeps trailing empties, so :func:`split_fields` strips them
first.  Java regular expressions let ``$`` match before a final ``\\r`` or
``\\n``; every anchored pattern here ends in ``\\z`` so a trailing carriage
return is never mistaken for the end of a field.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain base-10 integer, optional sign, nothing else.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Plain decimal number: optional sign, digits, optional point and fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(text: Column | str, delimiter: str) -> Column:
    """Split on a literal delimiter with Java ``split`` semantics.

    ``"a,,b,,"`` gives ``["a", "", "b"]``, ``""`` gives ``[""]`` and ``",,"``
    gives ``[]``.  NULL stays NULL.
    """
    text = _col(text)
    quoted = re.escape(delimiter)
    stripped = F.regexp_replace(text, F.lit(f"(?:{quoted})+\\z"), F.lit(""))
    return (
        F.when(text == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def field(fields: Column, index: int) -> Column:
    """0-based field access that yields NULL past the end."""
    return F.get(fields, index)


def strict_integer(text: Column | str, type_name: str = "bigint") -> Column:
    """``text`` as an integer of ``type_name`` when it is a plain base-10
    integer in range, else NULL (no spaces, no fraction, no carriage return)."""
    text = _col(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def strict_decimal_double(text: Column | str) -> Column:
    """``text`` as a double when it is a plain decimal number, else NULL."""
    text = _col(text)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def tokens(line: Column | str) -> Column:
    """Tokens of a line split on the single space character only."""
    return split_fields(line, " ")


def java_double_text(x: Column | str) -> Column:
    """Shortest text that reads back to the same double, with at least one
    digit after the point (``20`` gives ``"20.0"``), like Java's
    ``String.valueOf(double)`` for ordinary magnitudes.

    Spark's double-to-string cast already prints the shortest round-trip
    digits; only whole numbers need the ``.0`` added.
    """
    s = _col(x).cast("string")
    return F.when(s.rlike(r"^-?[0-9]+\z"), F.concat(s, F.lit(".0"))).otherwise(s)


def null_text(x: Column | str) -> Column:
    """``String.valueOf`` of a value: its text, or ``"null"`` for NULL."""
    return F.coalesce(_col(x).cast("string"), F.lit("null"))


def plain_decimal_text(x: Column | str) -> Column:
    """Decimal as plain text without exponent or trailing fractional zeros;
    NULL stays NULL."""
    s = _col(x).cast("string")
    trimmed = F.regexp_replace(s, r"(\.[0-9]*?)0+\z", "$1")
    return F.regexp_replace(trimmed, r"\.\z", "")
