"""Column functions that validate and convert JSON field text.

Payload fields are parsed as text, so a JSON number arrives as its digits and a quoted
number as the quoted text. An integer field is acceptable when that text is a plain
decimal integer (optional minus sign, digits only) that fits in 32 bits.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_INTEGER = r"\A-?[0-9]+\z"


def is_int_text(text: Column) -> Column:
    """True when ``text`` is a decimal integer inside the 32-bit range; null if text is null."""
    return text.rlike(DECIMAL_INTEGER) & text.try_cast("int").isNotNull()


def int_field_ok(text: Column) -> Column:
    """Validity of a count or id field: absent, JSON null and "" mean 0; else a 32-bit integer."""
    return text.isNull() | (text == F.lit("")) | is_int_text(text)


def int_fields_ok(texts: list[Column]) -> Column:
    """Whether :func:`int_field_ok` holds for all ``texts``, at the cost of one look at their characters.

    A text of digits and minus signs that can be cast is a plain decimal integer; the cast alone would
    also accept a plus sign and white space.
    """
    only_digits = ~F.concat_ws("", *texts).rlike("[^-0-9]")
    return reduce(and_, [text.isNull() | (text == F.lit("")) | text.try_cast("int").isNotNull() for text in texts], only_digits)


def int_field_value(text: Column) -> Column:
    """Value of a field accepted by :func:`int_field_ok`: the integer, or 0 when absent or empty."""
    return F.coalesce(text.try_cast("int"), F.lit(0))


def required_int_ok(text: Column) -> Column:
    """Validity of a field that must hold a 32-bit integer (absent, null and "" are invalid)."""
    return F.coalesce(is_int_text(text), F.lit(False))


def first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The message of the first failing check, or null when every check passes.

    Each check is a boolean column that is true when the value is acceptable.
    """
    return F.coalesce(*[F.when(~ok, F.lit(message)) for ok, message in checks])
