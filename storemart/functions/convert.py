"""Text-to-type conversions of the canonical sales schema.

Each conversion trims surrounding spaces and yields NULL, never an error, for
text that does not convert, so one bad value cannot fail a run or change a
column's type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storemart.schema import MONEY, TOTAL

DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _number_edges(text: Column, last: str) -> Column:
    """Whether text starts with a sign, digit or point and ends with a digit or ``last``.

    Casts skip blanks and control characters around a number. With these edges
    there are none, so a cast judges the text exactly and needs no pattern.
    """
    return text.between("+", "9~") & F.right(text, F.lit(1)).between(last, "9")


def to_long(text: Column) -> Column:
    """Optional sign and digits only ('3.0', '4e3', 'NA' give NULL)."""
    t = F.trim(text)
    return F.when(_number_edges(t, "0"), t.try_cast("bigint"))


def to_int(text: Column) -> Column:
    t = F.trim(text)
    return F.when(_number_edges(t, "0"), t.try_cast("int"))


def to_decimal(text: Column, dtype) -> Column:
    """A plain decimal number, rounded half up to the type's scale; NULL on overflow."""
    t = F.trim(text)
    # The cast also takes exponents and the digits of other scripts.
    plain = ~F.contains(t, F.lit("e")) & ~F.contains(t, F.lit("E")) & (F.octet_length(t) == F.length(t))
    return F.when(_number_edges(t, ".") & plain, t.try_cast(dtype))


def to_price(text: Column) -> Column:
    return to_decimal(text, MONEY)


def to_total(text: Column) -> Column:
    return to_decimal(text, TOTAL)


def to_sale_date(text: Column) -> Column:
    """Four-digit year, hyphens, one- or two-digit month and day forming a real date."""
    t = F.trim(text)
    return F.when(t.rlike(DATE_TEXT), t.try_cast("date"))


def month_start(date: Column) -> Column:
    """First day of the date's month (NULL stays NULL)."""
    return F.trunc(date, "month")


def month_text(date: Column) -> Column:
    """The month as 'yyyy-MM' text."""
    return F.date_format(date, "yyyy-MM")


def full_name(first: Column, last: Column) -> Column:
    """First and last name with one space; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def base_name(path: Column) -> Column:
    """The part of a '/'-separated path after the last '/'."""
    return F.substring_index(path, "/", -1)
