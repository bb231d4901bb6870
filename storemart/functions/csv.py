"""Split one CSV line into its fields with built-in, JVM-side expressions.

A record is comma separated; a field may be wrapped in double quotes, inside
which commas are literal and a doubled quote stands for one quote. The
tokenizer yields the fields of any width, so files with extra columns need no
schema fixed in advance.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a quoted run (doubled quotes allowed inside) or an unquoted run
# without commas. The look-behind anchors every field at the line start or
# right after a separator, so empty fields are kept in place. Possessive,
# unrolled quantifiers keep the matcher iterative on long quoted remarks.
FIELD_PATTERN = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'

BOM = "﻿"


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return (CRLF files)."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def strip_bom(line: Column) -> Column:
    """Drop one leading byte-order mark."""
    return F.regexp_replace(line, "^" + BOM, "")


def unquote(field: Column) -> Column:
    """Remove the enclosing quotes of a quoted field and undouble inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_record(line: Column) -> Column:
    """The record's fields as text, quotes removed; an empty field is ''.

    Lines without a quote character, the common case, take a plain split on
    commas; only quoted lines go through the field pattern.
    """
    quoted = F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 1)
    plain = F.when(line == "", F.array().cast("array<string>")).otherwise(F.split(line, ",", -1))
    return F.when(F.instr(line, '"') > 0, F.transform(quoted, unquote)).otherwise(plain)


def nonempty(field: Column) -> Column:
    """An empty field reads as NULL."""
    return F.nullif(field, F.lit(""))
