"""Splitting raw CSV lines into fields on the JVM side.

A line is cut at commas that lie outside double quotes. In each field the quotes are
removed and a doubled quote stands for one quote character. All of it is regular
expressions inside whole-stage code generation; no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"

# One field with the comma before it, read from left to right: an unclosed quote takes the
# rest of the line and leaves the fields before it as they are.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'


def clean_line(line: Column | str) -> Column:
    """Remove one trailing carriage return and a leading byte-order mark."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, r"\r\z", ""), "^" + BOM, "")


def split_fields(line: Column) -> Column:
    """Array of the raw fields of a cleaned line, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))


def unquote(field: Column) -> Column:
    """Drop quoting. A field wrapped in quotes loses them and a doubled quote inside
    becomes one (so ``""`` is an empty field); in any other field a doubled quote
    becomes one and a lone quote disappears."""
    wrapped = F.regexp_extract(field, r'^"(.*)"$', 1)
    return F.when(field.rlike(r'^".*"$'), F.regexp_replace(wrapped, '""', '"')).otherwise(
        F.regexp_replace(field, '"("?)', "$1")
    )


def fields(line: Column) -> Column:
    """Array of unquoted field values of a cleaned line (an empty line gives one empty field).
    A line without quotes, as nearly all are, is cut at its commas."""
    return F.when(line.contains('"'), F.transform(split_fields(line), unquote)).otherwise(F.split(line, ","))


def is_plain_int(text: Column) -> Column:
    """True for an optionally signed run of digits and nothing else."""
    return text.rlike(r"^[+-]?[0-9]+$")


def is_non_negative_int(text: Column) -> Column:
    """True for a run of digits only."""
    return text.rlike(r"^[0-9]+$")
