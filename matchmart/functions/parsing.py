"""Parse raw strings. Lenient parsers return null on invalid input; the strict cast raises."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from matchmart.functions.columns import ColumnOrName, as_column

# Date formats used by the sources. Slash-separated dates are day-first.
ISO_DATE = "yyyy-MM-dd"
DAY_FIRST_DATE = "dd/MM/yyyy"


def parse_date(
    text: ColumnOrName, formats: Sequence[str] = (ISO_DATE, DAY_FIRST_DATE)
) -> Column:
    """Parse a date that exactly matches one of ``formats``, returning null otherwise.

    A format consists of ``yyyy``, ``MM`` and ``dd`` in any order, with any separators. Matching
    strings are rearranged into ISO order and cast. This is four times as fast as ``try_to_date``,
    which also accepts signed and five-digit years.
    """
    text = as_column(text)

    def try_parse(fmt: str) -> Column:
        pattern = "".join(
            "[0-9]" if char.isalpha() else re.escape(char) for char in fmt
        )
        parts = (
            F.substring(text, fmt.index(p) + 1, len(p)) for p in ISO_DATE.split("-")
        )
        iso_text = text if fmt == ISO_DATE else F.concat_ws("-", *parts)
        return F.when(text.rlike(rf"\A{pattern}\z"), iso_text.try_cast("date"))

    return F.coalesce(*map(try_parse, formats))


def is_day_first(text: ColumnOrName) -> Column:
    """Check whether the text is a valid date in day-first format. Never returns null."""
    return parse_date(text, [DAY_FIRST_DATE]).isNotNull()


def parse_int(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer, returning null for invalid input such as ``NA``, ``2.0`` or ``90+3``.

    Accepts a sign and surrounding whitespace. Rejects control characters, which a cast ignores.
    """
    text = as_column(text)
    return F.when(text.rlike(r"\A\s*[+-]?[0-9]+\s*\z"), text.try_cast("int"))


def parse_bool(text: ColumnOrName) -> Column:
    """Parse ``TRUE`` or ``FALSE``, ignoring case and surrounding spaces.

    Returns null for anything else, unlike a cast, which also accepts values such as ``yes``.
    """
    normalized = F.upper(F.trim(text))
    return F.when(normalized == "TRUE", True).when(normalized == "FALSE", False)


def strict_cast(col_name: str, data_type: DataType) -> Column:
    """Cast the named column, failing the job on invalid values regardless of ANSI mode."""
    value = F.col(col_name)
    converted = value.try_cast(data_type)
    error_prefix = F.lit(
        f"Column {col_name} holds a value that is no {data_type.simpleString()}: "
    )
    cast_error = F.raise_error(F.concat(error_prefix, value.cast("string")))
    return F.when(value.isNotNull() & converted.isNull(), cast_error).otherwise(
        converted
    )
