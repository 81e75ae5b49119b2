"""Column expressions for validating, normalizing and profiling names and other free text."""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchmart.functions.columns import ColumnOrName, as_column

# Maps accented lowercase Latin letters to their ASCII base letters using Unicode NFD decomposition.
_UNACCENTED_LETTERS = {
    letter: plain
    for letter in map(chr, range(0x00C0, 0x0250))
    if (plain := unicodedata.normalize("NFD", letter)[0]) in string.ascii_lowercase
}


def is_blank(text: ColumnOrName) -> Column:
    """Check whether text is null, empty or only spaces. Tabs and non-breaking spaces are not blank."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def is_all_caps(text: ColumnOrName) -> Column:
    """Check whether a name is all uppercase, excluding dotted initials such as ``U.S.A.``."""
    text = as_column(text)
    return (text == F.upper(text)) & text.rlike("[A-Z]{2,}")


def name_key(text: ColumnOrName) -> Column:
    """Return a trimmed, lowercase key for matching names without a name map, or null if blank."""
    return F.lower(F.nullif(F.trim(text), F.lit("")))


def loose_name(text: ColumnOrName) -> Column:
    """Lowercase a name, strip accents, and collapse and trim Unicode whitespace. Return null if empty."""
    unaccented = F.translate(
        F.lower(text),
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )
    return F.nullif(F.trim(F.regexp_replace(unaccented, r"(?U)\s+", " ")), F.lit(""))


def value_shape(text: ColumnOrName) -> Column:
    """Return the text's format pattern, masking digits as ``9`` and ASCII letters as ``A`` or ``a``."""
    alphanumerics = string.digits + string.ascii_uppercase + string.ascii_lowercase
    return F.translate(text, alphanumerics, "9" * 10 + "A" * 26 + "a" * 26)
