"""Parsing and normalization of keys, numbers and names in raw text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    length,
    lit,
    lower,
    lpad,
    nullif,
    regexp_replace,
    trim,
    upper,
    when,
)

from wardlens.functions import ColumnOrName, column

FACILITY_ID_WIDTH = 6
ZIP_CODE_WIDTH = 5

_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def pad_key(key: ColumnOrName, width: int = FACILITY_ID_WIDTH) -> Column:
    """Left-pad a key to restore leading zeros. Longer keys and nulls are unchanged."""
    return when(length(key) < width, lpad(key, width, "0")).otherwise(column(key))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a finite double, returning null if invalid.

    A plain cast would also accept ``NaN``, ``inf`` and ``1d``, and would incur exception overhead
    for every suppressed value. A string comparison rejects words before the regex runs.
    """
    text = column(text)
    number = text.try_cast("double")
    return when(
        (text < "A") & text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")),
        number,
    )


def normalize_header(header: ColumnOrName) -> Column:
    """Normalize a header to a snake_case column name, e.g. ``Score (%)`` to ``score``."""
    return btrim(regexp_replace(lower(header), r"[^\p{L}\p{N}]+", "_"), lit("_"))


def normalize_name(name: str) -> str:
    """Apply the :func:`normalize_header` rules to a Python string, such as a schema field name."""
    return "_".join(re.findall(r"[^\W_]+", name.lower()))


def normalize_match_key(text: ColumnOrName) -> Column:
    """Keep only ASCII letters and digits and uppercase them, returning null if none remain."""
    # Java matches the named class ten times faster than the same set written as negated ranges.
    return nullif(upper(regexp_replace(text, r"\P{Alnum}++", "")), lit(""))


def normalize_case_and_spaces(text: ColumnOrName) -> Column:
    """Lowercase and trim the text, and collapse consecutive spaces."""
    return lower(regexp_replace(trim(text), " {2,}", " "))
