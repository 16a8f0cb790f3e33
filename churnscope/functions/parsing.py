"""Strict conversion of CSV cell text to the declared column types."""

from pyspark.sql import Column, functions as F

# Integer cells: an optional sign and digits only ('128.0' and 'n/a' are not integers).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Decimal cells: an optional sign, digits with an optional fraction, or 'NaN'.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def cell_text(raw: Column) -> Column:
    """Cell text with one pair of surrounding double quotes removed; empty gives null."""
    unquoted = F.regexp_replace(raw, r'^"(.*)"$', "$1")
    return F.when(unquoted == F.lit(""), F.lit(None).cast("string")).otherwise(unquoted)


def strict_long(text: Column) -> Column:
    """Integer value of the text, or null; out-of-range values are null too."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def strict_double(text: Column) -> Column:
    """Decimal value of the text, NaN for 'NaN', else null."""
    return (F.when(text == F.lit("NaN"), F.lit(float("nan")))
            .when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")))
