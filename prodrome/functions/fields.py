"""Validate and parse the string fields of an export. Each function takes a column name.

These expressions run on every raw row and appear in every query plan, so each is a single SQL string:
building them from ``Column`` operators would cost thousands of JVM calls per query.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = "(?!0000)[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"
_TIME_PATTERN = "(?:[0-1][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_UTC_OFFSET_PATTERN = "(?:Z|[+-](?:(?:0[0-9]|1[0-7])(?::?[0-5][0-9])?|18(?::?00)?))"
_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"
# Restricted to these characters, a cast accepts exactly the decimal numbers, with optional padding.
# Without this check it would also accept "NaN", "inf", "1d" and hexadecimal strings.
_DECIMAL_CHARS_PATTERN = r"\A[-+.0123456789eE \t\n\r\f\x0b]+\z"


def is_present(col_name: str) -> Column:
    """Check whether a field is neither null nor empty. Whitespace counts as present."""
    return F.expr(f"`{col_name}` IS NOT NULL AND `{col_name}` != ''")


def null_to_empty(col_name: str) -> Column:
    """Replace null with ``''``, preserving the column name."""
    return F.expr(f"coalesce(`{col_name}`, '') AS `{col_name}`")


def is_valid_timestamp(col_name: str) -> Column:
    """Check whether a field is a valid ``yyyy-MM-ddTHH:mm:ss`` timestamp with ``Z`` or an offset of up to 18 hours.

    The offset format may be ``hh``, ``hhmm`` or ``hh:mm``. Null returns false. Only the date is parsed
    here, so a query that never uses the timestamp avoids the cost of the full conversion.
    """
    return F.expr(
        f"`{col_name}` RLIKE r'{_TIMESTAMP_PATTERN}' AND try_cast(`{col_name}` AS date) IS NOT NULL"
    )


def parse_timestamp(col_name: str) -> Column:
    """Parse a field that passed ``is_valid_timestamp`` as a timestamp."""
    return F.expr(f"try_cast(`{col_name}` AS timestamp)")


def _parse_number_or_default(col_name: str, default_sql: str) -> Column:
    cast_sql = f"try_cast(`{col_name}` AS double)"
    is_number_sql = f"`{col_name}` RLIKE r'{_DECIMAL_CHARS_PATTERN}' AND abs({cast_sql}) < double('inf')"
    return F.expr(f"if({is_number_sql}, {cast_sql}, {default_sql})")


def try_parse_number(col_name: str) -> Column:
    """Parse a finite decimal (ASCII digits with optional sign, point, exponent and padding), or return null."""
    return _parse_number_or_default(col_name, "NULL")


def parse_number_or_zero(col_name: str) -> Column:
    """Parse a field as a double, returning 0 for anything that ``try_parse_number`` rejects."""
    return _parse_number_or_default(col_name, "0D")
