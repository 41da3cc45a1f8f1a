"""Extract fields from raw CSV records and table names from file paths."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field: commas are delimiters only outside double quotes, and an unclosed quote runs to the end of the record.
_CSV_FIELD_PATTERN = r'(?:[^,"]++|"[^"]*+"?+)*+'
# The word at the end of a path, ignoring an optional ".csv" suffix. Valid in both Java and Python.
_TABLE_NAME_PATTERN = r"(?<!\w)(\w+)(?:\.csv)?(?![\s\S])"


def has_csv_field(record: Column, position: int) -> Column:
    """Check whether a CSV record has a field at the zero-based ``position``."""
    return record.rlike(rf"\A(?:{_CSV_FIELD_PATTERN},){{{position}}}")


def csv_field(record: Column, position: int) -> Column:
    """Extract the field at ``position`` without its enclosing quotes, or ``''`` if the record is too short.

    Unlike ``from_csv``, this stops parsing at that field, so a long or malformed note in a later field
    affects neither performance nor the result.
    """
    field = F.regexp_extract(
        record, rf"\A(?:{_CSV_FIELD_PATTERN},){{{position}}}({_CSV_FIELD_PATTERN})", 1
    )
    return F.regexp_replace(field, r'(?s)\A"(.*)"\z', "$1")


def table_name(path: Column) -> Column:
    """Extract the table name (the trailing word, ignoring ``.csv``) from a path, falling back to the full path."""
    name = F.regexp_extract(path, _TABLE_NAME_PATTERN, 1)
    return F.when(name != "", name).otherwise(path)


def table_name_of(path: str) -> str:
    """Extract the table name from a Python string, using the same rule as ``table_name``."""
    match = re.search(_TABLE_NAME_PATTERN, path, re.ASCII)
    return match.group(1) if match else path
