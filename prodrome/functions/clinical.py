"""Column expressions for body measurements and diagnosis codes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from prodrome.functions.fields import parse_number_or_zero
from prodrome.functions.numeric import finite_or_zero

# Conversion factors for the supported units, in units per metre or per kilogram.
HEIGHT_UNITS = {"cm": 100.0, "in": 39.370}
WEIGHT_UNITS = {"kg": 1.0, "lbs": 2.20462262185}

# Exclusive bounds of the ICD-9 codes treated as heart-related.
HEART_CODE_RANGE = (390.0, 495.0)


def _convert_units(
    value: Column, unit_col: str, conversion_factors: Mapping[str, float]
) -> Column:
    when_clauses = " ".join(
        f"WHEN '{unit}' THEN {factor}D" for unit, factor in conversion_factors.items()
    )
    return F.coalesce(
        value / F.expr(f"CASE `{unit_col}` {when_clauses} END"), F.lit(0.0)
    )


def height_in_metres(height: Column, unit_col: str) -> Column:
    """Convert a height to metres. Units must match exactly; an unknown unit returns 0."""
    return _convert_units(height, unit_col, HEIGHT_UNITS)


def weight_in_kilograms(weight: Column, unit_col: str) -> Column:
    """Convert a weight to kilograms. Units must match exactly; an unknown unit returns 0."""
    return _convert_units(weight, unit_col, WEIGHT_UNITS)


def body_mass_index(height_m: Column, weight_kg: Column) -> Column:
    """Return weight divided by height squared, or 0 if the result is null or non-finite."""
    return finite_or_zero(F.try_divide(weight_kg, height_m * height_m))


def is_heart_code(code_col: str) -> Column:
    """Check whether a code parses as a number strictly inside ``HEART_CODE_RANGE``."""
    low, high = HEART_CODE_RANGE
    numeric_code = parse_number_or_zero(code_col)
    return (numeric_code > low) & (numeric_code < high)
