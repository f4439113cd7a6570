"""Column expressions for deriving lab unit conversions from unit names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    left,
    lit,
    lower,
    map_from_arrays,
    nullif,
    replace,
    split,
    substr,
    transform,
    try_element_at,
    when,
    zip_with,
)

# Lowercase metric prefixes used in lab units, mapped to their powers of ten.
METRIC_PREFIXES = {
    "k": 3,
    "": 0,
    "d": -1,
    "c": -2,
    "m": -3,
    "\N{MICRO SIGN}": -6,
    "\N{GREEK SMALL LETTER MU}": -6,
    "u": -6,
    "n": -9,
    "p": -12,
    "f": -15,
}

# Recognised base units, lowercase and without a metric prefix.
KNOWN_UNITS = (
    "g",
    "mol",
    "eq",
    "osm",
    "u",
    "ui",
    "iu",
    "kat",
    "l",
    "s",
    "min",
    "pa",
    "mmhg",
    "%",
)


def is_known_unit(unit: Column | str) -> Column:
    """Check whether the numerator is a recognised unit of mass, amount, activity, etc."""
    known_names = [prefix + base for prefix in METRIC_PREFIXES for base in KNOWN_UNITS]
    return _split_unit(unit)[0].isin(known_names)


def metric_power(unit: Column | str, other: Column | str) -> Column:
    """Return the power of ten that converts a value from ``unit`` to ``other``.

    Returns null unless the units differ only by metric prefixes, ignoring case and spaces. For
    example, ``g/L`` converts to ``mg/dL``, but ``mg/L`` and ``mmol/L`` have different dimensions.
    """
    power_diffs = zip_with(_split_unit(unit), _split_unit(other), _prefix_power_diff)
    signed_diffs = transform(
        power_diffs, lambda diff, i: when(i == 0, diff).otherwise(-diff)
    )
    return aggregate(signed_diffs, lit(0), lambda acc, x: acc + x)


def _split_unit(unit: Column | str) -> Column:
    return split(lower(replace(unit, lit(" "))), "/")


def _prefix_power_diff(term: Column, other: Column) -> Column:
    powers = map_from_arrays(
        lit(list(METRIC_PREFIXES)), lit(list(METRIC_PREFIXES.values()))
    )
    power, other_power = (
        try_element_at(powers, left(t, lit(1))) for t in (term, other)
    )
    base, other_base = (nullif(substr(t, lit(2)), lit("")) for t in (term, other))
    return (
        when(term == other, 0)
        .when(base == other, power)
        .when(term == other_base, -other_power)
        .when(base == other_base, power - other_power)
    )
