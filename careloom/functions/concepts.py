"""Constants and column expressions for the OMOP concept tables and the site's sex codes."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

# OMOP reserves concept 0 for "no matching concept" and ids from two billion up for local concepts.
UNMAPPED = 0
LOCAL_ID_FLOOR = 2_000_000_000

# The validity period assigned to every local concept, mapping and relationship.
VALID_FROM = date(2020, 1, 1)
VALID_UNTIL = date(2099, 12, 31)

# The local code for each value of ``rum.rumsexe``.
SEX_CODES = {1: "GENDER:M", 2: "GENDER:F", 3: "GENDER:I"}


def is_standard() -> Column:
    """Return whether a ``concept`` row is a standard concept."""
    return col("standard_concept") == "S"


def coalesce_unmapped(concept_id: Column | str) -> Column:
    """Return the concept id, or 0 if it is null."""
    return coalesce(concept_id, lit(UNMAPPED))


def validity_period() -> dict[str, Column]:
    """Return the validity columns for a new local row, to pass to ``withColumns``."""
    return {"valid_start_date": lit(VALID_FROM), "valid_end_date": lit(VALID_UNTIL)}


def decode_sex(raw_sex: Column) -> Column:
    """Map a ``rumsexe`` value to its local sex code, or null if the value is unknown."""
    return coalesce(
        *(when(raw_sex == value, code) for value, code in SEX_CODES.items())
    )
