"""Hospital-specific defaults, which can be overridden through job parameters."""

from collections.abc import Sequence
from datetime import date

Blocklist = Sequence[tuple[str, str]]

# (patient, stay) pairs that the site knows were recorded in error.
BLOCKLIST: Blocklist = (("P000000002", "S0000000002"),)

# Placeholder values that admissions staff enter for unidentified patients.
PLACEHOLDER_PATIENT = "P000000001"
PLACEHOLDER_BIRTH_DATE = date(1901, 1, 1)

# Release date of the next edition of the standard vocabularies.
EDITION_RELEASE_DATE = date(2025, 1, 1)
